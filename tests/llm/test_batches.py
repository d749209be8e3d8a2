"""How many rows Python functions get at once."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import bpe
from lodgeflow.session import BATCH_BYTES_CONF, send_small_batches


@pytest.fixture
def no_limit_set(spark):
    before = spark.conf.getAll.get(BATCH_BYTES_CONF)
    spark.conf.unset(BATCH_BYTES_CONF)
    yield
    spark.conf.unset(BATCH_BYTES_CONF) if before is None else spark.conf.set(BATCH_BYTES_CONF, before)


def largest_batch(documents) -> int:
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    return documents.mapInArrow(run, "size long").agg(F.max("size")).first()[0]


def test_texts_go_to_python_some_megabytes_at_a_time(spark, no_limit_set):
    documents = spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 1_000_000).alias("text"))
    bpe.encode(documents, "a vocabulary that no task reads here")
    assert largest_batch(documents) < 6_000_000


def test_the_session_keeps_its_own_limit(spark, no_limit_set):
    spark.conf.set(BATCH_BYTES_CONF, "9m")
    send_small_batches(spark)
    assert spark.conf.get(BATCH_BYTES_CONF) == "9m"
