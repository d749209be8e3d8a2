"""Continuous landing of fact and population replies.

Replies arrive in any order and may arrive twice. For every request the landed rows must be
those of its reply in force (usable, latest ``fetched_at``, then highest ``reply_id``), exactly
as the batch landing jobs compute over the whole table. Each micro-batch:

1. parses only its own replies (rejects go to a quarantine folder for that batch);
2. merges the batch's usable replies into the request index of the buckets it touches (a max
   over ``(fetched_at, reply_id)``, so replaying a reply changes nothing);
3. replaces the landed rows of exactly the requests whose reply in force came from this batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow import schemas
from lodgeflow.operators import codes, population
from lodgeflow.plans.codes import last_per_key
from lodgeflow.plans.replies import FACT_REQUEST, LANDED_COLUMNS, POPULATION_REQUEST
from lodgeflow.session import run_dir
from lodgeflow.sources import xml
from lodgeflow.streaming import state


def _reply_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    table: str,
    reply_schema: T.StructType,
    document: T.StructType,
    request: list[str],
    to_rows: Callable[[DataFrame], DataFrame],
    row_schema: T.StructType,
) -> DataFrame:
    """Run one reply stream to the end and return the landed rows.

    ``to_rows`` turns winning replies into landed rows carrying the request columns as
    ``_req_<name>``; ``row_schema`` lists those columns followed by the landed columns.
    """
    req_cols = [f"_req_{c}" for c in request]
    index_schema = T.StructType(
        [reply_schema[c] for c in request]
        + [reply_schema["reply_id"], reply_schema["fetched_at"]]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = state.Store(spark, out_dir, batch_id)
        replies = batch.dropDuplicates(["reply_id"])
        parsed = xml.parse_replies(replies, document)
        rejects = parsed.filter(F.col("reason").isNotNull()).select(
            F.lit(table).alias("source"), "reply_id", "destination", "year", "reason"
        )
        rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

        candidates = parsed.filter(F.col("reason").isNull()).select(
            *request, "reply_id", "fetched_at", state.bucket_of(store.buckets, *request).alias("bucket")
        )
        buckets = state.touched(candidates)
        if not buckets:
            return
        previous = store.read("index", index_schema, buckets)
        best = (
            previous.unionByName(candidates)
            .groupBy(*request, "bucket")
            .agg(F.max(F.struct("fetched_at", "reply_id")).alias("_b"))
            .select(*request, "_b.reply_id", "_b.fetched_at", "bucket")
        )
        store.replace("index", best, buckets)
        index = store.read("index", index_schema, buckets)

        winners = parsed.join(index.select("reply_id"), "reply_id", "left_semi")
        fresh = to_rows(winners).withColumn("bucket", state.bucket_of(store.buckets, *req_cols))
        replaced = winners.select(*[F.col(c).alias(f"_req_{c}") for c in request]).distinct()
        kept = store.read("rows", row_schema, buckets).join(
            replaced, req_cols, "left_anti"
        )
        rows = kept.unionByName(fresh.select(*row_schema.fieldNames(), "bucket"))
        store.replace("rows", rows, buckets)
        store.commit()

    source = state.stream_source(spark, tables_dir, table, reply_schema)
    state.run_to_end(source, handle, f"{out_dir}/checkpoint")
    return state.Store(spark, out_dir).read("rows", row_schema).drop("bucket", *req_cols)


def _request_fields(replies: T.StructType, request: list[str]) -> list[T.StructField]:
    return [T.StructField(f"_req_{c}", replies[c].dataType, True) for c in request]


FACT_ROWS = T.StructType(
    _request_fields(schemas.FACT_REPLIES, FACT_REQUEST)
    + [T.StructField(c, schemas.RAW_COUNTS[c].dataType, True) for c in LANDED_COLUMNS[:6]]
    + [schemas.FACT_REPLIES["reply_id"], schemas.FACT_REPLIES["fetched_at"]]
)
POPULATION_ROWS = T.StructType(
    _request_fields(schemas.POPULATION_REPLIES, POPULATION_REQUEST) + schemas.POPULATION.fields
)


def stream_ingest_fact_replies(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land fact replies as they arrive; returns the landed extract once all are consumed.

    Rerunning with the same ``out_dir`` resumes from its checkpoint.
    """
    out_dir = out_dir or run_dir(spark, "stream_ingest_fact_replies")
    req = [f"_req_{c}" for c in FACT_REQUEST]

    def to_rows(winners: DataFrame) -> DataFrame:
        tagged = winners.select("*", *[F.col(c).alias(f"_req_{c}") for c in FACT_REQUEST])
        records = xml.fact_records(tagged, keep=["fetched_at", *req])
        rows = xml.unnest_periods(records, keep=["fetched_at", *req])
        return rows.select(*req, *LANDED_COLUMNS)

    return _reply_stream(
        spark, tables_dir, out_dir, "fact_replies", schemas.FACT_REPLIES, xml.FACT_DOCUMENT,
        FACT_REQUEST, to_rows, FACT_ROWS,
    )


def stream_population_replies(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land population replies as they arrive; returns the current labelled figures."""
    out_dir = out_dir or run_dir(spark, "stream_population_replies")
    labels = codes.lookup(last_per_key(spark, tables_dir), codes.DESTINATION).select(
        F.col("code").alias("_code"), F.col("label").alias("_label")
    )

    def to_rows(winners: DataFrame) -> DataFrame:
        figures = xml.population_records(winners)
        rows = population.population_fanout(figures, keep=["basis"])
        decoded = rows.join(labels, rows["destination"] == labels["_code"], "left")
        return decoded.select(
            F.col("destination").alias("_req_destination"),
            F.col("basis").alias("_req_basis"),
            F.col("year").alias("_req_year"),
            F.col("_label").alias("destination"),
            "year", "date", "definition", "population",
        )

    return _reply_stream(
        spark, tables_dir, out_dir, "population_replies", schemas.POPULATION_REPLIES,
        xml.POPULATION_DOCUMENT, POPULATION_REQUEST, to_rows, POPULATION_ROWS,
    )
