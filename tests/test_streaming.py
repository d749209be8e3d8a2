"""Streams landed in several files, with a stop in between, end where the batch jobs end."""

from __future__ import annotations

import os
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from lodgeflow.plans import replies
from lodgeflow.streaming import replies as stream_replies
from tests.conftest import data_dir


def _split_copy(tmp_path, table, order_by, parts=3):
    """Copy the odd tables; land ``table`` as ``parts`` files, the first one on its own."""
    src = os.path.join(data_dir(), "odd")
    dst = tmp_path / "tables"
    dst.mkdir()
    for name in os.listdir(src):
        if name != f"{table}.parquet":
            shutil.copy(os.path.join(src, name), dst / name)
    rows = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by(order_by)
    size = -(-rows.num_rows // parts)
    chunks = [rows.slice(i * size, size) for i in range(parts)]
    pq.write_table(chunks[0], dst / f"{table}.parquet")
    return str(dst), chunks[1:]


def _land_rest(tables, table, chunks):
    for i, chunk in enumerate(chunks, start=2):
        pq.write_table(chunk, os.path.join(tables, f"{table}-{i}.parquet"))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_fact_reply_stream_resumes(spark, tmp_path):
    tables, rest = _split_copy(tmp_path, "fact_replies", [("reply_id", "descending")])
    out = str(tmp_path / "out")
    stream_replies.stream_ingest_fact_replies(spark, tables, out)
    _land_rest(tables, "fact_replies", rest)
    streamed = stream_replies.stream_ingest_fact_replies(spark, tables, out)
    full = os.path.join(data_dir(), "odd")
    _same(streamed, replies.ingest_fact_replies(spark, full))
