"""What the writing jobs store: exact round trips, reruns, and writes skipped when not needed."""

from __future__ import annotations

import os

import pytest

from lodgeflow.plans import refresh, replies
from lodgeflow.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01", "odd"])
def test_code_list_replies_round_trip_to_list_tables(spark, tmp_path, folder):
    tables = os.path.join(data_dir(), folder)
    out = str(tmp_path / "lists")
    replies.ingest_code_lists(spark, tables, out).count()
    for name in ("destination_codes", "market_codes"):
        written = spark.read.parquet(os.path.join(out, f"{name}.parquet"))
        given = read_table(spark, tables, name)
        assert written.exceptAll(given).isEmpty() and given.exceptAll(written).isEmpty()


def test_refresh_rerun_in_same_folder_gives_same_table(spark, tmp_path, sf0001):
    out = str(tmp_path / "run")
    first = sorted(map(tuple, refresh.refresh_facts(spark, sf0001, out).collect()))
    second = sorted(map(tuple, refresh.refresh_facts(spark, sf0001, out).collect()))
    assert first == second and first
