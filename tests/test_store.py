"""Scheduled runs that build on each other's stored tables."""

from __future__ import annotations

import os

import pytest
from lodgeflow.plans import refresh, refresh_sql, replies
from lodgeflow.sources.tables import read_table, table_path
from tests.compare import assert_same
from tests.conftest import data_dir

GIVEN = ["destination_codes", "market_codes", "gazetteer", "geo_aliases"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_refresh_builds_on_the_first(spark, tmp_path, folder):
    given = os.path.join(data_dir(), folder)
    store_dir = str(tmp_path / "store")
    first = refresh.refresh_store(spark, given, store_dir)
    facts = read_table(spark, first, "facts_history")
    assert_same(facts, refresh_sql.REFRESH_STORE_SQL, given)

    landed = replies.as_raw_counts(replies.ingest_fact_replies(spark, given, str(tmp_path / "landing")))
    raw = read_table(spark, given, "raw_counts").unionByName(landed)
    tables = {"raw_counts": raw, "facts_history": facts, "geo_cache": read_table(spark, first, "geo_cache")}
    tables |= {name: read_table(spark, given, name) for name in GIVEN}
    second_input = str(tmp_path / "second")
    for name, table in tables.items():
        table.coalesce(1).write.parquet(table_path(f"{second_input}/{name}", name))
    flat = tmp_path / "flat"
    flat.mkdir()
    for name in tables:
        part = next((tmp_path / "second" / name / f"{name}.parquet").glob("part-*"))
        (flat / f"{name}.parquet").symlink_to(part)

    both = refresh.consecutive_refreshes(spark, given, str(tmp_path / "both"))
    assert_same(both, refresh_sql.REFRESH_STORE_SQL, str(flat))
