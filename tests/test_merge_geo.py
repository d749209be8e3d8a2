"""Merge and location rules on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from lodgeflow import schemas
from lodgeflow.operators import geo
from lodgeflow.sources import sinks

KEY = ["destination", "definition", "market", "year", "month"]


def _fact(month, value, season=None, year=2024, dest="Alpha"):
    return (dest, "NG", "Domestic", year, month, value, dt.date(year, month if month <= 12 else 12, 1),
            "Second Division City", season, None, None, None)


def _facts(spark, rows):
    return spark.createDataFrame(rows, schemas.FACTS)


def test_overwrite_refuses_the_path_it_reads(spark, tmp_path):
    df = spark.range(3)
    path = str(tmp_path / "t")
    with pytest.raises(ValueError):
        sinks.overwrite_table(df, path, reads=(path,))


def test_batch_write_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "landed")
    sinks.write_batch(spark.range(3), table, "b1")
    sinks.write_batch(spark.range(3), table, "b1")
    sinks.write_batch(spark.range(2), table, "b2")
    assert spark.read.parquet(table).count() == 5


# Location cases; tuples are (country, latitude, longitude). Place names are made up for the test.
def _geo(spark, rows):
    return spark.createDataFrame(rows, schemas.GEO)


def _gaz(spark, rows):
    return spark.createDataFrame(rows, schemas.GAZETTEER)


def _located(spark, cache_rows, gaz_rows, dests, aliases=()):
    facts = spark.createDataFrame([(d,) for d in dests], "destination string")
    cache = _geo(spark, cache_rows)
    misses = geo.geo_misses(facts, cache)
    queries = geo.geocode_alias(
        misses, spark.createDataFrame(list(aliases), schemas.GEO_ALIASES)
    )
    resolved = geo.resolve_places(queries, _gaz(spark, gaz_rows))
    back = {r.destination: (r.country, r.latitude, r.longitude)
            for r in geo.geo_backfill(facts, cache, resolved).collect()}
    new = {r.destination: (r.country, r.latitude, r.longitude)
           for r in geo.geo_cache_upsert(cache, resolved).collect()}
    return back, new, {r.destination for r in misses.collect()}


def test_cached_destination_is_not_looked_up(spark):
    back, new, misses = _located(spark, [("Town", "X", 1.0, 2.0)], [], ["Town"])
    assert back["Town"] == ("X", 1.0, 2.0) and new["Town"] == ("X", 1.0, 2.0) and not misses


def test_found_place_fills_cache(spark):
    gaz = [("Town", "Town, Region, Y", 3.0, 4.0, 1), ("Town", "Town, Z", 9.0, 9.0, 2)]
    back, new, misses = _located(spark, [], gaz, ["Town"])
    assert back["Town"] == ("Y", 3.0, 4.0) == new["Town"] and misses == {"Town"}


def test_failed_lookup_is_cached_as_nulls(spark):
    back, new, _ = _located(spark, [], [], ["Town"])
    assert back["Town"] == (None, None, None) == new["Town"]


def test_failed_retry_erases_cache_but_not_facts(spark):
    back, new, misses = _located(spark, [("Town", None, 5.0, 6.0)], [], ["Town"])
    assert misses == {"Town"}
    assert back["Town"] == (None, 5.0, 6.0) and new["Town"] == (None, None, None)


def test_alias_is_searched_but_result_stored_under_label(spark):
    gaz = [("Salzburg", "Salzburg, Austria", 7.0, 8.0, 1),
           ("Salzburg (city)", "Salzburg, Far Away", 0.0, 0.0, 1)]
    back, new, _ = _located(
        spark, [], gaz, ["Salzburg (city)"], aliases=[("Salzburg (city)", "Salzburg")]
    )
    assert back["Salzburg (city)"] == ("Austria", 7.0, 8.0) == new["Salzburg (city)"]
    assert "Salzburg" not in new


def test_country_is_whole_name_without_separator(spark):
    back, _, _ = _located(spark, [], [("Town", "Nowhere", 1.0, 1.0, 1)], ["Town"])
    assert back["Town"][0] == "Nowhere"


def test_duplicate_cache_key_is_refused(spark, tmp_path):
    from lodgeflow.sources.tables import scan_geo_cache

    path = tmp_path / "tables"
    _geo(spark, [("A", "X", 1.0, 1.0), ("A", "Y", 2.0, 2.0)]).write.parquet(
        str(path / "geo_cache.parquet")
    )
    with pytest.raises(ValueError):
        scan_geo_cache(spark, str(path))
