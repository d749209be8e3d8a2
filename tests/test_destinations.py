"""Peers, suggestions, figure versions, level shifts and forecasts against plain versions of each."""

from __future__ import annotations

import datetime
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import peers, reports as report_operators, spelling, trends
from lodgeflow.plans import reports
from lodgeflow.sources.tables import read_table
from tests.conftest import data_dir


def all_distances(mixes: dict[str, dict[str, float]]) -> tuple[list[str], np.ndarray]:
    markets = sorted({m for mix in mixes.values() for m in mix})
    shares = np.array([[mix.get(m, 0.0) for m in markets] for mix in mixes.values()])
    return [*mixes], np.sqrt(((shares[:, None] - shares[None]) ** 2).sum(axis=2))


@pytest.mark.parametrize("folder,group", [("odd", 1000), ("sf0.01", 1000), ("sf0.1", 100)])
def test_peers_are_the_nearest(spark, folder, group):
    facts = read_table(spark, os.path.join(data_dir(), folder), "facts_history")
    mixes = peers.market_mixes(facts)
    names, distances = all_distances({r.destination: dict(map(tuple, r.mix)) for r in mixes.collect()})
    place = {name: i for i, name in enumerate(names)}
    found = {}
    for r in peers.nearest_mixes(spark, mixes, group=group).collect():
        assert math.isclose(r.distance, distances[place[r.destination], place[r.peer]], abs_tol=1e-9)
        found.setdefault(r.destination, {})[r.peer_rank] = r
    assert len(found) == len(names) and all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    assert all(len({p.peer for p in f.values()} - {name}) == 5 for name, f in found.items())
    fifth = np.sort(distances, axis=1)[:, 5]
    close = [found[name][5].distance <= 1.1 * fifth[i] + 1e-6 for i, name in enumerate(names)]
    assert np.mean(close) >= (0.95 if group < 1000 else 1)


def test_equal_mixes_and_few_destinations(spark):
    rows = [(f"d{i}", [("a", 1.0)]) for i in range(200)]
    mixes = spark.createDataFrame(rows, "destination string, mix array<struct<market string, share double>>")
    found = peers.nearest_mixes(spark, mixes, group=20).collect()
    assert len(found) == 1000 and {r.distance for r in found} == {0.0}
    assert peers.nearest_mixes(spark, mixes.limit(3)).count() == 6
    assert peers.nearest_mixes(spark, mixes.limit(1)).count() == 0
    assert peers.nearest_mixes(spark, mixes.limit(0)).count() == 0


def edit_distance(a: str, b: str) -> int:
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice([*"abé "], rng.integers(0, 9))) for _ in range(300)} | {"", "a", "ab"}
    texts, known = sorted(words)[::2], sorted(words)[1::3]
    tables = [spark.createDataFrame([(w,) for w in ws], "text string") for ws in (texts, known)]
    found = {tuple(r) for r in spelling.similar_texts(*tables).collect()}
    assert found == {(a, b, edit_distance(a, b)) for a, b in itertools.product(texts, known) if edit_distance(a, b) <= 2}


def test_suggestions_are_ranked_and_keep_case(spark):
    lost = spark.createDataFrame([("Bern (city)", "Berm"), ("Oslo", "Oslo"), ("Rome", "Qqqqqq")], "destination string, query string")
    places = [("BERN", "B, Upper", 2), ("BERN", "B, First", 1), ("Bern", "B, Lower", 1), ("Oslo", "O", 1)]
    places += [("Bremen", "far", 1), ("Ber", "B", 1), ("Kern", "K", 1)]
    gazetteer = spark.createDataFrame(places, "query string, display_name string, hit_rank long")
    found = sorted(map(tuple, spelling.alias_suggestions(lost, gazetteer).collect()))
    assert found == [
        ("Bern (city)", 1, "Berm", "BERN", 1, "B, First"),
        ("Bern (city)", 2, "Berm", "Ber", 1, "B"),
        ("Bern (city)", 3, "Berm", "Bern", 1, "B, Lower"),
    ]


def division_cost(values: np.ndarray, starts: tuple[int, ...]) -> float:
    parts = np.split(values, starts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 0.5 * len(starts)


@pytest.mark.parametrize("seed", range(8))
def test_levels_are_the_best_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.normal(size=4), [7, 6, 8, 6]) + rng.normal(size=27) / 9
    divisions = [d for n in range(4) for d in itertools.combinations(range(6, 22), n)]
    divisions = [d for d in divisions if all(b - a >= 6 for a, b in itertools.pairwise((0, *d, 27)))]
    found = tuple(trends.segment_starts(values)[1:])
    assert math.isclose(division_cost(values, found), min(division_cost(values, d) for d in divisions))
    assert trends.segment_starts(values[:5]) == [] and trends.segment_starts(values[:11]) == [0]


def test_a_halved_level_is_found(spark):
    months = [(y, m) for y in (2020, 2021, 2022, 2023) for m in range(1, 13)]
    rows = []
    for destination, factor in (("a", 1), ("b", 1000)):
        for y, m in months:
            level = 1.0 if (y, m) < (2022, 4) else 0.5
            rows.append((destination, "NC", trends.TOTAL_MARKET, y, m, int(factor * 1000 * level * (1 + m % 5))))
    rows += [("a", "NC", "Other", 2020, 1, 5), ("c", "NC", trends.TOTAL_MARKET, 2020, 1, 5), ("a", "NC", trends.TOTAL_MARKET, 2020, 99, 5)]
    facts = spark.createDataFrame(rows, "destination string, definition string, market string, year long, month long, value long")
    found = sorted(map(tuple, trends.level_shifts(facts).collect()))
    assert [f[:6] for f in found] == [("a", "NC", 2022, 4, 27, 21), ("b", "NC", 2022, 4, 27, 21)]
    assert math.isclose(found[0][6], found[1][6]) and -0.6 < found[0][6] < -0.4


def test_forecasts_beat_repeating_last_year(spark, sf001, tmp_path):
    forecast = reports.missing_month_forecast(spark, sf001, str(tmp_path)).cache()
    quality = spark.read.parquet(str(tmp_path / "held_out_error")).first()
    assert quality.error <= 0.95 * quality.last_year_error and 0.7 <= quality.in_range <= 0.95
    assert forecast.filter("NOT (0 < low AND low <= forecast AND forecast <= high)").isEmpty()
    counts = forecast.groupBy("destination", "definition", "market").agg(F.count_distinct("year", "month").alias("n"), F.count("*").alias("m"))
    assert counts.filter("n != 12 OR m != 12").isEmpty()


def test_only_unbroken_series_are_forecast(spark):
    series = {"whole": range(24), "short": range(1, 24), "gap": [*range(10), *range(11, 40)], "old gap": [0, *range(5, 29)]}
    rows = [(name, "NC", "m", 2020 + i // 12, i % 12 + 1, 100) for name, at in series.items() for i in at]
    schema = "destination string, definition string, market string, year long, month long, value long"
    found = trends.unbroken_series(spark.createDataFrame(rows + rows[:9], schema))
    ahead = trends.forecasts(found, (-0.1, 0.1)).orderBy("year", "month").collect()
    assert {r.destination for r in ahead} == {"whole", "gap", "old gap"}
    whole = [r for r in ahead if r.destination == "whole"]
    assert [(r.year, r.month) for r in whole] == [(2022, m) for m in range(1, 13)]
    assert all(math.isclose(r.forecast, 100) for r in whole)


def test_population_as_of_takes_the_last_known_figure(spark):
    total, nights = "Total foreign and domestic", "Bed nights - preferred definition"
    facts = [("Aa", "NH", total, y, 13, 100 * y) for y in (2018, 2020, 2023)]
    facts += [("Aa", "NH", total, 2020, 99, 50), ("Aa", "NH", "Domestic", 2021, 13, 7), ("Aa", "X", total, 2020, 13, 1)]
    facts += [("Bb", "AH", total, 2020, 13, 3), (None, "NH", total, 2020, 13, 4)]
    known = [("Aa", 2019, nights, 10), ("Aa", 2019, nights, 25), ("Aa", 2021, nights, 0), ("Aa", 2022, nights, None)]
    frame = spark.createDataFrame(facts, "destination string, definition string, market string, year long, month long, value long")
    population = spark.createDataFrame(known, "destination string, year long, definition string, population long")
    found = report_operators.population_as_of(frame, population).collect()
    assert {(r.destination, r.definition, r.year): tuple(r)[3:] for r in found} == {
        ("Aa", "NH", 2018): (201800, None, None, None),
        ("Aa", "NH", 2020): (50, 25, 2019, 2.0),
        ("Aa", "NH", 2023): (202300, 0, 2021, None),
        ("Aa", "X", 2020): (1, None, None, None),
        ("Bb", "AH", 2020): (3, None, None, None),
        (None, "NH", 2020): (4, None, None, None),
    }
