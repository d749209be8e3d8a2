"""Plans that must hold on tables whose packed files are far smaller than their rows."""

from __future__ import annotations

import datetime
import re
import tempfile

import pytest

from lodgeflow import schemas, session
from lodgeflow.operators import codes, extract, geo, reports, series, trends

FACT = ("Town", "NH", "Total foreign and domestic", 2024, 1, 10, datetime.date(2024, 1, 1), "Second Division City",
        "Winter", "Land", 1.0, 2.0)
KEY = ["destination", "definition", "market", "year", "month"]


@pytest.fixture(scope="module")
def facts(spark):
    """Stored facts in a small file, as Spark then thinks that their rows are few."""
    path = tempfile.mkdtemp(prefix="lodgeflow-test-") + "/facts"
    spark.createDataFrame([FACT], schemas.FACTS).write.parquet(path)
    return spark.read.schema(schemas.FACTS).parquet(path)


@pytest.fixture(scope="module")
def raw(spark):
    """Extract rows made up for the test."""
    row = ("T", "NH", "TOT", "2024", "1", "10", 1, datetime.datetime(2025, 1, 1))
    return spark.createDataFrame([row], schemas.RAW_COUNTS)


@pytest.fixture(autouse=True)
def several_tasks(monkeypatch):
    """One row is enough for two tasks, else nothing would be shuffled by key."""
    monkeypatch.setattr(session, "TASK_ROWS", 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.year_over_year,
        reports.market_shares,
        reports.season_totals,
        reports.full_year_estimates,
        trends.unbroken_series,
    ],
)
def test_reports_shuffle_facts_once(facts, job):
    assert re.findall(r"Exchange (\w+)", plan(job(facts))) == ["hashpartitioning"]


def valid_or_annual(raw):
    split = series.split_grain(series.coerce_types(series.period_date(raw)))
    valid = series.contiguous_months(series.positive_values(split), 1)
    return series.union_grains(valid, series.annual_fallback(split, valid, 1))


@pytest.mark.parametrize("job", [series.build_facts, valid_or_annual])
def test_fact_rows_go_to_tasks_by_their_number(raw, job):
    """Spark merges the tasks of shuffles that it adds by itself, going by their packed size."""
    by_series = re.findall(r"Exchange hashpartitioning\(destination.*market.*\), (\w+)", plan(job(raw)))
    assert set(by_series) == {"REPARTITION_BY_NUM"}


def test_annual_figures_are_compared_in_one_aggregation(raw):
    """Each further one would hold all figures of a task in memory once more."""
    aggregates = plan(extract.annual_vs_months(raw)).count("HashAggregate")
    assert aggregates == 2  # before and after the shuffle


@pytest.fixture
def code_list(spark):
    """Codes made up for the test."""
    return spark.createDataFrame([("T", "Town"), ("TOT", "Total")], "code string, label string")


@pytest.mark.parametrize("job", [codes.decode_labels, codes.known_codes, extract.validate_raw])
def test_rows_are_not_sorted_to_look_up_codes(raw, code_list, monkeypatch, job):
    assert plan(job(raw, code_list, code_list)).count("BroadcastHashJoin") == 2
    monkeypatch.setattr(session, "LOOKUP_ROWS", 1)
    many = plan(job(raw, code_list, code_list))
    assert "ShuffledHashJoin" in many and "SortMergeJoin" not in many


def test_facts_are_not_sorted_to_locate_them(facts):
    bare = facts.drop(*geo.LOCATION)
    joins = re.findall(r"(\w+Join) .*LeftOuter", plan(geo.geo_backfill(bare, facts, facts)))
    assert joins == ["ShuffledHashJoin"]


def test_rows_to_deal_out_are_read_in_small_pieces(spark, facts):
    spark.conf.unset(session.SCAN_BYTES_CONF)
    session.dealt_by(facts, "destination")
    assert spark.conf.get(session.SCAN_BYTES_CONF) == "4m"
