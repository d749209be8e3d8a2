"""Approximate statistics within their promised error, and the shape of the physical plans."""

from __future__ import annotations

import math

import pytest

from lodgeflow.plans import facts, reports

COUNTED = (
    "regexp_full_match(month, '[0-9]+') AND TRY_CAST(month AS BIGINT) BETWEEN 1 AND 12 "
    r"AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(value AS DOUBLE) > 0 "
    "AND regexp_full_match(year, '[0-9]{4}')"
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def test_fact_build_windows_only_over_aggregated_series(spark, sf0001):
    """Windows may only read the per-series aggregate, never the extract rows themselves."""
    df = facts.build_facts(spark, sf0001)
    lines = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    windows = [i for i, line in enumerate(lines) if line.lstrip(" :+-").startswith("Window ")]
    assert windows
    for i in windows:
        depth = _depth(lines[i])
        below = []
        for line in lines[i + 1:]:
            if line.strip() and _depth(line) <= depth:
                break
            below.append(line.lstrip(" :+-"))
        first = next(x for x in below if x.startswith(("Aggregate", "Relation")))
        assert first.startswith("Aggregate"), first
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.tier_counts(spark, sf0001))
    assert "latitude" not in plan.split("ReadSchema")[-1].split("\n")[0]
