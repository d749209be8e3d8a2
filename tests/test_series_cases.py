"""Hand-worked fact-build cases: each case is its own small batch built by the test.

Every case runs through both the fused build and the literal chain of steps, which must agree.
The code lists are made up for the test: destination ``D1`` (and ``D2``) and three markets.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lodgeflow import schemas
from lodgeflow.operators import codes, series

TOT = "Total foreign and domestic"


def _lists(spark):
    dest = spark.createDataFrame(
        [("D1", "Alpha", 1), ("D2", "Beta", 2), ("AT", "Country", 3)], schemas.CODE_LIST
    )
    mkt = spark.createDataFrame(
        [("TOT", TOT, 1), ("DOM", "Domestic", 2), ("NG", "Junk", 3)], schemas.CODE_LIST
    )
    eff = codes.last_per_key(codes.exclude_codes(dest, mkt))
    return codes.lookup(eff, "destination"), codes.lookup(eff, "market")


def _raw(spark, rows):
    full = [
        (r.get("d", "D1"), r.get("def", "NG"), r.get("m", "TOT"), r.get("y", "2024"),
         r["mo"], r.get("v", "100"), 1, dt.datetime(2025, 1, 1))
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_COUNTS)


def _build(spark, rows):
    dest, mkt = _lists(spark)
    decoded = codes.decode_labels(_raw(spark, rows), dest, mkt)
    fused = sorted(tuple(r) for r in series.build_facts(decoded).collect())
    stepwise = sorted(tuple(r) for r in series.build_facts_stepwise(decoded).collect())
    assert fused == stepwise
    return fused


def months(ms, **kw):
    return [dict(mo=str(m), **kw) for m in ms]


def by_month(out):
    return {r[4]: r for r in out}


def test_full_year_gets_seasons_and_total(spark):
    out = by_month(_build(spark, months(range(1, 13)) + [dict(mo="13", v="1200")]))
    assert sorted(out) == list(range(1, 13)) + [99]
    assert all(out[m][7] is not None for m in range(1, 13))
    total = out[99]
    assert total[5] == 1200 and total[6] == dt.date(2024, 1, 1) and total[7] == "Full year"


def test_partial_year_has_no_total_and_partial_seasons(spark):
    out = by_month(_build(spark, months(range(1, 12))))
    assert 99 not in out
    assert out[1][7] is None and out[2][7] is None
    assert out[3][7] == "Spring" and out[11][7] == "Fall"


def test_four_months_have_no_season(spark):
    out = by_month(_build(spark, months(range(1, 5))))
    assert sorted(out) == [1, 2, 3, 4] and all(r[7] is None for r in out.values())


def test_missing_january_falls_back_to_annual(spark):
    out = _build(spark, months(range(2, 13)) + [dict(mo="13", v="1100")])
    assert len(out) == 1
    row = out[0]
    assert row[4] == 13 and row[5] == 1100 and row[6] == dt.date(2024, 12, 31)
    assert row[7] == "Full year"


def test_gap_drops_whole_series(spark):
    assert _build(spark, months([1, 2, 4])) == []


def test_zero_month_counts_as_missing(spark):
    rows = [dict(mo="1"), dict(mo="2", v="0"), dict(mo="3")]
    assert _build(spark, rows) == []


def test_junk_tail_is_a_missing_tail(spark):
    rows = [dict(mo="1"), dict(mo="2"), dict(mo="3", v="n/a")]
    assert sorted(by_month(_build(spark, rows))) == [1, 2]


def test_values_truncate_after_validation(spark):
    rows = [dict(mo="1", v="0.5"), dict(mo="2", v="12.7")]
    out = by_month(_build(spark, rows))
    assert out[1][5] == 0 and out[2][5] == 12


def test_zero_annual_survives(spark):
    out = _build(spark, [dict(mo="13", v="0")])
    assert [(r[4], r[5]) for r in out] == [(13, 0)]


@pytest.mark.parametrize("rows", [[dict(mo="13", v="n/a")], [dict(mo="14")], [dict(mo="0")]])
def test_bad_annual_or_period_gives_nothing(spark, rows):
    assert _build(spark, rows) == []


def test_repeated_january_is_summed(spark):
    rows = months(range(1, 13)) + [dict(mo="1")]
    out = _build(spark, rows)
    assert len([r for r in out if r[4] <= 12]) == 13
    assert by_month(out)[99][5] == 1300


def test_null_definition_gives_nothing(spark):
    assert _build(spark, months(range(1, 13), **{"def": None})) == []


def test_fallback_is_per_destination_across_years(spark):
    rows = [dict(mo="13", y="2023", v="500"), dict(mo="1", y="2024")]
    out = _build(spark, rows)
    assert [(r[3], r[4]) for r in out] == [(2024, 1)]


def test_premier_tier_applies_to_every_market(spark):
    rows = [dict(mo="1", v="2000000"), dict(mo="1", m="DOM", v="5")]
    assert {r[8] for r in _build(spark, rows)} == {"Premier League City"}


def test_tier_uses_only_the_total_market(spark):
    rows = [dict(mo="1", v="1999999"), dict(mo="1", m="DOM", v="3000000")]
    assert {r[8] for r in _build(spark, rows)} == {"Second Division City"}


def test_annual_figure_can_make_premier(spark):
    out = _build(spark, [dict(mo="13", v="2500000")])
    assert [r[8] for r in out] == ["Premier League City"]


@pytest.mark.parametrize("field", [dict(d="ZZ"), dict(m="XX"), dict(d="AT"), dict(m="NG")])
def test_unlisted_or_blocked_codes_give_nothing(spark, field):
    assert _build(spark, months(range(1, 4), **field)) == []


def test_empty_batch_is_typed(spark):
    dest, mkt = _lists(spark)
    decoded = codes.decode_labels(_raw(spark, [dict(mo="99")]), dest, mkt)
    out = series.build_facts(decoded)
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == [f.name for f in schemas.BUILT_FACTS.fields]
