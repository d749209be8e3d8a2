"""Properties of the fact build that hold for any input."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from lodgeflow.functions import is_contiguous_mask, month_bit, season_of
from lodgeflow.operators import series
from lodgeflow.plans import facts


def test_gap_rule_keeps_exactly_the_twelve_prefixes(spark):
    subsets = [s for n in range(1, 13) for s in combinations(range(1, 13), n)]
    rows = [(i, m) for i, s in enumerate(subsets) for m in s]
    df = spark.createDataFrame(rows, "id long, month long")
    kept = (
        df.groupBy("id")
        .agg(F.bit_or(month_bit("month")).alias("mask"))
        .filter(is_contiguous_mask("mask"))
        .collect()
    )
    kept_sets = sorted(subsets[r.id] for r in kept)
    assert kept_sets == sorted(tuple(range(1, n + 1)) for n in range(1, 13))


def test_season_needs_all_three_months(spark):
    rows = [(m, (1 << 12) - 1 - (1 << 11)) for m in range(1, 13)]  # December missing
    df = spark.createDataFrame(rows, "month long, mask long")
    got = {r.month: r.s for r in df.select("month", season_of("month", "mask").alias("s")).collect()}
    assert got[1] is None and got[2] is None and got[12] is None
    assert got[3] == "Spring" and got[6] == "Summer" and got[9] == "Fall"


def test_fused_build_equals_stepwise_chain(spark, odd):
    decoded = facts.decode_rows(spark, odd)
    fused = series.build_facts(decoded)
    steps = series.build_facts_stepwise(decoded)
    assert fused.exceptAll(steps).isEmpty() and steps.exceptAll(fused).isEmpty()


def test_full_year_total_equals_series_sum(spark, sf0001):
    built = facts.build_facts(spark, sf0001)
    key = ["destination", "definition", "market", "year"]
    sums = built.filter(F.col("month") <= 12).groupBy(*key).agg(F.sum("value").alias("s"))
    totals = built.filter(F.col("month") == 99).join(sums, key)
    assert totals.count() > 0
    assert totals.filter(F.col("value") != F.col("s")).isEmpty()


def test_no_destination_has_both_grains(spark, odd):
    built = facts.build_facts(spark, odd)
    grains = built.filter(F.col("month") != 99).groupBy("destination").agg(
        F.bool_or(F.col("month") == 13).alias("a"), F.bool_or(F.col("month") <= 12).alias("m")
    )
    assert grains.filter(F.col("a") & F.col("m")).isEmpty()


def test_result_does_not_depend_on_partitioning(spark, odd):
    base = facts.build_facts(spark, odd)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = facts.build_facts(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(map(tuple, one)) == sorted(map(tuple, base.collect()))


def test_hot_series_is_exact_and_pre_aggregated(spark):
    """One group of copies holding a third of the rows: the totals stay exact and the series
    aggregation runs map-side before the shuffle (made-up codes and values)."""
    import datetime as dt

    from lodgeflow import schemas
    from lodgeflow.operators import codes

    stamp = dt.datetime(2025, 1, 1)
    normal = [
        (f"D{d}", "NG", "TOT", "2024", str(m), "10", 1, stamp) for d in range(20) for m in range(1, 13)
    ]
    hot = [("D0", "NG", "TOT", "2024", "1", "10", 1, stamp)] * (len(normal) // 2)
    raw = spark.createDataFrame(normal + hot, schemas.RAW_COUNTS)
    dest = spark.createDataFrame([(f"D{d}", f"Town {d}", d) for d in range(20)], schemas.CODE_LIST)
    mkt = spark.createDataFrame([("TOT", "Total foreign and domestic", 1)], schemas.CODE_LIST)
    eff = codes.last_per_key(codes.exclude_codes(dest, mkt))
    decoded = codes.decode_labels(raw, codes.lookup(eff, "destination"), codes.lookup(eff, "market"))
    built = series.build_facts(decoded)
    totals = {r.destination: r.value for r in built.filter(F.col("month") == 99).collect()}
    assert totals["Town 0"] == 120 + 10 * len(hot)
    assert all(v == 120 for k, v in totals.items() if k != "Town 0")
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert "partial_bit_or" in plan
