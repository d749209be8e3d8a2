"""Operators over the landed extract (``raw_counts``): current landings, revisions, quality.

The extract is append-only: every landing restates the last years for a destination, so the
current state of a ``(destination, year)`` is the rows of its latest landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import annual_integer, full_mask, lenient_number, month_bit, valid_month, valid_year
from lodgeflow.session import dealt_by, fixed_broadcast, looked_up

RAW_KEY = ["destination", "definition", "market", "year", "month"]
PAIR = ["destination", "year"]


def latest_raw_rows(raw: DataFrame) -> DataFrame:
    """Rows of the latest landing of each ``(destination, year)``, exact repeats removed.

    Rows are dealt out by that pair once, which also serves what is grouped by series afterwards.
    """
    pairs = raw.filter(F.col("destination").isNotNull() & F.col("year").isNotNull())
    pairs = dealt_by(pairs, *PAIR, rows=raw.count())
    latest = F.max("landed_at").over(Window.partitionBy(*PAIR))
    current = pairs.withColumn("_latest", latest).filter(F.col("landed_at") == F.col("_latest"))
    return current.select(*raw.columns).distinct()


def _landing_pairs(raw: DataFrame) -> DataFrame:
    """Per ``(destination, year)`` with two or more landings: latest ``L`` and previous ``P``.

    Only distinct landings are shuffled; repeated rows collapse map-side first.
    """
    landings = raw.select(*PAIR, "landed_at").distinct()
    latest = landings.groupBy(*PAIR).agg(F.max("landed_at").alias("_L"))
    earlier = (
        landings.join(latest, PAIR)
        .filter(F.col("landed_at") < F.col("_L"))
        .groupBy(*PAIR)
        .agg(F.max("landed_at").alias("_P"))
    )
    return latest.join(earlier, PAIR)


def _landing_values(raw: DataFrame, pairs: DataFrame, which: str) -> DataFrame:
    rows = raw.join(pairs, PAIR).filter(F.col("landed_at") == F.col(which))
    return rows.groupBy(*RAW_KEY).agg(F.max("value").alias("value"), F.max(which).alias("_at"))


def value_revisions(raw: DataFrame) -> DataFrame:
    """Figures the latest landing revised or added, against the landing just before it.

    A key's text in a landing is the greatest of its texts (NULL lowest); the definition is
    compared NULL-safely like any other key part.
    """
    pairs = _landing_pairs(raw)
    new = _landing_values(raw, pairs, "_L")
    old = _landing_values(raw, pairs, "_P").select(
        *[F.col(k).alias(f"_o_{k}") for k in RAW_KEY], F.col("value").alias("old_value"),
        F.lit(True).alias("_seen"),
    )
    cond = None
    for k in RAW_KEY:
        c = new[k].eqNullSafe(old[f"_o_{k}"])
        cond = c if cond is None else cond & c
    joined = new.join(old, cond, "left")
    change = F.when(F.col("_seen").isNull(), F.lit("new")).otherwise(F.lit("revised"))
    differs = F.col("_seen").isNull() | ~F.col("value").eqNullSafe(F.col("old_value"))
    return joined.filter(differs).select(
        *RAW_KEY,
        "old_value",
        F.col("value").alias("new_value"),
        change.alias("change"),
        F.col("_at").alias("landed_at"),
    )


def duplicate_raw_keys(raw: DataFrame) -> DataFrame:
    """Extract keys delivered two or more times, with distinct texts and landings among copies.

    A figure has one text per landing or a few, so they are gathered per key: counting both apart would
    shuffle every row three times.
    """
    return (
        dealt_by(raw.select(*RAW_KEY, "value", "landed_at"), *RAW_KEY)
        .groupBy(*RAW_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.size(F.collect_set("value")).cast("bigint").alias("distinct_values"),
            F.size(F.collect_set("landed_at")).cast("bigint").alias("landings"),
        )
        .filter(F.col("row_count") >= 2)
    )


def counted_monthly(month="month", value="value"):
    """True for a usable monthly figure: month 1-12 and a well-formed number above zero."""
    return valid_month(month, 12) & F.coalesce(lenient_number(value) > 0, F.lit(False))


def validate_raw(raw: DataFrame, destinations: DataFrame, markets: DataFrame) -> DataFrame:
    """Every extract row with ``problem``: the first rule it breaks, else NULL.

    Rules in order: NULL definition, bad period, unknown destination, unknown market, a value
    text that parsing would turn into NULL. A NULL value is a missing figure, not a problem.
    """
    d = looked_up(destinations.select(F.col("code").alias("_d"), F.lit(True).alias("_dk")))
    m = fixed_broadcast(markets.select(F.col("code").alias("_m"), F.lit(True).alias("_mk")))
    tagged = raw.join(d, raw["destination"] == d["_d"], "left").join(
        m, F.col("market") == m["_m"], "left"
    )
    period_ok = valid_year("year") & valid_month("month")
    annual = F.col("month").try_cast("bigint") == 13
    parsed = F.when(annual, annual_integer("value").cast("double")).otherwise(
        lenient_number("value")
    )
    problem = (
        F.when(F.col("definition").isNull(), F.lit("null_definition"))
        .when(~period_ok, F.lit("bad_period"))
        .when(F.col("_dk").isNull(), F.lit("unknown_destination"))
        .when(F.col("_mk").isNull(), F.lit("unknown_market"))
        .when(F.col("value").isNotNull() & parsed.isNull(), F.lit("bad_value"))
    )
    return tagged.select(*raw.columns, problem.alias("problem"))


def reporting_coverage(raw: DataFrame) -> DataFrame:
    """Per year and month: destinations with a usable figure, and how many such rows."""
    rows = raw.filter(valid_year("year") & counted_monthly())
    return rows.groupBy(
        F.col("year").cast("bigint").alias("year"), F.col("month").cast("bigint").alias("month")
    ).agg(
        F.count_distinct("destination").alias("destinations"), F.count("*").alias("row_count")
    )


def annual_vs_months(latest: DataFrame) -> DataFrame:
    """Supplied annual figures against the sum of their twelve monthly figures.

    Only series with exactly one usable row for each month 1-12 and exactly one month-13 row
    holding an integer qualify.
    """
    key = ["destination", "definition", "market", "year"]
    month = F.when(F.col("month").rlike(r"^[0-9]+\z"), F.col("month").try_cast("bigint"))
    is_month = month.between(1, 12)
    is_annual = month == 13
    counted = counted_monthly()
    rows = latest.filter(F.col("definition").isNotNull())
    stats = rows.groupBy(*key).agg(
        F.count(F.when(is_month, 1)).alias("_n"),
        F.bit_or(month_bit(F.when(is_month, month))).alias("mask"),
        F.count(F.when(is_month & counted, 1)).alias("_c"),
        F.count(F.when(is_annual, 1)).alias("_a"),
        F.max(F.when(is_annual, annual_integer("value"))).alias("annual"),
        F.sum(F.when(is_month & counted, lenient_number("value").try_cast("bigint"))).alias(
            "month_sum"
        ),
    )
    ok = (
        (F.col("_n") == 12)
        & full_mask("mask")
        & (F.col("_c") == 12)
        & (F.col("_a") == 1)
        & F.col("annual").isNotNull()
    )
    return stats.filter(ok).select(
        *key, "annual", "month_sum", (F.col("annual") - F.col("month_sum")).alias("difference")
    )


def approx_value_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of usable monthly figures per market and year.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across tasks, so
    a hot market never gathers its values in one place; its rank error is ``1 / accuracy``.
    """
    rows = raw.filter(valid_year("year") & counted_monthly()).select(
        "market", F.col("year").cast("bigint").alias("year"), lenient_number("value").alias("v")
    )
    return rows.groupBy("market", "year").agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("v", 0.9, accuracy).alias("p90"),
    )


def approx_distinct_series(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct ``(destination, definition, market)`` per year (HyperLogLog)."""
    rows = raw.filter(valid_year("year") & F.col("definition").isNotNull())
    series = F.xxhash64("destination", "definition", "market")
    return rows.groupBy(F.col("year").cast("bigint").alias("year")).agg(
        F.approx_count_distinct(series, rsd).cast("double").alias("series")
    )
