"""Monthly series rules: typing, gap filtering, annual fallback, seasons, tiers and totals.

A series is the set of rows sharing ``(destination, definition, market, year)``. Every
series-level rule here is computed by a ``groupBy`` over the series key and joined back to the
rows, rather than by a window: one series, or one group of repeated rows, may hold a large share
of the extract, and a window would have to fit that whole group into a task's memory, while an
aggregate keeps one row of it and a join reads it row by row.

The functions mirror the steps of the fact build one by one; ``build_facts`` fuses them into a
plan that shuffles the extract rows only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.constants import (
    ANNUAL_MONTH,
    FULL_YEAR_MONTH,
    FULL_YEAR_SEASON,
    PREMIER_CATEGORY,
    PREMIER_THRESHOLD,
    SECOND_CATEGORY,
    SERIES_KEY,
    TOTAL_MARKET,
)
from lodgeflow.functions import (
    annual_integer,
    full_mask,
    is_contiguous_mask,
    lenient_number,
    month_bit,
    period_date as period_date_expr,
    season_of,
    valid_month,
    valid_year,
)
from lodgeflow.session import dealt_by, growing

K = list(SERIES_KEY)
TIER_KEY = ["destination", "definition", "year"]
TYPED_COLUMNS = ["destination", "definition", "market", "year", "month", "value", "date"]
SEASONED_COLUMNS = TYPED_COLUMNS + ["season"]
TIERED_COLUMNS = SEASONED_COLUMNS + ["city_category"]


def _keyed(df: DataFrame) -> DataFrame:
    """Rows that belong to a series: no NULL in any part of the series key."""
    cond = None
    for c in K:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def period_date(decoded: DataFrame) -> DataFrame:
    """Drop rows with an invalid period, type year and month, and add the period date."""
    ok = decoded.filter(valid_year("year") & valid_month("month"))
    typed = ok.select(
        "destination",
        "definition",
        "market",
        F.col("year").cast("bigint").alias("year"),
        F.col("month").cast("bigint").alias("month"),
        "value",
    )
    return typed.withColumn("date", period_date_expr("year", "month"))


def coerce_types(dated: DataFrame) -> DataFrame:
    """Parse values: monthly texts leniently as doubles, annual texts strictly as integers."""
    value = F.when(F.col("month") == ANNUAL_MONTH, annual_integer("value").cast("double")).otherwise(
        lenient_number("value")
    )
    return dated.withColumn("value", value).select(*TYPED_COLUMNS)


def split_grain(typed: DataFrame) -> DataFrame:
    """Tag rows as ``annual`` (month 13 with a value) or ``monthly``; drop empty annual rows."""
    grain = F.when(F.col("month") == ANNUAL_MONTH, F.lit("annual")).otherwise(F.lit("monthly"))
    keep = (F.col("month") != ANNUAL_MONTH) | F.col("value").isNotNull()
    return typed.filter(keep).withColumn("grain", grain)


def monthly_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("grain") == "monthly").select(*TYPED_COLUMNS)


def annual_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("grain") == "annual").select(*TYPED_COLUMNS)


def positive_values(split: DataFrame) -> DataFrame:
    """Monthly rows with a value above zero; zero, negative and missing values are dropped."""
    return monthly_rows(split).filter(F.col("value") > 0)


def january_gate(split: DataFrame) -> DataFrame:
    """All monthly rows of series that have a month-1 row with a value above zero."""
    monthly = _keyed(monthly_rows(split))
    starts = (
        monthly.filter((F.col("month") == 1) & (F.col("value") > 0)).select(*K).distinct()
    )
    return monthly.join(starts, K, "left_semi")


def series_masks(rows: DataFrame) -> DataFrame:
    """``(series key, mask)`` where bit ``m - 1`` of ``mask`` is set when month ``m`` occurs."""
    return _keyed(rows).groupBy(*K).agg(F.bit_or(month_bit("month")).alias("mask"))


def contiguous_months(positive: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Rows of series whose positive months are exactly 1..n, with values truncated to bigint.

    ``n_rows`` is their number or more, if known.
    """
    keyed = dealt_by(_keyed(positive), *K, rows=n_rows)
    good = series_masks(keyed).filter(is_contiguous_mask("mask")).select(*K)
    out = keyed.join(growing(good), K)  # Spark would move a semi join to before the rows are dealt out
    return out.withColumn("value", F.col("value").try_cast("bigint")).select(*TYPED_COLUMNS)


def annual_fallback(split: DataFrame, valid_monthly: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Annual rows of destinations that have no valid monthly row anywhere in the batch.

    ``n_rows`` is the number of rows or more, if known.
    """
    annual = annual_rows(split)
    n_rows = annual.count() if n_rows is None else n_rows
    covered = dealt_by(valid_monthly.select("destination").distinct(), "destination", rows=n_rows)
    annual = dealt_by(annual, "destination", rows=n_rows)
    annual = annual.join(covered.withColumn("_covered", F.lit(True)), "destination", "left").filter("_covered IS NULL")
    return annual.withColumn("value", F.col("value").try_cast("bigint")).select(*TYPED_COLUMNS)


def union_grains(valid_monthly: DataFrame, fallback: DataFrame) -> DataFrame:
    """Valid monthly rows plus fallback annual rows; an empty side contributes nothing."""
    return valid_monthly.select(*TYPED_COLUMNS).unionByName(fallback.select(*TYPED_COLUMNS))


def complete_seasons(facts: DataFrame) -> DataFrame:
    """Label months 1-12 with their season when the series holds all months of that season."""
    keyed = _keyed(facts)
    masks = series_masks(keyed)
    out = keyed.join(masks, K, "inner")
    return out.withColumn("season", season_of("month", "mask")).select(*SEASONED_COLUMNS)


def premier_totals(
    seasoned: DataFrame,
    threshold: int = PREMIER_THRESHOLD,
    total_market: str = TOTAL_MARKET,
) -> DataFrame:
    """``(destination, definition, year, total)`` of total-market series summing to the threshold."""
    totals = (
        _keyed(seasoned)
        .filter(F.col("market") == total_market)
        .groupBy(*K)
        .agg(F.sum("value").alias("total"))
    )
    return totals.filter(F.col("total") >= threshold).select(*TIER_KEY, "total")


def attach_category(seasoned: DataFrame, premier: DataFrame) -> DataFrame:
    """Add ``city_category``: premier for every market of a qualifying destination/definition/year."""
    flags = premier.select(*TIER_KEY).distinct().withColumn("_premier", F.lit(True))
    out = seasoned.join(flags, TIER_KEY, "left")
    category = F.when(F.col("_premier"), F.lit(PREMIER_CATEGORY)).otherwise(F.lit(SECOND_CATEGORY))
    return out.withColumn("city_category", category).select(*TIERED_COLUMNS)


def four_season_series(tiered: DataFrame) -> DataFrame:
    """All rows of series whose non-NULL seasons include four distinct names."""
    keyed = _keyed(tiered)
    full = (
        keyed.filter(F.col("season").isNotNull())
        .groupBy(*K)
        .agg(F.count_distinct("season").alias("_n"))
        .filter(F.col("_n") == 4)
        .select(*K)
    )
    return keyed.join(full, K, "left_semi").select(*TIERED_COLUMNS)


def full_year_totals(four: DataFrame) -> DataFrame:
    """One month-99 row per series and tier: the sum of its values, dated 1 January."""
    sums = four.groupBy(*K, "city_category").agg(F.sum("value").alias("value"))
    return _total_rows(sums)


def _total_rows(sums: DataFrame) -> DataFrame:
    return sums.select(
        *K[:3],
        "year",
        F.lit(FULL_YEAR_MONTH).cast("bigint").alias("month"),
        F.col("value").cast("bigint").alias("value"),
        F.make_date("year", F.lit(1), F.lit(1)).alias("date"),
        F.lit(FULL_YEAR_SEASON).alias("season"),
        "city_category",
    ).select(*TIERED_COLUMNS)


def append_totals(tiered: DataFrame, totals: DataFrame) -> DataFrame:
    """Tiered fact rows plus their month-99 totals, aligned by column name."""
    return tiered.select(*TIERED_COLUMNS).unionByName(totals.select(*TIERED_COLUMNS))


def label_annual(facts: DataFrame) -> DataFrame:
    """Give supplied annual rows (month 13) the season ``Full year``."""
    season = F.when(F.col("month") == ANNUAL_MONTH, F.lit(FULL_YEAR_SEASON)).otherwise(F.col("season"))
    return facts.withColumn("season", season).select(*TIERED_COLUMNS)


def dropped_series(split: DataFrame) -> DataFrame:
    """Monthly series the gap rule rejects, with the reason and the positive months they had."""
    monthly = _keyed(monthly_rows(split))
    positive = F.col("value") > 0
    stats = monthly.groupBy(*K).agg(
        F.bit_or(F.when(positive, month_bit("month"))).alias("mask"),
        F.bool_or(positive & (F.col("month") == 1)).alias("has_january"),
        F.array_sort(F.collect_set(F.when(positive, F.col("month")))).alias("months"),
    )
    kept = F.coalesce(is_contiguous_mask("mask"), F.lit(False))
    reason = F.when(F.coalesce(F.col("has_january"), F.lit(False)), F.lit("gap")).otherwise(
        F.lit("no_january")
    )
    return stats.filter(~kept).select(*K, reason.alias("reason"), "months")


def build_facts_stepwise(decoded: DataFrame) -> DataFrame:
    """The fact build as the literal chain of steps; kept as the readable specification."""
    split = split_grain(coerce_types(period_date(decoded)))
    valid = contiguous_months(positive_values(split))
    united = union_grains(valid, annual_fallback(split, valid))
    seasoned = complete_seasons(united)
    tiered = attach_category(seasoned, premier_totals(seasoned))
    totals = full_year_totals(four_season_series(tiered))
    return label_annual(append_totals(tiered, totals))


class FactParts:
    """The fused fact build, exposed by stage so each stage's output shares the one plan.

    ``rows`` are the surviving fact rows of non-NULL series keys (valid monthly rows and fallback
    annual rows) joined to their series outcome: ``annual``, ``mask`` (months present),
    ``total`` (series sum) and ``city_category``. ``outcome`` is the per-series table itself.
    """

    def __init__(self, rows: DataFrame, outcome: DataFrame, premier: DataFrame):
        self.rows = rows
        self.outcome = outcome
        self.premier = premier

    def seasoned(self) -> DataFrame:
        """Rows with their season (NULL for month 13), as the season step defines them."""
        return self.rows.withColumn(
            "season", season_of("month", "mask")
        ).select(*TIERED_COLUMNS)

    def four_seasons(self) -> DataFrame:
        return self.rows.filter(full_mask("mask")).withColumn(
            "season", season_of("month", "mask")
        ).select(*TIERED_COLUMNS)

    def totals(self) -> DataFrame:
        full = self.outcome.filter(~F.col("annual") & full_mask("mask"))
        return _total_rows(full.select(*K, "city_category", F.col("total").alias("value")))

    def appended(self) -> DataFrame:
        return self.seasoned().unionByName(self.totals())

    def built(self) -> DataFrame:
        return label_annual(self.appended())


def fact_parts(
    decoded: DataFrame,
    threshold: int = PREMIER_THRESHOLD,
    total_market: str = TOTAL_MARKET,
    n_rows: int | None = None,
) -> FactParts:
    """The fact build over decoded extract rows, planned to shuffle the rows only once.

    ``n_rows`` is their number or more, if known. It says over how many tasks they are dealt out.

    1. Each row is typed once: monthly rows keep a positive value truncated to bigint, annual rows
       a strict integer; rows without a full series key are dropped.
    2. The rows are dealt out by (series key, grain), so that a task's memory stays the same however
       many there are. One aggregation yields the month mask and the value sum.
    3. From that small table alone come the gap rule, the annual fallback (destinations without a
       valid monthly series), the tier and the full-year totals: a per-series outcome, computed
       with windows over series rows (bounded per destination by the domain, not the data).
    4. The rows are joined once to the outcome; seasons follow from the mask.
    """
    valid_period = valid_year("year") & valid_month("month")
    base = decoded.filter(valid_period).select(
        *K[:3],
        F.col("year").cast("bigint").alias("year"),
        F.col("month").cast("bigint").alias("month"),
        "value",
    )
    is_annual = F.col("month") == ANNUAL_MONTH
    monthly_value = lenient_number("value")
    rows = (
        _keyed(base)
        .select(
            *K,
            "month",
            is_annual.alias("annual"),
            F.when(is_annual, annual_integer("value"))
            .when(monthly_value > 0, monthly_value.try_cast("bigint"))
            .alias("value"),
            F.when(is_annual, F.lit(None)).otherwise(monthly_value > 0).alias("_positive"),
        )
        .filter(F.when(F.col("annual"), F.col("value").isNotNull()).otherwise(F.col("_positive")))
        .drop("_positive")
    )

    n_rows = decoded.count() if n_rows is None else n_rows
    rows = dealt_by(rows, *K, "annual", rows=n_rows)
    stats = rows.groupBy(*K, "annual").agg(
        F.bit_or(month_bit("month")).alias("mask"), F.sum("value").alias("total")
    )
    stats = dealt_by(stats, "destination", rows=n_rows)  # for the windows, which need its series together
    # The outcome is derived from the aggregated table alone: one row per series, so a
    # destination's window holds at most markets x definitions x years rows however large the
    # destination is. Flags are computed with windows instead of filters, which keeps the one
    # aggregation shared by every rule (a filter on a grouping column would be pushed below it
    # and plan the aggregation once per rule).
    valid_monthly = ~F.col("annual") & is_contiguous_mask("mask")
    covered = F.max(valid_monthly).over(Window.partitionBy("destination"))
    kept = stats.withColumn(
        "_keep", F.when(F.col("annual"), ~covered).otherwise(valid_monthly)
    ).filter(F.col("_keep"))
    qualifies = (F.col("market") == total_market) & (F.col("total") >= threshold)
    premier_flag = F.max(qualifies).over(Window.partitionBy(*TIER_KEY))
    category = F.when(premier_flag, F.lit(PREMIER_CATEGORY)).otherwise(F.lit(SECOND_CATEGORY))
    outcome = kept.select(
        *K,
        "annual",
        F.when(~F.col("annual"), F.col("mask")).alias("mask"),
        "total",
        category.alias("city_category"),
    )
    premier = outcome.filter(
        (F.col("market") == total_market) & (F.col("total") >= threshold)
    )
    placed = dealt_by(outcome, *K, "annual", rows=n_rows)  # like the rows, which then stay where they are
    joined = rows.join(growing(placed), K + ["annual"], "inner").select(
        *K,
        "month",
        "value",
        period_date_expr("year", "month").alias("date"),
        "annual",
        "mask",
        "total",
        "city_category",
    )
    return FactParts(joined, outcome, premier.select(*TIER_KEY, "total"))


def build_facts(
    decoded: DataFrame,
    threshold: int = PREMIER_THRESHOLD,
    total_market: str = TOTAL_MARKET,
    n_rows: int | None = None,
) -> DataFrame:
    """Reporting facts from decoded extract rows (see ``fact_parts`` for the plan)."""
    return fact_parts(decoded, threshold, total_market, n_rows).built()


__all__ = [
    "annual_fallback",
    "append_totals",
    "attach_category",
    "build_facts",
    "build_facts_stepwise",
    "fact_parts",
    "coerce_types",
    "complete_seasons",
    "contiguous_months",
    "dropped_series",
    "four_season_series",
    "full_year_totals",
    "january_gate",
    "label_annual",
    "period_date",
    "positive_values",
    "premier_totals",
    "series_quality",
    "split_grain",
    "union_grains",
]


def series_quality(split: DataFrame) -> DataFrame:
    """Per destination and year: monthly series in the batch, how many the gap rule keeps and
    how many it drops. Counts come from one partial aggregation per series."""
    monthly = _keyed(monthly_rows(split))
    masks = monthly.groupBy(*K).agg(
        F.bit_or(F.when(F.col("value") > 0, month_bit("month"))).alias("mask")
    )
    kept = F.coalesce(is_contiguous_mask("mask"), F.lit(False))
    return masks.groupBy("destination", "year").agg(
        F.count("*").alias("series"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(~kept, 1)).alias("dropped"),
    )
