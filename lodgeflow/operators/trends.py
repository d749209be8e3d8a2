"""Lasting changes of level in monthly series, and forecasts of the months to come.

Both work on whole series, one row each with its figures in order: a series has twelve figures a year at
most, so a row stays small however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.constants import TOTAL_MARKET
from lodgeflow.session import dealt_by

#: A level holds for so many figures at least, and each change must lower the squared errors by more than this.
LEAST_FIGURES = 6
CHANGE_COST = 0.5

#: How much less every earlier year counts towards the seasonal pattern, and which power of last year's growth goes on.
YEAR_WEIGHT = 0.5
GROWTH_KEPT = 0.5
#: The part of the errors below and above the likely range, and the range's width without any known error.
TAIL = 0.08
USUAL_ERROR = 0.15


def ordered_figures(monthly: DataFrame, key: list[str]) -> DataFrame:
    """One row per series with ``figures``: ``period`` (months since year 0) and ``value``, in order."""
    period = (F.col("year") * 12 + F.col("month") - 1).alias("period")
    return monthly.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(period, "value"))).alias("figures"))


def segment_starts(values: np.ndarray, least: int = LEAST_FIGURES, cost: float = CHANGE_COST) -> list[int]:
    """Where the levels of the best division begin, the first one at 0.

    The best division of the first ``end`` values ends in a level that begins at some ``start``; before it
    stands the best division of the first ``start`` values.
    """
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values**2)])
    best, begins = np.full(len(values) + 1, np.inf), np.zeros(len(values) + 1, int)
    best[0] = -cost  # the first level is no change
    for end in range(least, len(values) + 1):
        starts = np.arange(end - least + 1)
        errors = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = best[starts] + errors + cost
        begins[end] = totals.argmin()
        best[end] = totals[begins[end]]
    found, end = [], len(values)
    while end and np.isfinite(best[end]):
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def level_shifts(facts: DataFrame, total_market: str = TOTAL_MARKET) -> DataFrame:
    """The months in which a destination's all-market figures moved to another level.

    Figures are compared as logarithms without their calendar month's mean, so seasons are no changes, and
    ``change`` is relative. Months without a figure above 0 are passed over.
    """
    key = ["destination", "definition"]
    rows = facts.filter(F.col("month").between(1, 12) & (F.col("market") == total_market))
    monthly = rows.groupBy(*key, "year", "month").agg(F.sum("value").alias("value")).filter("value > 0")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for destination, definition, figures in zip(*map(batch.column, [*key, "figures"]), strict=True):
                periods, values = (figures.values.field(c).to_numpy() for c in ("period", "value"))
                logs = np.log(values)
                months = periods % 12
                means = np.bincount(months, logs, 12) / np.maximum(1, np.bincount(months, minlength=12))
                levels = logs - means[months]
                starts = segment_starts(levels)
                parts = np.split(levels, starts[1:])
                for at, before, after in zip(starts[1:], parts[:-1], parts[1:], strict=True):
                    year, month = divmod(int(periods[at]), 12)
                    change = float(np.expm1(after.mean() - before.mean()))
                    found.append((destination.as_py(), definition.as_py(), year, month + 1, len(before), len(after), change))
            columns = [*zip(*found, strict=True)] or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    counts = ["year", "month", "months_before", "months_after"]
    schema = pa.schema([(c, pa.string()) for c in key] + [(c, pa.int64()) for c in counts] + [("change", pa.float64())])
    columns = "destination string, definition string, year long, month long, months_before long, months_after long, change double"
    return ordered_figures(monthly, key).mapInArrow(run, columns)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def forecast_values(values: Column) -> Column:
    """The next twelve values after an array of at least 24.

    The seasonal pattern is carried from year to year, each new year counting as much as all before it;
    last year's total goes on with a part of its growth.
    """
    years = F.floor(F.size(values) / 12).cast("int")
    past = F.transform(
        F.sequence(F.lit(1), years), lambda y: F.slice(values, F.size(values) - (years - y + 1) * 12 + 1, F.lit(12))
    )
    shares = F.transform(past, lambda year: F.transform(year, lambda v: v / _total(year)))
    pattern = F.aggregate(
        shares,
        F.array_repeat(F.lit(0.0), 12),
        lambda state, year: F.zip_with(state, year, lambda a, b: a * YEAR_WEIGHT + b),
    )
    weights = (1 - F.pow(F.lit(YEAR_WEIGHT), years)) / (1 - YEAR_WEIGHT)
    last, before = _total(F.element_at(past, -1)), _total(F.element_at(past, -2))
    level = last * F.pow(last / before, F.lit(GROWTH_KEPT)) / weights
    return F.transform(pattern, lambda share: share * level)


def unbroken_series(facts: DataFrame) -> DataFrame:
    """Every stored series' ``values`` up to its ``last`` period, from its last gap on."""
    key = ["destination", "definition", "market"]
    rows = facts.filter(F.col("month").between(1, 12) & (F.col("value") > 0))
    rows = dealt_by(rows.select(*key, "year", "month", "value"), *key, rows=facts.count())
    monthly = rows.groupBy(*key, "year", "month").agg(F.max("value").cast("double").alias("value"))
    series = ordered_figures(monthly, key).withColumn("last", F.element_at("figures", -1)["period"])
    gaps_after = F.col("last") - F.size("figures") + 1  # period less place is as high only without later gaps
    unbroken = F.filter("figures", lambda f, i: f["period"] - i == gaps_after)
    return series.select(*key, "last", F.transform(unbroken, lambda f: f["value"]).alias("values"))


def held_out(series: DataFrame) -> DataFrame:
    """Each series' last twelve ``value``s beside their ``forecast`` from those before, and last year's."""
    known = series.filter(F.size("values") >= 36)
    before = F.slice("values", F.lit(1), F.size("values") - 12)
    last_year, actual = F.slice("values", F.size("values") - 23, F.lit(12)), F.slice("values", F.size("values") - 11, F.lit(12))
    together = F.arrays_zip(actual.alias("value"), forecast_values(before).alias("forecast"), last_year.alias("last_year"))
    return known.select(F.inline(together)).toDF("value", "forecast", "last_year")


def likely_errors(tried: DataFrame) -> tuple[float, float]:
    """How far below and above a forecast figures usually lie, as logarithms."""
    error = F.log(F.col("value") / F.col("forecast"))
    low, high = tried.agg(F.percentile_approx(error, [TAIL, 1 - TAIL])).first()[0] or (-USUAL_ERROR, USUAL_ERROR)
    return min(low, 0.0), max(high, 0.0)


def forecast_quality(tried: DataFrame, errors: tuple[float, float]) -> DataFrame:
    """One row: the forecasts' absolute error, that of repeating last year, and the share of figures in range."""
    low, high = (F.col("forecast") * float(np.exp(e)) for e in errors)
    return tried.agg(
        F.count("*").alias("figures"),
        F.sum(F.abs(F.col("value") - F.col("forecast"))).alias("error"),
        F.sum(F.abs(F.col("value") - F.col("last_year"))).alias("last_year_error"),
        F.avg(F.col("value").between(low, high).cast("double")).alias("in_range"),
    )


def forecasts(series: DataFrame, errors: tuple[float, float]) -> DataFrame:
    """The twelve months after every series of 24 months or more, with their likely range."""
    ahead = series.filter(F.size("values") >= 24).select(
        "destination", "definition", "market", "last", F.posexplode(forecast_values(F.col("values"))).alias("i", "forecast")
    )
    period = F.col("last") + F.col("i") + 1
    return ahead.select(
        "destination",
        "definition",
        "market",
        F.floor(period / 12).alias("year"),
        (period % 12 + 1).alias("month"),
        "forecast",
        (F.col("forecast") * float(np.exp(errors[0]))).alias("low"),
        (F.col("forecast") * float(np.exp(errors[1]))).alias("high"),
    )
