"""Fact-building jobs: every step of the build over the whole landed extract, and the build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import codes, series
from lodgeflow.plans.codes import effective_lookups
from lodgeflow.session import run_dir, stage
from lodgeflow.sources.tables import read_table


def raw_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_counts")


def known_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows whose destination and market codes are both in the effective lists."""
    dest, mkt = effective_lookups(spark, tables_dir)
    return codes.known_codes(raw_counts(spark, tables_dir), dest, mkt)


def decode_rows(
    spark: SparkSession,
    tables_dir: str,
    rows: DataFrame | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    dest, mkt = effective_lookups(spark, tables_dir, lists_dir)
    rows = raw_counts(spark, tables_dir) if rows is None else rows
    return codes.decode_labels(rows, dest, mkt)


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed extract rows with destination and market codes replaced by labels."""
    return decode_rows(spark, tables_dir)


def period_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows with a valid, typed period and its date."""
    return series.period_date(decode_rows(spark, tables_dir))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated rows with values parsed (monthly leniently, annual strictly)."""
    return series.coerce_types(period_date(spark, tables_dir))


def split_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows tagged monthly or annual, empty annual rows dropped."""
    return series.split_grain(coerce_types(spark, tables_dir))


def positive_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows with a value above zero."""
    return series.positive_values(split_grain(spark, tables_dir))


def january_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series that have a positive January, all their rows."""
    return series.january_gate(split_grain(spark, tables_dir))


def contiguous_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid monthly rows: series whose positive months run 1..n without a hole."""
    return series.contiguous_months(positive_values(spark, tables_dir), raw_counts(spark, tables_dir).count())


def _valid_and_fallback(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    split, n_rows = split_grain(spark, tables_dir), raw_counts(spark, tables_dir).count()
    valid = series.contiguous_months(series.positive_values(split), n_rows)
    return valid, series.annual_fallback(split, valid, n_rows)


def annual_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual rows of destinations without any valid monthly row."""
    return _valid_and_fallback(spark, tables_dir)[1]


def union_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid monthly rows plus fallback annual rows."""
    return series.union_grains(*_valid_and_fallback(spark, tables_dir))


def _parts(spark: SparkSession, tables_dir: str) -> series.FactParts:
    return series.fact_parts(decode_rows(spark, tables_dir), n_rows=raw_counts(spark, tables_dir).count())


def complete_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a season where the series holds all three of its months."""
    return _parts(spark, tables_dir).seasoned().drop("city_category")


def premier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination, definition and year whose total-market series reaches the threshold."""
    return _parts(spark, tables_dir).premier


def attach_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasoned fact rows with their city tier."""
    return _parts(spark, tables_dir).seasoned()


def four_season_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered rows of series that hold all four seasons."""
    return _parts(spark, tables_dir).four_seasons()


def full_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-99 totals of four-season series."""
    return _parts(spark, tables_dir).totals()


def append_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered rows plus month-99 totals."""
    return _parts(spark, tables_dir).appended()


def label_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The built fact set: annual rows labelled ``Full year``."""
    return _parts(spark, tables_dir).built()


def build_facts(
    spark: SparkSession,
    tables_dir: str,
    rows: DataFrame | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Reporting facts from the whole landed extract (or from ``rows``), fused into one shuffle."""
    rows = raw_counts(spark, tables_dir) if rows is None else rows
    return series.build_facts(decode_rows(spark, tables_dir, rows, lists_dir), n_rows=rows.count())


def dropped_series(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monthly series rejected by the gap rule, with reason and the months they had.

    They are written next to the facts, as ``<out_dir>/dropped_series.parquet``.
    """
    out_dir = out_dir or run_dir(spark, "dropped_series")
    dropped = series.dropped_series(split_grain(spark, tables_dir))
    return stage(spark, dropped, "dropped_series", f"{out_dir}/dropped_series.parquet")


def series_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series per destination and year, and how many the gap rule keeps or drops."""
    return series.series_quality(split_grain(spark, tables_dir))
