"""Reporting jobs over the stored fact and population tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import nearby, peers, reports, trends
from lodgeflow.plans.refresh import full_load_facts
from lodgeflow.session import run_dir, stage
from lodgeflow.sources.tables import read_table


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "facts_history")


def bed_nights_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bed nights or arrivals per resident for each stored destination and year."""
    return reports.bed_nights_per_capita(
        _facts(spark, tables_dir), read_table(spark, tables_dir, "population_history")
    )


def population_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored full-year figure per resident, by the last population known for that year."""
    return reports.population_as_of(
        _facts(spark, tables_dir), read_table(spark, tables_dir, "population_history")
    )


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored monthly figure against the same month a year earlier."""
    return reports.year_over_year(_facts(spark, tables_dir))


def market_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source market's share of the all-market total."""
    return reports.market_shares(_facts(spark, tables_dir))


def season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored series totalled by complete season."""
    return reports.season_totals(_facts(spark, tables_dir))


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored destinations per year in each city tier."""
    return reports.tier_counts(_facts(spark, tables_dir))


def tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored destinations whose city tier changed from the previous year."""
    return reports.tier_changes(_facts(spark, tables_dir))


def seasonal_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete season's share of the stored full-year total-market figure."""
    return reports.seasonal_shares(_facts(spark, tables_dir))


def population_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of the stored population per destination and label."""
    return reports.population_growth(read_table(spark, tables_dir, "population_history"))


def destination_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten destinations with the most full-year bed nights per year and definition."""
    return reports.destination_ranking(_facts(spark, tables_dir))


def full_year_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected full-year figures and tiers of stored series that are still incomplete."""
    return reports.full_year_estimates(_facts(spark, tables_dir))


def country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-year bed nights and arrivals by market for destinations, countries and in all."""
    return reports.country_rollup(_facts(spark, tables_dir))


def average_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nights visitors stay on average, and how that changed from the year before."""
    return reports.average_stay(_facts(spark, tables_dir))


def peer_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination's five closest peers by source-market mix, to benchmark it against."""
    return peers.nearest_mixes(spark, peers.market_mixes(_facts(spark, tables_dir)))


def nearby_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination's growth beside that of its surroundings, to tell local changes from regional ones."""
    facts = _facts(spark, tables_dir)
    return nearby.nearby_growth(reports.full_year_bed_nights(facts), nearby.locations(facts))


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which a destination's level changed lastingly, over all landed years."""
    return trends.level_shifts(full_load_facts(spark, tables_dir))


def missing_month_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next twelve months of every stored series with their likely range.

    ``<out_dir>/held_out_error`` holds the forecasts' error over each series' last twelve months, beside
    the error of repeating the year before.
    """
    out_dir = out_dir or run_dir(spark, "missing_month_forecast")
    series = stage(spark, trends.unbroken_series(_facts(spark, tables_dir)), "unbroken_series")
    tried = stage(spark, trends.held_out(series), "tried_forecasts")
    errors = trends.likely_errors(tried)
    stage(spark, trends.forecast_quality(tried, errors), "held_out_error", f"{out_dir}/held_out_error")
    return trends.forecasts(series, errors)
