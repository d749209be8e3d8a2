"""Code-list jobs over the parsed destination and market lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import codes
from lodgeflow.sources.tables import read_table


def exclude_codes(spark: SparkSession, tables_dir: str, lists_dir: str | None = None) -> DataFrame:
    """Both code lists without blocked country/region codes and the junk market code.

    ``lists_dir`` reads the lists from another folder (for example freshly ingested ones).
    """
    src = lists_dir or tables_dir
    return codes.exclude_codes(
        read_table(spark, src, "destination_codes"),
        read_table(spark, src, "market_codes"),
    )


def last_per_key(spark: SparkSession, tables_dir: str, lists_dir: str | None = None) -> DataFrame:
    """The effective code lists: one label per code, the last one listed."""
    return codes.last_per_key(exclude_codes(spark, tables_dir, lists_dir))


def effective_lookups(
    spark: SparkSession, tables_dir: str, lists_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(destinations, markets)`` as ``(code, label)`` dimensions."""
    eff = last_per_key(spark, tables_dir, lists_dir)
    return codes.lookup(eff, codes.DESTINATION), codes.lookup(eff, codes.MARKET)


def code_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination codes listed with more than one label, and the label now in force."""
    return codes.code_label_changes(exclude_codes(spark, tables_dir))


def label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels shared by several effective destination codes (their series would merge)."""
    return codes.label_collisions(last_per_key(spark, tables_dir))


def reverse_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination label to code; among codes sharing a label the last listed wins."""
    return codes.reverse_lookup(last_per_key(spark, tables_dir))
