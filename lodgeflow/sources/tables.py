"""Reading the landed and stored tables with their declared schemas.

Tables are Parquet folders (or single files) named ``<table>.parquet`` under one base folder.
Reading with the declared schema keeps the scan to the named columns and lets Catalyst push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def scan_geo_cache(spark: SparkSession, base: str) -> DataFrame:
    """The stored coordinate cache; fails when a destination is listed twice.

    The uniqueness check is one aggregation that stops at the first duplicate key, so a valid
    cache costs a single scan.
    """
    geo = read_table(spark, base, "geo_cache")
    check_unique(geo, ["destination"], "geo_cache")
    return geo


def check_unique(df: DataFrame, key: list[str], what: str) -> None:
    """Raise when any key value occurs in more than one row of ``df``."""
    dupes = df.groupBy(*key).count().filter(F.col("count") > 1).limit(1).collect()
    if dupes:
        shown = {k: dupes[0][k] for k in key}
        raise ValueError(f"{what}: key {shown} occurs {dupes[0]['count']} times")
