"""Table writers.

Plain Parquet has no ``MERGE``, so every job that changes a stored table computes the new table
as a DataFrame and writes it to a new folder; the folder it reads from is never overwritten in
the same plan. Writes are idempotent: rerunning a job with the same output folder replaces what
an interrupted run left behind, so a rerun after a stop never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _norm_path(p: str) -> str:
    return os.path.normpath(p.replace("file:", "")).rstrip("/")


def _same_path(a: str, b: str) -> bool:
    return _norm_path(a) == _norm_path(b)


def overwrite_table(
    df: DataFrame,
    path: str,
    schema: T.StructType | None = None,
    reads: tuple[str, ...] = (),
    partition_by: tuple[str, ...] = (),
) -> str:
    """Replace the table at ``path`` with ``df`` (columns matched by name when a schema is given).

    ``reads`` lists the paths the plan reads; writing over one of them is refused, because
    Spark would delete the input before reading it.
    """
    for src in reads:
        if _same_path(src, path):
            raise ValueError(f"refusing to overwrite {path}: the same job reads it")
    out = conform(df, schema) if schema is not None else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_batch(df: DataFrame, table_path: str, batch_id: str) -> str:
    """Append ``df`` to the table as folder ``batch=<batch_id>``, replacing an earlier attempt."""
    path = f"{table_path.rstrip('/')}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
