"""Places and running totals within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts at a time.
BUCKET_ROWS = 50_000


def with_running_total(rows: DataFrame, group: str, key: str, value: Column, output: str) -> DataFrame:
    """Adds ``output``: the sum of ``value`` over the group's rows before this one.

    Rows are in a fixed random order by a hash of ``key``. A group is cut along that order into
    buckets that are summed on their own and then shifted by the totals of the buckets before.
    There may be some hundreds of groups, of any size.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("_buckets"))
    sizes = sizes.withColumnRenamed(group, "_group")
    spread = F.shiftrightunsigned(F.xxhash64(key), 33)  # 31 bits
    bucketed = (
        # a shuffled join would bring each group into one task, and the sums would stay there
        rows.join(F.broadcast(sizes), F.col(group) == F.col("_group"))
        .withColumn("_bucket", F.shiftright(spread * F.col("_buckets"), 31))
        .withColumn("_value", value.cast("long"))
        .drop("_group", "_buckets")
    )
    totals = bucketed.groupBy(group, "_bucket").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_at"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"),
    )
    within = (
        Window.partitionBy(group, "_bucket")
        .orderBy(F.shiftrightunsigned(F.xxhash64(key), 33), key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = bucketed.withColumn("_before", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_at"))
    return summed.join(shifts, same).select(*rows.columns, (F.col("_before") + F.col("_shift")).alias(output))
