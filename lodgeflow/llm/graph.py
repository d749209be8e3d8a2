"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import stage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of all ids in ``links`` (``a``, ``b``).

    Every step hangs each node's larger neighbours, then its smaller ones, on the smallest of them,
    until nothing changes: some ``log(n)`` steps of aggregates and joins, whatever the shape of
    the graph. Intermediate links are kept in the shared folder.
    """
    edges = stage(spark, links.filter("a != b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(least, "a").filter("b > a AND b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(spark, smaller.unionAll(least.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)
