"""Destinations whose visitors come from like source markets.

A destination's mix is each market's share of its visitors. Peers are searched for within groups of at most
about ``GROUP`` destinations. To form them, all destinations are halved again and again at the median
of a random weighting of their shares, as near mixes mostly fall on the same side. ``TREES`` such divisions
are made independently, so that a pair cut apart in one meets in another. Up to ``GROUP`` destinations form
a single group and the search is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.constants import ANNUAL_MONTH, FULL_YEAR_MONTH, TOTAL_MARKET
from lodgeflow.session import stage

GROUP = 1000
TREES = 8
#: Destinations whose distances to the rest of a group are computed together.
TOGETHER = 64


def market_mixes(facts: DataFrame, total_market: str = TOTAL_MARKET) -> DataFrame:
    """``destination`` and ``mix``, an array of markets and their shares of its full-year bed nights."""
    yearly = facts.distinct().filter(
        F.col("month").isin(ANNUAL_MONTH, FULL_YEAR_MONTH)
        & F.col("definition").startswith("N")
        & (F.col("value") > 0)
        & (F.col("market") != total_market)
    )
    sums = yearly.groupBy("destination", "market").agg(F.sum("value").alias("value"))
    totals = sums.groupBy("destination").agg(  # one row per market
        F.sum("value").alias("total"), F.sort_array(F.collect_list(F.struct("market", "value"))).alias("parts")
    )
    shares = F.transform("parts", lambda p: F.struct(p["market"], (p["value"] / F.col("total")).alias("share")))
    return totals.select("destination", shares.alias("mix"))


def _random(*parts: Column) -> Column:
    """A fixed random number from -1 to 1 for equal inputs."""
    return F.xxhash64(*parts) / F.lit(2.0**63)


def search_groups(spark: SparkSession, mixes: DataFrame, group: int = GROUP, trees: int = TREES) -> DataFrame:
    """Every destination with its ``tree`` and ``node``, once per tree."""
    halvings = max(0, math.ceil(math.log2(max(1, mixes.count()) / group)))
    tree = F.explode(F.sequence(F.lit(1), F.lit(trees if halvings else 1)))
    nodes = mixes.withColumn("tree", tree).withColumn("node", F.lit(1).cast("long"))
    for level in range(halvings):
        weighted = F.aggregate(
            "mix", F.lit(0.0), lambda s, p: s + p["share"] * _random(p["market"], F.col("tree"), F.lit(level))
        )
        # equal mixes are told apart by a little noise, or a large group of them could never be halved
        noise = _random(F.col("destination"), F.col("tree"), F.lit(level)) * 1e-9
        placed = nodes.withColumn("at", weighted + noise)
        middles = placed.groupBy("tree", "node").agg(F.percentile_approx("at", 0.5).alias("middle"))
        halved = placed.join(middles, ["tree", "node"])
        node = F.col("node") * 2 + (F.col("at") > F.col("middle")).cast("long")
        nodes = stage(spark, halved.withColumn("node", node).drop("at", "middle"), "peer_groups")
    return nodes


def nearest_mixes(spark: SparkSession, mixes: DataFrame, count: int = 5, group: int = GROUP) -> DataFrame:
    """Each destination's ``count`` nearest others: ``destination``, ``peer_rank``, ``peer``, ``distance``."""

    def run(table: pa.Table) -> pa.Table:
        names = table["destination"]
        mix = table["mix"].combine_chunks()
        parts = mix.flatten()
        markets, column = np.unique(parts.field("market").to_numpy(zero_copy_only=False), return_inverse=True)
        shares = np.zeros((len(names), len(markets)))
        row = np.repeat(np.arange(len(names)), np.diff(mix.offsets.to_numpy()))
        shares[row, column] = parts.field("share").to_numpy()
        most = min(count, len(names) - 1)
        peers, distances = [np.zeros(0, int)], [np.zeros(0)]
        for first in range(0, len(names) if most else 0, TOGETHER):
            some = np.arange(first, min(first + TOGETHER, len(names)))
            squares = ((shares[some, None] - shares[None]) ** 2).sum(axis=2)
            squares[np.arange(len(some)), some] = np.inf
            nearest = np.argpartition(squares, most - 1, axis=1)[:, :most]
            peers.append(nearest.ravel())
            distances.append(np.sqrt(np.take_along_axis(squares, nearest, axis=1)).ravel())
        found = names.take(np.repeat(np.arange(len(names)), most))
        return pa.table([found, names.take(np.concatenate(peers)), np.concatenate(distances)], ["destination", "peer", "distance"])

    grouped = search_groups(spark, mixes, group).groupBy("tree", "node")
    found = grouped.applyInArrow(run, "destination string, peer string, distance double")
    pairs = found.groupBy("destination", "peer").agg(F.min("distance").alias("distance"))
    ranked = F.row_number().over(Window.partitionBy("destination").orderBy("distance", "peer"))
    ranked = pairs.withColumn("peer_rank", ranked.cast("bigint")).filter(F.col("peer_rank") <= count)
    return ranked.select("destination", "peer_rank", "peer", "distance")
