"""Places within groups of very uneven size."""

from __future__ import annotations

from lodgeflow.llm import order
from pyspark.sql import functions as F


def test_places_have_no_gaps_when_a_group_is_cut(spark, monkeypatch):
    monkeypatch.setattr(order, "BUCKET_ROWS", 100)
    group = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 5))
    rows = spark.range(3000).withColumn("group", group)
    placed = order.with_running_total(rows, "group", "id", F.lit(1), "place")
    found = {}
    for row in placed.collect():
        found.setdefault(row["group"], []).append(row["place"])
    assert len(found) == 6
    assert all(sorted(places) == [*range(len(places))] for places in found.values())
