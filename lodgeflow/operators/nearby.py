"""Growth of destinations against that of everything within a given distance.

Places are put into cells of a grid through the earth, with the search radius as edge. Whatever lies within
the radius is in the same cell or one that touches it, at the 180th meridian and the poles as anywhere, so
places meet through an equality join on cells. Destinations at the same coordinates count as one place there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
AXES = ["x", "y", "z"]


def locations(facts: DataFrame) -> DataFrame:
    """``destination``, ``latitude`` and ``longitude``: the highest valid ones of its rows."""
    valid = lambda name, most: F.max(F.when(F.col(name).between(-most, most), F.col(name))).alias(name)
    found = facts.groupBy("destination").agg(valid("latitude", 90.0), valid("longitude", 180.0))
    return found.dropna(subset=["latitude", "longitude"])


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The way along the sphere between two points."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def places_within(places: DataFrame, radius_km: float) -> DataFrame:
    """All pairs of distinct places (``latitude``, ``longitude``) within the radius, each with itself too."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    celled = places.select(
        "latitude", "longitude", *[F.floor(p * EARTH_KM / radius_km).alias(axis) for axis, p in points.items()]
    )
    others = celled.toDF("other_latitude", "other_longitude", *AXES)
    for axis in AXES:
        others = others.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    apart = distance_km(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude")))
    return celled.join(others, AXES).filter(apart <= radius_km).drop(*AXES)


def nearby_growth(yearly: DataFrame, located: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Each destination's growth over the year before, beside that of all others within the radius.

    ``yearly`` holds ``destination``, ``definition``, ``year`` and ``value``; destinations without a
    location are left out.
    """
    key = ["destination", "definition", "year"]
    before = yearly.select("destination", "definition", (F.col("year") + 1).alias("year"), F.col("value").alias("before"))
    rows = yearly.filter("value > 0").join(before.filter("before > 0"), key).join(located, "destination")
    place = ["latitude", "longitude", "year"]
    own = rows.groupBy("destination", *place).agg(F.sum("value").alias("own"), F.sum("before").alias("own_before"))
    totals = own.groupBy(*place).agg(
        F.count("*").alias("there"), F.sum("own").alias("sum"), F.sum("own_before").alias("sum_before")
    )
    pairs = places_within(located.select("latitude", "longitude").distinct(), radius_km)
    others = totals.toDF("other_latitude", "other_longitude", *totals.columns[2:])
    around = pairs.join(others, ["other_latitude", "other_longitude"]).groupBy(*place).agg(
        *[F.sum(c).alias(c) for c in ("there", "sum", "sum_before")]
    )
    others_sum, others_before = F.col("sum") - F.col("own"), F.col("sum_before") - F.col("own_before")
    compared = rows.join(own.drop("latitude", "longitude"), ["destination", "year"]).join(around, place)
    growth = F.col("value") / F.col("before") - 1
    around_growth = F.when(F.col("there") > 1, others_sum / others_before - 1)
    return compared.select(
        *key,
        growth.alias("growth"),
        (F.col("there") - 1).alias("neighbours"),
        around_growth.alias("nearby_growth"),
        (growth - around_growth).alias("difference"),
    )
