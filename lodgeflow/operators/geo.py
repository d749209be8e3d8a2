"""Locations: the coordinate cache, place lookups in a gazetteer, and backfilling facts.

The cache maps a destination label to ``(country, latitude, longitude)``. Destinations without
a cached country are looked up again on every run (earlier failures are cached as NULLs). The
lookup is a join to a gazetteer table of place-search results, best hit first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import hashed, looked_up

LOCATION = ["country", "latitude", "longitude"]


def geo_lookup(facts: DataFrame, geo: DataFrame) -> DataFrame:
    """Every fact row with its cached country and coordinates (NULL when not cached)."""
    places = looked_up(geo.select("destination", *LOCATION))
    return facts.join(places, "destination", "left").select(*facts.columns, *LOCATION)


def geo_misses(facts: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct destinations of the facts whose cache row is absent or has no country.

    The distinct runs before the anti join, so each destination's rows collapse map-side.
    """
    known = geo.filter(F.col("country").isNotNull()).select("destination")
    return facts.select("destination").distinct().join(known, "destination", "left_anti")


def geocode_alias(misses: DataFrame, aliases: DataFrame) -> DataFrame:
    """Search text per missing destination: its listed alias, else the label itself."""
    a = aliases.select("destination", F.col("query").alias("_alias"))
    return misses.join(a, "destination", "left").select(
        "destination", F.coalesce("_alias", "destination").alias("query")
    )


def best_hits(gazetteer: DataFrame) -> DataFrame:
    """The lowest-ranked hit per query, with its country (text after the last ``', '``)."""
    best = gazetteer.groupBy("query").agg(
        F.min_by(F.struct("display_name", "latitude", "longitude"), "hit_rank").alias("_hit")
    )
    return best.select(
        "query",
        F.substring_index("_hit.display_name", ", ", -1).alias("country"),
        F.col("_hit.latitude").alias("latitude"),
        F.col("_hit.longitude").alias("longitude"),
    )


def resolve_places(queries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One location per looked-up destination; all NULL when the gazetteer has no hit."""
    return queries.join(best_hits(gazetteer), "query", "left").select("destination", *LOCATION)


def geo_cache_upsert(geo: DataFrame, resolved: DataFrame) -> DataFrame:
    """New cache: looked-up destinations replace their cached rows whole, even with NULLs."""
    kept = geo.join(resolved.select("destination"), "destination", "left_anti")
    return kept.select("destination", *LOCATION).unionByName(resolved.select("destination", *LOCATION))


def geo_backfill(facts: DataFrame, geo: DataFrame, resolved: DataFrame) -> DataFrame:
    """Facts with locations: the fresh lookup value where not NULL, else the old cached value.

    Both location sources hold one row per destination, so they are combined first and joined
    to the facts once. The facts are not sorted for it, so their number does not matter to a task's memory.
    """
    old = geo.select("destination", *[F.col(c).alias(f"_old_{c}") for c in LOCATION])
    new = resolved.select("destination", *[F.col(c).alias(f"_new_{c}") for c in LOCATION])
    places = old.join(new, "destination", "full").select(
        "destination", *[F.coalesce(f"_new_{c}", f"_old_{c}").alias(c) for c in LOCATION]
    )
    return facts.join(hashed(places), "destination", "left").select(
        *facts.columns, *LOCATION
    )
