"""The refresh jobs: fact merge, full loads, population merge and the nightly sequence.

A refresh builds facts from the latest landing of each destination and year, gives them
locations (looking up destinations the cache lacks), and merges them into the stored fact
table. Intermediate results that several steps read (the built facts) are written once to the
run folder, which cuts their lineage and keeps an executor loss from recomputing the build.
Every output goes to a new folder; rerunning with the same ``out_dir`` replaces what a stopped
run left there, so a rerun never duplicates rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.constants import FACT_MERGE_KEY, POPULATION_MERGE_KEY
from lodgeflow.operators import extract, geo, merge, relabel, repair
from lodgeflow.plans import facts as fact_jobs
from lodgeflow.plans import population as population_jobs
from lodgeflow.plans.codes import exclude_codes, last_per_key
from lodgeflow.plans.replies import as_raw_counts, ingest_code_lists, ingest_fact_replies
from lodgeflow.session import run_dir, stage
from lodgeflow.sources import sinks, store
from lodgeflow.sources.tables import read_table, scan_geo_cache, table_path

FACT_COLUMNS = [f.name for f in schemas.FACTS.fields]


def refreshed_facts(
    spark: SparkSession,
    tables_dir: str,
    raw: DataFrame | None = None,
    lists_dir: str | None = None,
    stage_dir: str | None = None,
    cache_dir: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``(source, built, misses, new_cache)`` of a refresh over the latest landings.

    ``source`` is the built facts with locations; ``new_cache`` is the coordinate cache after
    this run's lookups; ``misses`` lists the destinations that were looked up. The latest
    landings, the built facts and the source are each read by several steps, so all are staged under
    ``stage_dir`` (a fresh work folder by default). The coordinate cache is read from
    ``cache_dir``, if given.
    """
    raw = read_table(spark, tables_dir, "raw_counts") if raw is None else raw
    stage_dir = stage_dir or run_dir(spark, "stage/refresh")
    latest = stage(spark, extract.latest_raw_rows(raw), "latest", f"{stage_dir}/latest_rows")
    built = fact_jobs.build_facts(spark, tables_dir, latest, lists_dir)
    built = stage(spark, built, "built", f"{stage_dir}/built_facts")
    cache = scan_geo_cache(spark, cache_dir or tables_dir)
    misses = geo.geo_misses(built, cache)
    resolved = geo.resolve_places(
        geo.geocode_alias(misses, read_table(spark, tables_dir, "geo_aliases")),
        read_table(spark, tables_dir, "gazetteer"),
    )
    source = stage(spark, geo.geo_backfill(built, cache, resolved), "located", f"{stage_dir}/located_facts")
    return source, built, misses, geo.geo_cache_upsert(cache, resolved)


def _write_cache(tables_dir: str, misses: DataFrame, new_cache: DataFrame, out_dir: str) -> bool:
    if misses.isEmpty():
        return False
    sinks.overwrite_table(
        new_cache,
        f"{out_dir}/geo_cache.parquet",
        schemas.GEO,
        reads=(table_path(tables_dir, "geo_cache"),),
    )
    return True


def _merge_into_history(
    spark: SparkSession, tables_dir: str, source: DataFrame, out_dir: str
) -> DataFrame:
    target = read_table(spark, tables_dir, "facts_history")
    merged = merge.upsert(target, source, list(FACT_MERGE_KEY), ["value"])
    path = sinks.overwrite_table(
        merged,
        f"{out_dir}/facts.parquet",
        schemas.FACTS,
        reads=(table_path(tables_dir, "facts_history"),),
    )
    return spark.read.schema(schemas.FACTS).parquet(path)


def merge_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored fact table after merging the refreshed facts (only ``value`` is updated).

    Fails before writing when a stored row would be matched by several refreshed rows.
    """
    out_dir = out_dir or run_dir(spark, "merge_facts")
    source, _, _, _ = refreshed_facts(spark, tables_dir, stage_dir=out_dir)
    return _merge_into_history(spark, tables_dir, source, out_dir)


def merge_facts_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the fact merge would do: updates with old and new value, and inserts."""
    source, _, _, _ = refreshed_facts(spark, tables_dir)
    target = read_table(spark, tables_dir, "facts_history")
    return merge.merge_changes(target, source, list(FACT_MERGE_KEY))


def facts_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keys that would make the fact merge fail."""
    source, _, _, _ = refreshed_facts(spark, tables_dir)
    target = read_table(spark, tables_dir, "facts_history")
    return merge.key_conflicts(target, source, list(FACT_MERGE_KEY))


def refresh_facts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    raw: DataFrame | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """The regular fact refresh: build, locate, update the cache if needed, merge.

    Writes ``built_facts``, ``geo_cache.parquet`` (only when something was looked up) and the
    merged ``facts.parquet`` under ``out_dir``; returns the merged table.
    """
    out_dir = out_dir or run_dir(spark, "refresh_facts")
    source, _, misses, new_cache = refreshed_facts(spark, tables_dir, raw, lists_dir, out_dir)
    merged = _merge_into_history(spark, tables_dir, source, out_dir)
    _write_cache(tables_dir, misses, new_cache, out_dir)  # a refused merge leaves no new cache
    return merged


def held_table(spark: SparkSession, tables_dir: str, store_dir: str, name: str) -> DataFrame:
    """A table as the store's last run left it; until a run has stored it, the given one."""
    return read_table(spark, store.latest_version(spark, store_dir, name)[1] or tables_dir, name)


def _without_conflicts(
    spark: SparkSession, target: DataFrame, source: DataFrame, key: list[str], aside_dir: str, run: str
) -> DataFrame:
    """The source without rows that share a stored key with others; those go to a quarantine table."""
    unclear = stage(spark, merge.key_conflicts(target, source, key), "unclear_keys").select(key)
    if unclear.isEmpty():
        sinks.write_batch(source.limit(0), aside_dir, run)
        return source
    marked = stage(spark, merge.marked(source, unclear, key, "_unclear"), "marked_source")
    sinks.write_batch(marked.filter("_unclear").drop("_unclear"), aside_dir, run)
    return marked.filter("NOT _unclear").drop("_unclear")


def _refresh_held_facts(
    spark: SparkSession, tables_dir: str, store_dir: str, raw: DataFrame | None, lists_dir: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(source, merged, new_cache)`` of a fact refresh over what a store holds."""
    work = run_dir(spark, "stage/refresh_store")
    cache_dir = store.latest_version(spark, store_dir, "geo_cache")[1]
    source, _, _, new_cache = refreshed_facts(spark, tables_dir, raw, lists_dir, work, cache_dir)
    target = held_table(spark, tables_dir, store_dir, "facts_history")
    key = list(FACT_MERGE_KEY)
    clear = _without_conflicts(spark, target, source, key, f"{store_dir}/quarantine", work.rsplit("/", 1)[-1])
    return clear, merge.upsert(target, clear, key, ["value"], check=False), new_cache


def refresh_store(
    spark: SparkSession, tables_dir: str, store_dir: str, raw: DataFrame | None = None
) -> str:
    """One scheduled refresh of the facts and the coordinate cache that a store holds.

    A new store starts from the tables in ``tables_dir``, which stay as they are. Where several
    refreshed rows match one stored row, they are written to a quarantine table instead, and the
    stored row stays. Returns the folder of the new version.
    """
    _, merged, new_cache = _refresh_held_facts(spark, tables_dir, store_dir, raw)
    return store.publish(spark, store_dir, {"facts_history": merged, "geo_cache": new_cache})


def _changes(spark: SparkSession, name: str, key: list[str], value: str, before: DataFrame, source: DataFrame) -> DataFrame:
    """One row: how many rows a merge of ``source`` inserts into a stored table and how many it changes."""
    done = merge.merge_changes(before, source, key, value)
    changed = (F.col("action") == "update") & ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return done.agg(
        F.lit(name).alias("stored_table"),
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(changed).alias("updated"),
    )


def run_night(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str,
    fact_replies: DataFrame | None = None,
    population_replies: DataFrame | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """One night on a store: facts and coordinates from all landings, then population from those facts.

    All three tables take force together, so a night that stops halfway leaves the earlier ones. Source rows
    that share a stored key are set aside in quarantine tables. Returns per ``stored_table`` how many rows
    were ``inserted`` and ``updated``, and the ``total`` afterwards.
    """
    run = uuid.uuid4().hex
    landed = ingest_fact_replies(spark, tables_dir, f"{store_dir}/landing", run, fact_replies)
    raw = read_table(spark, tables_dir, "raw_counts").unionByName(as_raw_counts(landed))
    names = ["facts_history", "geo_cache", "population_history"]
    facts, cache, population = (held_table(spark, tables_dir, store_dir, name) for name in names)
    fact_source, merged, new_cache = _refresh_held_facts(spark, tables_dir, store_dir, raw, lists_dir)
    merged = stage(spark, merged, "merged_facts")
    requests = population_jobs.population_requests(spark, tables_dir, facts=merged, lists_dir=lists_dir)
    figures = population_jobs.population_source(spark, tables_dir, requests, lists_dir, population_replies)
    figures, key = stage(spark, figures, "population_source"), list(POPULATION_MERGE_KEY)
    figures = _without_conflicts(spark, population, figures, key, f"{store_dir}/population_quarantine", run)
    new_population = merge.upsert(population, figures, key, ["population"], check=False)
    new_cache = stage(spark, new_cache, "new_cache")
    places = [table.select("destination", F.struct(*geo.LOCATION).alias("place")) for table in (cache, new_cache)]
    log = _changes(spark, "facts", list(FACT_MERGE_KEY), "value", facts, fact_source)
    log = log.unionAll(_changes(spark, "population", key, "population", population, figures))
    log = stage(spark, log.unionAll(_changes(spark, "coordinates", ["destination"], "place", *places)), "night_log")
    folder = store.publish(spark, store_dir, dict(zip(names, (merged, new_cache, new_population), strict=True)))
    stored = [
        read_table(spark, folder, name).agg(F.lit(label).alias("stored_table"), F.count("*").alias("total"))
        for name, label in zip(names, ("facts", "coordinates", "population"), strict=True)
    ]
    return log.join(stored[0].unionAll(stored[1]).unionAll(stored[2]), "stored_table")


def consecutive_nights(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, second_from: str = "2026-12-04 00:00:00"
) -> DataFrame:
    """What each of two nights in a row changed, the second on the tables that the first one stored.

    The first night sees only replies fetched before ``second_from``.
    """
    store_dir = store_dir or run_dir(spark, "consecutive_nights")
    replies = [read_table(spark, tables_dir, name) for name in ("fact_replies", "population_replies")]
    early = [table.filter(F.col("fetched_at") < F.lit(second_from).cast("timestamp")) for table in replies]
    first = stage(spark, run_night(spark, tables_dir, store_dir, *early), "first_night")
    second = run_night(spark, tables_dir, store_dir, *replies)
    nights = [log.withColumn("night", F.lit(n).cast("bigint")) for n, log in enumerate((first, second), start=1)]
    return nights[0].unionByName(nights[1]).select("night", "stored_table", "inserted", "updated", "total")


def consecutive_refreshes(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """The facts after two scheduled refreshes, the second with newly landed replies."""
    store_dir = store_dir or run_dir(spark, "consecutive_refreshes")
    refresh_store(spark, tables_dir, store_dir)
    landed = as_raw_counts(ingest_fact_replies(spark, tables_dir, f"{store_dir}/landing"))
    raw = read_table(spark, tables_dir, "raw_counts").unionByName(landed)
    return read_table(spark, refresh_store(spark, tables_dir, store_dir, raw), "facts_history")


def repair_stored_facts(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """The refreshed facts with seasons, tiers, totals and locations brought up to date."""
    store_dir = store_dir or run_dir(spark, "repair_stored_facts")
    held = refresh_store(spark, tables_dir, store_dir)
    cache = read_table(spark, held, "geo_cache")
    repaired = repair.repair_facts(read_table(spark, held, "facts_history"), cache)
    folder = store.publish(spark, store_dir, {"facts_history": repaired, "geo_cache": cache})
    return read_table(spark, folder, "facts_history")


def relabel_stored_facts(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """The refreshed facts under the labels now in force; population and coordinates are carried over too."""
    store_dir = store_dir or run_dir(spark, "relabel_stored_facts")
    refresh_store(spark, tables_dir, store_dir)
    changes = relabel.label_changes(exclude_codes(spark, tables_dir), last_per_key(spark, tables_dir))
    changes = stage(spark, changes, "label_changes")
    keys = {
        "facts_history": FACT_MERGE_KEY,
        "population_history": POPULATION_MERGE_KEY,
        "geo_cache": ("destination",),
    }
    tables = {}
    for name, key in keys.items():
        held = held_table(spark, tables_dir, store_dir, name)
        labels = [label for label in ("destination", "market") if label in key]
        tables[name] = relabel.relabel(held, changes, labels, key)
    return read_table(spark, store.publish(spark, store_dir, tables), "facts_history")


def full_load_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored fact table from every landed year, without the stored history."""
    out_dir = out_dir or run_dir(spark, "full_load_facts")
    source, _, misses, new_cache = refreshed_facts(spark, tables_dir, stage_dir=out_dir)
    _write_cache(tables_dir, misses, new_cache, out_dir)
    path = sinks.overwrite_table(source, f"{out_dir}/facts.parquet", schemas.FACTS)
    return spark.read.schema(schemas.FACTS).parquet(path)


def refresh_population(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    facts: DataFrame | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """The population leg: bases from the merged facts, landed figures merged into storage.

    Runs the fact refresh first unless ``facts`` (the merged fact table) is given.
    """
    out_dir = out_dir or run_dir(spark, "refresh_population")
    if facts is None:
        facts = refresh_facts(spark, tables_dir, out_dir, lists_dir=lists_dir)
    requests = population_jobs.population_requests(
        spark, tables_dir, facts=facts, lists_dir=lists_dir
    )
    return population_jobs.merge_population(
        spark, tables_dir, out_dir, requests=requests, lists_dir=lists_dir
    )


def nightly_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The scheduled sequence: code lists, landing, fact refresh, then the population leg.

    1. Code lists are read from the landed list replies and written to the store folder.
    2. The fact replies are flattened and appended to the landed extract.
    3. Facts are refreshed from the extract with the new code lists and merged.
    4. Population bases come from the merged facts; landed population figures are merged.
    Given the folder of the night before, the run builds on the facts, coordinates and population stored
    there. Returns the merged population table.
    """
    store_dir = store_dir or run_dir(spark, "nightly_refresh")
    lists_dir = run_dir(spark, "stage/code_lists")
    ingest_code_lists(spark, tables_dir, lists_dir)
    run_night(spark, tables_dir, store_dir, lists_dir=lists_dir)
    return held_table(spark, tables_dir, store_dir, "population_history")
