"""Jobs over landed XML replies: rejects, fact and population unpacking, code lists, requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.constants import (
    BACKFILL_FIRST_YEAR,
    BLOCKED_DESTINATION_CODES,
    BLOCKED_MARKET_CODES,
    FACT_REQUEST_DEFINITION,
    FACT_YEARS_BACK,
)
from lodgeflow.operators import codes, landing
from lodgeflow.plans.codes import last_per_key
from lodgeflow.session import run_dir, stage
from lodgeflow.sources import sinks, xml
from lodgeflow.sources.tables import read_table

AS_OF_YEAR_CONF = "lodgeflow.as_of_year"
DEFAULT_AS_OF_YEAR = 2026
FACT_REQUEST = ["destination", "definition", "year"]
POPULATION_REQUEST = ["destination", "basis", "year"]
LANDED_COLUMNS = [
    "destination", "definition", "market", "year", "month", "value", "reply_id", "fetched_at",
]
QUARANTINE_COLUMNS = ["source", "reply_id", "destination", "year", "reason"]


def as_of_year(spark: SparkSession, year: int | None = None) -> int:
    """The refresh's current year: the argument, else session conf ``lodgeflow.as_of_year``."""
    if year is not None:
        return int(year)
    return int(spark.conf.get(AS_OF_YEAR_CONF, str(DEFAULT_AS_OF_YEAR)))


def parsed_fact_replies(
    spark: SparkSession, tables_dir: str, replies: DataFrame | None = None
) -> DataFrame:
    landed = read_table(spark, tables_dir, "fact_replies") if replies is None else replies
    return xml.parse_replies(landed, xml.FACT_DOCUMENT)


def parsed_population_replies(
    spark: SparkSession, tables_dir: str, replies: DataFrame | None = None
) -> DataFrame:
    landed = read_table(spark, tables_dir, "population_replies") if replies is None else replies
    return xml.parse_replies(landed, xml.POPULATION_DOCUMENT)


def _rejects(parsed: DataFrame, source: str) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "reply_id", "destination", "year", "reason"
    )


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact and population replies that must not be parsed: token errors and malformed bodies."""
    return _rejects(parsed_fact_replies(spark, tables_dir), "fact_replies").unionByName(
        _rejects(parsed_population_replies(spark, tables_dir), "population_replies")
    )


def xml_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per ``<data>`` of each usable fact reply, values in document order."""
    return xml.fact_records(parsed_fact_replies(spark, tables_dir))


def unnest_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat extract rows of every usable fact reply (annual row first, then dated values)."""
    return xml.unnest_periods(xml_observations(spark, tables_dir))


def landed_rows(parsed: DataFrame) -> DataFrame:
    """Extract rows of the reply in force per request (latest usable landing)."""
    current = parsed.join(landing.latest_usable(parsed, FACT_REQUEST), "reply_id", "left_semi")
    rows = xml.unnest_periods(xml.fact_records(current, keep=["fetched_at"]), keep=["fetched_at"])
    return rows.select(*LANDED_COLUMNS)


def ingest_fact_replies(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    batch_id: str | None = None,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Land the latest refresh: extract rows of the reply in force per request.

    Rejected replies go to ``<out_dir>/quarantine`` with their reason, and the extract rows are
    appended to ``<out_dir>/landed_extract`` as one batch folder. The parsed replies are staged, so
    each body is parsed once for both outputs. ``replies`` takes the place of the landed table.
    """
    out_dir = out_dir or run_dir(spark, "ingest_fact_replies")
    parsed = stage(spark, parsed_fact_replies(spark, tables_dir, replies), "parsed_replies")
    if batch_id is None:
        batch_id = str(parsed.agg(F.max("reply_id")).first()[0])
    sinks.write_batch(_rejects(parsed, "fact_replies"), f"{out_dir}/quarantine", batch_id)
    path = sinks.write_batch(landed_rows(parsed), f"{out_dir}/landed_extract", batch_id)
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


def as_raw_counts(landed: DataFrame) -> DataFrame:
    """Landed extract rows in the shape of ``raw_counts`` (reply id and fetch time as landing)."""
    return landed.select(
        "destination", "definition", "market", "year", "month", "value",
        F.col("reply_id").alias("extract_id"), F.col("fetched_at").alias("landed_at"),
    )


def xml_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First value of each ``<data>`` of usable population replies, request code and year."""
    return xml.population_records(parsed_population_replies(spark, tables_dir))


def _code_replies(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read_table(spark, tables_dir, "code_replies").filter(F.col("list_kind") == kind)


def xml_destination_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination list items (elements with both a code and a label) of landed list pages."""
    return xml.listed_items(_code_replies(spark, tables_dir, "destinations"))


def xml_market_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market list entries, one per ``<data>`` element of the landed market list."""
    parsed = xml.parse_replies(_code_replies(spark, tables_dir, "markets"), xml.CODE_DOCUMENT)
    return xml.market_items(parsed)


def _with_positions(items: DataFrame) -> DataFrame:
    """``pos``: the item's 0-based position across all pages, ordered by reply then ordinal
    (the numbering of the parsed list tables).

    Only the per-reply counts (one row per landed page) are ordered in a single window; the items
    themselves get their position from a join, so no task sees the whole list.
    """
    pages = items.groupBy("reply_id").agg(F.count("*").alias("_n"))
    offsets = pages.select(
        "reply_id",
        (F.sum("_n").over(Window.orderBy("reply_id")) - F.col("_n")).alias("_offset"),
    )
    return items.join(offsets, "reply_id").select(
        "code", "label", (F.col("_offset") + F.col("ordinal") - 1).cast("bigint").alias("pos"),
        "reply_id", "ordinal",
    )


def ingest_code_lists(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Effective destination and market lists from landed list replies.

    Writes the parsed lists (``code, label, pos``) as ``destination_codes`` and ``market_codes``
    under ``out_dir`` and returns one row per ``(list_kind, code)`` with the label of the code's
    last occurrence, blocked codes removed.
    """
    out_dir = out_dir or run_dir(spark, "ingest_code_lists")
    dest = _with_positions(xml_destination_codes(spark, tables_dir))
    mkt = _with_positions(xml_market_codes(spark, tables_dir))
    sinks.overwrite_table(dest, f"{out_dir}/destination_codes.parquet", schemas.CODE_LIST)
    sinks.overwrite_table(mkt, f"{out_dir}/market_codes.parquet", schemas.CODE_LIST)
    rows = dest.select(F.lit(codes.DESTINATION).alias("list_kind"), "*").filter(
        ~F.col("code").isin(BLOCKED_DESTINATION_CODES)
    ).unionByName(
        mkt.select(F.lit(codes.MARKET).alias("list_kind"), "*").filter(
            ~F.col("code").isin(BLOCKED_MARKET_CODES)
        )
    )
    return rows.groupBy("list_kind", "code").agg(
        F.max_by("label", F.struct("reply_id", "ordinal")).alias("label")
    )


def refresh_scope(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    years_back: int = FACT_YEARS_BACK,
    backfill: bool = False,
) -> DataFrame:
    """Extracts one fact refresh must hold: every listed destination for the refresh years."""
    last = as_of_year(spark, year)
    first = BACKFILL_FIRST_YEAR if backfill else last - years_back
    dest = codes.lookup(last_per_key(spark, tables_dir), codes.DESTINATION).select(
        F.col("code").alias("destination"), F.lit(FACT_REQUEST_DEFINITION).alias("definition")
    )
    return landing.request_grid(dest, first, last)


def missing_extracts(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Refresh extracts that still lack a usable landed reply, to fetch again after a stop."""
    scope = refresh_scope(spark, tables_dir, year)
    parsed = parsed_fact_replies(spark, tables_dir)
    return landing.unlanded(scope, parsed, [(c, c) for c in FACT_REQUEST])
