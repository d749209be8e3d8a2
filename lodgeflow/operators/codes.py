"""Code lists: blocking, reduction to one label per code, and code/label joins.

A code list is a small dimension ``(code, label, pos)``; ``pos`` is the position in the list as
delivered. The feed behaves like a dictionary built in list order: a code listed twice keeps its
last label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.constants import BLOCKED_DESTINATION_CODES, BLOCKED_MARKET_CODES
from lodgeflow.session import fixed_broadcast, looked_up

DESTINATION = "destination"
MARKET = "market"


def exclude_codes(
    destination_codes: DataFrame,
    market_codes: DataFrame,
    blocked_destinations: Sequence[str] = BLOCKED_DESTINATION_CODES,
    blocked_markets: Sequence[str] = BLOCKED_MARKET_CODES,
) -> DataFrame:
    """Both code lists as ``(list_kind, code, label, pos)`` without blocked codes.

    Codes compare exactly; repeated codes stay.
    """
    dest = destination_codes.filter(~F.col("code").isin(list(blocked_destinations)))
    mkt = market_codes.filter(~F.col("code").isin(list(blocked_markets)))
    cols = ["code", "label", "pos"]
    return dest.select(F.lit(DESTINATION).alias("list_kind"), *cols).unionByName(
        mkt.select(F.lit(MARKET).alias("list_kind"), *cols)
    )


def last_per_key(code_rows: DataFrame) -> DataFrame:
    """One row per ``(list_kind, code)``: the label at the highest position, and the lowest position.

    The grouping is a partial aggregation, so even a code listed millions of times collapses
    map-side.
    """
    return code_rows.groupBy("list_kind", "code").agg(
        F.max_by("label", "pos").alias("label"), F.min("pos").alias("first_pos")
    )


def lookup(effective: DataFrame, kind: str) -> DataFrame:
    """``(code, label)`` pairs of one effective code list."""
    return effective.filter(F.col("list_kind") == kind).select("code", "label")


def known_codes(rows: DataFrame, destinations: DataFrame, markets: DataFrame) -> DataFrame:
    """Rows whose destination and market codes are both listed (exact comparison)."""
    d = looked_up(destinations.select(F.col("code").alias("destination")))
    m = fixed_broadcast(markets.select(F.col("code").alias("market")))
    out = rows.join(d, "destination", "left_semi").join(m, "market", "left_semi")
    return out.select(*rows.columns)


def decode_labels(rows: DataFrame, destinations: DataFrame, markets: DataFrame) -> DataFrame:
    """Replace destination and market codes by their labels; unlisted codes drop out.

    This fuses the listed-codes filter with the decoding into two inner joins. The market list
    has a fixed size and is always broadcast; the destination list grows with the data and is
    broadcast while it is small, so in the usual case the extract is never shuffled. It is never
    sorted. Column order is kept.
    """
    cols = rows.columns
    d = looked_up(destinations.select(F.col("code").alias("_dcode"), F.col("label").alias("_dlabel")))
    m = fixed_broadcast(
        markets.select(F.col("code").alias("_mcode"), F.col("label").alias("_mlabel"))
    )
    out = rows.join(d, rows["destination"] == d["_dcode"]).join(m, F.col("market") == m["_mcode"])
    repl = {"destination": F.col("_dlabel"), "market": F.col("_mlabel")}
    return out.select(*[repl.get(c, F.col(c)).alias(c) for c in cols])


def code_label_changes(code_rows: DataFrame) -> DataFrame:
    """Destination codes listed with two or more distinct labels, with the label in force."""
    dest = code_rows.filter(F.col("list_kind") == DESTINATION)
    per_code = dest.groupBy("code").agg(
        F.max_by("label", "pos").alias("label"),
        F.collect_set("label").alias("_labels"),
    )
    return per_code.filter(F.size("_labels") >= 2).select(
        "code",
        "label",
        F.array_sort(F.array_remove("_labels", F.col("label"))).alias("previous_labels"),
    )


def label_collisions(effective: DataFrame) -> DataFrame:
    """Labels carried by two or more effective destination codes, with the sorted codes."""
    dest = effective.filter(F.col("list_kind") == DESTINATION)
    return (
        dest.groupBy("label")
        .agg(F.array_sort(F.collect_set("code")).alias("codes"))
        .filter(F.size("codes") >= 2)
    )


def reverse_lookup(effective: DataFrame) -> DataFrame:
    """One code per destination label: among codes sharing it, the one listed last wins."""
    dest = effective.filter(F.col("list_kind") == DESTINATION)
    return dest.groupBy("label").agg(F.max_by("code", "first_pos").alias("code"))
