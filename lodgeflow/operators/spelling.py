"""Texts that differ by a few typing mistakes.

Two texts within ``EDITS`` edits are found without comparing all pairs. The known text is cut into one piece
more than there may be edits, so at least one piece is untouched in the other text, and shifted by no
more places than there are edits. Texts are joined on such pieces, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDITS = 2


def _piece(text: Column, length: Column, number: Column, pieces: int, shift: Column) -> Column:
    """A piece of a text of the given length, looked for so many places further on."""
    start = F.floor(length * number / pieces) + shift
    size = F.floor(length * (number + 1) / pieces) - F.floor(length * number / pieces)
    inside = (start >= 0) & (start + size <= F.length(text))
    return F.when(inside, F.substring(text, (start + 1).cast("int"), size.cast("int")))


def similar_texts(texts: DataFrame, known: DataFrame, edits: int = EDITS) -> DataFrame:
    """``text``, ``other`` and ``edits`` of all pairs within so many edits, from two tables of distinct texts."""
    pieces = edits + 1
    numbers = F.explode(F.sequence(F.lit(0), F.lit(edits)))
    cut = known.select(F.col("text").alias("other"), F.length("text").alias("size"), numbers.alias("number"))
    cut = cut.withColumn("piece", _piece(F.col("other"), F.col("size"), F.col("number"), pieces, F.lit(0)))
    span = F.sequence(F.lit(-edits), F.lit(edits))
    tried = (
        texts.select("text", F.explode(F.transform(span, lambda d: F.length("text") + d)).alias("size"))
        .filter("size >= 0")
        .select("*", numbers.alias("number"))
        .select("*", F.explode(span).alias("shift"))
    )
    found = _piece(F.col("text"), F.col("size"), F.col("number"), pieces, F.col("shift"))
    tried = tried.select("text", "size", "number", found.alias("piece")).dropna(subset=["piece"]).distinct()
    pairs = tried.join(cut, ["size", "number", "piece"]).select("text", "other").distinct()
    apart = F.levenshtein("text", "other", edits)
    return pairs.withColumn("edits", apart.cast("bigint")).filter(F.col("edits") >= 0)


def alias_suggestions(queries: DataFrame, gazetteer: DataFrame, most: int = 3) -> DataFrame:
    """Up to ``most`` gazetteer queries close to each search text that finds nothing, closest first.

    ``queries`` holds a ``destination`` and its ``query``; upper and lower case are alike.
    """
    places = gazetteer.groupBy(F.col("query").alias("suggestion")).agg(
        F.min_by("display_name", "hit_rank").alias("display_name")
    )
    places = places.withColumn("other", F.lower("suggestion"))
    lost = queries.join(places.select(F.col("suggestion").alias("query")), "query", "left_anti")
    lost = lost.withColumn("text", F.lower("query"))
    near = similar_texts(lost.select("text").distinct(), places.select(F.col("other").alias("text")).distinct())
    rank = F.row_number().over(Window.partitionBy("destination").orderBy("edits", "suggestion"))
    ranked = lost.join(near, "text").join(places, "other").withColumn("suggestion_rank", rank.cast("bigint"))
    return ranked.filter(F.col("suggestion_rank") <= most).select(
        "destination", "suggestion_rank", F.col("query").alias("search_text"), "suggestion", "edits", "display_name"
    )
