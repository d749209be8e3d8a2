"""Quality rules: text statistics per document, and outliers among them by robust estimates.

Two plain rules reject a document first: fewer than 50 words, or more than half of its words in
repeated three-word windows. The others are compared with their own kind, documents of the same
language and source. Their statistics are turned into four measures: the logarithms of the mean
word length and of the percentages of symbols and repeated lines, and the share of repeated words.
A minimum-covariance-determinant estimate gives each kind's centre and covariance from the three
quarters of its documents that lie closest together, so junk cannot hide by being frequent. A
document whose Mahalanobis distance exceeds the limit is rejected.

Everything is DataFrame work; estimates are partial aggregates, so one source may hold most rows.

A null text has no words and is rejected. Null languages and sources form kinds of their own. A
kind of fewer than ``LEAST_DOCUMENTS`` documents is compared with all such documents of its
language, and those with all others where the language is too small as well. Repeated rows are
judged each time; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import stage

WHITE_SPACE = r"[ \t-\r]+"
HAS_WORD = r"[^ \t-\r]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

LEAST_WORDS = 50
LEAST_DOCUMENTS = 100

#: The share of a kind's documents that its estimates rest on, how often they are chosen anew, and
#: the factor that makes the covariance of the closest three quarters right for normal data.
CLOSEST_SHARE = 0.75
CONCENTRATION_STEPS = 4
CONSISTENCY = 1.486

#: Each measure, and a difference in it that says nothing about quality. Many measures are zero
#: for most documents; without this floor the first deviation would be infinitely far away. Half a
#: text in repeated words, or in repeated lines of up to ten words, is beyond the limit by itself.
FLOORS = {"word_length": 0.05, "symbols": 0.3, "repeated_lines": 0.3, "repeated_words": 0.08}
MEASURES = list(FLOORS)

#: Squared distance that one in a million documents exceeds if measures are normal.
DISTANCE_LIMIT = 33.4


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeat_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more."""

    def is_repeated(order: Column) -> Callable[[Column, Column], Column]:
        same = lambda x, i: F.coalesce(F.get(order, i)["hash"] == x["hash"], F.lit(False))
        return lambda x, i: same(x, i - 1) | same(x, i + 1)

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.get(places, i + 1) - p, F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(3)))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        repeated = let(F.sort_array(placed), lambda order: F.filter(order, is_repeated(order)))
        places = F.sort_array(F.transform(repeated, lambda x: x["place"]))
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(let(places, covered))

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(F.transform(starts, lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2])), count)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the counts of each whole text, and ``base_failed``."""
    text = F.coalesce("text", F.lit(""))
    of_words = let(
        F.array_remove(F.split(text, WHITE_SPACE), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeat_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    dup_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counts = documents.select(
        "doc_id",
        "lang",
        "source",
        of_words.alias("words"),
        F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        dup_lines.cast("long").alias("n_dup_lines"),
    )
    few = F.col("n_words") < LEAST_WORDS
    repetitive = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return counts.select(
        "doc_id", "lang", "source", "words.*", "n_symbols", "n_dup_lines"
    ).withColumn("base_failed", few | repetitive)


def with_measures(statistics: DataFrame) -> DataFrame:
    """Adds the four measures; only for documents with words."""
    percent = lambda part, whole: F.log1p(100 * F.col(part) / F.col(whole))
    return statistics.withColumns(
        {
            "word_length": F.log(F.col("word_chars") / F.col("n_words")),
            "symbols": percent("n_symbols", "word_chars"),
            "repeated_lines": percent("n_dup_lines", "n_words"),
            "repeated_words": F.col("n_repeat_words") / F.col("n_words"),
        }
    )


def with_kind(statistics: DataFrame) -> DataFrame:
    """Adds ``kind``, the documents that each one is compared with."""
    per_source = statistics.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < LEAST_DOCUMENTS
    rest = per_source.groupBy("lang").agg(F.sum(F.when(small, F.col("n"))).alias("n_rest"))
    kinds = (
        per_source.alias("s")
        .join(rest.alias("r"), F.expr("s.lang <=> r.lang"))
        .select(
            F.col("s.lang").alias("kind_lang"),
            F.col("s.source").alias("kind_source"),
            F.when(~small, F.to_json(F.struct("s.lang", "s.source")))
            .when(F.col("n_rest") >= LEAST_DOCUMENTS, F.to_json(F.struct("s.lang")))
            .otherwise("rest")
            .alias("kind"),
        )
    )
    same = F.expr("lang <=> kind_lang AND source <=> kind_source")
    return statistics.join(kinds, same).drop("kind_lang", "kind_source")


def estimates(closest: DataFrame) -> DataFrame:
    """Each kind's centre ``m_i`` and the Cholesky factor ``l_i_j`` of its covariance."""
    n = range(len(MEASURES))
    found = closest.groupBy("kind").agg(
        *[F.avg(MEASURES[i]).alias(f"m_{i}") for i in n],
        *[F.covar_pop(MEASURES[i], MEASURES[j]).alias(f"c_{i}_{j}") for i in n for j in n if j <= i],
    )
    for i in n:
        for j in range(i + 1):
            rest = CONSISTENCY * F.col(f"c_{i}_{j}")
            if i == j:
                rest = rest + FLOORS[MEASURES[i]] ** 2
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            found = found.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return found.drop(*[f"c_{i}_{j}" for i in n for j in n if j <= i])


def with_distance(measured: DataFrame, found: DataFrame) -> DataFrame:
    """Adds ``distance``: the squared Mahalanobis distance from the kind's centre."""
    joined = measured.join(found, "kind", "left")
    for i, name in enumerate(MEASURES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    squares = [F.pow(f"z_{i}", F.lit(2)) for i in range(len(MEASURES))]
    distance = sum(squares[1:], squares[0])
    return joined.select(*measured.columns, distance.alias("distance"))


def medians(measured: DataFrame) -> DataFrame:
    """The first estimates: each kind's medians, as if measures were independent."""
    found = measured.groupBy("kind").agg(
        *[F.percentile_approx(name, 0.5).alias(f"m_{i}") for i, name in enumerate(MEASURES)]
    )
    factor = {
        f"l_{i}_{j}": F.lit(FLOORS[name] if i == j else 0.0)
        for i, name in enumerate(MEASURES)
        for j in range(i + 1)
    }
    return found.withColumns(factor)


def judge_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id``, the statistics of every text, ``base_failed``, ``distance`` and ``kept``."""
    statistics = stage(spark, text_statistics(documents), "text_statistics")
    passed = with_kind(with_measures(statistics.filter("NOT base_failed")))
    measured = stage(spark, passed, "text_measures")
    found = stage(spark, medians(measured), "robust_estimates")
    for _ in range(CONCENTRATION_STEPS):
        apart = with_distance(measured, found)
        limits = apart.groupBy("kind").agg(F.percentile_approx("distance", CLOSEST_SHARE).alias("limit"))
        closest = apart.join(limits, "kind").filter("distance <= limit")
        found = stage(spark, estimates(closest), "robust_estimates")
    judged = with_distance(measured, found).withColumn("kept", F.col("distance") <= DISTANCE_LIMIT)
    columns = [*statistics.drop("lang", "source").columns, "distance", "kept"]
    failed = statistics.filter("base_failed").withColumns(
        {"distance": F.lit(None).cast("double"), "kept": F.lit(False)}
    )
    return judged.select(columns).unionAll(failed.select(columns))
