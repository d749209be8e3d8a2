"""The operators applied to the tables of a folder, one function of ``(spark, tables_dir)`` each.

Results are small columns that stand for the operators' outputs, such as counts and digests.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import (
    bpe,
    byte_bpe,
    chat,
    code_vectors,
    html_text,
    manifest,
    mixing,
    near_documents,
    near_vectors,
    passages,
    quality,
    shards,
    warc,
)
from lodgeflow.session import run_dir, stage


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document holds as well."""
    return passages.repeated_passages(spark, table(spark, tables_dir, "documents"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode(table(spark, tables_dir, "documents"))
    return bpe.decode(encoded).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def format_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation repaired to legal turns and rendered for training."""
    return chat.format_conversations(spark, table(spark, tables_dir, "conversations"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix whose sources weigh the square roots of their sizes."""
    return mixing.mix_sources(spark, table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the web archives it was written to."""
    records = warc.with_revisits(table(spark, tables_dir, "pages"))
    folder = run_dir(spark, "warc")
    date = spark.sql("SELECT date_format(now(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    archives = stage(spark, warc.write_archives(records, folder, date), "warc_archives")
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group; the first one is kept."""
    found = near_vectors.near_duplicate_vectors(spark, table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates by four-word sequences; the first one is kept."""
    documents = table(spark, tables_dir, "documents")
    found = near_documents.near_duplicates(spark, documents, width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality.judge_documents(spark, table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16 with near-equal bytes, and its place there."""
    placed = shards.shard_documents(spark, table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof that it belongs to the table, checked with the line ends of every other one lost.

    Documents whose id has an even checksum are checked without their line ends, so only those among them
    that have none still lead to the root.
    """
    text = F.col("text")
    halved = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(halved, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    stored = manifest.build_manifest(spark, table(spark, tables_dir, "documents"), changed)
    digests = {"leaf": "leaf", "subroot": "subroot", "root": "root", "proof_sha256": "proof", "folded_root": "folded"}
    return stored.proofs().select(
        "doc_id",
        *[F.lower(F.hex(column)).alias(name) for name, column in digests.items()],
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def encode_bytes_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-level token ids and of the text decoded from them."""
    encoded = byte_bpe.encode(table(spark, tables_dir, "documents"))
    return byte_bpe.decode(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's code and error, and the errors of its label and a digest of the codebooks."""
    coded, books = code_vectors.compress(spark, table(spark, tables_dir, "embeddings"))
    components = [str(x) for book in books for x in book.ravel().tolist()]
    return code_vectors.error_by_label(stage(spark, coded, "vector_codes")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(",".join(components).encode()).hexdigest()).alias("codebooks_sha256"),
    )
