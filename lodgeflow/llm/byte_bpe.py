"""Byte-level BPE encoding and decoding, with the merges of a partition's words run as SQL.

A text is split by ``PATTERN``, and every piece starts as one token per byte. Inside each task a
DuckDB database holds the vocabulary's merges and a recursive query works on rows of token and
position: each step joins neighbouring tokens to the merges and contracts the leftmost pair of least
rank in every word, until no word has a pair left. Decoding joins token ids to their bytes and
concatenates them in order of position.

The vocabulary is a file of base64 tokens and ranks, the ranks being the ids. Every Python worker
reads it, so the path must be readable on all of them. There are no special tokens: text that looks
like one is ordinary text.

A piece of ``n`` bytes takes up to ``n`` steps over its own rows, so time grows with the square of a
piece's length, not of the text's. Pieces end at white space and between letters, digits and
symbols; only unbroken runs of many thousand letters are slow.

Null and empty texts give no ids, and ids that are null or empty an empty text. Only ``doc_id`` and the
named column are read, so other columns never clash. Repeated rows and null ids stay as they are, and an
empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from lodgeflow.llm.batches import slices

#: What the vocabulary was trained on: contractions, and words, numbers and symbols with one space before.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: These bound a worker's memory: bytes of text encoded at a time, bytes merged at a time, rows that one
#: recursive query may leave behind, tokens decoded at a time, and bytes of pieces remembered.
SLICE_BYTES = 2_000_000
MERGED_BYTES = 500_000
LEFT_ROWS = 4_000_000
DECODED_TOKENS = 250_000
MEMO_BYTES = 64_000_000
#: Python's own bytes per remembered piece.
MEMO_ENTRY = 200

#: Tokens are rows of word, position, the position and token that follow (-1: none), and the token.
MERGE_SQL = """
WITH RECURSIVE tokens(step, word, place, next_place, token, next_token) AS (
    SELECT 0, word, place, next_place, token, next_token FROM bytes_of_words
  UNION ALL (
    WITH best AS (
        SELECT word, min((merged::BIGINT << 32) | place) AS found,
               arg_min(next_place, (merged::BIGINT << 32) | place) AS gone
        FROM tokens JOIN merges ON pair = (token::BIGINT << 32) | next_token
        WHERE next_token >= 0 AND step < $steps
        GROUP BY word
    ), contraction AS (
        SELECT best.word, (found >> 32)::INT AS merged, (found & 4294967295)::INT AS kept, gone,
               next_place AS after_place, next_token AS after_token
        FROM best JOIN tokens ON tokens.word = best.word AND place = gone
    )
    SELECT step + 1, word, place,
           CASE WHEN place = kept THEN after_place ELSE next_place END,
           CASE WHEN place = kept THEN merged ELSE token END,
           CASE WHEN place = kept THEN after_token WHEN next_place = kept THEN merged ELSE next_token END
    FROM tokens JOIN contraction USING (word)
    WHERE place <> gone
  )
)
SELECT word, place, next_place, token, next_token, step
FROM tokens SEMI JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) AS last USING (word, step)
ORDER BY word, place
"""

DECODE_SQL = """
SELECT text, string_agg(letters, '' ORDER BY place) AS letters
FROM tokens_of_texts JOIN vocabulary USING (token)
GROUP BY text
"""


class ByteVocabulary:
    """One vocabulary file as DuckDB tables, and a bounded memo from pieces of text to packed ids."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pattern = regex.compile(PATTERN)
        self.memo: dict[str, bytes] = {}
        self.memo_bytes = 0
        halves = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        # a letter stands for each byte, so that texts cut within a character can be aggregated
        letters = [token.decode("latin-1") for token in ranks]
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.load("merges", pair=[pair for pair, _ in halves], merged=np.array([m for _, m in halves], np.int32))
        self.load("vocabulary", token=np.array([*ranks.values()], np.int32), letters=letters)

    def load(self, name: str, **columns: Iterable) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS FROM given")
        self.database.unregister("given")

    def merge(self, words: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """The number of each non-empty word with its packed ids."""
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        place = (np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        token = self.single[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.append(word[1:] != word[:-1], True)
        rows = {"word": word, "place": place, "next_place": place + 1, "token": token}
        rows["next_token"] = np.where(ends, -1, np.roll(token, -1)).astype(np.int32)
        while len(rows["word"]):
            self.load("bytes_of_words", **rows)
            steps = max(16, LEFT_ROWS // len(rows["word"]))
            rows = self.database.execute(MERGE_SQL, {"steps": steps}).fetchnumpy()
            unfinished = rows.pop("step") == steps  # words with more merges go on from here
            word, packed = rows["word"][~unfinished], rows["token"][~unfinished].astype("<u4").tobytes()
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            stops = np.flatnonzero(np.diff(word, append=-1)) + 1
            for w, a, b in zip(word[starts].tolist(), starts.tolist(), stops.tolist(), strict=True):
                yield w, packed[4 * a : 4 * b]
            rows = {name: column[unfinished] for name, column in rows.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each whole text."""
        split = [self.pattern.findall(text) for text in texts]
        if self.memo_bytes > MEMO_BYTES:
            self.memo, self.memo_bytes = {}, 0
        unknown = set().union(*split) - self.memo.keys()
        for words in slices(unknown, MERGED_BYTES):
            for i, ids in self.merge([w.encode() for w in words]):
                self.memo[words[i]] = ids
                self.memo_bytes += len(words[i]) + len(ids) + MEMO_ENTRY
        return [b"".join([self.memo[p] for p in pieces]) for pieces in split]

    def decode(self, tokens: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of each text, whose ids stand one after another; ``sizes`` gives their numbers."""
        text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.load("tokens_of_texts", text=text, place=np.arange(len(text)), token=tokens)
        decoded = dict(self.database.execute(DECODE_SQL).fetchall())
        return [decoded.get(i, "").encode("latin-1") for i in range(len(sizes))]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def parts(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Successive rows of a batch whose sizes together just reach ``most``."""
    known = sizes.fill_null(0).to_pylist()
    for rows in slices(range(len(known)), most, known.__getitem__):
        yield batch.slice(rows[0], len(rows))


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole ``text``."""
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, pc.binary_length(batch.column("text")), SLICE_BYTES):
                packed = vocabulary(path).encode([text or "" for text in part.column("text").to_pylist()])
                stops = np.cumsum([0, *[len(p) // 4 for p in packed]]).astype(np.int32)
                ids = pa.ListArray.from_arrays(stops, np.frombuffer(b"".join(packed), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    source = documents.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the UTF-8 bytes that the ids stand for."""
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, pc.list_value_length(batch.column("ids")), DECODED_TOKENS):
                ids = part.column("ids")
                sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
                texts = vocabulary(path).decode(ids.flatten().to_numpy(zero_copy_only=False), sizes)
                columns = [part.column("doc_id"), ids, pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    source = encoded.select("doc_id", "ids")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids array<int>, text binary")
