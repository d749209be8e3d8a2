"""Byte-pair encoding and decoding with a published vocabulary file.

A document becomes a binary column of packed little-endian unsigned 32-bit token ids, and back.
Each word's merges are chosen by a segment tree over the ranks of its adjacent symbol pairs: the
root holds the leftmost pair of the lowest rank, and a merge changes three leaves, so even a word
of a million letters takes ``n log n`` steps.

The vocabulary must be of the lower-casing, white-space-dropping kind whose words end in a suffix
(``</w>``). Its file is read by every Python worker, so the path must be readable on all of them.

Null and empty texts give no ids; special tokens written out in a text give their own id. Only
the named columns are read, so other columns never clash. Repeated rows are encoded each time.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lodgeflow.llm.batches import slices
from lodgeflow.session import send_small_batches

#: Memory that memoised texts may take in a worker, and what an entry takes besides its text and ids.
MEMO_BYTES = 64_000_000
MEMO_ENTRY = 100
#: Letters encoded at a time, and symbols merged in step: with the memo, they bound a worker's memory.
SLICE_CHARS = 1_000_000
LOCKSTEP_SYMBOLS = 200_000

#: The key of a pair that cannot merge.
NEVER = np.iinfo(np.int64).max

#: Separators that ``str.split`` takes for white space and the vocabulary's pattern does not.
ODD_SEPARATORS = re.compile(r"[\x1c-\x1f]")
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
SPACES += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = re.compile("[" + "".join(map(chr, SPACES)) + "]+")


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each of the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """One vocabulary file, and a bounded memo from white-space-free text to packed ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, ids = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + suffix] for c in letters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs])
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], np.iinfo(np.int64).max)
        self.ranks = np.append(self.ranks, 0)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.memo: dict[str, bytes] = {}
        self.memo_bytes = 0

    def pair_keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """``rank * n + position`` of each pair that can merge, else ``NEVER``."""
        key = left << 32 | right
        found = np.searchsorted(self.keys, key)
        can_merge = (self.keys[found] == key) & (left >= 0) & (right >= 0)
        return np.where(can_merge, self.ranks[found] * n + at, NEVER)

    def merge_words(self, words: list[bytes], n: int) -> list[bytes]:
        """Packed ids of words of at most ``n`` bytes (a power of two), all merged in step.

        Row ``w`` of ``tree`` is the segment tree of word ``w``: node ``i`` is the least of nodes
        ``2i`` and ``2i + 1``, leaf ``n + p`` belongs to the pair that starts at position ``p``.
        Ranks come before positions, so the root is the leftmost pair of the lowest rank.
        """
        lengths = np.array([len(w) for w in words])
        rows, places = np.nonzero(np.arange(n) < lengths[:, None])
        symbols = np.full((len(words), n + 1), -1)  # the extra column stands beyond every end
        symbols[rows, places] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.array([w[-1] for w in words])
        symbols[np.arange(len(words)), lengths - 1] = self.last[ends]
        following = np.tile(np.arange(1, n + 2), (len(words), 1))
        preceding = np.tile(np.arange(-1, n), (len(words), 1))
        tree = np.full((len(words), 2 * n), NEVER)
        tree[:, n:] = self.pair_keys(symbols[:, :-1], symbols[:, 1:], np.arange(n), n)
        width = n // 2
        while width:
            below = tree[:, 2 * width : 4 * width]
            tree[:, width : 2 * width] = np.minimum(below[:, ::2], below[:, 1::2])
            width //= 2
        active = np.flatnonzero(tree[:, 1] != NEVER)
        while len(active):
            rank, left = np.divmod(tree[active, 1], n)
            right = following[active, left]
            after = following[active, right]
            before = preceding[active, left]
            symbols[active, left] = merged = self.merged[rank]
            symbols[active, right] = -1
            following[active, left] = after
            preceding[active, after] = left
            tree[active, n + right] = NEVER
            tree[active, n + left] = self.pair_keys(merged, symbols[active, after], left, n)
            first = np.maximum(before, 0)  # a word's first symbol has no pair before it
            tree[active, n + first] = np.where(
                before >= 0,
                self.pair_keys(symbols[active, first], merged, first, n),
                tree[active, n + first],
            )
            nodes = np.stack([right, left, first]) + n
            while nodes[0, 0] > 1:
                nodes >>= 1
                below = tree[active, 2 * nodes], tree[active, 2 * nodes + 1]
                tree[active, nodes] = np.minimum(*below)
            active = active[tree[active, 1] != NEVER]
        kept = symbols >= 0
        packed = symbols[kept].astype("<u4").tobytes()
        stops = 4 * np.cumsum(kept.sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Packed ids of each distinct word, the words of like length together."""
        by_size = defaultdict(list)
        for word in set(words):
            by_size[max(2, 1 << (len(word) - 1).bit_length())].append(word)
        found = {}
        for n, alike in by_size.items():
            step = max(1, LOCKSTEP_SYMBOLS // n)
            for i in range(0, len(alike), step):
                part = alike[i : i + step]
                found.update(zip(part, self.merge_words(part, n), strict=True))
        return found

    def learn(self, chunks: set[str]) -> dict[str, bytes]:
        """Packed ids of texts without white space; the short ones are memoised."""
        words = {}
        for chunk in chunks:
            text = chunk
            if not chunk.isascii():
                # each letter is lower-cased alone: a final sigma gets no form of its own
                text = unicodedata.normalize("NFC", chunk).replace("\u03a3", "\u03c3")
            words[chunk] = [w.encode() for w in self.pattern.findall(text.lower())]
        found = self.encode_words([w for ws in words.values() for w in ws])
        return {chunk: b"".join([found[w] for w in ws]) for chunk, ws in words.items()}

    def chunks(self, text: str) -> list[str]:
        """A text's pieces between white space, special tokens apart."""
        if "<" in text and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [c for p in parts for c in ([p] if p in self.special else self.chunks(p))]
        if ODD_SEPARATORS.search(text):
            return [c for c in WHITE_SPACE.split(text) if c]
        return text.split()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each whole text; works on a few million letters at a time."""
        for part in slices(texts, SLICE_CHARS):
            split = [self.chunks(text) for text in part]
            if self.memo_bytes > MEMO_BYTES:
                self.memo, self.memo_bytes = {}, 0
            self.memo |= {t: i.to_bytes(4, "little") for t, i in self.special.items()}
            learnt = self.learn(set().union(*split) - self.memo.keys())
            self.memo_bytes += sum(getsizeof(chunk) + getsizeof(ids) + MEMO_ENTRY for chunk, ids in learnt.items())
            self.memo |= learnt
            for chunks in split:
                yield b"".join([self.memo[c] for c in chunks])

    def decode(self, packed: bytes) -> str:
        return " ".join([self.tokens[i] for i in np.frombuffer(packed, "<u4").tolist()])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``: packed token ids of every whole text."""
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            packed = [*known.encode(t or "" for t in batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "ids"]
            )
        known.memo, known.memo_bytes = {}, 0  # the worker may go on with other work, which needs the memory

    send_small_batches(documents.sparkSession)
    source = documents.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the tokens' texts joined by one space, specials included.

    The vocabulary names no decoder, so word-end suffixes and byte letters stay as they are.
    """
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            texts = [known.decode(i.as_py() or b"") for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                ["doc_id", "ids", "text"],
            )

    send_small_batches(encoded.sparkSession)
    source = encoded.select("doc_id", "ids")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids binary, text string")
