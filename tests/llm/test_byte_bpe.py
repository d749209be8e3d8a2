"""Byte-level encoding against the tiktoken library, and back."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

from lodgeflow.llm import byte_bpe

TEXTS = [
    "",
    None,
    "Hello world, it's 2024!  Two  spaces\n\n and\tmore \n",
    "é日本語のテキスト — naïve \x00   <|endoftext|> 😀😀",
    "abab" * 300,
    "a" * 1000 + " " * 500,
    "word " * 5000,
]


def test_equals_the_library_and_decodes(spark):
    with open(byte_bpe.default_vocabulary(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "null id", "x")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = byte_bpe.decode(byte_bpe.encode(documents)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "null id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text) and bytes(row.text).decode() == text
    assert byte_bpe.decode(byte_bpe.encode(documents.limit(0))).count() == 0


def test_long_words_go_on_in_further_queries(monkeypatch):
    known = byte_bpe.vocabulary(byte_bpe.default_vocabulary())
    text = "antidisestablishmentarianism" * 9 + " short"
    whole = known.encode([text])
    monkeypatch.setattr(byte_bpe, "LEFT_ROWS", 1)
    known.memo = {}
    assert known.encode([text]) == whole
    tokens = np.frombuffer(whole[0], "<i4")
    assert known.decode(tokens, np.array([len(tokens), 0])) == [text.encode(), b""]
