"""Web archives: pages written as WARC 1.1 files, and a sequential reader of such files.

Archives are plain ``.warc.gz`` files with one gzip member per record, written by the tasks into
a folder that all executors share. A task names its file anew at each attempt and reports it in
its result, so files of attempts that failed are never read.

Pages with equal payloads share one full record, that of the largest page id; the others become
``revisit`` records that refer to it and carry the payload's size and digest but not the payload.
Pages must have distinct, non-null ids. A null page is archived as an empty payload, a null
address leaves out the record's target. An empty table writes no file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lodgeflow.llm.batches import record_batches

READ_BYTES = 1 << 16
RECORD_ID = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


class Record(NamedTuple):
    """One record: its WARC headers, the HTTP headers of the page, and the payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def page_of(record_id: str) -> int:
    return int(record_id.strip("<>").removeprefix(RECORD_ID))


def digest(payload: bytes) -> str:
    """A payload's SHA-1 in base32, as digest headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def headers_text(first: str, headers: dict[str, str | None]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def parse_headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode().split("\r\n")[1:]
    return {k: v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The gzip member of one page's record."""
    http = headers_text(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=UTF-8", "Content-Length": str(len(payload))},
    )
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url else None,
        "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if revisit else None,
        "WARC-Profile": IDENTICAL if revisit else None,
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = headers_text("WARC/1.1", headers) + block + b"\r\n\r\n"
    return member.compress(record) + member.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The decompressed gzip members of a file, read piece by piece."""
    pending = file.read(READ_BYTES)
    while pending:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not pending and not (pending := file.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(pending))
            pending = member.unused_data
        yield b"".join(parts)
        pending = pending or file.read(READ_BYTES)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Records in file order; wrong lengths and digests raise ``ValueError``."""
    for member in members(file):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = parse_headers(head)
        length = int(headers["Content-Length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{headers['WARC-Record-ID']}: the block's length is wrong")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("WARC-Block-Digest", block)]
        if headers["WARC-Type"] == "response":
            checks.append(("WARC-Payload-Digest", payload))
        for name, content in checks:
            if headers[name] != "sha1:" + digest(content):
                raise ValueError(f"{headers['WARC-Record-ID']}: {name} does not match")
        yield Record(headers, parse_headers(http), payload)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``, the page whose record holds a repeated payload.

    Only ids and digests are grouped, and only pages that repeat another one are joined back.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    prints = pages.filter(F.octet_length("payload") >= least_bytes).select(
        "page_id", F.sha1("payload").alias("digest")
    )
    held = prints.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = prints.join(held.filter("n > 1"), "digest").filter("page_id != refers_to")
    return pages.join(revisits.select("page_id", "refers_to"), "page_id", "left")


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write each partition as one archive in ``folder``; gives ``path`` and ``n_records``.

    Running the result writes the files, so store it once and read the archives from there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        store, base = FileSystem.from_uri(folder)
        store.create_dir(base)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            row: dict | None = first
            while row is not None:
                out.write(record_bytes(row["page_id"], row["url"], row["payload"], row["refers_to"], date))
                count += 1
                row = next(rows, None)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [count]})

    return records.mapInArrow(run, "path string, n_records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives listed in column ``path``, payload included."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            store, inside = FileSystem.from_uri(path)
            with store.open_input_stream(inside, compression=None) as file:
                for record in read_records(file):
                    refers_to = record.headers.get("WARC-Refers-To")
                    yield {
                        "page_id": page_of(record.headers["WARC-Record-ID"]),
                        "url": record.headers.get("WARC-Target-URI"),
                        "record_type": record.headers["WARC-Type"],
                        "refers_to": page_of(refers_to) if refers_to else None,
                        "payload_bytes": int(record.http["Content-Length"]),
                        "payload_digest": record.headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "payload": record.payload,
                    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(rows(batches), RECORDS, lambda r: 200 + len(r["payload"]))

    return archives.select("path").mapInArrow(run, from_arrow_schema(RECORDS))
