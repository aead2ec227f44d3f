"""Write web pages to dictionary-compressed WARC archives and read them back.

Each task builds a Zstandard dictionary from its first records, puts it into a skippable
frame at the head of the archive, and compresses every record on its own with it, so any
record can be read by its offset.  A payload that occurs again is a short ``revisit``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import materialize, new_run_dir

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records that a dictionary is built from, and its size.
TRAINING_BYTES = 2_000_000
DICTIONARY_BYTES = 65_536
#: Uncompressed bytes after which a task begins its next archive.
ARCHIVE_BYTES = 1_000_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WRITTEN = "path string, records long, bytes long"
_READ = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def write_archives(
    pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", revisit_from: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Archive every row of ``pages`` below ``folder`` and return ``(path, records, bytes)`` per archive.

    The payload is the text in UTF-8; a null is empty.  Of pages with equal payloads of
    at least ``revisit_from`` bytes, the one with the largest id is a ``response`` and the
    others are revisits of it; rows that repeat that id are responses, too.  ``folder``
    must be one that every executor reaches.  A task that is run again writes new files;
    only the returned paths count.  Null ids and addresses are left out of the record.
    """
    payload = F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = pages.select(F.col(id_col).cast("long").alias("page_id"), F.sha1(payload).alias("digest")).groupBy("digest").agg(F.max("page_id").alias("first"))
    again = (F.octet_length("payload") >= revisit_from) & (F.col("page_id") < F.col("first"))
    rows = rows.join(first, "digest").withColumn("refers_to", F.when(again | (F.col("page_id").isNull() & F.col("first").isNotNull()), F.col("first")))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (_record(*row, date) for f in frames for row in zip(f["page_id"], f["url"], f["payload"], f["digest"], f["refers_to"]))
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        for record in records:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                n, size = _fill(out, record, records)
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n], "bytes": [size]})

    return materialize(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(write, _WRITTEN), "archives")


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: an HTTP response with its payload, or the head of one that is archived already."""
    revisit = not pd.isna(refers_to)
    payload = bytes(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}"]
    if not pd.isna(url):
        lines.append(f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url)}")
    if not pd.isna(page_id):
        lines.append(f"Page-ID: {int(page_id)}")
    lines.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"Refers-To-Page-ID: {int(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fill(out, record: bytes, records: Iterator[bytes]) -> tuple[int, int]:
    """Write ``record`` and those after it until the archive is full; their number and the bytes written."""
    head, size = [record], len(record)
    while size < TRAINING_BYTES and (record := next(records, None)) is not None:
        head.append(record)
        size += len(record)
    dictionary = _dictionary(head)
    written = 0
    if dictionary:
        packed = dictionary.as_bytes()
        written = out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for record in head:
        written += out.write(compressor.compress(record))
    n = len(head)
    head.clear()
    while size < ARCHIVE_BYTES and (record := next(records, None)) is not None:
        written += out.write(compressor.compress(record))
        n, size = n + 1, size + len(record)
    return n, written


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records share; none where they are too few to learn from."""
    pieces = [s[i : i + 16_384] for s in samples for i in range(0, len(s), 16_384)]
    if len(pieces) < 16:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=256, d=8)
    except zstandard.ZstdError:
        return None


def read_archives(spark: SparkSession, paths: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in ``paths(path)``: id, address, type, digest, payload size, and what a revisit refers to.

    A stored payload is checked against its digest.  ``payload`` is null for revisits, and
    for all records unless ``payloads`` is set.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                rows, size = [], 0
                for row in _records(path, payloads):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if len(rows) == 10_000 or size > 16_000_000:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    return paths.select("path").repartition("path").mapInPandas(read, _READ)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _READ.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def _records(path: str, payloads: bool) -> Iterator[tuple]:
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_stream(name, compression=None) as source:
        head = source.read(8)
        magic, size = struct.unpack("<II", head)
        known = magic == DICTIONARY_FRAME
        dictionary = zstandard.ZstdCompressionDict(source.read(size)) if known else None
        data = source if known else files.open_input_stream(name, compression=None)
        stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(data, read_across_frames=True)
        lines = io.BufferedReader(stream, 1 << 20)
        while lines.readline().startswith(b"WARC/"):
            fields = _fields(lines)
            block = lines.read(int(fields["content-length"]))
            lines.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
            length = len(payload) if kind == "response" else int(re.search(rb"Content-Length: (\d+)", http)[1])
            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged record in {path}: {fields['warc-record-id']}")
            ids = [int(fields[k]) if k in fields else None for k in ("page-id", "refers-to-page-id")]
            yield ids[0], fields.get("warc-target-uri"), kind, digest, length, ids[1], payload if payloads and kind == "response" else None


def _fields(lines) -> dict[str, str]:
    fields = {}
    while (line := lines.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name.lower()] = value
    return fields


def archive_and_read(spark: SparkSession, pages: DataFrame, payloads: bool = True, **options) -> DataFrame:
    """Write ``pages`` to a new folder below the shared one and read all their records back."""
    return read_archives(spark, write_archives(pages, new_run_dir(spark, "warc"), **options), payloads)
