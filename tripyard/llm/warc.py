"""WARC archives: write pages with repeated payloads as revisits, and read them in parallel.

Each record is a gzip member of its own.  A reading task gets a byte range, scans
it for the gzip magic, keeps a candidate only if it inflates to a WARC header, and
owns the records that start inside its range, reading past the end for the last.
From one record it goes straight to the next; it scans again only after damage.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.storage import new_name, open_store
from tripyard.session import new_shared_folder

GZIP_MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
RANGE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"

FILES = "path string, n_bytes bigint"
RECORDS = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "payload binary"
)


def page_record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page, or a revisit that keeps only the response's HTTP header."""
    revisit = refers_to is not None
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if revisit:
        header |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": PROFILE}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """Page id, URL, payload size, digest, type, the page referred to, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(PAGE_ID)
        return int(number) if number else None

    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    size = int(_fields(http)["content-length"])
    if fields["warc-type"] == "response":
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    return page("warc-record-id"), fields["warc-target-uri"], size, digest, fields["warc-type"], page("warc-refers-to"), payload


def _inflate(source, at: int, size: int) -> tuple[bytes, int] | None:
    """The WARC record whose gzip member starts at ``at`` and the member's end, or None if none does."""
    inflater, parts, head = zlib.decompressobj(31), [], b""
    while not inflater.eof and at < size:
        packed = source.read_at(min(BLOCK, size - at), at)
        at += len(packed)
        try:
            if len(head) < 5:
                head += inflater.decompress(packed, 5 - len(head))
                if not b"WARC/".startswith(head[:5]):
                    return None
                packed = inflater.unconsumed_tail
                if inflater.eof:
                    break
            parts.append(inflater.decompress(packed))
        except zlib.error:
            return None
    return (head + b"".join(parts), at - len(inflater.unused_data)) if inflater.eof and head == b"WARC/" else None


def _next_magic(source, at: int, end: int) -> int | None:
    """Where the next gzip magic starts in [at, end)."""
    while at < end:
        block = source.read_at(min(BLOCK, end - at) + len(GZIP_MAGIC) - 1, at)
        found = block.find(GZIP_MAGIC)
        if found >= 0:
            return at + found
        at += BLOCK
    return None


def records_in_range(source, start: int, end: int) -> Iterator[bytes]:
    """The records that start in [start, end)."""
    size = source.size()
    at: int | None = start
    while at is not None and at < end:
        member = _inflate(source, at, size) if source.read_at(3, at) == GZIP_MAGIC else None
        if member:
            record, at = member
            yield record
        else:
            at = _next_magic(source, at + 1, end)


def with_originals(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add ``original``: the largest page_id with an equal payload, where it is another page's."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(F.length(payload) >= min_payload_bytes, F.sha1(payload))
    shared = (
        pages.select("page_id", digest.alias("digest"))
        .where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = pages.select("page_id", "url", "html", digest.alias("digest")).join(shared, "digest", "left")
    return joined.withColumn("original", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")))


def write_archives(pages: DataFrame, folder: str, min_payload_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) as archives; returns one row per archive.

    A NULL html is an empty payload, a NULL url an empty one; control characters
    and spaces in a URL are percent-encoded.  Rows that repeat the largest page_id
    of a payload are all responses, and so are pages without an id among themselves.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        path = new_name(folder, TaskContext.get().partitionId(), ".warc.gz")
        store, name = open_store(path)
        store.create_dir(os.path.dirname(name), recursive=True)
        n_bytes = 0
        with store.open_output_stream(name, compression=None) as out:
            batch: pd.DataFrame | None = first
            while batch is not None:
                for page_id, url, html, original in batch.itertuples(index=False):
                    page_id, original = (int(i) if i else None for i in (page_id, original))
                    payload = (html or "").encode("utf-8", "replace")
                    n_bytes += out.write(gzip_member(page_record(page_id, url or "", payload, original, date)))
                batch = next(batches, None)
        yield pd.DataFrame({"path": [path], "n_bytes": [n_bytes]})

    # Ids travel as text: a column with NULLs would turn them into floating-point numbers.
    rows = with_originals(pages, min_payload_bytes).select(
        F.col("page_id").cast("string"), "url", "html", F.col("original").cast("string")
    )
    rows.mapInPandas(write, FILES).write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema(FILES).parquet(f"{folder}/files")


def read_archives(files: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of archives given as (path, n_bytes), read by byte ranges in parallel."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path, start, end in batch.itertuples(index=False):
                store, name = open_store(path)
                with store.open_input_file(name) as source:
                    rows, held = [], 0
                    for record in records_in_range(source, start, end):
                        row = parse_record(record)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(record) if payloads else 200
                        if held > RANGE_BYTES:
                            yield _frame(rows, columns)
                            rows, held = [], 0
                    yield _frame(rows, columns)

    ranges = files.where("n_bytes > 0").select(
        "path", "n_bytes", F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(range_bytes))).alias("start")
    ).select("path", "start", F.least(F.col("start") + range_bytes, "n_bytes").alias("end"))
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns, dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    files = write_archives(pages, new_shared_folder(spark, "warc"))
    return read_archives(files, payloads=False).drop("payload", "url")
