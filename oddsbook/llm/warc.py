"""Web archives (WARC 1.1): written and read one gzip member per record.

Pages with equal payloads are stored once: the one with the largest id is a
``response`` record, and the others are ``revisit`` records that refer to it
and keep only the HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.llm.files import create, one_task_each, reader
from oddsbook.llm.groups import attach

ARCHIVE_BYTES = 256 << 20  # compressed size at which a new archive starts
CHUNK = 1 << 20
END = b"\r\n\r\n"
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END) + packer.flush()


def read_records(stream) -> Iterator[Record]:
    """Records of an archive, read in order with one record in memory.

    Each gzip member is inflated piece by piece.  Its header gives the length
    of the block, and the member must end right after it.
    """
    data = stream.read(CHUNK)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else stream.read(CHUNK)
        raw = b"".join(parts)
        head, _, rest = raw.partition(END)
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        if not version.startswith("WARC/") or rest[length:] != END:
            raise ValueError("a record does not have the length that its header states")
        yield Record(headers, rest[:length])
        data = data or stream.read(CHUNK)


def with_originals(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Add ``original``: the largest id among equal payloads of at least
    ``min_bytes`` bytes, or null if the page shares its payload with none."""
    rows = pages.withColumn("digest", F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload")))
    shared = (rows.filter(F.col("digest").isNotNull()).groupBy("digest")
              .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1"))
    shared.write.parquet(f"{folder}/shared")
    shared = pages.sparkSession.read.schema(shared.schema).parquet(f"{folder}/shared")
    return attach(rows, shared, "digest", "n", "id").drop("digest")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write a record per page; returns the table of archives ``(path, n_records)``.

    A null page is empty and a null url is ``about:blank``.  Rows repeated
    with the same id and payload each become a response.
    """
    rows = with_originals(pages.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.regexp_replace(F.coalesce(url_col, F.lit("about:blank")), r"\s", "%20").alias("url"),
        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload")), folder, min_bytes)
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        records = size = 0
        for batch in batches:
            for page, url, payload, original in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    (path, out), records, size = create(f"{folder}/archives", ".warc.gz"), 0, 0
                record = page_record(page.as_py(), url.as_py(), payload.as_py(), original.as_py(), written_at)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [records]})

    schema = "path string, n_records bigint"
    rows.mapInArrow(run, schema).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def page_record(page: int | None, url: str, payload: bytes, original: int | None, written_at: str) -> bytes:
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = original is not None and original != page
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{page}>" if page is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": url,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<{PAGE}{original}>", "WARC-Profile": SAME_PAYLOAD}
    return format_record(headers, block)


def _page_of(urn: str | None) -> int | None:
    return int(urn[len(PAGE) + 1:-1]) if urn and urn.startswith(f"<{PAGE}") else None


def _http_length(head: bytes) -> int:
    return next(int(line[15:]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))


RECORDS = ("id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, digest_ok boolean")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives in ``path``.

    ``digest_ok`` tells whether the stored bytes match their digests.  With
    ``with_payload`` the page text is returned too (null for revisits).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with reader(path) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(END)
                        response = headers["WARC-Type"] == "response"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        good = headers["WARC-Block-Digest"] == f"sha1:{sha1_base32(block)}" and (
                            not response or digest == sha1_base32(payload))
                        rows.append((_page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                                     headers["WARC-Type"], _page_of(headers.get("WARC-Refers-To")),
                                     _http_length(http), digest, good,
                                     payload.decode("utf-8", "replace") if response and with_payload else None))
                        held += len(payload) * with_payload
                        if len(rows) >= 5000 or held >= CHUNK * 16:
                            yield _as_batch(rows, with_payload)
                            rows, held = [], 0
                if rows:
                    yield _as_batch(rows, with_payload)

    schema = RECORDS + ", html string" * with_payload
    return one_task_each(archives.select("path")).mapInArrow(run, schema)


def _as_batch(rows: list[tuple], with_payload: bool) -> pa.RecordBatch:
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "digest_ok", "html"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string()]
    n = len(names) - (not with_payload)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows))[:n], types)], names=names[:n])
