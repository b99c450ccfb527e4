"""WARC archives of web pages: written by the executors, read back record by record.

Each record is a gzip member of its own. The reader works through a file in
order: it inflates one member at a time, takes as many bytes as the record's
headers announce, and verifies the payload's digest. Pages with equal payloads
are stored once; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHUNK = 1 << 16
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page: int, url: str | None, payload: bytes, digest: str, first: int, date: str) -> bytes:
    """One compressed record of a ``date`` in ISO form: a response, or a revisit if ``first`` is another page."""
    revisit = first != page
    block = _HTTP if revisit else _HTTP + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _RECORD.format(page),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or f"urn:page:{page}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
        "X-Payload-Length": str(len(payload)),
    }
    if revisit:
        headers["WARC-Refers-To"] = _RECORD.format(first)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """Inflate one gzip member after another, reading the file in small steps."""
    rest = stream.read(_CHUNK)
    while rest:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not rest:
                raise ValueError("archive ends inside a record")
            parts.append(inflate.decompress(rest))
            rest = inflate.unused_data if inflate.eof else stream.read(_CHUNK)
        yield b"".join(parts)
        rest = rest or stream.read(_CHUNK)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and payload of every record; an error where framing or digest is wrong.

    The payload is what follows the headers of a web response or request, and the
    whole block of any other record. Only SHA-1 digests of responses are verified.
    """
    for member in _members(stream):
        head, _, body = member.partition(b"\r\n\r\n")
        version, *lines = head.decode(errors="replace").split("\r\n")
        pairs = (line.partition(":") for line in lines)
        headers = {name.strip().lower(): value.strip() for name, _, value in pairs}
        size = int(headers["content-length"])
        if not version.startswith("WARC/") or body[size:] != b"\r\n\r\n":
            raise ValueError("record without its announced length")
        payload = body[:size]
        if headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
        if headers["warc-type"] == "response" and kind.lower() == "sha1" and digest != payload_digest(payload):
            raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
        yield headers, payload


def _row(h: dict[str, str], payload: bytes) -> tuple:
    """One record as a row; archives of other writers have neither page numbers nor the length of what a revisit refers to."""
    page = lambda urn: int(urn[len("<urn:page:") : -1]) if urn.startswith("<urn:page:") else None
    revisit = h["warc-type"] == "revisit"
    size = h.get("x-payload-length", None if revisit else len(payload))
    digest = h.get("warc-payload-digest", "").removeprefix("sha1:") or (None if revisit else payload_digest(payload))
    record = h["warc-record-id"]
    return page(record), h.get("warc-target-uri"), None if size is None else int(size), digest, h["warc-type"], page(h.get("warc-refers-to", "")), payload, record


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all pages into archives under ``folder``, one file per task.

    ``pages`` has page_id, url and html. Of pages with equal payloads of at least
    ``least_bytes`` bytes, the smallest page_id is stored in full. Null html is an
    empty payload; rows without a page_id are left out; of repeated rows of one
    page_id each is written. Returns the ``path`` of each finished file. A
    task writes under a name of its own and renames the file when it is complete,
    so a repeated task leaves no half-written archive in the result.
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [p or b"" for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(payload_digest, payloads), pa.string()), pa.array(map(len, payloads), pa.int64())], ["page_id", "digest", "size"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/{uuid.uuid4().hex}"
        written = 0
        with store.open_output_stream(f"{name}.part", compression=None) as out:
            for batch in batches:
                for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    payload = html or b""
                    out.write(record_bytes(page, url, payload, payload_digest(payload), first, date))
                    written += 1
        store.move(f"{name}.part", f"{name}.warc.gz")
        if written:
            yield pa.RecordBatch.from_pydict({"path": [f"{name}.warc.gz"]})

    rows = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string").cast("binary").alias("html"))
    digests = rows.select("page_id", "html").mapInArrow(digest, "page_id long, digest string, size long").where(F.col("size") >= least_bytes)
    firsts = digests.groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, ["digest", "size"]).where("page_id <> first").select("page_id", "first").distinct()
    told = rows.join(revisits.hint("shuffle_hash"), "page_id", "left").select("page_id", "url", "html", F.coalesce("first", "page_id").alias("first"))
    return told.mapInArrow(write, "path string")


def read_archives(spark: SparkSession, paths: DataFrame, folder: str) -> DataFrame:
    """Read archives record by record; ``paths`` lists files of the store of ``folder``.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload (empty for revisits) and record_id. Records of other writers have no
    page_id and refers_to.
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, record_id string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        shape = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("record_id", pa.string())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for h, payload in read_records(stream):
                        rows.append(_row(h, payload))
                        held += len(payload)
                        if held > 1 << 24 or len(rows) == 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), shape, strict=True)], schema=shape)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), shape, strict=True)], schema=shape)

    return paths.select("path").repartition(max(1, spark.sparkContext.defaultParallelism)).mapInArrow(read, schema)
