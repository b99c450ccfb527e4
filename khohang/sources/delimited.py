"""Delimited files of unknown encoding, delimiter and header names.

Files are decoded on the executors, one at a time, from a table that holds each
file's bytes. Quoted values may hold delimiters and line breaks, so a file is
the smallest unit that can be read on its own.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khohang.sources.arrow import in_batches, single_rows
from khohang.sources.headers import DEFAULTS, FEED_OF_FOLDER, HEADERS, missing_columns, named_columns

#: Tried in this order; the first that splits the header is taken.
DELIMITERS = [",", ";", "\t", "|"]
LONGEST_VALUE = 2**31 - 1


def decoded(content: bytes) -> str:
    """The text of a file: UTF-8 with or without a mark, else Latin-1, which fits any bytes."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("iso-8859-1")


def records(text: str, delimiter: str) -> Iterator[tuple[list[str], str]]:
    """Every record of a text as its values and its raw lines, without blank lines."""
    held: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.StringIO(text, newline=""):
            held.append(line)
            yield line

    csv.field_size_limit(LONGEST_VALUE)
    for values in csv.reader(lines(), delimiter=delimiter):
        if len(values) > 1 or "".join(values).strip():
            yield values, "".join(held).rstrip("\r\n")
        held.clear()


def opened(content: bytes) -> tuple[list[str], Iterator[tuple[list[str], str]]]:
    """The header of a file and its data records; a file without any text has no header."""
    text = decoded(content)
    heads = {d: next(records(text, d), ([], ""))[0] for d in DELIMITERS}
    delimiter = next((d for d in DELIMITERS if len(heads[d]) > 1), DELIMITERS[0])
    rows = records(text, delimiter)
    next(rows, None)
    return heads[delimiter], rows


def conformed(feed: str, places: dict[str, int], values: list[str]) -> dict[str, str | None]:
    """The feed's columns of one record: trimmed text, null where empty or cut off, defaults for absent columns."""
    return DEFAULTS[feed] | {c: (values[p].strip() or None) if p < len(values) else None for c, p in places.items()}


def file_rows(feed: str | None, content: bytes) -> Iterator[dict]:
    """All data rows of one file, good and bad; a row 0 stands for a file that has none to give."""
    header, rows = opened(content)
    if not header or feed is None:
        yield {"source_row": 0, "problem": "no header" if not header else "unknown kind of file"}
        return
    places = named_columns(feed, dict(enumerate(header)))
    missing = missing_columns(feed, places)
    if missing:
        yield {"source_row": 0, "problem": "missing column: " + ", ".join(missing)}
        return
    for number, (values, raw) in enumerate(rows, 1):
        if len(values) > len(header):
            yield {"source_row": number, "problem": f"{len(values)} values for {len(header)} columns", "raw": raw}
        else:
            yield {"source_row": number} | conformed(feed, places, values)


def read_delimited(files: DataFrame) -> DataFrame:
    """Read all product and supplier files of a table (source_file, loaded_at, content).

    The folder of a file tells its kind. Returns one row per data record with the
    columns of both kinds as text. Records with more values than the header has
    are kept aside: ``problem`` says why, ``raw`` holds their text, and their
    columns are null. A file without a header or a required column, or of another
    kind, gives one such row, numbered 0.
    """
    kinds = {folder: FEED_OF_FOLDER[folder] for folder in ("products", "suppliers")}
    supplier = [c for c in HEADERS["supplier_feed"] if c.startswith(("supplier", "contact"))]
    columns = [*HEADERS["product_feed"], *supplier, *(c for c in HEADERS["supplier_feed"] if c not in supplier)]
    text = pa.string()
    schema = pa.schema([("source_file", text), ("source_row", pa.int64()), ("loaded_at", pa.timestamp("us")), *((c, text) for c in [*columns, "problem", "raw"])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in single_rows(batches):
            about = {c: file[c] for c in ("source_file", "loaded_at")}
            yield from in_batches((about | row for row in file_rows(kinds.get(file["folder"]), file["content"] or b"")), schema)

    folder = F.regexp_extract("source_file", "/(products|suppliers)/", 1)
    given = files.select(folder.alias("folder"), "source_file", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "content")
    texts = ", ".join(f"{c} string" for c in [*columns, "problem", "raw"])
    return given.mapInArrow(read, f"source_file string, source_row long, loaded_at timestamp_ntz, {texts}")
