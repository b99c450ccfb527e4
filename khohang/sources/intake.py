"""Taking in landed files of all kinds as rows of the feeds.

Each file is probed for its headers, and turned away with the reason if it cannot
be read or lacks a required column. The others are staged with the columns of
their feed. All rows of an intake are published in one step, together with one
report row per file, so files are taken in once even if an intake stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khohang.sources import delimited as CSV
from khohang.sources import workbooks as XL
from khohang.sources.arrow import in_batches, single_rows
from khohang.sources.feeds import Feeds, of_active_tenants
from khohang.sources.headers import DEFAULTS, FEED_OF_FOLDER, HEADERS, missing_columns, named_columns
from khohang.sources.published import PublishedTables

SHARED = "SHARED"
LANDED = "landed_rows"

_SCHEMA = (
    "feed string, tenant_id string, source_file string, source_row long, loaded_at timestamp_ntz, "
    "cells map<string,string>, missing_columns array<string>, problem string"
)


def _csv_rows(feed: str, content: bytes) -> Iterator[dict]:
    header, _ = CSV.opened(content)
    if not header:
        yield {"source_row": 0, "problem": "no header"}
        return
    yield {"source_row": 0, "missing_columns": missing_columns(feed, named_columns(feed, dict(enumerate(header))))}
    for row in CSV.file_rows(feed, content):
        number, problem, raw = row.pop("source_row"), row.pop("problem", None), row.pop("raw", None)
        if number:
            yield {"source_row": number, "problem": problem, "cells": [("raw", raw)] if problem else list(row.items())}


def _workbook_rows(feed: str, content: bytes | None, wanted: list[str]) -> Iterator[dict]:
    problem = XL.damage(content, wanted)
    if problem:
        yield {"source_row": 0, "problem": problem}
        return
    header = next((cells for number, cells in XL.sheet_values(content, wanted)[1] if number == 1), {})
    places = named_columns(feed, header)
    missing = missing_columns(feed, places)
    yield {"source_row": 0, "missing_columns": missing}
    if missing:
        return
    for number, cells in XL.sheet_values(content, wanted)[1]:
        if number > 1:
            yield {"source_row": number - 1, "cells": list((DEFAULTS[feed] | {c: cells.get(p) for c, p in places.items()}).items())}


def read_landed(files: DataFrame) -> DataFrame:
    """Rows of landed files (tenant_id, source_file, loaded_at, content, is_workbook) by the columns of their feed.

    Row 0 of a file reports on it: its missing columns, or null and a ``problem``
    if it cannot be read. Data rows follow only where none is missing. Records of
    a text file with too many values have a ``problem`` too, and their text.
    """
    text = pa.string()
    schema = pa.schema([
        ("feed", text), ("tenant_id", text), ("source_file", text), ("source_row", pa.int64()), ("loaded_at", pa.timestamp("us")),
        ("cells", pa.map_(text, text)), ("missing_columns", pa.list_(text)), ("problem", text),
    ])

    def rows_of(file: dict) -> Iterator[dict]:
        feed = FEED_OF_FOLDER.get(file["folder"])
        if feed is None:
            return iter([{"source_row": 0, "problem": "unknown kind of file"}])
        if file["is_workbook"]:
            return _workbook_rows(feed, file["content"], XL.SHEETS.get(file["folder"], []))
        return _csv_rows(feed, file["content"] or b"")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in single_rows(batches):
            about = {c: file[c] for c in ("tenant_id", "source_file", "loaded_at")} | {"feed": FEED_OF_FOLDER.get(file["folder"])}
            yield from in_batches((about | row for row in rows_of(file)), schema)

    folder = F.regexp_extract("source_file", "^/landing/[^/]+/([^/]+)/", 1)
    given = files.select("tenant_id", folder.alias("folder"), "source_file", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "content", "is_workbook")
    return given.mapInArrow(read, _SCHEMA)


def landed_files(delimited: DataFrame, workbooks: DataFrame, tenants: DataFrame) -> DataFrame:
    """Shared text files and the workbooks of active tenants as one table."""
    columns = ["tenant_id", "source_file", "loaded_at", "content"]
    shared = delimited.withColumn("tenant_id", F.lit(SHARED)).select(*columns, F.lit(False).alias("is_workbook"))
    return shared.unionByName(of_active_tenants(workbooks, tenants).select(*columns, F.lit(True).alias("is_workbook")))


def take_in(store: PublishedTables, intake: str, files: DataFrame) -> DataFrame:
    """Stage all files that no earlier intake has seen, and report on every file of the store.

    An intake that stopped can be started again under its name or another.
    """
    seen = store.table(LANDED, before=intake)
    if seen is not None:
        files = files.join(seen.where("source_row = 0").select("source_file"), "source_file", "left_anti")
    store.write(intake, LANDED, read_landed(files), partition_by=("feed", "tenant_id"))
    return file_report(store.table(LANDED))


def file_report(landed: DataFrame) -> DataFrame:
    """One row per file: its feed, whether it was accepted, what it lacks, and how many rows it gave."""
    good = (F.col("source_row") > 0) & F.col("problem").isNull()
    found = landed.groupBy("source_file").agg(
        F.first("feed").alias("feed"), F.first("tenant_id").alias("tenant_id"),
        F.first("missing_columns", ignorenulls=True).alias("missing_columns"), F.count_if(good).alias("rows_staged"),
    )
    accepted = F.coalesce(F.size("missing_columns") == 0, F.lit(False))
    return found.select("source_file", "feed", "tenant_id", accepted.alias("is_accepted"), "missing_columns", "rows_staged")


def set_aside(landed: DataFrame) -> DataFrame:
    """Files that were turned away (row 0) and single records that do not fit, each with the reason."""
    lacking = F.concat(F.lit("missing column: "), F.array_join("missing_columns", ", "))
    reason = F.coalesce("problem", F.when(F.size("missing_columns") > 0, lacking))
    return landed.select("feed", "tenant_id", "source_file", "source_row", reason.alias("reason"), F.col("cells")["raw"].alias("raw")).where("reason IS NOT NULL")


class LandedFeeds(Feeds):
    """Feeds whose rows come from files taken in; the registry and the logs are read from ``root``."""

    def __init__(self, store: PublishedTables, root: str):
        super().__init__(store.spark, root)
        self.store = store

    def table(self, name: str) -> DataFrame:
        if name not in HEADERS:
            return super().table(name)
        rows = self.store.table(LANDED).where((F.col("feed") == name) & (F.col("source_row") > 0) & F.col("problem").isNull())
        tenant = [] if name in ("product_feed", "supplier_feed") else ["tenant_id"]
        return rows.select("source_file", "source_row", "loaded_at", *tenant, *(F.col("cells")[c].alias(c) for c in HEADERS[name]))
