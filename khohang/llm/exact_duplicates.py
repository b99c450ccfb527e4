"""Exact duplicates by counting quotient filters and byte verification.

Every partition counts its texts' fingerprints in quotient filters: the high
bits of a fingerprint (the quotient) say where it belongs, and only the sorted
low bits (the remainders) are stored, each with its count. Filters of the same
range of quotients merge without loss by merging their sorted remainders. Only
texts whose fingerprint was counted more than once are then compared by their
bytes; all others are known to be unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A fingerprint has 24 bits of quotient and 32 bits of remainder.
QUOTIENT_BITS, REMAINDER_BITS = 24, 32
#: Quotients are merged in this many ranges (a power of two), so that a range holds about ten million texts of ten billion.
RANGES = 1024

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)


class QuotientFilter:
    """Counts of fingerprints of one range of quotients."""

    def __init__(self, runs: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        #: Remainders per quotient of the range; the remainders in order of quotient, then value; their counts.
        self.runs, self.remainders, self.counts = runs, remainders, counts

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, quotients: int) -> QuotientFilter:
        """Build from fingerprints relative to the range, which may repeat."""
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, np.int64)
        held = ordered[first]
        runs = np.bincount((held >> np.uint64(REMAINDER_BITS)).astype(np.int64), minlength=quotients)
        totals = np.add.reduceat(counts[order], first) if len(first) else np.zeros(0, np.int64)
        return cls(runs.astype(np.uint32), held.astype(np.uint32), totals.astype(np.int64))

    def fingerprints(self) -> np.ndarray:
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return (quotients << np.uint64(REMAINDER_BITS)) | self.remainders.astype(np.uint64)

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]), len(filters[0].runs))

    def packed(self) -> tuple[bytes, bytes, bytes]:
        """Occupied quotients with their run lengths, remainders and counts, as bytes."""
        used = np.flatnonzero(self.runs).astype(np.uint32)
        return np.stack([used, self.runs[used]]).tobytes(), self.remainders.tobytes(), self.counts.tobytes()

    @classmethod
    def unpacked(cls, runs: bytes, remainders: bytes, counts: bytes, quotients: int) -> QuotientFilter:
        used, lengths = np.frombuffer(runs, np.uint32).reshape(2, -1)
        full = np.zeros(quotients, np.uint32)
        full[used] = lengths
        return cls(full, np.frombuffer(remainders, np.uint32), np.frombuffer(counts, np.int64))


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, SHA-256 and fingerprint (part of the SHA-256) of every normalised text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256((t or b"").lower()).digest() for t in batch.column(1).to_pylist()]
            heads = np.frombuffer(b"".join(d[:8] for d in found), dtype=">u8") >> np.uint64(64 - QUOTIENT_BITS - REMAINDER_BITS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), pa.array(heads.astype(np.int64))], ["id", "sha", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(digest, f"id {docs.schema[id_col].dataType.simpleString()}, sha binary, fingerprint long")


def repeated_fingerprints(marked: DataFrame) -> DataFrame:
    """Fingerprints that the merged quotient filters have counted more than once."""
    quotients = (1 << QUOTIENT_BITS) // RANGES
    width = np.uint64(quotients << REMAINDER_BITS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False).astype(np.uint64) for b in batches]
        every = np.sort(np.concatenate(seen)) if seen else np.zeros(0, np.uint64)
        homes = every // width
        rows = []
        for home in np.unique(homes):
            part = every[np.searchsorted(homes, home) : np.searchsorted(homes, home, "right")] % width
            rows.append((int(home), *QuotientFilter.of(part, np.ones(len(part), np.int64), quotients).packed()))
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["home", "runs", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        filters = [QuotientFilter.unpacked(*parts, quotients) for parts in zip(*(table[c].to_pylist() for c in ("runs", "remainders", "counts")), strict=True)]
        whole = QuotientFilter.merged(filters)
        again = whole.fingerprints()[whole.counts > 1] + np.uint64(table["home"][0].as_py()) * width
        return pa.table({"fingerprint": again.astype(np.int64)})

    filters = marked.select("fingerprint").mapInArrow(build, "home int, runs binary, remainders binary, counts binary")
    return filters.groupBy("home").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find texts that are equal after lower-casing A-Z; the largest id stays.

    Returns one row per input row: the id column, ``keep_id``, ``group_size``
    (rows with this text), ``kept`` and ``text_sha256`` (lowercase hex of the
    normalised UTF-8 text). Null texts count as empty and equal each other.
    Repeated rows of the largest id are all marked as kept. A row without an
    id is never kept unless its whole group has none. Other columns are ignored.
    """
    marked = digests(docs, id_col, text_col)
    suspects = marked.join(repeated_fingerprints(marked), "fingerprint", "left_semi").select("id").distinct()
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("same"))
    groups = (
        texts.join(suspects.hint("shuffle_hash"), texts["id"].eqNullSafe(suspects["id"]), "left_semi")
        .groupBy("same")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.unhex(F.sha2(F.col("same").cast("binary"), 256)).alias("sha"), "keep_id", "group_size")
    )
    return marked.join(groups, "sha", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
