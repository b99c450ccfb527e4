"""Passing rows in and out of Arrow batches without holding many of them at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa

ROWS = 5_000


def single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one; a row may hold a whole file, so only one is turned into Python objects at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few thousand; columns that a row lacks are null."""
    for some in batched(rows, ROWS):
        yield pa.RecordBatch.from_pylist(list(some), schema=schema)
