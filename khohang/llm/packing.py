"""Packing of documents into sequences of a fixed length.

Documents are dealt at random into shards of bounded size, so every shard sees
the same mix of lengths. Within one, long pieces are put in order and cut into
groups of equal cardinality; all lengths of a group are rounded up to its
largest. With so few sizes, the fullest combination can be found exactly and
repeated while its sizes last. The actual pieces then take the places, and
short pieces fill what is left, each where it fits best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khohang.llm.word_tokens import word_ids

#: Pieces packed together in one task.
SHARD = 100_000
#: Sizes that long pieces are rounded to.
GROUPS = 48


def token_pieces(docs: DataFrame, path: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end, step = word_ids(path), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = known.text(text) + end
                rows += [(doc, k // step, k // 4, len(ids[k : k + step]) // 4, zlib.crc32(ids[k : k + step])) for k in range(0, len(ids), step)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["id", "piece", "start", "length", "ids_crc32"])
        known.forget()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(cut, f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size the fullest sequence holds: a bounded knapsack over few sizes."""
    reached: dict[int, tuple[int, int, int]] = {0: (-1, 0, 0)}
    for k, size in enumerate(sizes):
        for total in list(reached) if left[k] else []:
            for n in range(1, min(left[k], (capacity - total) // size) + 1):
                reached.setdefault(total + n * size, (k, n, total))
    counts, total = [0] * len(sizes), max(reached)
    while total:
        k, n, total = reached[total]
        counts[k] += n
    return counts


def pack_lengths(lengths: np.ndarray, capacity: int, groups: int = GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces of the given lengths; returns each one's sequence and offset."""
    order = np.argsort(-lengths, kind="stable")
    n_long = int(np.count_nonzero(lengths > capacity // 8))
    parts = [p.tolist() for p in np.array_split(order[:n_long], groups) if len(p)]
    sizes, left = [int(lengths[p[0]]) for p in parts], [len(p) for p in parts]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []

    def put(i: int, at: int) -> None:
        sequence[i], offset[i] = at, filled[at]
        filled[at] += int(lengths[i])

    while any(left):
        counts = _fullest(sizes, left, capacity)
        for _ in range(min(left[k] // n for k, n in enumerate(counts) if n)):
            filled.append(0)
            for k, n in enumerate(counts):
                for _ in range(n):
                    put(parts[k].pop(), len(filled) - 1)
                left[k] -= n

    # One bit per free length that some sequence has; the lowest bit that is large enough is the best fit.
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    for at, used in enumerate(filled):
        rooms[capacity - used].append(at)
    free = sum(1 << k for k, room in enumerate(rooms) if room)
    for i in order[n_long:].tolist():
        size = int(lengths[i])
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room, at = capacity, len(filled)
            filled.append(0)
        put(i, at)
        rooms[room - size].append(at)
        free |= 1 << (room - size)
    return sequence, offset


def pack_documents(docs: DataFrame, path: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id column, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Only longer documents are cut.
    A null or empty text is one piece that holds the end id alone. Repeated rows
    are packed separately. Other columns are ignored.
    """
    pieces = token_pieces(docs, path, end_id, capacity, id_col, text_col).checkpoint()
    shards = max(1, round(pieces.count() / SHARD))

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(table["length"].to_numpy(), capacity)
        first = table["shard"][0].as_py() << 32
        return table.drop_columns(["shard"]).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(pack, f"{kinds}, sequence_id long, offset long").withColumnRenamed("id", id_col)
