"""Passages that occur more than once in a corpus, found with suffix arrays.

A byte is repeated if it lies in a window of fixed width whose text also starts
somewhere else. Comparing all windows at once would need a suffix array of the
whole corpus. Instead, every window names its anchor, the short gram within it
that hashes lowest, and equal windows name equal anchors. Neighbouring windows
with one anchor form a run. Runs whose anchor occurs once are unique, and equal
runs are repeated as a whole. Where different runs have one anchor, at the ends
of copied passages, one text of each is gathered and put into suffix order: the
previous and the next smaller position of a suffix in that order hold its longest
match further ahead in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khohang.llm.words import mix

#: Bytes of an anchor.
GRAM = 48
#: Bytes whose windows are looked at together.
BLOCK = 1 << 19
#: Rows of a batch that are handled together.
ROWS = 1000
#: Bytes of text put into suffix order at once.
SORTED = 1_000_000
#: With more different runs than this around one anchor, their windows are counted one by one instead.
CROWDED = 3000

_FACTOR = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_PLACE = np.uint64((1 << 20) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Hashes:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _CODES):
        up, self.down = _powers(_FACTOR, len(data) + 1), _powers(pow(_FACTOR, -1, 1 << 64), len(data) + 1)
        self.running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[:-1], out=self.running[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.running[ends] - self.running[starts]) * self.down[starts])


def anchored_runs(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor.

    Returns for each run the number of its text, its start there, its length in
    bytes, and the hashes of its anchor and of itself. Texts shorter than a window have none.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    found: list[tuple[np.ndarray, ...]] = []
    for begin in range(0, len(data) - width + 1, BLOCK):
        part = data[begin : begin + BLOCK + width - 1]
        n, span = len(part) - width + 1, width - GRAM + 1
        hashes = Hashes(part)
        grams = hashes(slice(0, len(part) - GRAM + 1), slice(GRAM, None))
        # The least hash of every window, by minima over ever longer stretches; of equal ones the first counts.
        least, size = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        anchor = (np.minimum(least[:n], least[span - size : span - size + n]) & _PLACE).astype(np.int64)
        inside = np.ones(n, bool)
        for end in ends[np.searchsorted(ends, begin, "right") : np.searchsorted(ends, begin + n + width)] - begin:
            inside[max(0, end - width + 1) : end] = False
        starts = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]))))
        stops = np.append(starts[1:], n)[inside[starts]] + width - 1
        starts = starts[inside[starts]]
        text = np.searchsorted(ends, starts + begin, "right")
        found.append((text, starts + begin - np.concatenate(([0], ends))[text], stops - starts, grams[anchor[starts]], hashes(starts, stops)))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 5


def suffix_order(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all positions by the ``width`` bytes (8 at least) that follow them, then by position.

    Also returns each position's rank, which is equal where these bytes are. The
    ranks of short stretches are joined to those of longer ones. Behind
    the end, zeros follow.
    """
    n, size = len(data), 8
    padded = np.concatenate((data, np.zeros(width + 8, np.uint8)))
    keys = np.zeros(len(padded) - 7, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : len(padded) - 7 + k]
    rank = np.unique(keys, return_inverse=True)[1]
    while size < width:
        # Three ranks fit one integer unless there are very many.
        base = int(rank.max()) + 1
        longer = min(width, size * (3 if base < 1 << 21 else 2))
        middle, last = min(size, longer - size), longer - size
        keys = rank[: len(rank) - last] * base + rank[middle : len(rank) - last + middle]
        if last > middle:
            keys = keys * base + rank[last:]
        rank, size = np.unique(keys, return_inverse=True)[1], longer
    return np.argsort(rank[:n], kind="stable"), rank[:n]


def nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the index of the nearest smaller one before it (or -1) and after it (or the length)."""

    def before(v: np.ndarray) -> np.ndarray:
        at = np.arange(-1, len(v) - 1)
        open_ = np.flatnonzero((at >= 0) & (v[at] > v))
        while len(open_):
            # What lies between is larger than both ends, so a pointer can jump over it.
            at[open_] = at[at[open_]]
            open_ = open_[(at[open_] >= 0) & (v[at[open_]] > v[open_])]
        return at

    return before(values), len(values) - 1 - before(values[::-1])[::-1]


def repeated_windows(texts: list[bytes], width: int) -> np.ndarray:
    """Whether the window at each position of the joined texts also starts elsewhere in them.

    A window has an earlier copy if its longest previous factor reaches the width:
    that factor starts at the previous or next smaller position in suffix order.
    Either of two copies makes the other one repeated.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    order, rank = suffix_order(data, width)
    inside = np.ones(len(data), bool)
    for end in np.cumsum([len(t) for t in texts]).tolist():
        inside[max(0, end - width + 1) : end] = False
    order = order[inside[order]]
    found = np.zeros(len(data), bool)
    for near in nearest_smaller(order):
        has = np.flatnonzero((near >= 0) & (near < len(order)))
        here, there = order[has], order[near[has]]
        same = rank[here] == rank[there]
        found[here[same]] = found[there[same]] = True
    return found


def _stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])).astype(np.int8)))
    return edges[0::2], edges[1::2]


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time."""
    return (batch.slice(k, ROWS) for batch in batches for k in range(0, batch.num_rows, ROWS))


def _anchors(texts: DataFrame, width: int) -> DataFrame:
    """Runs of all texts: key of the text, start, length and both hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            text, *rest = anchored_runs(batch.column(2).to_pylist(), width)
            keys = [batch.column(k).take(pa.array(text)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*keys, *(pa.array(v.astype(np.int64)) for v in rest)], ["k1", "k2", "start", "size", "gram", "run"])

    return texts.select("k1", "k2", "text").mapInArrow(find, "k1 long, k2 long, start long, size long, gram long, run long")


def _run_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cut the wanted runs out of their texts."""
    lists = wanted.groupBy("k1", "k2").agg(F.collect_list(F.struct("gram", "start", "size")).alias("runs"))
    cut = F.transform("runs", lambda r: F.struct(r.gram.alias("gram"), r.start.alias("start"), F.substring("text", r.start.cast("int") + 1, r.size.cast("int")).alias("text")))
    # The id is kept so that this join reads the same shuffled texts as the final one.
    return texts.join(lists, ["k1", "k2"]).select("id", "k1", "k2", F.explode(cut).alias("r")).select("id", "k1", "k2", "r.gram", "r.start", F.col("r.text").alias("text"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by anchor into tables of bounded size that split no anchor."""
    held: list[pa.RecordBatch] = []
    for batch in _sliced(batches):
        grams = batch.column("gram").to_numpy()
        last = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
        if sum(b.nbytes for b in held) >= SORTED and (last or held[-1].column("gram")[-1].as_py() != grams[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _matched_in_order(runs: DataFrame, width: int) -> DataFrame:
    """Repeated stretches of runs, by suffix arrays over all runs with an anchor."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            texts = table["text"].to_pylist()
            begin = np.cumsum([0] + [len(t) for t in texts])
            starts, ends = _stretches(repeated_windows(texts, width))
            home = np.searchsorted(begin, starts, "right") - 1
            shift = table["start"].to_numpy()[home] - begin[home]
            keys = [table[k].to_numpy()[home] for k in ("k1", "k2")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*keys, starts + shift, ends + shift + width - 1))], ["k1", "k2", "start", "end"])

    return runs.repartition("gram").sortWithinPartitions("gram").mapInArrow(match, "k1 long, k2 long, start long, end long")


def _matched_by_count(runs: DataFrame, width: int) -> DataFrame:
    """Repeated windows of runs, by counting each window's two hashes."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k1, k2, start, text in zip(*(batch.column(k).to_pylist() for k in ("k1", "k2", "start", "text")), strict=True):
                data, n = np.frombuffer(text, np.uint8), len(text) - width + 1
                both = [Hashes(data, codes)(slice(0, n), slice(width, None)).astype(np.int64) for codes in (_CODES, mix(_CODES))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*both, np.full(n, k1), np.full(n, k2), np.arange(start, start + n)))], ["w1", "w2", "k1", "k2", "start"])

    each = runs.mapInArrow(windows, "w1 long, w2 long, k1 long, k2 long, start long")
    repeated = each.groupBy("w1", "w2").agg(F.count("*").alias("n")).where("n > 1")
    return each.join(repeated, ["w1", "w2"], "left_semi").select("k1", "k2", "start", (F.col("start") + width).alias("end"))


def repeated_passages(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find and take out all passages of ``width`` bytes or more that occur elsewhere too.

    Texts are taken as UTF-8 bytes; null counts as empty. Every copy goes, the first
    one too, also where copies lie in one text or overlap. Returns one row per input
    row: the id column, ``n_bytes``, ``spans`` (start and end of each stretch taken
    out, in order) and ``rest`` (the remaining bytes). Equal rows are copies of each
    other. Other columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2"), text.cast("binary").alias("text"))
    anchors = _anchors(texts, width)
    shared = anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("run").alias("least"), F.max("run").alias("most")).where("n > 1")
    found = anchors.join(shared.select("gram", (F.col("least") == F.col("most")).alias("alike")).checkpoint(), "gram").checkpoint()
    place = F.struct("k1", "k2", "start", "size")
    runs = found.where("not alike").groupBy("gram", "run").agg(F.count("*").alias("n"), F.min(place).alias("one")).checkpoint()
    crowded = runs.groupBy("gram").count().where(F.col("count") > CROWDED).select("gram").checkpoint()
    copied = found.where("alike").select("k1", "k2", "start", "size").unionByName(
        found.where("not alike").join(runs.where("n > 1"), ["gram", "run"], "left_semi").select("k1", "k2", "start", "size")
    )
    one_each = runs.select("gram", "one.*")
    matched = _matched_in_order(_run_texts(texts, one_each.join(crowded, "gram", "left_anti")), width)
    if not crowded.isEmpty():
        matched = matched.unionByName(_matched_by_count(_run_texts(texts, one_each.join(crowded, "gram", "left_semi")), width))
    every_span = copied.select("k1", "k2", "start", (F.col("start") + F.col("size")).alias("end")).unionByName(matched)
    # Copies of a text share its key and name the same stretches.
    spans = every_span.distinct().groupBy("k1", "k2").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                joined: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in found or []):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], end)
                    else:
                        joined.append([start, end])
                edges = [0, *(k for span in joined for k in span), len(text)]
                rest = b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2], strict=True))
                rows.append((len(text), [{"start": a, "end": b} for a, b in joined], rest))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            kinds = pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["id", "n_bytes", "spans", "rest"])

    kind = docs.schema[id_col].dataType.simpleString()
    every = texts.join(spans, ["k1", "k2"], "left").select("id", "text", "spans")
    return every.mapInArrow(take_out, f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, rest binary").withColumnRenamed("id", id_col)
