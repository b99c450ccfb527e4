"""Near-duplicate documents by MinHash over word shingles.

1. Every text becomes its set of word shingles, and the minima of many
   universal hash functions over that set. Texts with equal sets are settled
   by one representative.
2. Bands of minima put likely partners into common buckets. Each bucket links
   its members to one of them, so its size never multiplies.
3. Links are confirmed on the full shingle sets. Groups that the star links
   leave in several parts are compared in blocks, so no link between members
   is lost, and pairs exist only inside a task.
4. Confirmed links form connected components; the smallest id stays.

The number and length of the bands follow from the threshold, so that a pair just
at it shares no bucket with a probability below one in a million.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khohang.llm.components import connected_components
from khohang.llm.words import mix, shingle_set, words_of

#: Chance that a pair just at the threshold shares no bucket.
MISSED = 3e-7
#: Minima of a text at most.
MINIMA = 200
#: Shingle sets compared at once in a task.
BLOCK = 256


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and rows for a threshold: the longest bands that miss no more than ``MISSED`` within ``MINIMA`` minima."""
    alike, found = min(percent, 99) / 100, None
    for rows in range(1, MINIMA + 1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-(alike**rows)))
        if found and bands * rows > MINIMA:
            break
        found = bands, rows
    return found


def _minima(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The least value of each hash function a * x + b (mod 2**32) over a set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(keys), 1024):
        values = factors[:, None] * keys[None, k : k + 1024]
        values += terms[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for k in range(0, len(column), 1000):
        hashes, _, begin = words_of(column[k : k + 1000].to_pylist())
        for i in range(len(begin) - 1):
            yield shingle_set(hashes[begin[i] : begin[i + 1]], words)


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int, rows: int) -> DataFrame:
    """Per row: id, size and digest of the shingle set, and its band hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(20240229)
        factors = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
        terms = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
        for batch in batches:
            sizes, digests, minima = [], [], []
            for found in _sets(batch.column(1), words):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                minima.append(_minima(found, factors, terms))
            grid = np.array(minima, dtype=np.uint64).reshape(-1, bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), grid.shape[:2])
            for r in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grid[:, :, r])
            flat = pa.array(keys.reshape(-1).view(np.int64))
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, flat)],
                ["id", "n_shingles", "digest", "bands"],
            )

    rows_in = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows_in.mapInArrow(sign, "id long, n_shingles long, digest binary, bands array<long>")


def _shingle_table(docs: DataFrame, id_col: str, text_col: str, words: int, wanted: DataFrame) -> DataFrame:
    """Full shingle sets, as bytes, of the wanted ids."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                sets = pa.array([s.tobytes() for s in _sets(part.column(1), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), sets], ["id", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.join(wanted.hint("shuffle_hash"), "id", "left_semi").mapInArrow(build, "id long, shingles binary")


def confirmed_links(requests: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare, within each (room, block), the askers' sets with all others' sets.

    ``requests`` has id, room, block and asks. Sets are close if they share at
    least ``percent`` hundredths of their union. Returns ``a`` and ``b``: links
    that join just the ids that the close pairs of a block would join, fewer
    than the block has ids.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, nodes = np.unique(table["id"].to_numpy(), return_inverse=True)
        asks = np.array(table["asks"].to_pylist(), dtype=bool)
        found = [np.frombuffer(b, dtype=np.uint64) for b in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in found])
        known, places = np.unique(np.concatenate(found), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        held = np.zeros(len(known), dtype=np.int64)
        group = np.arange(len(ids))
        for i in np.flatnonzero(asks):
            if not group.any():  # all ids are joined already
                break
            mine = places[starts[i] : starts[i] + sizes[i]]
            held[mine] = 1
            shared = np.add.reduceat(held[places], starts)
            held[mine] = 0
            close = 100 * shared >= percent * (sizes + sizes[i] - shared)
            joined = np.unique(group[nodes[close]])
            group[np.isin(group, joined)] = joined[0]
        moved = group != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[group[moved]]})

    return requests.join(sets, "id").groupBy("room", "block").applyInArrow(compare, "a long, b long")


def _star_requests(pairs: DataFrame) -> DataFrame:
    """Each leader meets its members in blocks of bounded size."""
    sizes = pairs.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = pairs.join(sizes, "leader").select(
        "id", F.col("leader").alias("room"), F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("asks")
    )
    leaders = sizes.select(
        F.col("leader").alias("id"), F.col("leader").alias("room"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks")
    )
    return members.unionByName(leaders)


def _rest_requests(parts: DataFrame) -> DataFrame:
    """Blocks that compare what lies outside a cloud's largest part with the whole cloud.

    ``parts`` has id, cloud (ids joined by any bucket) and part (ids joined by
    confirmed links). Clouds of two were compared completely before.
    """
    part_sizes = parts.groupBy("cloud", "part").agg(F.count("*").alias("n"))
    clouds = (
        part_sizes.groupBy("cloud")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_parts"), F.max(F.struct("n", "part")).alias("top"))
        .where("n_parts > 1 AND n > 2")
        .select(
            "cloud",
            F.col("top.part").alias("main"),
            F.ceil(F.col("n") / BLOCK).cast("int").alias("across"),
            F.ceil((F.col("n") - F.col("top.n")) / BLOCK).cast("int").alias("down"),
        )
    )
    members = parts.join(clouds, "cloud")
    row, column = F.pmod(F.xxhash64("id", F.lit(1)), "down"), F.pmod(F.xxhash64("id"), "across")
    rows, columns = F.sequence(F.lit(0), F.col("down") - 1), F.sequence(F.lit(0), F.col("across") - 1)

    def placed(who: DataFrame, blocks: Column, asks: bool) -> DataFrame:
        return who.select("id", F.col("cloud").alias("room"), F.explode(blocks).alias("block"), F.lit(asks).alias("asks"))

    every = placed(members, F.transform(rows, lambda r: (r * F.col("across") + column).cast("int")), False)
    rest = placed(members.where("part <> main"), F.transform(columns, lambda c: (row * F.col("across") + c).cast("int")), True)
    return every.unionByName(rest)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` hundredths.

    Returns one row per input row: the id column (as long), ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (the id is
    that smallest one). Null, empty and blank texts have no shingles, link with
    nothing and are kept. Texts shorter than a shingle are one shingle.
    Repeated rows of one id share its component. Rows without an id keep a null
    component and are kept. Other columns are ignored.
    """
    signed = signatures(docs, id_col, text_col, words, *band_shape(percent)).checkpoint()
    full = signed.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = full.groupBy("digest").agg(F.min("id").alias("first"))
    members = full.join(firsts, "digest")
    buckets = members.where("id = first").select("id", F.explode("bands").alias("bucket")).distinct()
    # The member nearest to the bucket's own random bits leads it, so that buckets of one large group have different leaders.
    leaders = buckets.groupBy("bucket").agg(F.min(F.expr("id ^ bucket")).alias("least"), F.count("*").alias("n")).where("n > 1")
    pairs = (
        buckets.join(leaders, "bucket")
        .select("id", F.expr("least ^ bucket").alias("leader"))
        .where("id <> leader")
        .distinct()
        .checkpoint()
    )
    wanted = pairs.select("id").unionByName(pairs.select(F.col("leader").alias("id"))).distinct()
    sets = _shingle_table(docs, id_col, text_col, words, wanted).dropDuplicates(["id"]).checkpoint()
    links = confirmed_links(_star_requests(pairs), sets, percent).checkpoint()
    parts = connected_components(links).withColumnRenamed("component", "part")
    clouds = connected_components(pairs).withColumnRenamed("component", "cloud")
    placed = clouds.join(parts, "node", "left").select(F.col("node").alias("id"), "cloud", F.coalesce("part", "node").alias("part"))
    more = confirmed_links(_rest_requests(placed), sets, percent).checkpoint()
    # The parts are joined components already; only further links can change them.
    groups = parts if more.isEmpty() else connected_components(parts.toDF("a", "b").unionByName(more)).toDF("node", "part")
    groups = groups.toDF("first", "component")
    component = members.select("id", "first").distinct().join(groups, "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    return signed.join(component, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )
