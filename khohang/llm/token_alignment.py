"""Alignment of two tokenizers over a corpus.

Both tokenizers cut a text into tokens; two tokens are linked where their bytes
overlap. How many documents hold a linked pair of ids says how well the ids
translate into each other. The counts of all distinct pairs form one table: a
minimal perfect hash gives each pair its own place in a dense vector, and the
key stored at that place verifies it. Partial vectors are summed in a tree on
the executors. A second pass aligns the documents again, from their stored ids,
and looks their pairs up.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khohang.llm.byte_bpe import SPLIT_PATTERN
from khohang.llm.words import mix

#: Parts of the table of pairs. All pairs with one id of the first tokenizer share a part.
SEGMENTS = 256
#: Pairs looked up at once; a larger table is looked up in several steps, so a worker holds no more than this.
BLOCK_PAIRS = 4_000_000
#: Partial results that one task sums up.
FAN_IN = 64
#: Texts handled at once.
SLICE = 400
#: A word with the spaces before it, which the second tokenizer never joins to the text before them.
WORDS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Letters of the words that a worker keeps encoded.
KEPT_LETTERS = 3_000_000
#: Distinct pairs that a worker counts before it sends them on.
COUNTED = 2_000_000

class Vocabularies:
    """Two tokenizers and the bytes of their tokens."""

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            first = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=first, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = pa.array([bytes([int(t[3:5], 16)]) if self.second.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)], pa.binary())
        if any(re.search(rb"[^ \n][ \n]", t.as_py()) for t in self.second_bytes):
            raise ValueError(f"{pieces} has tokens that go on after a space")
        self.anchor, self.known = len(self.second.encode("x")), {}
        sizes = np.zeros(max(first.values()) + 1, np.int64)
        sizes[list(first.values())] = [len(t) for t in first]
        self.sizes = sizes, pc.binary_length(self.second_bytes).to_numpy()
        #: Types of stored ids: two bytes suffice for most vocabularies.
        self.kinds = tuple("<u2" if len(v) <= 1 << 16 else "<u4" for v in self.sizes)
        #: Text of every id behind each separator that may stand before it.
        self.shown = pa.array([f"{mark}{i}" for mark, v in zip(";,|,", (self.sizes[0], self.sizes[0], *self.sizes[1:] * 2), strict=True) for i in range(len(v))])

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Ids of both tokenizers as integers of ``kinds``; none for a text that is empty or whose bytes the second one changes."""
        chunks = [WORDS.findall(" " + t) if t else [] for t in texts]
        self._learn({c for some in chunks for c in some} - self.known.keys())
        second = [b"".join(map(self.known.__getitem__, some)) for some in chunks]
        if sum(map(len, self.known)) > KEPT_LETTERS:
            self.known.clear()
        ids = np.frombuffer(b"".join(second), self.kinds[1])
        ends = np.cumsum([0] + [len(v) for v in second]) // int(self.kinds[1][-1])
        content = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.second_bytes.take(pa.array(ids))), b"").to_pylist()
        same = [bool(t) and c == b" " + t.encode() for t, c in zip(texts, content, strict=True)]
        first = [self.first.encode_to_numpy(" " + t).astype(self.kinds[0]).tobytes() if s else b"" for t, s in zip(texts, same, strict=True)]
        return first, [v if s else b"" for v, s in zip(second, same, strict=True)]

    def _learn(self, words: set[str]) -> None:
        """Encode new words with the second tokenizer, behind an anchor in place of the space that it puts before each text."""
        new = list(words)
        for word, ids in zip(new, self.second.encode(["x" + w for w in new], num_threads=1), strict=True):
            self.known[word] = np.array(ids[self.anchor :], self.kinds[1]).tobytes()


@functools.cache
def vocabularies(ranks: str, pieces: str) -> Vocabularies:
    """The two tokenizers of a worker process."""
    return Vocabularies(ranks, pieces)


class Alignment(NamedTuple):
    """Some texts, aligned in one go."""

    #: Ids of all texts in a row, and how many each text has.
    ids: tuple[np.ndarray, np.ndarray]
    n: tuple[np.ndarray, np.ndarray]
    #: Linked ids as ``a << 32 | b`` in order, and where each text's links begin, with one entry more than there are texts.
    links: np.ndarray
    begin: np.ndarray
    #: For each link, whether a token of A (1), of B (2) or of both (3) ends with it.
    closed: np.ndarray

    @classmethod
    def of(cls, firsts: list[bytes], seconds: list[bytes], known: Vocabularies) -> Alignment:
        """Lay both rows of tokens over the bytes of the texts.

        Both cover the same bytes, so between two neighbouring token ends of either
        kind lies exactly one pair of overlapping tokens.
        """
        both = tuple(zip((firsts, seconds), known.kinds, strict=True))
        ids = tuple(np.frombuffer(b"".join(v), kind).astype(np.int64) for v, kind in both)
        n = tuple(np.array([len(t) // int(kind[-1]) for t in v], np.int64) for v, kind in both)
        ends = tuple(np.cumsum(s[i]) for s, i in zip(known.sizes, ids, strict=True))
        marks = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, np.uint8)
        marks[ends[0]] = 1
        marks[ends[1]] += 2
        at = np.flatnonzero(marks)
        closed = marks[at].astype(np.int64)
        in_a, in_b = (np.cumsum(side) - side for side in (closed & 1, closed >> 1))
        text_ends = np.concatenate(([0], ends[0]))[np.concatenate(([0], np.cumsum(n[0])))]
        return cls(ids, n, ids[0][in_a] << 32 | ids[1][in_b], np.searchsorted(at, text_ends, "right"), closed)

    def written_groups(self, known: Vocabularies) -> pa.Array:
        """The groups of each text, as in ``a1,a2|b1;a3|b2``."""
        last = np.flatnonzero(self.closed == 3)
        #: Tokens of A and B before each group's end, with a zero in front.
        upto = [np.concatenate(([0], np.cumsum(side)[last])) for side in (self.closed & 1, self.closed >> 1)]
        n_a, n_b = map(len, known.sizes)
        shown = np.empty(sum(map(len, self.ids)), np.int64)
        group_a, group_b = (np.repeat(np.arange(len(last)), np.diff(u)) for u in upto)
        at_a, at_b = np.arange(len(group_a)) + upto[1][group_a], np.arange(len(group_b)) + upto[0][group_b + 1]
        shown[at_a], shown[at_b] = self.ids[0] + n_a, self.ids[1] + 2 * n_a + n_b
        shown[at_a[upto[0][:-1]]] -= n_a
        shown[at_b[upto[1][:-1]]] -= n_b
        ends = np.concatenate(([0], np.cumsum(self.n[0] + self.n[1])))
        rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), known.shown.take(pa.array(shown)))
        return pc.utf8_slice_codeunits(pc.binary_join(rows, ""), 1)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum a value of each link over every text."""
        total = np.concatenate(([0], np.cumsum(values)))[self.begin]
        return total[1:] - total[:-1]


def encoded_texts(docs: DataFrame, paths: tuple[str, str], id_col: str, text_col: str) -> DataFrame:
    """Ids of every text by both tokenizers, as rows of ``id``, ``a`` and ``b``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(*paths)
        for batch in batches:
            for k in range(0, batch.num_rows, SLICE):
                part = batch.slice(k, SLICE)
                found = known.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(v, pa.binary()) for v in found)], ["id", "a", "b"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(encode, f"id {docs.schema[id_col].dataType.simpleString()}, a binary, b binary")


def _aligned(batch: pa.RecordBatch, known: Vocabularies) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Align the rows of a batch, some at a time."""
    for k in range(0, batch.num_rows, SLICE):
        part = batch.slice(k, SLICE)
        yield part, Alignment.of(part.column("a").to_pylist(), part.column("b").to_pylist(), known)


class PerfectHash:
    """Gives each of n known keys its own number below n.

    Keys that are alone at a hashed place of a level stay there, and the others
    go to the next, smaller level. A key's number is how many places before its
    own are taken.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.taken = np.concatenate(levels) if levels else np.zeros(0, bool)
        self.n = int(np.count_nonzero(self.taken))
        self.numbers = np.cumsum(self.taken, dtype=np.int32) - 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build for distinct keys."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = 2 * len(keys) + 1
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; an unknown key gets any number or -1."""
        found, open_, begin = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for k, level in enumerate(self.levels):
            place = self._place(keys[open_], k, len(level))
            hit = level[place]
            found[open_[hit]] = self.numbers[begin + place[hit]]
            open_, begin = open_[~hit], begin + len(level)
        return found

    def packed(self) -> tuple[bytes, bytes]:
        """Sizes of the levels, and their places as bits."""
        return np.array([len(v) for v in self.levels], np.int64).tobytes(), np.packbits(self.taken).tobytes()

    @classmethod
    def unpacked(cls, sizes: bytes, bits: bytes) -> PerfectHash:
        ends = np.cumsum(np.frombuffer(sizes, np.int64))
        taken = np.unpackbits(np.frombuffer(bits, np.uint8), count=int(ends[-1]) if len(ends) else 0).astype(bool)
        return cls(np.split(taken, ends[:-1]) if len(ends) else [])


def _segment(keys: np.ndarray) -> np.ndarray:
    return (mix(keys >> np.uint64(32)) % np.uint64(SEGMENTS)).astype(np.int32)


def counted_pairs(encoded: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """How many texts hold each linked pair, as partial counts.

    Returns rows of ``segment``, ``branch`` (the number of the task), ``pairs`` and
    ``counts`` (both as 64-bit integers).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, branch = vocabularies(*paths), TaskContext.get().partitionId()
        pairs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            home = _segment(pairs)
            order = np.argsort(home, kind="stable")
            used, begin = np.unique(home[order], return_index=True)
            parts = [[p.tobytes() for p in np.split(v[order], begin[1:])] if len(used) else [] for v in (pairs, counts)]
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([branch] * len(used), pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], ["segment", "branch", "pairs", "counts"])

        for batch in batches:
            for _, aligned in _aligned(batch, known):
                # Ids and the number of a text fit one integer, so plain sorts find what is distinct.
                n_a, n_b = map(len, known.sizes)
                text = np.repeat(np.arange(len(aligned.begin) - 1), np.diff(aligned.begin))
                once = np.unique((text * n_a + (aligned.links >> 32)) * n_b + (aligned.links & 0xFFFFFFFF)) % (n_a * n_b)
                some, more = np.unique(once, return_counts=True)
                some = (some // n_b << 32 | some % n_b).astype(np.uint64)
                pairs, home = np.unique(np.concatenate((pairs, some)), return_inverse=True)
                counts = np.bincount(home, np.concatenate((counts, more)), len(pairs)).astype(np.int64)
                if len(pairs) >= COUNTED:
                    yield rows()
                    pairs, counts = pairs[:0], counts[:0]
        yield rows()

    return encoded.mapInArrow(count, "segment int, branch int, pairs binary, counts binary")


def _longs(values: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v, np.int64) for v in values.to_pylist()]


def _one_row(table: pa.Table, named: list[str], **values: bytes) -> pa.Table:
    """The first row's keys with new binary values."""
    return pa.table({k: table[k][:1] for k in named} | {k: pa.array([v], pa.binary()) for k, v in values.items()})


def _in_tree(rows: DataFrame, branches: int, combine: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Combine the rows of each segment, some branches at a time, until one branch is left."""
    while branches > 1:
        joined = rows.withColumn("branch", (F.col("branch") / FAN_IN).cast("int"))
        rows, branches = joined.groupBy("segment", "branch").applyInArrow(combine, rows.schema), -(-branches // FAN_IN)
    return rows


def pair_table(partial: DataFrame) -> DataFrame:
    """Sum the partial counts into one dense vector per segment.

    Returns ``segment``, the perfect hash (``sizes``, ``bits``) and, by the number it
    gives a pair, ``keys`` (the pair), ``counts``, and ``best`` (whether no other
    pair with the same first id has a higher count).
    """

    def distinct(table: pa.Table) -> pa.Table:
        return _one_row(table, ["segment", "branch"], pairs=np.unique(np.concatenate(_longs(table["pairs"]))).tobytes())

    def hashed(table: pa.Table) -> pa.Table:
        sizes, bits = PerfectHash.of(np.unique(np.concatenate(_longs(table["pairs"]))).astype(np.uint64)).packed()
        return _one_row(table, ["segment"], sizes=sizes, bits=bits)

    def dense(partial: pa.Table, hashes: pa.Table) -> pa.Table:
        if not partial.num_rows:
            return _one_row(partial, ["segment", "branch"]).append_column("keys", pa.array([], pa.binary())).append_column("counts", pa.array([], pa.binary()))
        place = PerfectHash.unpacked(hashes["sizes"][0].as_py(), hashes["bits"][0].as_py())
        keys, counts = np.zeros((2, place.n), np.int64)
        for some, more in zip(_longs(partial["pairs"]), _longs(partial["counts"]), strict=True):
            at = place(some.astype(np.uint64))
            keys[at] = some
            counts[at] += more
        return _one_row(partial, ["segment", "branch"], keys=keys.tobytes(), counts=counts.tobytes())

    def added(table: pa.Table) -> pa.Table:
        # Where a partial vector has no pair, its key and count are zero.
        keys, counts = functools.reduce(np.maximum, _longs(table["keys"])), functools.reduce(np.add, _longs(table["counts"]))
        return _one_row(table, ["segment", "branch"], keys=keys.tobytes(), counts=counts.tobytes())

    def ranked(table: pa.Table) -> pa.Table:
        (keys,), (counts,) = _longs(table["keys"]), _longs(table["counts"])
        ids, home = np.unique(keys >> 32, return_inverse=True)
        most = np.zeros(len(ids), np.int64)
        np.maximum.at(most, home, counts)
        return _one_row(table, ["segment"], keys=keys.tobytes(), counts=counts.tobytes(), best=(counts == most[home]).tobytes())

    branches = (partial.agg(F.max("branch")).first()[0] or 0) + 1
    keys = _in_tree(partial.select("segment", "branch", "pairs"), branches, distinct)
    hashes = keys.groupBy("segment").applyInArrow(hashed, "segment int, sizes binary, bits binary").checkpoint()
    # Each first sum gets its own copy of the segment's hash.
    groups = -(-branches // FAN_IN)
    copies = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    first = partial.withColumn("branch", (F.col("branch") / FAN_IN).cast("int")).groupBy("segment", "branch")
    vectors = first.cogroup(copies.groupBy("segment", "branch")).applyInArrow(dense, "segment int, branch int, keys binary, counts binary")
    whole = _in_tree(vectors, groups, added).groupBy("segment").applyInArrow(ranked, "segment int, keys binary, counts binary, best binary")
    return hashes.join(whole, "segment")


class Counts:
    """Some segments of the table of pairs, for looking pairs up."""

    def __init__(self, rows: list[tuple]):
        self.segments = {segment: (PerfectHash.unpacked(sizes, bits), np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int64), np.frombuffer(best, bool)) for segment, sizes, bits, keys, counts, best in rows}

    def __call__(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each linked pair whether it is the best of its first id, and its count; zeros for pairs of other segments."""
        pairs = np.unique(links).astype(np.uint64)
        which = np.searchsorted(pairs.astype(np.int64), links)
        home, is_best, total = _segment(pairs), np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        order = np.argsort(home, kind="stable")
        used, begin = np.unique(home[order], return_index=True)
        for segment, some in zip(used.tolist(), np.split(order, begin[1:]), strict=False):
            if segment in self.segments:
                place, keys, counts, best = self.segments[segment]
                at = place(pairs[some])
                known = keys[at] == pairs[some].astype(np.int64)
                is_best[some], total[some] = best[at] & known, counts[at] * known
        return is_best[which], total[which]


def _blocks(table: DataFrame) -> list[list[int]]:
    """Segments that are looked up together, with a bounded number of pairs."""
    blocks, room = [[]], BLOCK_PAIRS
    for segment, n in table.select("segment", (F.length("keys") / 8).cast("long")).collect():
        if n > room and blocks[-1]:
            blocks.append([])
            room = BLOCK_PAIRS
        blocks[-1].append(segment)
        room -= n
    return blocks


_NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _looked_up(rows: DataFrame, shared: Broadcast, paths: tuple[str, str], last: bool) -> DataFrame:
    """Add what one block of the table says to ``n_best`` and ``count_sum``; the last step replaces the ids by numbers and groups."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = vocabularies(*paths), Counts(shared.value)
        for batch in batches:
            for part, aligned in _aligned(batch, known):
                more = [pc.add(part.column(k), pa.array(aligned.sums(v))) for k, v in zip((3, 4), counts(aligned.links), strict=True)]
                if not last:
                    yield pa.RecordBatch.from_arrays([*part.columns[:3], *more], batch.schema.names)
                    continue
                n_links = np.diff(aligned.begin)
                # Every token end closes one link; a group's end closes a token on both sides.
                numbers = [*aligned.n, aligned.n[0] + aligned.n[1] - n_links, n_links]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, numbers), *more, aligned.written_groups(known)], ["id", *_NUMBERS, "groups"])

    described = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in _NUMBERS)}, `groups` string"
    return rows.mapInArrow(look_up, described if last else rows.schema)


def aligned_texts(docs: DataFrame, ranks: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text and rate the links by the whole corpus.

    ``ranks`` is a rank file of a byte-level vocabulary (A), and ``pieces`` a
    sentencepiece model (B). Both see the text behind one space. Returns the id
    column, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links
    whose pair of ids no other pair with the same A id beats; ``count_sum``, the
    links' counts of documents; and ``groups``, as in ``a1,a2|b1;a3|b2``. A text
    that is null, empty or changed by a tokenizer has zeros and no groups, and
    counts for no pair. Repeated rows each count and each give a row. Other
    columns are ignored.
    """
    paths = ranks, pieces
    encoded = encoded_texts(docs, paths, id_col, text_col).checkpoint()
    table = pair_table(counted_pairs(encoded, paths).checkpoint()).checkpoint()
    rows = encoded.select("id", "a", "b", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    blocks = _blocks(table)
    for k, block in enumerate(blocks):
        part = table.where(F.col("segment").isin(block)).select("segment", "sizes", "bits", "keys", "counts", "best")
        shared = docs.sparkSession.sparkContext.broadcast(list(map(tuple, part.collect())))
        # Steps end in a table, so that no worker holds two blocks at once.
        rows = _looked_up(rows.checkpoint() if k else rows, shared, paths, last=k + 1 == len(blocks))
    return rows.withColumnRenamed("id", id_col)
