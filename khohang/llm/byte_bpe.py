"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one token that ends its encoding.
The table of these last tokens grows byte by byte: the new last token is the
one vocabulary entry ending there that forms a valid pair with the last token of
the prefix before it. The table can therefore be extended by an append, or cut
at an edit and continued from there, and always gives the exact encoding.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, then runs of letters, of digits and of other characters with one space before, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries kept by each memo of a worker; a full memo starts anew.
KEPT = 400_000
#: First bytes of a piece whose table is kept for other pieces.
SHARED = 5
#: Texts handled at once in a task.
SLICE = 500
_NEVER = 1 << 40


class Vocabulary:
    """Tokens with merge ranks, and which neighbours an encoding can have.

    A token's rank must exceed those of the two tokens it is merged from, as it
    does in every trained vocabulary.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.ids, self.tokens = tokens, dict(map(reversed, tokens.items()))
        self.longest = max(map(len, tokens))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict, dict] = {}, {}

    def halves(self, data: bytes) -> list[bytes]:
        """The two parts whose merge completes a token."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            _, at = min((self.ids.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, data: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (1) end of a token while it is merged.

        Each part comes with the rank of the merge that absorbs it.
        """
        found = self.edges[side].get(data)
        if found is None:
            found = [(data, _NEVER)]
            if len(data) > 1:
                inner = self.edge(self.halves(data)[-side], side)
                found = [*inner[:-1], (inner[-1][0], self.ids[data]), *found]
            self.edges[side][data] = found
        return found

    def neighbours(self, left: int, right: int) -> bool:
        """Whether an encoding can have these two tokens in a row.

        Both are merged side by side in the order of ranks. They stay apart unless
        the parts that meet between them could merge before either is absorbed; of
        equal ranks the merge further left comes first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            ends, starts = self.edge(self.tokens[left], 1), self.edge(self.tokens[right], 0)
            i = j = 0
            known = True
            while True:
                (a, until_a), (b, until_b) = ends[i], starts[j]
                rank = self.ids.get(a + b, _NEVER)
                if rank < until_a and rank <= until_b and rank != _NEVER:
                    known = False
                    break
                if until_a == until_b == _NEVER:
                    break
                if until_a <= until_b:
                    i += 1
                else:
                    j += 1
            if len(self.pairs) >= KEPT:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known


class Prefixes:
    """The last token of every byte prefix of a piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"", begun: Prefixes | None = None):
        self.vocabulary = vocabulary
        self.data, self.last = (begun.data, begun.last.copy()) if begun else (b"", [])
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is known of the old prefixes stays."""
        vocabulary, last = self.vocabulary, self.last
        find, known, neighbours = vocabulary.ids.get, vocabulary.pairs.get, vocabulary.neighbours
        begin = len(self.data)
        data = self.data = self.data + more
        for end in range(begin + 1, len(data) + 1):
            # Only one candidate is valid; most tokens are short, so these are tried first.
            for start in range(end - 1, max(0, end - vocabulary.longest) - 1, -1):
                token = find(data[start:end])
                if token is None:
                    continue
                valid = start == 0 or known((last[start - 1], token))
                if valid or valid is None and neighbours(last[start - 1], token):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Edit bytes; only prefixes that reach past ``start`` are worked out again."""
        rest = self.data[stop:]
        self.data = self.data[:start]
        del self.last[start:]
        self.append(new + rest)

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class _Pieces(dict):
    """Encodings of the pieces met so far, as little-endian 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        #: Tables of the first bytes, which many pieces share.
        self.begun: dict[bytes, Prefixes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
            self.begun.clear()
        data = piece.encode()
        begun = self.begun.get(data[:SHARED])
        if begun is None:
            begun = self.begun[data[:SHARED]] = Prefixes(self.vocabulary, data[:SHARED])
        tokens = Prefixes(self.vocabulary, data[SHARED:], begun).tokens()
        found = self[piece] = struct.pack(f"<{len(tokens)}i", *tokens)
        return found


def _lists(values: list[bytes]) -> pa.ListArray:
    """Rows of 32-bit ids as one list column."""
    ends = np.cumsum([0, *map(len, values)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(values), "<i4")))


class Encoder:
    """Encodes whole texts, each match of the split pattern separately."""

    def __init__(self, tokens: dict[bytes, int]):
        self.vocabulary = Vocabulary(tokens)
        self.pieces = _Pieces(self.vocabulary)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.content = pa.array([self.vocabulary.tokens.get(i) for i in range(max(tokens.values()) + 1)], pa.binary())

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text; null counts as empty."""
        return _lists([b"".join(map(self.pieces.__getitem__, self.split(t or ""))) for t in texts])

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """Bytes of each row of ids."""
        ends = pc.subtract(tokens.offsets, tokens.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.content.take(tokens.flatten())), b"")


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of a rank file (base64 token and rank per line), one per worker."""
    with open(path, "rb") as lines:
        return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id column and ``tokens``, the ids of each whole text.

    Null and empty texts have no tokens. Every input row gives one row, repeated
    rows and null ids included; other columns are dropped.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(path)
        for batch in batches:
            for k in range(0, batch.num_rows, SLICE):
                part = batch.slice(k, SLICE)
                yield pa.RecordBatch.from_arrays([part.column(0), known.encode(part.column(1).to_pylist())], [id_col, "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode, f"`{id_col}` {kind}, tokens array<int>")


def decode_tokens(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``content``, the decoded bytes, to the rows of ``encode_texts``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(path)
        for batch in batches:
            for k in range(0, batch.num_rows, SLICE):
                part = batch.slice(k, SLICE)
                yield pa.RecordBatch.from_arrays([*part.columns, known.decode(part.column(1))], [*batch.schema.names, "content"])

    kind = encoded.schema[0].dataType.simpleString()
    return encoded.mapInArrow(decode, f"`{encoded.columns[0]}` {kind}, tokens array<int>, content binary")
