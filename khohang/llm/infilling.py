"""Fill-in-the-middle transformation of texts for training.

A text is cut into units (words with the white space before them). Some texts
have a prefix, a middle and a suffix put into another order, each behind its
marker, so that a model learns to fill gaps. Texts leave the cutting step as
pieces of whole units with their place in the output. One shuffle brings the
pieces of a text together and sorts them within their partition, so that a task
streams any text, however long, piece by piece. Sorting the same partition once
more by the original order restores the text.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Markers of the prefix, the middle and the suffix, in the order of the text.
MARKERS = b"<P>", b"<M>", b"<S>"
#: Order of the sections in each form of output.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Bytes of text per piece at most, and pieces sent on at once.
PIECE, BATCH = 8192, 1000

_KEYS = "home long, row long, id {}, n long, form string, prefix_chars long, middle_chars long, "


class Plan(NamedTuple):
    """How one text is transformed."""

    n: int
    form: str
    #: Ends of the prefix and the middle in bytes.
    cuts: tuple[int, int]
    #: Ends of all units in bytes.
    ends: np.ndarray


def unit_ends(text: bytes) -> np.ndarray:
    """Ends of the units: words with the white space before them, and white space at the end of the text."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def planned(doc_id: object, text: bytes, seed: int, fim_percent: int, spm_percent: int) -> Plan:
    """Draw the form and the cuts of a text from a digest of its id."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    ends = unit_ends(text)
    n = len(ends)
    if not text or any(m in text for m in MARKERS) or h3 % 100 >= fim_percent:
        return Plan(n, "plain", (0, 0), ends)
    bounds = np.concatenate(([0], ends))
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    return Plan(n, "spm" if h4 % 100 < spm_percent else "psm", (int(bounds[first]), int(bounds[second])), ends)


def pieces_between(text: bytes, begin: int, end: int, ends: np.ndarray) -> Iterator[bytes]:
    """Cut a section into pieces of whole units; only a longer unit is cut itself, between characters."""
    while end - begin > PIECE:
        stop = int(ends[np.searchsorted(ends, begin + PIECE, "right") - 1]) if ends[0] <= begin + PIECE else 0
        if stop <= begin:
            stop = begin + PIECE
            while text[stop] & 0xC0 == 0x80:
                stop -= 1
        yield text[begin:stop]
        begin = stop
    yield text[begin:end]


def _n_chars(text: bytes) -> int:
    data = np.frombuffer(text, np.uint8)
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def output_pieces(text: bytes, plan: Plan) -> Iterator[bytes]:
    """The transformed text in order; each section begins with its marker."""
    if plan.form == "plain":
        yield from pieces_between(text, 0, len(text), plan.ends)
        return
    bounds = 0, *plan.cuts, len(text)
    for section in FORMS[plan.form]:
        head = MARKERS[section]
        for piece in pieces_between(text, bounds[section], bounds[section + 1], plan.ends):
            yield head + piece
            head = b""


def _batches(rows: Iterator[tuple], kinds: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of bounded size."""
    while held := list(itertools.islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), kinds, strict=True)], names)


def _layout(rows: DataFrame, more: str) -> tuple[list[pa.DataType], list[str], str]:
    """Types, names and schema of a step's result: the columns of every piece, then ``more``."""
    schema = _KEYS.format(rows.schema["id"].dataType.simpleString()) + more
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return fields.types, fields.names, schema


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def infilled_pieces(docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Transform all texts; returns their output in pieces.

    Of a hundred texts, about ``fim_percent`` are rearranged, ``spm_percent`` of
    these with the suffix first. Empty texts and texts that hold a marker stay
    plain; null counts as empty. Columns: ``home`` and ``row`` (which together
    name an input row), ``id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain), ``place`` and ``piece`` (UTF-8). The pieces
    of a row stand together in one partition in the order of ``place``. Rows with
    equal ids are transformed alike but stay separate, and null ids count as one
    id. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for home, row, doc, text in _rows(batches):
                text = text or b""
                plan = planned(doc, text, seed, fim_percent, spm_percent)
                first, second = plan.cuts
                chars = (None, None) if plan.form == "plain" else (_n_chars(text[:first]), _n_chars(text[first:second]))
                for place, piece in enumerate(output_pieces(text, plan)):
                    yield home, row, doc, plan.n, plan.form, *chars, place, piece

        yield from _batches(rows(), kinds, names)

    text = F.col(f"`{text_col}`").cast("string")
    doc = F.col(f"`{id_col}`")
    # The home depends on the row's content alone, so a repeated map task sends its pieces to the same place.
    rows = docs.select(F.xxhash64(doc, text).alias("home"), F.monotonically_increasing_id().alias("row"), doc.alias("id"), text.cast("binary"))
    kinds, names, schema = _layout(rows, "place int, piece binary")
    return rows.mapInArrow(cut, schema).repartition("home").sortWithinPartitions("home", "row", "place")


def _streamed(rows: Iterator[tuple]) -> Iterator[tuple[tuple, bool]]:
    """Each row with whether it is the last one of its text."""
    held = next(rows, None)
    while held is not None:
        after = next(rows, None)
        yield held, after is None or after[:2] != held[:2]
        held = after


def with_output_digest(pieces: DataFrame) -> DataFrame:
    """Digest each transformed text as it streams by, and say where its pieces belong.

    Takes the rows of ``infilled_pieces``. Markers are taken off; ``section`` is 0
    for the prefix (and plain texts), 1 for the middle and 2 for the suffix.
    ``output_sha256`` stands in the last row of each text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            state, section = hashlib.sha256(), 0
            for (*keys, place, piece), last in _streamed(_rows(batches)):
                state.update(piece)
                if keys[4] != "plain" and piece[:3] in MARKERS:
                    section, piece = MARKERS.index(piece[:3]), piece[3:]
                yield *keys, place, piece, section, state.hexdigest() if last else None
                if last:
                    state, section = hashlib.sha256(), 0

        yield from _batches(rows(), kinds, names)

    kinds, names, schema = _layout(pieces, "place int, piece binary, section int, output_sha256 string")
    return pieces.mapInArrow(digest, schema)


def restored(digested: DataFrame) -> DataFrame:
    """Rebuild every text from its output by sorting the pieces back into their first order.

    Takes the rows of ``with_output_digest`` and returns one row per text, with the
    digests of the output and of the restored text. No row leaves its partition.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            state, output = hashlib.sha256(), None
            for (*keys, _, piece, _, found), last in _streamed(_rows(batches)):
                state.update(piece)
                output = found or output
                if last:
                    yield *keys, output, state.hexdigest()
                    state, output = hashlib.sha256(), None

        yield from _batches(rows(), kinds, names)

    kinds, names, schema = _layout(digested, "output_sha256 string, restored_sha256 string")
    return digested.sortWithinPartitions("home", "row", "section", "place").mapInArrow(digest, schema)
