"""Language model with hidden states, trained by Baum-Welch over all partitions.

A word's symbol is the hash of its ending. In each hidden state the model draws a
symbol, and then one of the words with that symbol by their smoothed corpus
counts. Unseen words share one place per symbol. The table of states and
symbols has a fixed size; the word counts grow with the corpus and stay
distributed: every block of documents is joined with the counts of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khohang.llm.words import mix, words_of

STATES, SYMBOLS = 8, 4096
ROUNDS = 8
#: Training sequences are cut into segments of this many symbols.
SEGMENT = 32
#: Bytes of text that are scored together.
BLOCK_BYTES = 8 << 20
SMOOTHING = 0.1
#: The end of a text is a word of its own with a symbol of its own; the last symbol fills up short segments.
_END_WORD, _END, _GAP = np.uint64(0x0E0D), SYMBOLS, SYMBOLS + 1


class Chain(NamedTuple):
    """Start, transition and emission probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and symbols with one end after each text, and where texts begin."""
    words = words_of(texts)
    symbols = (mix(words.endings.astype(np.uint64) + np.uint64(1)) % np.uint64(SYMBOLS)).astype(np.int16)
    stops = words.begin[1:]
    return np.insert(words.hashes, stops, _END_WORD), np.insert(symbols, stops, _END), words.begin + np.arange(len(words.begin))


def first_chain() -> Chain:
    """States that differ at random, so that training can tell them apart."""
    draw = np.random.default_rng(11)
    emits = draw.gamma(1.0, size=(SYMBOLS + 1, STATES)) + 0.1
    moves = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
    return Chain(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0))


def expected_counts(chain: Chain, segments: np.ndarray) -> Chain:
    """Baum-Welch counts of segments (one per row), by scaled forward and backward passes."""
    # States come first, so that every step works on long rows.
    emits = np.ascontiguousarray(np.vstack([chain.emits, np.ones(STATES)]).T, dtype=np.float32)
    moves = chain.moves.astype(np.float32)
    onward = np.ascontiguousarray(moves.T)
    columns = np.ascontiguousarray(segments.T).astype(np.int64)
    length, n = columns.shape
    forward = np.empty((length, STATES, n), dtype=np.float32)
    seen = np.empty((length, STATES, n), dtype=np.float32)
    state = np.repeat(chain.start.astype(np.float32)[:, None], n, axis=1)
    for t in range(length):
        # Emissions divided by the scale serve the backward pass as well.
        np.take(emits, columns[t], axis=1, out=seen[t])
        state = (state if t == 0 else onward @ state) * seen[t]
        scale = 1 / np.maximum(state.sum(axis=0), np.float32(1e-30))
        state = np.multiply(state, scale, out=forward[t])
        seen[t] *= scale
    counts = Chain(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((SYMBOLS + 1, STATES)))
    total = np.zeros((STATES, SYMBOLS + 2))
    backward = np.ones((STATES, n), dtype=np.float32)
    for t in range(length - 1, -1, -1):
        held = forward[t] * backward
        for k in range(STATES):
            total[k] += np.bincount(columns[t], held[k], minlength=SYMBOLS + 2)
        if t == 0:
            counts.start[:] = held.sum(axis=1)
        else:
            ahead = seen[t] * backward
            counts.moves[:] += (forward[t - 1] @ (ahead * (columns[t] != _GAP)).T) * moves
            backward = moves @ ahead
    counts.emits[:] = total[:, : SYMBOLS + 1].T
    return counts


def _segments(docs: DataFrame) -> DataFrame:
    """All texts as rows of symbol segments, packed into bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                _, symbols, begin = _tokens(batch.column(0).slice(k, 1000).to_pylist())
                lengths = np.diff(begin)
                room = -(-lengths // SEGMENT) * SEGMENT
                grid = np.full(int(room.sum()), _GAP, dtype=np.int16)
                shift = np.repeat(np.cumsum(room) - room - begin[:-1], lengths)
                grid[np.arange(len(symbols)) + shift] = symbols
                yield pa.RecordBatch.from_arrays([pa.array([grid.tobytes()], pa.binary())], ["segments"])

    return docs.select("text").mapInArrow(cut, "segments binary")


def train(docs: DataFrame, rounds: int = ROUNDS) -> Chain:
    """Fit the chain to all rows of ``text``; each round adds up the counts of all partitions."""
    segments, chain = _segments(docs).checkpoint(), first_chain()
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(chain)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((SYMBOLS + 2 + STATES, STATES))
            for batch in batches:
                for packed in batch.column(0).to_pylist():
                    grid = np.frombuffer(packed, dtype=np.int16).reshape(-1, SEGMENT)
                    for k in range(0, len(grid), 8192):
                        found = expected_counts(shared.value, grid[k : k + 8192])
                        total += np.vstack([found.emits, found.start, found.moves])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *(pa.array(c) for c in total.T)], ["row", *(f"s{k}" for k in range(STATES))])

        names = [f"s{k}" for k in range(STATES)]
        rows = segments.mapInArrow(count, "row long, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
        total = np.zeros((SYMBOLS + 2 + STATES, STATES))
        total[rows["row"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names], axis=1) if rows.num_rows else 0
        emits, start, moves = total[: SYMBOLS + 1] + 0.01, total[SYMBOLS + 1] + 1, total[SYMBOLS + 2 :] + 1
        chain = Chain(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
        shared.unpersist()
    return chain


def log_likelihoods(chain: Chain, symbols: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """log10 probability of each whole symbol sequence, by the scaled forward recursion."""
    lengths = np.diff(begin)
    order = np.argsort(-lengths, kind="stable")
    first, ordered = begin[:-1][order], lengths[order]
    active = np.searchsorted(-ordered, -np.arange(int(ordered[0]) if len(ordered) else 0), side="left")
    totals = np.zeros(len(lengths))
    state = np.broadcast_to(chain.start, (len(lengths), STATES))
    for t, n in enumerate(active):
        state = (state[:n] if t == 0 else state[:n] @ chain.moves) * chain.emits[symbols[first[:n] + t]]
        scale = state.sum(axis=1)
        totals[:n] += np.log10(scale)
        state = state / scale[:, None]
    result = np.empty(len(lengths))
    result[order] = totals
    return result


def _distinct(texts: list[bytes | None], trains: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts, their symbols, and their counts in training texts."""
    hashes, symbols, begin = _tokens(texts)
    weights = np.repeat(np.array(trains, dtype=np.int64), np.diff(begin))
    words, at, where = np.unique(hashes, return_index=True, return_inverse=True)
    return words.view(np.int64), symbols[at], np.bincount(where, weights, minlength=len(words)).astype(np.int64)


def symbol_totals(docs: DataFrame) -> DataFrame:
    """Tokens and kinds of words per symbol, over all rows of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _distinct(batch.column(0).to_pylist(), [True] * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "symbol", "n"])

    words = docs.select("text").mapInArrow(count, "word long, symbol short, n long").groupBy("word", "symbol").agg(F.sum("n").alias("n"))
    return words.groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))


def word_table(docs: DataFrame) -> DataFrame:
    """Per block, every distinct word with its count in training texts.

    ``docs`` has block, text and trains, and is already dealt by block.
    """

    def collect(table: pa.Table) -> pa.Table:
        words, _, n = _distinct(table["text"].to_pylist(), table["trains"].to_pylist())
        return pa.table({"block": pa.array(np.full(len(words), table["block"][0].as_py()), pa.int32()), "word": words, "n": n})

    return docs.groupBy("block").applyInArrow(collect, "block int, word long, n long")


def text_scores(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows where ``trains`` is true and score every whole text.

    Returns one row per input row: the id column, ``trains``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed unigram log10 probability) and ``score`` (log10
    probability under the model). Null texts count as empty: one end token. With
    nothing to train on, all tokens are unseen.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    chain = train(rows.where("trains"), rounds)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int")).repartition(parts, "block")
    table = word_table(dealt)

    by_symbol = symbol_totals(rows.where("trains")).toArrow()
    tokens, kinds = (int(sum(by_symbol[c].to_pylist())) for c in ("n", "kinds"))
    shares = np.full(SYMBOLS + 1, SMOOTHING)
    shares[by_symbol["symbol"].to_numpy()] += by_symbol["n"].to_numpy() + SMOOTHING * by_symbol["kinds"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((chain, np.log10(shares)))
    base = float(np.log10(tokens + SMOOTHING * (kinds + 1)))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        known, log_shares = shared.value
        hashes, symbols, begin = _tokens(texts["text"].to_pylist())
        words = counts["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        seen = counts["total"].to_numpy()[order][np.searchsorted(words[order], hashes)]
        add = lambda values: np.add.reduceat(values, begin[:-1])
        weight = add(np.log10(seen + SMOOTHING))
        return pa.table({
            "id": texts["id"],
            "trains": texts["trains"],
            "n_tokens": np.diff(begin),
            "n_known": add((seen > 0).astype(np.int64)),
            "base_score": weight - np.diff(begin) * base,
            "score": log_likelihoods(known, symbols, begin) + weight - add(log_shares[symbols]),
        })

    counted = table.select("block", "word", F.sum("n").over(Window.partitionBy("word")).alias("total"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, trains boolean, n_tokens long, n_known long, base_score double, score double"
    scored = dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long")).withColumnRenamed("id", id_col)
