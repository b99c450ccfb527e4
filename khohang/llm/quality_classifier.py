"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A text is the set of its character n-grams. Spark counts over all labelled
texts how many of each class hold an n-gram; the log-ratio of these counts
scales the n-gram's indicator. A linear hinge-loss model over the scaled
indicators is then fitted by dual coordinate descent on a bounded sample of the
labelled texts, and its margins become scores between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Three bytes in a row, hashed to this many bits.
BITS = 17
#: Labelled texts that the linear model is fitted on, at most; the n-gram counts use all.
FIT_TEXTS = 6000


class Classifier(NamedTuple):
    """Scaled weight of every n-gram, the ratios used for scaling, and the curve from margin to score."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float


def indicators(text: bytes | None) -> np.ndarray:
    """The distinct hashed n-grams of a whole text, sorted."""
    data = np.frombuffer(b" " + (text or b"") + b" ", dtype=np.uint8).astype(np.uint32)
    grams = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
    held = np.zeros(1 << BITS, dtype=bool)
    held[(grams * np.uint32(2654435769)) >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(held)


def _scale(ratios: np.ndarray, found: np.ndarray) -> float:
    return 1 / max(float(np.linalg.norm(ratios[found])), 1e-9)


def descend(sets: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Fit hinge-loss weights by dual coordinate descent; returns them with the bias."""
    draw = np.random.default_rng(7)
    values = [ratios[s] * _scale(ratios, s) for s in sets]
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(sets))
    share = np.where(signs > 0, np.count_nonzero(signs < 0), np.count_nonzero(signs > 0)) * 2 / max(1, len(signs))
    limits = cost * np.maximum(share, 0.05)
    for _ in range(rounds):
        for i in draw.permutation(len(sets)):
            slack = signs[i] * (weights[sets[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), limits[i])
            step, dual[i] = (new - dual[i]) * signs[i], new
            if step:
                weights[sets[i]] += step * values[i]
                bias += step
    return weights, bias


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic curve through margins and labels by Newton steps."""
    slope, shift = 1.0, 0.0
    design = np.stack([margins, np.ones(len(margins))])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        gradient = design @ (good - p) - 1e-2 * np.array([slope, shift])
        slope, shift = np.array([slope, shift]) + np.linalg.solve((design * (p * (1 - p))) @ design.T + 1e-2 * np.eye(2), gradient)
    return float(slope), float(shift)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Learn from the texts of ``docs`` whose id has a row in ``labels`` with ``good``, 0 or 1.

    Null ids and null labels are left out. Texts move between machines once, for
    the n-gram counts; the sample is drawn by id and finds its texts in place.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    labels = labels.where(F.col(id_col).isNotNull() & F.col("good").isNotNull()).select(F.col(id_col).alias("id"), F.col("good").cast("int").alias("good"))
    labelled = texts.join(labels.hint("shuffle_hash"), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), dtype=np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[int(good == 1)][indicators(text)] += 1
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], ["gram", "bad", "good"])

    counts = labelled.select("text", "good").mapInArrow(count, "gram long, bad long, good long").groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    totals = np.ones((2, 1 << BITS))
    for k, name in enumerate(("bad", "good")):
        totals[k][counts["gram"].to_numpy()] += counts[name].to_numpy()
    ratios = np.log(totals[1] / totals[1].sum()) - np.log(totals[0] / totals[0].sum())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [indicators(t).astype(np.int32).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), batch.column(2)], ["id", "held", "good"])

    # The rarer class gives up to half of the sample. The draw is by a hash of the id, so it is the same in every run.
    sizes = {r["good"]: r["n"] for r in labels.groupBy("good").agg(F.count("*").alias("n")).collect()}
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    wanted = F.lit(False)
    for good, n in sizes.items():
        others = sum(sizes.values()) - n
        wanted |= (F.col("good") == good) & (drawn < int(1_000_000 * min(1.0, max(FIT_TEXTS / 2, FIT_TEXTS - others) / n)))
    # About FIT_TEXTS ids at any size of the tables, so they can go to every machine.
    chosen = F.broadcast(labels.where(wanted).dropDuplicates(["id"]))
    kind = docs.schema[id_col].dataType.simpleString()
    sample = texts.join(chosen, "id").mapInArrow(encode, f"id {kind}, held binary, good int").dropDuplicates(["id"]).toArrow().sort_by("id")
    sets = [np.frombuffer(b, np.int32) for b in sample["held"].to_pylist()]
    good = sample["good"].to_numpy() == 1
    if not len(sets) or good.all() or not good.any():
        return Classifier(np.zeros(1 << BITS, np.float32), ratios.astype(np.float32), 0.0, 0.0, 10.0 if len(sets) and good.all() else -10.0 if len(sets) else 0.0)
    signs = np.where(good, 1.0, -1.0)
    # Margins for the curve come from models that have not seen the text.
    margins = np.zeros(len(sets))
    for half in (0, 1):
        rest = [i for i in range(len(sets)) if i % 2 != half]
        weights, bias = descend([sets[i] for i in rest], signs[rest], ratios)
        for i in range(half, len(sets), 2):
            margins[i] = weights[sets[i]] @ ratios[sets[i]] * _scale(ratios, sets[i]) + bias
    weights, bias = descend(sets, signs, ratios)
    slope, shift = _curve(margins, good.astype(float))
    share = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    drawn_share = good.sum() / max(1, (~good).sum())
    return Classifier((weights * ratios).astype(np.float32), ratios.astype(np.float32), bias, slope, shift + float(np.log(max(share, 1e-6) / drawn_share)))


def quality_scores(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text between 0 and 1; higher means likelier good.

    Returns one row per input row: the id column and ``score``. Null and empty
    texts are scored like a text without n-grams of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores = []
            for text in batch.column(1).to_pylist():
                found = indicators(text)
                margin = float(known.weights[found].sum()) * _scale(known.ratios, found) + known.bias
                scores.append(1 / (1 + np.exp(-np.clip(known.slope * margin + known.shift, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    texts = docs.select(id_col, F.col(text_col).cast("string").cast("binary"))
    return texts.mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
