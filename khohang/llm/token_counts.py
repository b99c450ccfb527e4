"""Token counts with a cache of digests.

A text is known by a digest of its words and of the tokenizer file. Stored
counts are joined by digest, only distinct texts without a stored count are
encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khohang.llm.word_tokens import word_ids


def _version(path: str) -> bytes:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).digest()


def _text_digests(docs: DataFrame, path: str, id_col: str, text_col: str) -> DataFrame:
    version = _version(path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            found = [hashlib.sha256(version + b" ".join(t.split())).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(found, pa.binary())], ["id", "n_bytes", "digest"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(digest, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, digest binary")


def _encode(texts: DataFrame, path: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(path)
        for batch in batches:
            counts = [len(known.text(t)) // 4 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])
        known.forget()

    return texts.mapInArrow(count, "digest binary, n_tokens long")


def token_counts(docs: DataFrame, path: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text by the tokenizers file at ``path``.

    ``cache`` is a Parquet folder of digests and counts, created if it is
    missing; texts counted by an earlier call are not encoded again. Returns one
    row per input row: the id column, ``n_bytes`` and ``n_tokens``. Null texts
    count as empty, with no tokens. Ids may repeat only with equal texts.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], "digest binary, n_tokens long").write.mode("ignore").parquet(cache)
    marked = _text_digests(docs, path, id_col, text_col).checkpoint()
    stored = spark.read.schema("digest binary, n_tokens long").parquet(cache)
    missing = marked.join(stored, "digest", "left_anti").groupBy("digest").agg(F.min("id").alias("id"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    named = texts.join(missing.hint("shuffle_hash"), texts["id"].eqNullSafe(missing["id"])).select("digest", "text")
    _encode(named, path).write.mode("append").parquet(cache)
    counts = spark.read.schema("digest binary, n_tokens long").parquet(cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return marked.join(counts, "digest", "left").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
