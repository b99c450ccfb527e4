"""Stable surrogate keys without a single-task global sort.

Rows are ordered by (batch date, hash bucket of the business key, business
key). Because later batches have later dates, rows added by a later load sort
after every existing row, so their keys are above all existing keys, and a
rerun over the same input gives the same keys. The ordinal of a row is

    base + rows in earlier (date, bucket) groups + row number inside its group

The per-group counts form a small table (dates x buckets rows); its running
sum is broadcast back, and each (date, bucket) group is numbered by its own
task. A large first snapshot is therefore spread over ``buckets`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def assign_keys(df: DataFrame, date_col: str, business_key: Sequence[str], key_col: str,
                base: int = 0, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``key_col``: 1-based ordinal in (date, bucket, business key) order plus ``base``.

    ``business_key`` together with ``date_col`` must identify a row. ``base``
    is the largest key already given out, so new rows never reuse a value.
    """
    business_key = list(business_key)
    bucket = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in business_key]), F.lit(buckets))
    tagged = df.withColumn("_kb", bucket.cast("int"))
    counts = tagged.groupBy(date_col, "_kb").agg(F.count(F.lit(1)).alias("_kn"))
    # The count table has at most (distinct dates x buckets) rows.
    running = Window.orderBy(date_col, "_kb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_koff", F.coalesce(F.sum("_kn").over(running), F.lit(0))).drop("_kn")
    inner = Window.partitionBy(date_col, "_kb").orderBy(*business_key)
    numbered = tagged.withColumn("_krn", F.row_number().over(inner))
    out = numbered.join(F.broadcast(offsets), [date_col, "_kb"], "inner")
    out = out.withColumn(key_col, (F.lit(int(base)) + F.col("_koff") + F.col("_krn")).cast("bigint"))
    return out.drop("_kb", "_koff", "_krn")


def extend_keys(existing: DataFrame, new_rows: DataFrame, date_col: str, business_key: Sequence[str],
                key_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keys for rows absent from ``existing``, above every existing key.

    Rows already in ``existing`` keep their key; the result holds both.
    """
    ids = list(business_key) + [date_col]
    fresh = new_rows.join(existing.select(*ids), ids, "left_anti")
    top = existing.agg(F.max(key_col)).collect()[0][0] or 0
    keyed = assign_keys(fresh, date_col, business_key, key_col, base=top, buckets=buckets)
    return existing.unionByName(keyed, allowMissingColumns=True)
