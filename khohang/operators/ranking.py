"""Exact ranks over large groups without sorting a whole group in one task.

A plain window ``percent_rank().over(partitionBy(tenant))`` sorts every
customer of a tenant in a single task. Here the ranked value is first
collapsed to (group, value, count) with a map-side-combined aggregate, so a
value shared by a third of the rows becomes one row. The distinct values are
then cut into ``buckets`` value ranges per group (the cut points come from
``approx_percentile`` and only balance the work; ranks stay exact because
equal values always share a bucket). Each bucket is numbered by its own task
and shifted by the row count of the lower buckets, a table of
(groups x buckets) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def _bucket_of(groups: list[str], df: DataFrame, value: str, buckets: int) -> DataFrame:
    """Add ``_rb``: the value-range bucket of ``value`` within its group."""
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(value, fractions, 1000).alias("_cuts"))
    # One row of cut points per group: bounded by the number of groups.
    out = df.join(F.broadcast(cuts), groups, "inner")
    out = out.withColumn("_rb", F.size(F.filter("_cuts", lambda x: x < F.col(value))))
    return out.drop("_cuts")


def percent_rank(df: DataFrame, groups: Sequence[str], value: str | Column, out_col: str,
                 descending: bool = False, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col`` = (rank - 1) / (n - 1) within ``groups`` (0 when n = 1),
    ties sharing the lowest rank, exactly as SQL ``PERCENT_RANK``."""
    groups = list(groups)
    v = F.col(value) if isinstance(value, str) else value
    ordered = (-v) if descending else v
    tagged = df.withColumn("_rv", ordered)
    distinct = tagged.groupBy(*groups, "_rv").agg(F.count(F.lit(1)).alias("_rn"))
    distinct = _bucket_of(groups, distinct, "_rv", buckets)
    totals = distinct.groupBy(*groups, "_rb").agg(F.sum("_rn").alias("_rt"))
    # (groups x buckets) rows: running totals of lower buckets and group sizes.
    wg = Window.partitionBy(*groups).orderBy("_rb")
    totals = totals.select(
        *groups, "_rb",
        F.coalesce(F.sum("_rt").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_roff"),
        F.sum("_rt").over(Window.partitionBy(*groups)).alias("_rall"),
    )
    wb = Window.partitionBy(*groups, "_rb").orderBy("_rv").rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.withColumn("_rless", F.coalesce(F.sum("_rn").over(wb), F.lit(0)))
    ranked = ranked.join(F.broadcast(totals), groups + ["_rb"], "inner")
    # Exact decimal quotient, so callers can round it half-up.
    pr = F.when(F.col("_rall") <= 1, F.lit(0).cast("decimal(38,18)")).otherwise(
        F.try_divide((F.col("_roff") + F.col("_rless")).cast("decimal(20,0)"),
                     (F.col("_rall") - 1).cast("decimal(20,0)")).cast("decimal(38,18)"))
    ranked = ranked.select(*groups, "_rv", pr.alias(out_col))
    return tagged.join(ranked, groups + ["_rv"], "left").drop("_rv")


def row_number(df: DataFrame, groups: Sequence[str], order: Sequence[Column], lead_value: Column,
               out_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col``: 1-based position within ``groups`` under the total
    order ``order``, whose first key is ``lead_value`` (ascending, numeric)."""
    groups = list(groups)
    tagged = df.withColumn("_rv", lead_value)
    tagged = _bucket_of(groups, tagged, "_rv", buckets)
    totals = tagged.groupBy(*groups, "_rb").agg(F.count(F.lit(1)).alias("_rt"))
    wg = Window.partitionBy(*groups).orderBy("_rb")
    totals = totals.select(
        *groups, "_rb",
        F.coalesce(F.sum("_rt").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_roff"))
    inner = Window.partitionBy(*groups, "_rb").orderBy(*order)
    out = tagged.withColumn("_rrn", F.row_number().over(inner))
    out = out.join(F.broadcast(totals), groups + ["_rb"], "inner")
    return out.withColumn(out_col, (F.col("_roff") + F.col("_rrn")).cast("int")).drop("_rv", "_rb", "_roff", "_rrn")
