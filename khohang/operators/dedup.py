"""Ordered deduplication: one row per key by file order.

Implemented as an aggregate (``min_by``/``max_by`` over a struct of the row),
not a window: the aggregate combines map-side, so a key that holds a large
share of the rows (re-sent files, exact copies) is reduced before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khohang.sources.feeds import FILE_ORDER


def keep_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER,
                  last: bool = False, prefer: Column | None = None) -> DataFrame:
    """Keep the first (or last) row of each key by ``order``.

    Rows equal in every ``order`` column are copies of one landed row, so
    which of them survives does not matter. With ``prefer`` (a boolean
    column), a key's preferred rows win over the others whatever their
    position, and ``order`` decides among rows of the same preference.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    lead = [] if prefer is None else [(prefer if last else ~prefer).alias("_prefer")]
    ordering = F.struct(*lead, *[F.col(c) for c in order])
    pick = F.max_by(row, ordering) if last else F.min_by(row, ordering)
    # Picking whole rows makes Spark sort by the grouping columns. Led by a hash of the keys, that
    # sort compares numbers; codes that all start alike would be compared text by text.
    out = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def keep_valid(df: DataFrame, keys: Sequence[str], rules_col: str = "failed_rules", last: bool = False,
               order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """The first (or last) row of each key among rows that fail no rule;
    keys with no such row are dropped, and ``rules_col`` is removed.

    Equal to filtering the valid rows and then deduplicating, but the filter
    runs after the aggregate: filtering first would let the optimizer push the
    rule expressions below the cleansing projection, so every parsed value
    would be computed twice.
    """
    valid = F.size(rules_col) == 0
    out = keep_by_order(df, keys, order, last=last, prefer=valid)
    return out.where(F.size(rules_col) == 0).drop(rules_col)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    return keep_by_order(df, keys, order, last=False)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    return keep_by_order(df, keys, order, last=True)
