"""Slowly changing dimensions computed from a sequence of batches.

Input to both operators is one row per (business key, batch date): the
prepared member as it arrived in that batch. Batches apply in date order, and
a member's batches are few (one per change file that mentions it), so each
window below is partitioned by the business key and stays small.

Type 2 (``history``): a new version starts whenever a tracked attribute
differs from the previous batch's value (NULL equals NULL, after defaults);
the previous version then expires the day before. Type 1 (``state_intervals``):
each batch overwrites the attributes, with per-column exceptions (keep the
old value on NULL, insert-only), and the state is valid until the next batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAR_FUTURE = "9999-12-31"


def _carried(c: str, w: Window) -> Column:
    return F.last(F.col(c), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def history(batches: DataFrame, keys: Sequence[str], tracked: Sequence[str], *,
            defaults: Mapping[str, object] | None = None, carry_nulls: bool = False,
            date_col: str = "batch_date") -> DataFrame:
    """Type-2 versions of each member.

    ``carry_nulls``: an incoming NULL is not a change; the earlier value carries
    forward into the new version. ``defaults`` fill NULL tracked values before
    comparing. Untracked columns keep the values of the batch that created the
    version. Output adds ``effective_date``, ``expiration_date`` and
    ``is_current``; one batch gives at most one version per day.
    """
    keys, tracked = list(keys), list(tracked)
    defaults = dict(defaults or {})
    w = Window.partitionBy(*keys).orderBy(date_col)
    df = batches
    if carry_nulls:
        df = df.withColumns({c: _carried(c, w) for c in tracked})
    if defaults:
        df = df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in df.columns})
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(date_col).over(w).isNull()
    versions = df.withColumn("_new", first | changed).where("_new").drop("_new")
    wv = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(date_col).over(wv)
    return versions.withColumns({
        "effective_date": F.col(date_col),
        "expiration_date": F.date_sub(nxt, 1),
        "is_current": nxt.isNull(),
    })


def state_intervals(batches: DataFrame, keys: Sequence[str], *,
                    keep_on_null: Mapping[str, object] | None = None,
                    insert_only: Mapping[str, object] | None = None,
                    date_col: str = "batch_date") -> DataFrame:
    """Type-1 state of each member after each of its batches.

    ``keep_on_null``: column -> insert default; a NULL keeps the old value.
    ``insert_only``: column -> default; the value of the first batch stays.
    Adds ``first_date`` (first batch), ``valid_from``, ``valid_to`` (day before
    the next batch, NULL for the current state) and ``is_latest``.
    """
    keys = list(keys)
    keep_on_null = dict(keep_on_null or {})
    insert_only = dict(insert_only or {})
    w = Window.partitionBy(*keys).orderBy(date_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {c: F.coalesce(_carried(c, w), F.lit(v)) for c, v in keep_on_null.items()}
    cols.update({c: F.coalesce(F.first(F.col(c)).over(whole), F.lit(v)) for c, v in insert_only.items()})
    nxt = F.lead(date_col).over(w)
    cols.update({
        "first_date": F.min(date_col).over(whole),
        "valid_from": F.col(date_col),
        "valid_to": F.date_sub(nxt, 1),
        "is_latest": nxt.isNull(),
    })
    return batches.withColumns(cols)


def as_of_condition(event_date: Column, valid_from: Column, valid_to: Column) -> Column:
    """``event_date`` falls inside the inclusive interval (open end = NULL)."""
    return (valid_from <= event_date) & (F.coalesce(valid_to, F.lit(FAR_FUTURE).cast("date")) >= event_date)
