"""Dedup, surrogate keys and slowly changing dimension replay."""

from __future__ import annotations

import datetime as dt

from khohang.operators.dedup import keep_first, keep_last
from khohang.operators.keys import assign_keys, extend_keys
from khohang.operators.scd import history, state_intervals
from khohang.plans.dimensions import product_history


def test_keep_first_and_last_by_file_order(spark):
    rows = [
        ("A", "x", "f1", 1), ("A", "y", "f1", 2), ("A", "z", "f2", 1),
        ("B", "u", "f1", 3), ("B", "u", "f1", 3),  # an exact copy
        (None, "n", "f1", 4),
    ]
    df = spark.createDataFrame(rows, "code string, val string, source_file string, source_row int")
    order = ["source_file", "source_row"]
    first = {r.code: r.val for r in keep_first(df, ["code"], order).collect()}
    last = {r.code: r.val for r in keep_last(df, ["code"], order).collect()}
    assert first == {"A": "x", "B": "u", None: "n"}
    assert last == {"A": "z", "B": "u", None: "n"}


def test_rows_are_sorted_by_a_number_first(spark):
    df = spark.createDataFrame([("A", "x", 1)], "code string, val string, source_row int")
    plan = keep_first(df, ["code"], ["source_row"])._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate(key=[_groupingexpression" in plan


def test_keys_are_unique_stable_and_grow(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = spark.createDataFrame([(f"c{i}", d1) for i in range(50)], "code string, batch_date date")
    keyed = assign_keys(first, "batch_date", ["code"], "k", buckets=4)
    again = assign_keys(first, "batch_date", ["code"], "k", buckets=4)
    a = {r.code: r.k for r in keyed.collect()}
    assert sorted(a.values()) == list(range(1, 51))
    assert a == {r.code: r.k for r in again.collect()}
    later = spark.createDataFrame([(f"c{i}", d2) for i in range(45, 60)], "code string, batch_date date")
    both = extend_keys(keyed, first.unionByName(later), "batch_date", ["code"], "k", buckets=4).collect()
    new = [r.k for r in both if r.batch_date == d2]
    assert len(both) == 65 and min(new) > 50
    assert len({r.k for r in both}) == 65


def test_history_versions_on_change_only(spark):
    d = [dt.date(2024, 1, i) for i in (1, 2, 3, 4)]
    rows = [("P1", "red", d[0]), ("P1", "red", d[1]), ("P1", "blue", d[2]), ("P1", None, d[3]),
            ("P2", "green", d[1])]
    df = spark.createDataFrame(rows, "code string, colour string, batch_date date")
    out = sorted(history(df, ["code"], ["colour"], carry_nulls=True).collect(),
                 key=lambda r: (r.code, r.effective_date))
    assert [(r.code, r.colour, r.effective_date, r.expiration_date, r.is_current) for r in out] == [
        ("P1", "red", d[0], d[1], False),
        ("P1", "blue", d[2], None, True),
        ("P2", "green", d[1], None, True),
    ]


def test_state_intervals_keep_old_value_on_null(spark):
    d = [dt.date(2024, 2, i) for i in (1, 5)]
    rows = [("S1", "Mall", "A", d[0]), ("S1", None, "B", d[1])]
    df = spark.createDataFrame(rows, "code string, kind string, opened string, batch_date date")
    out = sorted(state_intervals(df, ["code"], keep_on_null={"kind": "Retail"},
                                 insert_only={"opened": "?"}).collect(), key=lambda r: r.valid_from)
    assert [(r.kind, r.opened, r.first_date, r.valid_to, r.is_latest) for r in out] == [
        ("Mall", "A", d[0], dt.date(2024, 2, 4), False),
        ("Mall", "A", d[0], None, True),
    ]


def test_keep_valid_equals_filter_then_dedup(spark):
    from pyspark.sql import functions as F

    from khohang.operators.dedup import keep_valid

    rows = [
        ("A", "bad1", "f1", 1, ["missing_date"]), ("A", "ok1", "f1", 2, []), ("A", "ok2", "f2", 1, []),
        ("B", "bad", "f1", 3, ["missing_store"]),  # no valid row: the key disappears
        ("C", "ok", "f1", 4, []), ("C", "ok", "f1", 4, []),
    ]
    df = spark.createDataFrame(rows, "code string, val string, source_file string, source_row int, "
                                     "failed_rules array<string>")
    order = ["source_file", "source_row"]
    for last in (False, True):
        got = {r.code: r.val for r in keep_valid(df, ["code"], last=last, order=order).collect()}
        valid = df.where(F.size("failed_rules") == 0).drop("failed_rules")
        want = {r.code: r.val for r in (keep_last if last else keep_first)(valid, ["code"], order).collect()}
        assert got == want
        assert "B" not in got


def test_members_are_stored_before_their_keys_are_counted(spark):
    """Keys need two passes over the versions, which must not cleanse the feed twice."""
    columns = ["product_code", "product_name", "category", "brand", "subcategory", "unit_cost", "list_price", "sku", "barcode"]
    schema = ", ".join(f"{c} string" for c in columns) + ", source_file string, source_row bigint, loaded_at timestamp_ntz"
    feed = spark.createDataFrame([("P1", "Tea", *[None] * 7, "a.csv", 1, dt.datetime(2024, 1, 1))], schema)
    stored = []

    def keep(df):
        stored.append(df.localCheckpoint())
        return stored[-1]

    assert product_history(feed, keep).count() == 1
    assert len(stored) == 1
