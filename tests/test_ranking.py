"""The distributed rank operators against Spark's own window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from khohang.operators.ranking import percent_rank, row_number


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holding most rows, small groups, many ties.
        g = "hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 5)}"
        rows.append((g, i, rnd.choice([None, 0, 1, 1, 2, 3, 5, 8, 13, 13, 21, rnd.randint(0, 1000)])))
    rows.append(("single", n, 7))
    return rows


def test_percent_rank_matches_window(spark):
    df = spark.createDataFrame(_rows(1, 600), "g string, id int, v int").where("v is not null")
    for desc in (False, True):
        got = percent_rank(df, ["g"], "v", "pr", descending=desc, buckets=7)
        order = F.col("v").desc() if desc else F.col("v")
        want = df.withColumn("pr_w", F.percent_rank().over(Window.partitionBy("g").orderBy(order)))
        joined = got.join(want, ["g", "id"]).select("pr", "pr_w").collect()
        assert len(joined) == df.count()
        for r in joined:
            assert abs(float(r.pr) - r.pr_w) < 1e-12


def test_percent_rank_single_member_is_zero(spark):
    df = spark.createDataFrame([("a", 1, 5)], "g string, id int, v int")
    assert float(percent_rank(df, ["g"], "v", "pr").first().pr) == 0.0


def test_row_number_matches_window(spark):
    df = spark.createDataFrame(_rows(2, 500), "g string, id int, v int").fillna({"v": -1})
    order = [F.col("v"), F.col("id")]
    got = row_number(df, ["g"], order, F.col("v"), "rn", buckets=5)
    want = df.withColumn("rn_w", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    pairs = got.join(want, ["g", "id"]).select("rn", "rn_w").collect()
    assert len(pairs) == df.count()
    assert all(r.rn == r.rn_w for r in pairs)
