"""Native cleansing expressions on small rows, odd values included."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from khohang.functions.dates import parse_date, parse_with_format
from khohang.functions.numbers import parse_decimal, parse_money, parse_quantity
from khohang.sources.feeds import Feeds


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r.y for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_parse_numbers(spark):
    vals = [" 2", "1.0", "2.5", "N/A", "-", "abc", None, "-3", "  12.345 "]
    assert _one(spark, vals, parse_decimal)[:3] == [decimal.Decimal("2.000000"), decimal.Decimal("1.000000"),
                                                     decimal.Decimal("2.500000")]
    assert _one(spark, vals, parse_quantity) == [2, 1, 2, 0, 0, 0, 0, 0, 12]
    money = _one(spark, vals, parse_money)
    assert money[7] == decimal.Decimal("0.00") and money[8] == decimal.Decimal("12.35")


def test_cleansing_is_split_into_methods_that_the_jvm_compiles(spark, tmp_path):
    name = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    session.conf.unset(name)
    Feeds(session, str(tmp_path))
    assert int(session.conf.get(name)) <= 8000


def test_usual_dates_are_read_without_a_pattern(spark):
    texts = ["31/12/2023", "02/13/2024", "1-2-2024", "29.2.2023", "2024/2/29", "2024-12-30 00:00:00", "2024-12-30 25:00:00"]
    found = [None if d is None else d.isoformat() for d in _one(spark, texts, parse_date)]
    assert found == ["2023-12-31", "2024-02-13", "2024-02-01", None, "2024-02-29", "2024-12-30", None]
    for fmt in ("d/M/yyyy", "M/d/yyyy", "yyyy-M-d", "yyyy-M-d H:m:s"):
        assert "try_to_timestamp" not in str(parse_with_format(F.col("x"), fmt))
