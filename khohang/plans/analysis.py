"""Reports for buyers and store managers that go back to single lines and counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SUM = "decimal(28,2)"
UNPAID = ["Pending", "Partial", "Overdue"]


def open_payables(purchases: DataFrame, as_of: _dt.date) -> DataFrame:
    """What each tenant owes each supplier, split by days overdue at ``as_of``.

    ``purchases`` are prepared lines, which carry the latest payment status. Part
    payments are not recorded, so an open line owes its whole cost. Lines without
    a supplier form a row with a null code.
    """
    days = F.datediff(F.lit(as_of), "due_date")

    def owed(when: Column | None = None) -> Column:
        amount = F.col("gross_cost") if when is None else F.when(when, F.col("gross_cost"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast(_SUM)

    return purchases.where(F.col("payment_status").isin(UNPAID)).groupBy("tenant_id", "supplier_code").agg(
        F.count(F.lit(1)).alias("open_lines"),
        owed().alias("open_amount"),
        owed(days <= 0).alias("not_due"),
        owed(days.between(1, 30)).alias("overdue_1_30"),
        owed(days.between(31, 60)).alias("overdue_31_60"),
        owed(days.between(61, 90)).alias("overdue_61_90"),
        owed(days > 90).alias("overdue_over_90"),
        owed(days.isNull()).alias("no_due_date"),
    )


def stock_count_breaks(stock_fact: DataFrame) -> DataFrame:
    """Days whose opening stock differs from the closing stock of the day before.

    A day without a count on the day before is no break. Stock that vanished
    overnight has a negative difference.
    """
    # As long as the days that one store has counted one product.
    days = Window.partitionBy("tenant_id", "store_code", "product_code").orderBy("snapshot_date")
    before = stock_fact.withColumns({"_day": F.lag("snapshot_date").over(days), "previous_closing_qty": F.lag("closing_qty").over(days)})
    difference = F.col("opening_qty").cast("bigint") - F.col("previous_closing_qty")
    return before.where((F.datediff("snapshot_date", "_day") == 1) & (difference != 0)).select(
        "tenant_id", "store_code", "product_code", "snapshot_date", "previous_closing_qty", "opening_qty",
        difference.alias("difference_qty"), (difference * F.col("unit_cost")).cast(_SUM).alias("difference_value"),
    )


def bought_together(sales_fact: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than by chance.

    A basket is the set of products of one invoice, without returns. Baskets are
    joined with themselves rather than gathered, so that a very long invoice is
    split like any other skewed key, and pairs are counted before they are shuffled.
    """
    basket = ["tenant_id", "invoice_number"]
    lines = sales_fact.where(~F.col("return_flag")).select(*basket, "product_code").distinct()
    pairs = (
        lines.withColumnRenamed("product_code", "product_a")
        .join(lines.withColumnRenamed("product_code", "product_b"), basket)
        .where("product_a < product_b")
        .groupBy("tenant_id", "product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    )
    single = lines.groupBy("tenant_id", "product_code").agg(F.count(F.lit(1)).alias("n"))
    baskets = lines.select(basket).distinct().groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_all"))
    for side in "ab":
        pairs = pairs.join(single.select("tenant_id", F.col("product_code").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), ["tenant_id", f"product_{side}"])
    lift = F.col("baskets_both").cast("double") * F.col("_all") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(baskets, "tenant_id").select("tenant_id", "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))
