"""Counts of dropped rows, on rows worked out by hand."""

from __future__ import annotations

from khohang.plans import prepare as P
from khohang.plans.dropped import dropped_rows


def test_a_row_counts_under_each_fault_and_once_under_any(spark):
    columns = ["tenant_id", "invoice_number", "product_code", "store_code", "sale_date", "quantity"]
    rows = [
        ("A", "I1", "P1", "S1", "01/02/2024", "2"),
        ("A", None, "P1", "S1", "31/02/2024", "2"),
        ("A", "I1", "P1", "S1", "01/02/2024", "0"),
        ("A", "I1", "P1", "S1", "01/02/2024", "0"),
        ("B", "I1", "P1", "S1", "01/02/2024", "1"),
        ("C", None, "P1", "S1", "01/02/2024", "1"),
    ]
    others = ["customer_code", "employee_code", "payment_method", "sales_channel", "sales_group", "line_number", "unit_price", "discount", "is_return", "return_reason", "source_file"]
    schema = ", ".join(f"{c} string" for c in columns + others) + ", source_row long, loaded_at timestamp"
    feed = spark.createDataFrame([r + (None,) * (len(others) + 2) for r in rows], schema)
    tenants = spark.createDataFrame([("A", True), ("B", True), ("C", False)], "tenant_id string, is_active boolean")
    found = sorted(map(tuple, dropped_rows(P.conform_sales(feed, tenants), "sales_feed").collect()))
    assert found == [
        ("sales_feed", "A", "any", 3, 4), ("sales_feed", "A", "invoice_number", 1, 4),
        ("sales_feed", "A", "quantity", 2, 4), ("sales_feed", "A", "sale_date", 1, 4),
    ]
