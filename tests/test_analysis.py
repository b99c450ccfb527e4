"""Reports with hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from khohang.plans.analysis import bought_together, open_payables, stock_count_breaks

AS_OF = dt.date(2025, 1, 1)


def test_payables_by_days_overdue(spark):
    days = [0, -5, 1, 30, 31, 60, 61, 90, 91, None]
    rows = [("T", "N1", "Pending", Decimal(2**k), None if d is None else AS_OF - dt.timedelta(d)) for k, d in enumerate(days)]
    rows += [("T", "N1", "Paid", Decimal(5000), AS_OF), ("T", None, "Partial", Decimal(7), AS_OF), ("T", "N1", None, Decimal(9), AS_OF)]
    lines = spark.createDataFrame(rows, "tenant_id string, supplier_code string, payment_status string, gross_cost decimal(18,2), due_date date")
    found = {r.supplier_code: [int(v) for v in tuple(r)[2:]] for r in open_payables(lines, AS_OF).collect()}
    assert found == {"N1": [10, 1023, 1 + 2, 4 + 8, 16 + 32, 64 + 128, 256, 512], None: [1, 7, 7, 0, 0, 0, 0, 0]}


def test_breaks_need_a_count_on_the_day_before(spark):
    counts = [(1, 10, 8), (2, 8, -3), (3, 0, 5), (5, 9, 9), (6, 4, 4)]
    rows = [("T", "C", "P", dt.date(2024, 2, d), opening, closing, Decimal("2.50")) for d, opening, closing in counts]
    rows.append(("T", "D", "P", dt.date(2024, 2, 2), 1, 1, Decimal(1)))
    fact = spark.createDataFrame(rows, "tenant_id string, store_code string, product_code string, snapshot_date date, opening_qty int, closing_qty int, unit_cost decimal(18,2)")
    found = [tuple(r)[3:] for r in stock_count_breaks(fact).orderBy("snapshot_date").collect()]
    assert found == [(dt.date(2024, 2, 3), -3, 0, 3, Decimal("7.50")), (dt.date(2024, 2, 6), 9, 4, -5, Decimal("-12.50"))]


def test_pairs_of_products_in_one_basket(spark):
    baskets = {("T", "1"): "abb", ("T", "2"): "abc", ("T", "3"): "a", ("T", "4"): "c", ("U", "1"): "c"}
    rows = [(*key, product, False) for key, products in baskets.items() for product in products] + [("T", "4", "a", True)]
    fact = spark.createDataFrame(rows, "tenant_id string, invoice_number string, product_code string, return_flag boolean")
    found = {(r.tenant_id, r.product_a + r.product_b): tuple(r)[3:] for r in bought_together(fact).collect()}
    assert found == {("T", "ab"): (2, 3, 2, 8 / 6), ("T", "ac"): (1, 3, 2, 4 / 6), ("T", "bc"): (1, 2, 2, 1.0)}
