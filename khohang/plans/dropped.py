"""Rows that cleansing drops before the load, counted for the owners of the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khohang.plans import prepare as P
from khohang.sources.feeds import Feeds

#: The feed column at fault for each rule of an entity.
FAULTY_COLUMNS = {
    "sales_feed": {"missing_invoice": "invoice_number", "missing_product": "product_code", "missing_store": "store_code",
                   "missing_date": "sale_date", "non_positive_quantity": "quantity"},
    "stock_feed": {"missing_store": "store_code", "missing_product": "product_code", "missing_date": "snapshot_date",
                   "negative_opening": "opening_qty", "negative_cost": "unit_cost"},
    "purchase_feed": {"missing_order": "order_number", "missing_product": "product_code", "missing_store": "store_code",
                      "missing_date": "purchase_date"},
    "product_feed": {"missing_code": "product_code", "missing_name": "product_name"},
    "supplier_feed": {"missing_code": "supplier_code", "missing_name": "supplier_name"},
    "store_feed": {"missing_code": "store_code", "missing_name": "store_name", "missing_city": "city"},
    "customer_feed": {"missing_code": "customer_code", "missing_name": "full_name", "future_birth_date": "birth_date"},
    "employee_feed": {"missing_code": "employee_code", "missing_name": "full_name"},
}
ANY, READ = "any", "read"


def dropped_rows(conformed: DataFrame, feed: str) -> DataFrame:
    """Dropped rows of one feed per tenant and faulty column, next to all rows read.

    A row with several faults counts under each, and once under ``any``.
    """
    columns = F.create_map(*[F.lit(v) for pair in FAULTY_COLUMNS[feed].items() for v in pair])
    faults = F.transform("failed_rules", lambda rule: columns[rule])
    counted = F.when(F.size("failed_rules") > 0, F.concat(faults, F.array(F.lit(ANY), F.lit(READ)))).otherwise(F.array(F.lit(READ)))
    tenant = F.col("tenant_id") if "tenant_id" in conformed.columns else F.lit("SHARED")
    counts = conformed.select(tenant.alias("tenant_id"), F.explode(counted).alias("rule")).groupBy("tenant_id", "rule").count()
    # A handful of rows per tenant is left here.
    read = F.max(F.when(F.col("rule") == READ, F.col("count"))).over(Window.partitionBy("tenant_id"))
    return counts.withColumn("rows_read", read).where(F.col("rule") != READ).select(
        F.lit(feed).alias("feed"), "tenant_id", "rule", F.col("count").alias("dropped_rows"), "rows_read")


def dropped_row_report(feeds: Feeds, as_of) -> DataFrame:
    """Dropped rows of all eight feeds; shared feeds count under the tenant ``SHARED``."""
    t = feeds.tenants
    conformed = {
        "sales_feed": P.conform_sales(feeds.sales_feed, t),
        "stock_feed": P.conform_stock(feeds.stock_feed, t),
        "purchase_feed": P.conform_purchases(feeds.purchase_feed, t),
        "product_feed": P.conform_products(feeds.product_feed),
        "supplier_feed": P.conform_suppliers(feeds.supplier_feed),
        "store_feed": P.conform_stores(feeds.store_feed, t),
        "customer_feed": P.conform_customers(feeds.customer_feed, t, P.lit_date(as_of)),
        "employee_feed": P.conform_employees(feeds.employee_feed, t, P.lit_date(as_of)),
    }
    return reduce(DataFrame.unionByName, (dropped_rows(df, feed) for feed, df in conformed.items()))
