"""Landed feed tables and their lineage.

Each ``*_feed`` row is one data row of one landed file, every business column
as text. Lineage columns ``source_file``, ``source_row`` and ``loaded_at`` give
file order, and the landing date of ``loaded_at`` is the batch a row belongs
to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from khohang.session import split_long_methods

FEEDS = [
    "tenants", "user_access", "product_feed", "supplier_feed", "store_feed", "customer_feed",
    "employee_feed", "sales_feed", "stock_feed", "purchase_feed", "load_runs", "error_history",
]

# Feeds that grow with volume and are cleansed row by row.
LARGE_FEEDS = {"sales_feed", "stock_feed", "purchase_feed", "customer_feed"}

# Columns that give file order: landing time, then file, then row in file.
FILE_ORDER = ["loaded_at", "source_file", "source_row"]

LINEAGE = ["source_file", "source_row", "loaded_at"]


class Feeds:
    """Lazy access to the landed tables under one folder.

    Cleansing is heavy per row. Where feeds land as a few large files, the
    session setting ``khohang.feed.partitions`` deals their rows to that many
    partitions first; unset, they stay as they were read.
    """

    def __init__(self, spark: SparkSession, root: str):
        split_long_methods(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
            parts = int(self.spark.conf.get("khohang.feed.partitions", "0"))
            self._cache[name] = df.repartition(parts) if parts and name in LARGE_FEEDS else df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return self.table(name)
        raise AttributeError(name)


def active_tenants(tenants: DataFrame) -> DataFrame:
    """Tenant ids whose ``is_active`` flag is set (the registry is small and fixed)."""
    return F.broadcast(tenants.where(F.col("is_active")).select("tenant_id").distinct())


def of_active_tenants(feed: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rows of active tenants only, as a broadcast semi-join on the registry."""
    return feed.join(active_tenants(tenants), "tenant_id", "left_semi")


def batch_date(c: str | Column = "loaded_at") -> Column:
    """The batch a landed row belongs to: the date its file landed."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def file_order() -> Column:
    """Sortable struct of file order."""
    return F.struct(*[F.col(c) for c in FILE_ORDER])
