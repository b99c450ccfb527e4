"""The warehouse as one lazy plan over the landed feeds.

``Warehouse`` wires the jobs together: feeds -> prepared batches -> dimensions
-> facts (with rejects and outcomes) -> marts. Each table is built once per
instance and reused, so a query that needs several of them shares their
scans and shuffles inside one Spark plan. Nothing is computed until an
action runs.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from khohang.plans import dimensions as D
from khohang.plans import facts as FX
from khohang.plans import marts as M
from khohang.plans import prepare as P
from khohang.session import ensure_checkpoint_dir
from khohang.sources.feeds import Feeds

DEFAULT_AS_OF = _dt.date(2025, 1, 1)


class Warehouse:
    """Dimensions, facts and marts derived from one folder of landed feeds.

    With ``keep=True`` (the default) every table is written once, on first
    use, as Parquet files in the folder named by ``spark.checkpoint.dir`` (a
    shared folder on a cluster). Later plans start from those files instead of
    repeating the table's lineage: the rank operators join their input with
    aggregates of itself, so without the cut every downstream plan would copy
    the whole upstream tree several times, and a lost executor would force a
    recompute from the landed feeds. Later plans also read only the columns
    they need, and know each table's size, so that small dimensions are
    broadcast instead of shuffling the facts.

    ``stored_by_caller`` names tables that the caller reads once, to store them
    itself; these are not written here first.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds | str, as_of=DEFAULT_AS_OF,
                 calendar_start: str = D.CALENDAR_START, calendar_end: str = D.CALENDAR_END,
                 keep: bool = True, stored_by_caller: Collection[str] = ()):
        self.spark = spark
        self.feeds = feeds if isinstance(feeds, Feeds) else Feeds(spark, feeds)
        self.as_of = as_of
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.keep = keep
        self.stored_by_caller = stored_by_caller

    def _keep(self, df: DataFrame, name: str | None = None) -> DataFrame:
        if not self.keep or name in self.stored_by_caller:
            return df
        path = os.path.join(ensure_checkpoint_dir(self.spark), f"table-{uuid.uuid4().hex}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # -------------------------------------------------------- dimensions
    @cached_property
    def calendar(self) -> DataFrame:
        return self._keep(D.build_date_dimension(self.spark, self.calendar_start, self.calendar_end))

    @cached_property
    def products(self) -> DataFrame:
        return self._keep(D.product_history(self.feeds.product_feed, self._keep), "products")

    @cached_property
    def customers(self) -> DataFrame:
        return self._keep(D.customer_history(self.feeds.customer_feed, self.feeds.tenants, self.as_of, self._keep), "customers")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self._keep(D.supplier_dimension(self.feeds.supplier_feed, self._keep), "suppliers")

    @cached_property
    def stores(self) -> DataFrame:
        return self._keep(D.store_dimension(self.feeds.store_feed, self.feeds.tenants, self.as_of, self._keep), "stores")

    @cached_property
    def employee_states(self) -> DataFrame:
        states = self._keep(D.employee_states(self.feeds.employee_feed, self.feeds.tenants, self.as_of))
        return self._keep(states.join(D.employee_keys(states), ["tenant_id", "employee_code"], "inner"), "employee_states")

    @cached_property
    def employees(self) -> DataFrame:
        latest = self.employee_states.where("is_latest")
        return latest.select(D.EMPLOYEE_DIMENSION_COLUMNS + ["first_date"])

    # -------------------------------------------------------- facts
    @cached_property
    def sales_outcomes(self) -> DataFrame:
        batches = P.prepare_sales(self.feeds.sales_feed, self.feeds.tenants, per_batch=True)
        return self._keep(FX.sales_outcomes(batches, self.products, self.stores, self.customers, self.employee_states), "sales_outcomes")

    @cached_property
    def sales_fact(self) -> DataFrame:
        # A filter and sums over stored rows: cheaper to repeat for the columns in use than to store again.
        return FX.sales_fact(self.sales_outcomes)

    @cached_property
    def sales_rejects(self) -> DataFrame:
        return FX.sales_rejects(self.sales_outcomes)

    @cached_property
    def purchase_outcomes(self) -> DataFrame:
        batches = P.prepare_purchases(self.feeds.purchase_feed, self.feeds.tenants, per_batch=True)
        return self._keep(FX.purchase_outcomes(batches, self.products, self.suppliers, self.stores), "purchase_outcomes")

    @cached_property
    def purchase_fact(self) -> DataFrame:
        return FX.purchase_fact(self.purchase_outcomes)

    @cached_property
    def purchase_rejects(self) -> DataFrame:
        return FX.purchase_rejects(self.purchase_outcomes)

    @cached_property
    def stock_lookups(self) -> DataFrame:
        batches = P.prepare_stock(self.feeds.stock_feed, self.feeds.tenants, per_batch=True)
        return self._keep(FX.stock_lookups(batches, self.products, self.stores))

    @cached_property
    def stock_fact(self) -> DataFrame:
        return self._keep(FX.stock_fact(self.stock_lookups), "stock_fact")

    @cached_property
    def stock_rejects(self) -> DataFrame:
        return FX.stock_rejects(self.stock_lookups)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return FX.reconciliation(self.sales_outcomes, self.purchase_outcomes)

    # -------------------------------------------------------- marts
    @cached_property
    def sales_summary(self) -> DataFrame:
        return self._keep(M.sales_summary(self.sales_fact, self.products, self.stores), "sales_summary")

    @cached_property
    def stock_alerts(self) -> DataFrame:
        return self._keep(M.stock_alerts(self.stock_fact, self.sales_fact), "stock_alerts")

    @cached_property
    def rfm_base(self) -> DataFrame:
        return self._keep(M.rfm_base(self.sales_fact, self.customers, self.as_of))

    @cached_property
    def rfm_scores(self) -> DataFrame:
        return self._keep(M.rfm_scores(self.rfm_base))

    @cached_property
    def customer_rfm(self) -> DataFrame:
        return self._keep(M.customer_rfm(self.rfm_base, self.rfm_scores), "customer_rfm")

    @cached_property
    def employee_performance(self) -> DataFrame:
        return self._keep(M.employee_performance(self.sales_fact, self.employees), "employee_performance")

    @cached_property
    def purchase_summary(self) -> DataFrame:
        return self._keep(M.purchase_summary(self.purchase_fact, self.products, self.suppliers, self.stores), "purchase_summary")

    def marts(self) -> dict[str, DataFrame]:
        return {
            "sales_summary": self.sales_summary,
            "stock_alerts": self.stock_alerts,
            "customer_rfm": self.customer_rfm,
            "employee_performance": self.employee_performance,
            "purchase_summary": self.purchase_summary,
        }
