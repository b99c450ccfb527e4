"""Entry points: one function per warehouse query, each taking a session and
the folder of landed tables and returning a DataFrame.

Queries that share tables use one ``Warehouse`` per session and folder, so
dimensions, facts and marts are computed once per session and shared.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khohang.functions import vocab as V
from khohang.functions.dates import COLUMN_FORMATS, parse_date, parse_with_format
from khohang.plans import analysis as AN
from khohang.plans import backfill as BF
from khohang.plans import control as C
from khohang.plans import daily as DL
from khohang.plans import dashboards as B
from khohang.plans import dimensions as D
from khohang.plans import facts as FX
from khohang.plans import retry as RT
from khohang.plans import marts as M
from khohang.plans import prepare as P
from khohang.plans import quality as Q
from khohang.plans import refresh as R
from khohang.plans import views as VW
from khohang.plans.dropped import dropped_row_report
from khohang.plans.incremental import IncrementalLoad
from khohang.plans.warehouse import DEFAULT_AS_OF, Warehouse
from khohang.session import ensure_checkpoint_dir
from khohang.sources import staging as S
from khohang.sources.delimited import read_delimited
from khohang.sources.intake import landed_files, take_in
from khohang.sources.published import PublishedTables
from khohang.sources.workbooks import read_workbooks
from khohang.sources.feeds import Feeds

# Reference date of age, membership, tenure and recency measures.
AS_OF = DEFAULT_AS_OF
# Reference time of the error-log purge.
PURGE_AS_OF = _dt.datetime(2025, 1, 1)

_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The session's warehouse over ``root`` (built lazily, shared by queries)."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse(spark, root, as_of=AS_OF)
    return _WAREHOUSES[key]


def first_active_tenant(feeds: Feeds) -> str | None:
    """The tenant a scoped view is shown for: the first active tenant by id."""
    row = feeds.tenants.where("is_active").agg(F.min("tenant_id")).collect()[0]
    return row[0]


# ---------------------------------------------------------------- prepare

def prepared_sales(spark, root):
    f = Feeds(spark, root)
    return P.prepare_sales(f.sales_feed, f.tenants).select(P.SALES_COLUMNS)


def prepared_stock(spark, root):
    f = Feeds(spark, root)
    return P.prepare_stock(f.stock_feed, f.tenants).select(P.STOCK_COLUMNS)


def prepared_purchases(spark, root):
    f = Feeds(spark, root)
    return P.prepare_purchases(f.purchase_feed, f.tenants).select(P.PURCHASE_COLUMNS)


def prepared_products(spark, root):
    return P.prepare_products(Feeds(spark, root).product_feed).select(P.PRODUCT_COLUMNS)


def prepared_customers(spark, root):
    f = Feeds(spark, root)
    return P.prepare_customers(f.customer_feed, f.tenants, AS_OF).select(P.CUSTOMER_COLUMNS)


def prepared_employees(spark, root):
    f = Feeds(spark, root)
    return P.prepare_employees(f.employee_feed, f.tenants, AS_OF).select(P.EMPLOYEE_COLUMNS)


def prepared_stores(spark, root):
    f = Feeds(spark, root)
    return P.prepare_stores(f.store_feed, f.tenants, AS_OF).select(P.STORE_COLUMNS)


def prepared_suppliers(spark, root):
    return P.prepare_suppliers(Feeds(spark, root).supplier_feed).select(P.SUPPLIER_COLUMNS)


# ---------------------------------------------------------------- dimensions

def date_dimension(spark, root):
    return warehouse(spark, root).calendar


def product_history(spark, root):
    return warehouse(spark, root).products


def customer_history(spark, root):
    return warehouse(spark, root).customers


def supplier_dimension(spark, root):
    return warehouse(spark, root).suppliers.select(D.SUPPLIER_DIMENSION_COLUMNS)


def store_dimension(spark, root):
    return warehouse(spark, root).stores.select(D.STORE_DIMENSION_COLUMNS)


def employee_dimension(spark, root):
    return warehouse(spark, root).employees.select(D.EMPLOYEE_DIMENSION_COLUMNS)


def surrogate_keys(spark, root):
    w = warehouse(spark, root)
    return D.surrogate_key_registry(w.products, w.customers, w.suppliers, w.stores, w.employees)


def price_history(spark, root):
    return D.product_price_history(warehouse(spark, root).products)


# ---------------------------------------------------------------- facts

def sales_fact(spark, root):
    return warehouse(spark, root).sales_fact.select(FX.SALES_FACT_COLUMNS)


def sales_rejects(spark, root):
    return warehouse(spark, root).sales_rejects.select(
        "tenant_id", "invoice_number", "product_code", "error_type", "source_key", "source_table", "batch_date",
        "raw_data")


def stock_fact(spark, root):
    return warehouse(spark, root).stock_fact.select(FX.STOCK_FACT_COLUMNS)


def purchase_fact(spark, root):
    return warehouse(spark, root).purchase_fact.select(FX.PURCHASE_FACT_COLUMNS)


def purchase_rejects(spark, root):
    return warehouse(spark, root).purchase_rejects.select(
        "tenant_id", "order_number", "product_code", "line_number", "error_type", "missing", "source_key",
        "batch_date")


def load_reconciliation(spark, root):
    return warehouse(spark, root).reconciliation


# ---------------------------------------------------------------- marts

def sales_summary(spark, root):
    return warehouse(spark, root).sales_summary


def stock_alerts(spark, root):
    return warehouse(spark, root).stock_alerts.select(M.STOCK_ALERT_COLUMNS)


def rfm_base(spark, root):
    return warehouse(spark, root).rfm_base.select(M.RFM_BASE_COLUMNS)


def rfm_scores(spark, root):
    return warehouse(spark, root).rfm_scores


def customer_rfm(spark, root):
    return warehouse(spark, root).customer_rfm.select(M.CUSTOMER_RFM_COLUMNS)


def employee_performance(spark, root):
    return warehouse(spark, root).employee_performance.select(M.EMPLOYEE_PERFORMANCE_COLUMNS)


def purchase_summary(spark, root):
    return warehouse(spark, root).purchase_summary


def supplier_fill_rates(spark, root):
    w = warehouse(spark, root)
    return M.supplier_fill_rates(w.purchase_fact, w.suppliers)


# ---------------------------------------------------------------- dashboards

def sales_kpis(spark, root):
    return B.sales_kpi_totals(warehouse(spark, root).sales_summary)


def revenue_per_day(spark, root):
    return B.revenue_by_day(warehouse(spark, root).sales_summary)


def revenue_per_category(spark, root):
    return B.revenue_by_category(warehouse(spark, root).sales_summary)


def stock_per_alert_level(spark, root):
    return B.stock_by_alert_level(warehouse(spark, root).stock_alerts)


def closing_qty_per_store(spark, root):
    return B.closing_qty_by_store(warehouse(spark, root).stock_fact)


def days_of_stock_bins(spark, root):
    return B.days_of_stock_histogram(warehouse(spark, root).stock_alerts)


def customers_per_segment(spark, root):
    return B.customers_by_segment(warehouse(spark, root).customer_rfm)


def revenue_per_employee(spark, root):
    return B.revenue_by_employee(warehouse(spark, root).employee_performance)


def orders_per_day_employee(spark, root):
    return B.orders_by_day_employee(warehouse(spark, root).employee_performance)


def purchase_costs(spark, root):
    return B.purchase_cost_breakdown(warehouse(spark, root).purchase_summary)


# ---------------------------------------------------------------- views

def user_tenant_scope(spark, root):
    f = Feeds(spark, root)
    return VW.tenant_row_scope(f.user_access, f.tenants)


def sales_detail_view(spark, root):
    w = warehouse(spark, root)
    return VW.sales_detail(w.sales_fact, w.calendar, w.products, w.stores, w.customers, w.employees,
                           first_active_tenant(w.feeds))


def daily_sales(spark, root):
    return VW.daily_sales_totals(warehouse(spark, root).sales_fact)


def latest_stock_view(spark, root):
    w = warehouse(spark, root)
    return VW.latest_stock(w.stock_fact, w.products, w.stores, first_active_tenant(w.feeds))


def daily_purchases(spark, root):
    return VW.daily_purchase_totals(warehouse(spark, root).purchase_fact)


def critical_alerts(spark, root):
    w = warehouse(spark, root)
    return VW.critical_stock_alerts(w.stock_alerts, w.products, w.stores, first_active_tenant(w.feeds))


def segment_summary(spark, root):
    return VW.rfm_segment_summary(warehouse(spark, root).customer_rfm)


def customers_at_risk(spark, root):
    w = warehouse(spark, root)
    return VW.at_risk_customers(w.customer_rfm, w.customers, first_active_tenant(w.feeds))


def employee_ranking(spark, root):
    w = warehouse(spark, root)
    return VW.employee_day_ranking(w.employee_performance, w.calendar)


def recent_runs(spark, root):
    f = Feeds(spark, root)
    return VW.recent_load_runs(f.load_runs, first_active_tenant(f))


def recent_error_log(spark, root):
    f = Feeds(spark, root)
    return VW.recent_errors(f.error_history, first_active_tenant(f))


def _view_rows(views: dict[str, DataFrame]) -> DataFrame:
    """Rows of all views, each under its name; columns that a view lacks are null."""
    named = [df.select(F.lit(name).alias("view_name"), "*") for name, df in views.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def mart_views(spark, root):
    """Rows of each tenant-scoped mart view for the shown tenant."""
    w = warehouse(spark, root)
    t = first_active_tenant(w.feeds)
    return _view_rows({
        "sales_summary": VW.sales_summary_view(w.sales_summary, w.calendar, w.stores, t),
        "stock_alerts": VW.stock_alert_view(w.stock_alerts, w.calendar, w.stores, t),
        "customer_rfm": VW.customer_rfm_view(w.customer_rfm, w.customers, t),
        "employee_performance": VW.employee_performance_view(w.employee_performance, w.calendar, w.employees, t),
        "purchase_summary": VW.purchase_summary_view(w.purchase_summary, w.calendar, w.stores, t),
    })


def detail_views(spark, root):
    """Rows of the tenant-scoped stock and purchase detail views."""
    w = warehouse(spark, root)
    t = first_active_tenant(w.feeds)
    return _view_rows({
        "stock_detail": VW.stock_detail(w.stock_fact, w.calendar, w.products, w.stores, t),
        "purchase_detail": VW.purchase_detail(w.purchase_fact, w.calendar, w.products, w.suppliers, w.stores, t),
    })


# ---------------------------------------------------------------- quality

def sales_profile(spark, root):
    f = Feeds(spark, root)
    return Q.sales_batch_profile(P.prepare_sales(f.sales_feed, f.tenants))


def stock_profile(spark, root):
    f = Feeds(spark, root)
    return Q.stock_batch_profile(P.prepare_stock(f.stock_feed, f.tenants))


def purchase_profile(spark, root):
    f = Feeds(spark, root)
    return Q.purchase_batch_profile(P.prepare_purchases(f.purchase_feed, f.tenants))


def product_catalogue_profile(spark, root):
    return Q.product_profile(P.prepare_products(Feeds(spark, root).product_feed))


def customer_base_profile(spark, root):
    f = Feeds(spark, root)
    return Q.customer_profile(P.prepare_customers(f.customer_feed, f.tenants, AS_OF))


def employee_base_profile(spark, root):
    f = Feeds(spark, root)
    return Q.employee_profile(P.prepare_employees(f.employee_feed, f.tenants, AS_OF))


def duplicate_keys(spark, root):
    w = warehouse(spark, root)
    return Q.duplicate_keys({
        "product": (w.products.where("is_current"), ["product_code"]),
        "customer": (w.customers.where("is_current"), ["tenant_id", "customer_code"]),
        "supplier": (w.suppliers, ["supplier_code"]),
        "store": (w.stores, ["tenant_id", "store_code"]),
        "employee": (w.employees, ["tenant_id", "employee_code"]),
        "sales_fact": (w.sales_fact, ["tenant_id", "invoice_number", "line_number"]),
        "stock_fact": (w.stock_fact, FX.STOCK_KEY),
        "purchase_fact": (w.purchase_fact, ["tenant_id", "order_number", "line_number"]),
    })


def null_domain_rules(spark, root):
    f = Feeds(spark, root)
    conformed = {
        "product": P.conform_products(f.product_feed),
        "supplier": P.conform_suppliers(f.supplier_feed),
        "store": P.conform_stores(f.store_feed, f.tenants),
        "customer": P.conform_customers(f.customer_feed, f.tenants, AS_OF),
        "employee": P.conform_employees(f.employee_feed, f.tenants, AS_OF),
    }
    return Q.null_domain_rules(conformed, f.product_feed, P.prepare_products(f.product_feed), f.user_access,
                               f.tenants)


def scd2_audit(spark, root):
    w = warehouse(spark, root)
    return Q.scd2_audit({"product": (w.products, ["product_code"]),
                         "customer": (w.customers, ["tenant_id", "customer_code"])})


def census(spark, root):
    w = warehouse(spark, root)
    return Q.table_census({
        "load_product_history": w.products, "load_customer_history": w.customers,
        "load_supplier_dimension": w.suppliers, "load_store_dimension": w.stores,
        "load_employee_dimension": w.employees, "load_sales_fact": w.sales_fact,
        "load_stock_fact": w.stock_fact, "load_purchase_fact": w.purchase_fact,
        "sales_summary_mart": w.sales_summary, "stock_alert_mart": w.stock_alerts,
        "customer_rfm_mart": w.customer_rfm, "employee_performance_mart": w.employee_performance,
        "purchase_summary_mart": w.purchase_summary,
    }, w.calendar)


def control_totals(spark, root):
    w = warehouse(spark, root)
    return Q.post_load_control_totals(w.customers, w.stock_fact, w.stock_alerts, w.customer_rfm, w.sales_summary,
                                      w.purchase_summary)


def vocabulary_audit(spark, root):
    """Every raw vocabulary value per domain with its canonical value."""
    f = Feeds(spark, root)
    sources = [
        (V.SALES_PAYMENT, "sales_feed", "payment_method"), (V.SALES_CHANNEL, "sales_feed", "sales_channel"),
        (V.SALES_GROUP, "sales_feed", "sales_group"), (V.STOCK_MOVEMENT, "stock_feed", "movement_type"),
        (V.PURCHASE_PAYMENT, "purchase_feed", "payment_method"),
        (V.QUALITY_STATUS, "purchase_feed", "quality_status"), (V.PAYMENT_STATUS, "purchase_feed", "payment_status"),
        (V.PRODUCT_CATEGORY, "product_feed", "category"), (V.CUSTOMER_CITY, "customer_feed", "city"),
        (V.STORE_CITY, "store_feed", "city"), (V.GENDER, "customer_feed", "gender"),
        (V.CUSTOMER_TYPE, "customer_feed", "customer_type"), (V.POSITION, "employee_feed", "position"),
        (V.DEPARTMENT, "employee_feed", "department"), (V.SHIFT, "employee_feed", "shift"),
    ]
    out = None
    for vocab, table, col in sources:
        counts = f.table(table).groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
        part = counts.select(
            F.lit(vocab.name).alias("domain"), "raw_value",
            V.canonical(vocab, "raw_value").alias("canonical"),
            V.is_miss(vocab, "raw_value").alias("is_miss"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def date_formats(spark, root):
    """Per landed file and date column: first whole-column format and failures."""
    f = Feeds(spark, root)
    out = None
    for table, col in [("sales_feed", "sale_date"), ("stock_feed", "snapshot_date"),
                       ("purchase_feed", "purchase_date")]:
        v = F.trim(F.col(col))
        nonblank = v.isNotNull() & (v != "")
        df = f.table(table).select("source_file", F.col(col).alias("_raw"), nonblank.alias("_nb"))
        fails = [F.count_if(F.col("_nb") & parse_with_format(F.trim("_raw"), fmt).isNull()).alias(f"_f{i}")
                 for i, fmt in enumerate(COLUMN_FORMATS)]
        agg = df.groupBy("source_file").agg(
            F.count_if("_nb").alias("values"),
            F.count_if(F.col("_nb") & parse_date("_raw").isNull()).alias("failures"),
            *fails)
        chosen = F.lit(None).cast("string")
        for i, fmt in reversed(list(enumerate(COLUMN_FORMATS))):
            chosen = F.when(F.col(f"_f{i}") == 0, F.lit(fmt)).otherwise(chosen)
        part = agg.select("source_file", F.lit(col).alias("date_column"), chosen.alias("chosen_format"),
                          "values", "failures")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- control

def watermarks(spark, root):
    return C.watermark_fold(Feeds(spark, root).load_runs)


def watermark_lookup(spark, root):
    f = Feeds(spark, root)
    return C.watermark_lookup(C.watermark_fold(f.load_runs), f.tenants)


def late_rows(spark, root):
    f = Feeds(spark, root)
    out = None
    for name, (table, col) in C.LATE_FEEDS.items():
        part = C.late_rows(f.table(table), f.tenants, col, name)
        out = part if out is None else out.unionByName(part)
    return out


def tenant_status(spark, root):
    return C.tenant_load_status(Feeds(spark, root).load_runs)


def run_log(spark, root):
    """The run log after appending the fact-load steps of this warehouse's load."""
    w = warehouse(spark, root)
    steps = C.load_steps_from_reconciliation(
        w.reconciliation, {"sales": w.feeds.sales_feed, "purchase": w.feeds.purchase_feed})
    return C.run_log_append(w.feeds.load_runs, steps).select(C.RUN_LOG_COLUMNS)


def purged_error_log(spark, root):
    f = Feeds(spark, root)
    return C.purge_error_log(f.error_history, PURGE_AS_OF).select(
        "error_id", "tenant_id", "error_type", "logged_at", "is_resolved")


# ---------------------------------------------------------------- staging

def staged_sales(spark, root):
    f = Feeds(spark, root)
    return S.stage_sales(f.sales_feed, f.tenants)


def staged_stock(spark, root):
    f = Feeds(spark, root)
    return S.stage_stock(f.stock_feed, f.tenants)


def staged_purchases(spark, root):
    f = Feeds(spark, root)
    return S.stage_purchases(f.purchase_feed, f.tenants)


def staged_master_snapshots(spark, root):
    """The last landed row per master code, as landed, of every entity."""
    f = Feeds(spark, root)
    feeds = {"product": f.product_feed, "supplier": f.supplier_feed, "store": f.store_feed,
             "customer": f.customer_feed, "employee": f.employee_feed}
    return _view_rows({e: S.last_per_code(df, f"{e}_code", f.tenants) for e, df in feeds.items()}).withColumnRenamed(
        "view_name", "entity")


def staging_reset(spark, root):
    """Counts before and after clearing the shown tenant's staging rows."""
    f = Feeds(spark, root)
    before = {
        "staging_sales": S.stage_sales(f.sales_feed, f.tenants),
        "staging_inventory": S.stage_stock(f.stock_feed, f.tenants),
        "staging_purchase": S.stage_purchases(f.purchase_feed, f.tenants),
    }
    after = S.reset_staging(before, first_active_tenant(f))
    return S.reset_report(before, after)


def refresh_all_marts(spark, root):
    """Refresh every tenant's marts, then one tenant's again; rows per stored mart and tenant.

    The tables go to a fresh folder under the session's checkpoint folder.
    """
    w = warehouse(spark, root)
    out = os.path.join(ensure_checkpoint_dir(spark), f"marts-{uuid.uuid4().hex}")
    R.refresh_marts(w, out)
    R.refresh_marts(w, out, first_active_tenant(w.feeds))
    return R.stored_mart_rows(spark, out, list(w.marts()))


def cleared_fact_day(spark, root):
    """Store the three facts, then clear the shown tenant's latest sales day from all of them."""
    w = warehouse(spark, root)
    facts = {
        "sales_fact": w.sales_fact.select(FX.SALES_FACT_COLUMNS),
        "stock_fact": w.stock_fact.select(FX.STOCK_FACT_COLUMNS),
        "purchase_fact": w.purchase_fact.select(FX.PURCHASE_FACT_COLUMNS),
    }
    out = os.path.join(ensure_checkpoint_dir(spark), f"facts-{uuid.uuid4().hex}")
    R.store_facts(facts, out)
    tenant = first_active_tenant(w.feeds)
    day = facts["sales_fact"].where(F.col("tenant_id") == tenant).agg(F.max("date_key")).collect()[0][0]
    return R.clear_fact_day(spark, out, facts, tenant, day)


def daily_load(spark, root):
    """Run the whole daily load into a fresh folder under the session's
    checkpoint folder; rows written per table and tenant."""
    w = warehouse(spark, root)
    out = os.path.join(ensure_checkpoint_dir(spark), f"daily-{uuid.uuid4().hex}")
    return DL.written_rows(spark, out, DL.run_daily_load(w, out))


def last_landing(feeds: Feeds) -> _dt.datetime:
    """When the last file of any feed landed."""
    names = ["product_feed", "supplier_feed", "store_feed", "customer_feed", "employee_feed", "sales_feed", "stock_feed", "purchase_feed"]
    landed = reduce(DataFrame.unionByName, (feeds.table(n).agg(F.max("loaded_at").alias("at")) for n in names))
    return landed.agg(F.max("at")).first()[0]


def resumed_load(spark, root):
    """Load all files into new tables, stopping half-way through the sales and going on from there.

    Returns, in order, each step, the attempt that did it, and the rows of its table.
    """
    feeds = Feeds(spark, root)
    store = PublishedTables(spark, os.path.join(ensure_checkpoint_dir(spark), f"warehouse-{uuid.uuid4().hex}"))
    until, report = last_landing(feeds), []
    for attempt, stop in ((1, "sales_lines"), (2, None)):
        steps = IncrementalLoad(feeds, store, "first", until, AS_OF).run(stop)
        report += [(len(report) + k, step, attempt, store.table(step).count()) for k, step in enumerate(steps, 1)]
    return spark.createDataFrame(report, "step_number int, table_name string, attempt int, rows bigint")


def retried_lines(spark, root):
    """Publish the loaded facts, then look all rejected sales and purchase lines up again."""
    w = warehouse(spark, root)
    store = PublishedTables(spark, os.path.join(ensure_checkpoint_dir(spark), f"warehouse-{uuid.uuid4().hex}"))
    tables = {
        "products": w.products, "suppliers": w.suppliers, "stores": w.stores, "customers": w.customers, "employee_states": w.employee_states,
        "sales_lines": w.sales_outcomes, "purchase_lines": w.purchase_outcomes, "sales_rejects": w.sales_rejects, "purchase_rejects": w.purchase_rejects,
    }
    for name, rows in tables.items():
        store.write("load", name, rows)
    month = F.floor(F.col("date_key") / 100).cast("int")
    for name, rows in {"sales_fact": w.sales_fact, "purchase_fact": w.purchase_fact}.items():
        store.write("load", name, rows.withColumn("month", month), partition_by=("tenant_id", "month"))
    return RT.retry_published(store, "retry", F.lit(last_landing(w.feeds)))


def backfilled_tenants(spark, root):
    """Store the warehouse of the active tenants, then activate all others and load their past."""
    w = warehouse(spark, root)
    store = PublishedTables(spark, os.path.join(ensure_checkpoint_dir(spark), f"warehouse-{uuid.uuid4().hex}"))
    BF.publish_warehouse(store, "before", w)
    BF.backfill(store, "activation", BF.FeedsOf(w.feeds, w.feeds.tenants.withColumn("is_active", F.lit(True))), AS_OF)
    return BF.backfill_report(store, "activation")


def dropped_rows(spark, root):
    """Rows that cleansing drops, per feed, tenant and column at fault."""
    return dropped_row_report(Feeds(spark, root), AS_OF)


# ---------------------------------------------------------------- landed files

def delimited_rows(spark, root):
    """Rows of all product and supplier files, without those that are kept aside."""
    rows = read_delimited(Feeds(spark, root).table("delimited_files"))
    return rows.where("problem IS NULL").drop("problem", "raw")


def workbook_rows(spark, root):
    """Rows of all tenants' workbooks, as values by header; damaged workbooks have none."""
    return read_workbooks(Feeds(spark, root).table("workbook_files")).where("problem IS NULL").drop("problem")


def file_intake(spark, root):
    """Take in all landed files as rows of the feeds; one report row per file."""
    f = Feeds(spark, root)
    store = PublishedTables(spark, os.path.join(ensure_checkpoint_dir(spark), f"intake-{uuid.uuid4().hex}"))
    return take_in(store, "first", landed_files(f.table("delimited_files"), f.table("workbook_files"), f.tenants))


# ---------------------------------------------------------------- analysis

def payables_by_age(spark, root):
    f = Feeds(spark, root)
    return AN.open_payables(P.prepare_purchases(f.purchase_feed, f.tenants), AS_OF)


def stock_breaks(spark, root):
    return AN.stock_count_breaks(warehouse(spark, root).stock_fact)


def product_pairs(spark, root):
    return AN.bought_together(warehouse(spark, root).sales_fact)
