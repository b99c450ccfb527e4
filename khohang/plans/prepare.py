"""Entity preparation: cleanse, validate, deduplicate and derive.

Every entity follows one order: text, dates, numbers, validation, ordered
dedup, derived columns. ``conform_*`` cleans every landed row and records the
names of the rules it fails in ``failed_rules``; ``prepare_*`` keeps the valid
rows, deduplicates them by file order and derives measures and flags.

With ``per_batch=True`` the dedup key also holds the batch (landing date), so
each landing day is prepared on its own, as the incremental loads need.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khohang.functions.dates import completed_years, parse_date
from khohang.functions.numbers import (
    MONEY, is_nonzero_number, parse_decimal, parse_int_trunc, parse_money, parse_quantity,
)
from khohang.functions.text import (
    clean_text, normalize_email, normalize_person_name, normalize_phone,
)
from khohang.functions import vocab as V
from khohang.operators.dedup import keep_valid
from khohang.sources.feeds import LINEAGE, batch_date, of_active_tenants


def _lineage() -> list[Column]:
    """Lineage kept on prepared rows, plus the batch each row belongs to."""
    return [F.col(c) for c in LINEAGE] + [batch_date().alias("batch_date")]


def _cleaned(df: DataFrame, upper: list[str], plain: list[str], keep: list[str]) -> DataFrame:
    """First projection: every raw text column cleaned once (codes and
    vocabulary terms upper-cased), so later expressions reuse the result."""
    return df.select(
        *keep,
        *[clean_text(c, upper=True).alias(c) for c in upper],
        *[clean_text(c).alias(c) for c in plain],
        *_lineage(),
    )


def lit_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def with_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``failed_rules``: names of the rules a row fails (NULL counts as failing)."""
    flags = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    valid = reduce(Column.__and__, rules.values())
    return df.withColumn("failed_rules", F.when(valid, F.array().cast("array<string>")).otherwise(
        F.filter(F.array(*flags), lambda x: x.isNotNull())))


def _dedup_keys(keys, per_batch):
    return list(keys) + (["batch_date"] if per_batch else [])


# ---------------------------------------------------------------- sales

SALES_COLUMNS = [
    "tenant_id", "invoice_number", "line_number", "sale_date", "product_code", "store_code",
    "customer_code", "employee_code", "quantity", "unit_price", "discount", "gross_amount",
    "net_amount", "is_return", "is_high_value", "is_discounted", "is_online", "payment_method",
    "sales_channel", "sales_group",
]

HIGH_VALUE_NET = 10_000_000


def conform_sales(sales_feed: DataFrame, tenants: DataFrame) -> DataFrame:
    base = _cleaned(
        of_active_tenants(sales_feed, tenants),
        upper=["invoice_number", "product_code", "store_code", "customer_code", "employee_code",
               "payment_method", "sales_channel", "sales_group"],
        plain=["line_number", "sale_date", "quantity", "unit_price", "discount", "is_return", "return_reason"],
        keep=["tenant_id"])
    df = base.select(
        "tenant_id", "invoice_number",
        F.coalesce(parse_int_trunc("line_number"), F.lit(1)).alias("line_number"),
        parse_date("sale_date", cleaned=True).alias("sale_date"),
        "product_code", "store_code", "customer_code", "employee_code",
        parse_quantity("quantity").alias("quantity"),
        parse_money("unit_price").alias("unit_price"),
        parse_money("discount").alias("discount"),
        V.canonical(V.SALES_PAYMENT, "payment_method", cleaned=True).alias("payment_method"),
        V.canonical(V.SALES_CHANNEL, "sales_channel", cleaned=True).alias("sales_channel"),
        V.canonical(V.SALES_GROUP, "sales_group", cleaned=True).alias("sales_group"),
        is_nonzero_number("is_return").alias("is_return"),
        "return_reason",
        F.col("source_file"), F.col("source_row"), F.col("loaded_at"), F.col("batch_date"),
    )
    return with_rules(df, {
        "missing_invoice": F.col("invoice_number").isNotNull(),
        "missing_product": F.col("product_code").isNotNull(),
        "missing_store": F.col("store_code").isNotNull(),
        "missing_date": F.col("sale_date").isNotNull(),
        "non_positive_quantity": F.col("quantity") > 0,
    })


def prepare_sales(sales_feed: DataFrame, tenants: DataFrame, per_batch: bool = False) -> DataFrame:
    """Valid sales lines, first per (tenant, invoice, product) in file order."""
    df = keep_valid(conform_sales(sales_feed, tenants),
                    _dedup_keys(["tenant_id", "invoice_number", "product_code"], per_batch))
    gross = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    net = F.greatest(gross - F.col("discount"), F.lit(0)).cast(MONEY)
    return df.withColumns({
        "gross_amount": gross,
        "net_amount": net,
        "is_high_value": net > HIGH_VALUE_NET,
        "is_discounted": F.col("discount") > 0,
        "is_online": F.col("sales_channel").isin("Online", "Social Media"),
    })


# ---------------------------------------------------------------- stock

STOCK_COLUMNS = [
    "tenant_id", "store_code", "product_code", "snapshot_date", "opening_qty", "received_qty",
    "sold_qty", "returned_qty", "adjusted_qty", "closing_qty", "unit_cost", "closing_value",
    "reorder_level", "alert_level", "stock_status", "days_of_stock",
]


def _qty0(c: str) -> Column:
    return F.coalesce(parse_int_trunc(c), F.lit(0)).cast("int")


def conform_stock(stock_feed: DataFrame, tenants: DataFrame) -> DataFrame:
    base = _cleaned(
        of_active_tenants(stock_feed, tenants),
        upper=["store_code", "product_code", "movement_type"],
        plain=["snapshot_date", "opening_qty", "received_qty", "sold_qty", "returned_qty", "adjusted_qty",
               "unit_cost", "reorder_level"],
        keep=["tenant_id"])
    df = base.select(
        "tenant_id", "store_code", "product_code",
        parse_date("snapshot_date", cleaned=True).alias("snapshot_date"),
        _qty0("opening_qty").alias("opening_qty"),
        _qty0("received_qty").alias("received_qty"),
        _qty0("sold_qty").alias("sold_qty"),
        _qty0("returned_qty").alias("returned_qty"),
        _qty0("adjusted_qty").alias("adjusted_qty"),
        parse_decimal("unit_cost").try_cast(MONEY).alias("unit_cost"),
        _qty0("reorder_level").alias("reorder_level"),
        V.canonical(V.STOCK_MOVEMENT, "movement_type", cleaned=True).alias("movement_type"),
        F.col("source_file"), F.col("source_row"), F.col("loaded_at"), F.col("batch_date"),
    )
    return with_rules(df, {
        "missing_store": F.col("store_code").isNotNull(),
        "missing_product": F.col("product_code").isNotNull(),
        "missing_date": F.col("snapshot_date").isNotNull(),
        "negative_opening": F.col("opening_qty") >= 0,
        "negative_cost": F.col("unit_cost").isNull() | (F.col("unit_cost") >= 0),
    })


def prepare_stock(stock_feed: DataFrame, tenants: DataFrame, per_batch: bool = False) -> DataFrame:
    """Valid stock counts, last per (tenant, store, product, day), with closing
    stock, value, alert level, status and days of stock."""
    df = keep_valid(conform_stock(stock_feed, tenants),
                   _dedup_keys(["tenant_id", "store_code", "product_code", "snapshot_date"], per_batch), last=True)
    closing = (F.col("opening_qty") + F.col("received_qty") - F.col("sold_qty")
               - F.col("returned_qty") + F.col("adjusted_qty"))
    df = df.withColumn("closing_qty", closing.cast("int"))
    r = F.greatest(F.col("reorder_level"), F.lit(1))
    c = F.col("closing_qty")
    sold = F.col("sold_qty")
    return df.withColumns({
        "closing_value": (F.greatest(c, F.lit(0)) * F.col("unit_cost")).cast(MONEY),
        "alert_level": F.when(c < r, "Critical").when(c < 2 * r, "Low").when(c > 5 * r, "Overstock")
        .otherwise("Normal"),
        "stock_status": F.when(c <= 0, "OutOfStock").when(c < r, "LowStock").when(c > 5 * r, "Overstock")
        .otherwise("InStock"),
        "days_of_stock": F.when((c > 0) & (sold > 0),
                                F.round(F.try_divide(c.cast("decimal(18,2)"), sold.cast("decimal(18,2)")), 1))
        .otherwise(F.lit(-1)).cast("decimal(10,1)"),
    })


# ---------------------------------------------------------------- purchases

PURCHASE_COLUMNS = [
    "tenant_id", "order_number", "line_number", "purchase_date", "store_code", "supplier_code",
    "product_code", "quantity", "unit_cost", "discount", "tax", "total_cost", "net_cost",
    "gross_cost", "received_qty", "quality_status", "payment_status", "payment_method", "due_date",
]


def conform_purchases(purchase_feed: DataFrame, tenants: DataFrame) -> DataFrame:
    base = _cleaned(
        of_active_tenants(purchase_feed, tenants),
        upper=["order_number", "store_code", "supplier_code", "product_code", "quality_status",
               "payment_status", "payment_method"],
        plain=["line_number", "purchase_date", "quantity", "unit_cost", "discount", "tax", "grn_number",
               "grn_date", "received_qty", "received_date", "due_date", "notes"],
        keep=["tenant_id"])
    df = base.select(
        "tenant_id", "order_number",
        parse_quantity("line_number", default=1, min_value=1, below_min=1).alias("line_number"),
        parse_date("purchase_date", cleaned=True).alias("purchase_date"),
        "store_code", "supplier_code", "product_code",
        parse_quantity("quantity", default=1, min_value=1, below_min=1).alias("quantity"),
        parse_money("unit_cost").alias("unit_cost"),
        parse_money("discount").alias("discount"),
        parse_money("tax").alias("tax"),
        "grn_number",
        parse_date("grn_date", cleaned=True).alias("grn_date"),
        parse_int_trunc("received_qty").alias("received_qty"),
        parse_date("received_date", cleaned=True).alias("received_date"),
        V.canonical(V.QUALITY_STATUS, "quality_status", cleaned=True).alias("quality_status"),
        V.canonical(V.PAYMENT_STATUS, "payment_status", cleaned=True).alias("payment_status"),
        V.canonical(V.PURCHASE_PAYMENT, "payment_method", cleaned=True).alias("payment_method"),
        parse_date("due_date", cleaned=True).alias("due_date"),
        "notes",
        F.col("source_file"), F.col("source_row"), F.col("loaded_at"), F.col("batch_date"),
    )
    return with_rules(df, {
        "missing_order": F.col("order_number").isNotNull(),
        "missing_product": F.col("product_code").isNotNull(),
        "missing_store": F.col("store_code").isNotNull(),
        "missing_date": F.col("purchase_date").isNotNull(),
    })


def prepare_purchases(purchase_feed: DataFrame, tenants: DataFrame, per_batch: bool = False) -> DataFrame:
    """Valid purchase lines, last per (tenant, order, product, line), with totals."""
    df = keep_valid(conform_purchases(purchase_feed, tenants),
                   _dedup_keys(["tenant_id", "order_number", "product_code", "line_number"], per_batch), last=True)
    total = (F.col("quantity") * F.col("unit_cost")).cast(MONEY)
    net = F.greatest(total - F.col("discount"), F.lit(0)).cast(MONEY)
    return df.withColumns({
        "total_cost": total,
        "net_cost": net,
        "gross_cost": (net + F.col("tax")).cast(MONEY),
    })


# ---------------------------------------------------------------- products

PRODUCT_COLUMNS = [
    "product_code", "product_name", "category", "brand", "subcategory", "unit_cost", "list_price",
    "cost_ratio", "margin_pct", "is_price_valid", "is_promotion", "sku", "barcode",
]


def conform_products(product_feed: DataFrame) -> DataFrame:
    base = _cleaned(product_feed,
                    upper=["product_code", "product_name", "category", "brand", "subcategory"],
                    plain=["unit_cost", "list_price", "sku", "barcode"], keep=[])
    df = base.select(
        "product_code", "product_name",
        V.canonical(V.PRODUCT_CATEGORY, "category", cleaned=True).alias("category"),
        "brand", "subcategory",
        parse_money("unit_cost").alias("unit_cost"),
        parse_money("list_price").alias("list_price"),
        "sku", "barcode",
        F.col("source_file"), F.col("source_row"), F.col("loaded_at"), F.col("batch_date"),
    )
    return with_rules(df, {
        "missing_code": F.col("product_code").isNotNull(),
        "missing_name": F.col("product_name").isNotNull(),
    })


def prepare_products(product_feed: DataFrame, per_batch: bool = False) -> DataFrame:
    """One row per product code (last in file order) with price ratio, margin and flags."""
    df = keep_valid(conform_products(product_feed), _dedup_keys(["product_code"], per_batch), last=True)
    cost, price = F.col("unit_cost"), F.col("list_price")
    return df.withColumns({
        "cost_ratio": F.when(price != 0, F.round(F.try_divide(cost, price), 4)).otherwise(F.lit(0))
        .cast("decimal(10,4)"),
        "margin_pct": F.when(price > cost, F.round(F.try_divide(price - cost, price) * 100, 2))
        .otherwise(F.lit(0)).cast("decimal(18,2)"),
        "is_price_valid": price > cost,
        "is_promotion": price <= cost * F.lit(1.05).cast("decimal(3,2)"),
    })


# ---------------------------------------------------------------- customers

CUSTOMER_COLUMNS = [
    "tenant_id", "customer_code", "full_name", "gender", "birth_date", "age", "phone", "email",
    "city", "customer_type", "loyalty_points", "loyalty_tier", "member_since", "membership_years",
]

# Loyalty tiers by points, highest threshold first.
LOYALTY_TIERS = [(2_000_000, "Platinum"), (500_000, "Gold"), (100_000, "Silver")]
LOWEST_TIER = "Bronze"


def loyalty_tier(points: Column) -> Column:
    expr = None
    for threshold, name in LOYALTY_TIERS:
        expr = F.when(points >= threshold, name) if expr is None else expr.when(points >= threshold, name)
    return expr.otherwise(LOWEST_TIER)


def conform_customers(customer_feed: DataFrame, tenants: DataFrame, as_of) -> DataFrame:
    as_of = lit_date(as_of)
    base = _cleaned(
        of_active_tenants(customer_feed, tenants),
        upper=["customer_code", "gender", "city", "customer_type"],
        plain=["full_name", "birth_date", "phone", "address", "loyalty_points", "member_since"],
        keep=["tenant_id", F.col("email").alias("_email")])
    df = base.select(
        "tenant_id", "customer_code",
        normalize_person_name("full_name").alias("full_name"),
        V.canonical(V.GENDER, "gender", cleaned=True).alias("gender"),
        parse_date("birth_date", min_year=1900, cleaned=True).alias("birth_date"),
        normalize_phone("phone").alias("phone"),
        normalize_email("_email").alias("email"),
        "address",
        V.canonical(V.CUSTOMER_CITY, "city", cleaned=True).alias("city"),
        V.canonical(V.CUSTOMER_TYPE, "customer_type", cleaned=True).alias("customer_type"),
        parse_quantity("loyalty_points").alias("loyalty_points"),
        parse_date("member_since", cleaned=True).alias("member_since"),
        F.col("source_file"), F.col("source_row"), F.col("loaded_at"), F.col("batch_date"),
    )
    return with_rules(df, {
        "missing_code": F.col("customer_code").isNotNull(),
        "missing_name": F.col("full_name").isNotNull(),
        "future_birth_date": F.col("birth_date").isNull() | (F.col("birth_date") <= as_of),
    })


def prepare_customers(customer_feed: DataFrame, tenants: DataFrame, as_of, per_batch: bool = False) -> DataFrame:
    """One row per (tenant, customer code), last in file order, with age,
    membership years and the loyalty tier derived from points."""
    as_of = lit_date(as_of)
    df = keep_valid(conform_customers(customer_feed, tenants, as_of),
                   _dedup_keys(["tenant_id", "customer_code"], per_batch), last=True)
    years = F.floor(F.datediff(as_of, F.col("member_since")) / F.lit(365.25))
    return df.withColumns({
        "age": completed_years("birth_date", as_of),
        "loyalty_tier": loyalty_tier(F.col("loyalty_points")),
        "membership_years": F.when(F.col("member_since").isNull(), 0)
        .otherwise(F.least(F.greatest(years, F.lit(0)), F.lit(50))).cast("int"),
    })


# ---------------------------------------------------------------- employees

EMPLOYEE_COLUMNS = [
    "tenant_id", "employee_code", "full_name", "gender", "birth_date", "age", "position",
    "department", "shift", "hire_date", "termination_date", "tenure_days", "tenure_years", "is_active",
]


def conform_employees(employee_feed: DataFrame, tenants: DataFrame, as_of) -> DataFrame:
    as_of = lit_date(as_of)

    def not_future(c: Column) -> Column:
        return F.when(c > as_of, F.lit(None).cast("date")).otherwise(c)

    base = _cleaned(
        of_active_tenants(employee_feed, tenants),
        upper=["employee_code", "gender", "position", "department", "shift"],
        plain=["full_name", "birth_date", "phone", "hire_date", "termination_date"],
        keep=["tenant_id", F.col("email").alias("_email")])
    df = base.select(
        "tenant_id", "employee_code",
        normalize_person_name("full_name").alias("full_name"),
        V.canonical(V.GENDER, "gender", cleaned=True).alias("gender"),
        not_future(parse_date("birth_date", min_year=1900, cleaned=True)).alias("birth_date"),
        normalize_phone("phone").alias("phone"),
        normalize_email("_email").alias("email"),
        V.canonical(V.POSITION, "position", cleaned=True).alias("position"),
        V.canonical(V.DEPARTMENT, "department", cleaned=True).alias("department"),
        V.canonical(V.SHIFT, "shift", cleaned=True).alias("shift"),
        not_future(parse_date("hire_date", cleaned=True)).alias("hire_date"),
        not_future(parse_date("termination_date", cleaned=True)).alias("termination_date"),
        F.col("source_file"), F.col("source_row"), F.col("loaded_at"), F.col("batch_date"),
    )
    return with_rules(df, {
        "missing_code": F.col("employee_code").isNotNull(),
        "missing_name": F.col("full_name").isNotNull(),
    })


def prepare_employees(employee_feed: DataFrame, tenants: DataFrame, as_of, per_batch: bool = False) -> DataFrame:
    """One row per (tenant, employee code), last in file order, with age,
    tenure and the active flag."""
    as_of = lit_date(as_of)
    df = keep_valid(conform_employees(employee_feed, tenants, as_of),
                   _dedup_keys(["tenant_id", "employee_code"], per_batch), last=True)
    hire, term = F.col("hire_date"), F.col("termination_date")
    open_days = F.datediff(as_of, hire)
    days = (
        F.when(hire.isNull(), 0)
        .when(term.isNotNull(), F.greatest(F.datediff(term, hire), F.lit(0)))
        .when(open_days.between(0, 36_500), open_days)
        .otherwise(0)
    ).cast("int")
    df = df.withColumn("tenure_days", days)
    years = F.least(F.greatest(F.col("tenure_days").cast("decimal(18,6)") / F.lit(365.25).cast("decimal(6,2)"),
                               F.lit(0)), F.lit(50))
    return df.withColumns({
        "age": completed_years("birth_date", as_of),
        "tenure_years": F.round(years, 1).cast("decimal(5,1)"),
        "is_active": term.isNull(),
    })


# ---------------------------------------------------------------- stores

STORE_COLUMNS = [
    "tenant_id", "store_code", "store_name", "city", "store_type", "district", "region",
    "open_date", "close_date", "store_age_days", "is_active",
]


def conform_stores(store_feed: DataFrame, tenants: DataFrame) -> DataFrame:
    base = _cleaned(
        of_active_tenants(store_feed, tenants),
        upper=["store_code", "store_name", "city", "address", "manager_name"],
        plain=["store_type", "ward", "district", "region", "phone", "open_date", "close_date"],
        keep=["tenant_id", F.col("email").alias("_email")])
    df = base.select(
        "tenant_id", "store_code", "store_name",
        V.canonical(V.STORE_CITY, "city", cleaned=True).alias("city"),
        "store_type", "address", "ward", "district", "region",
        normalize_phone("phone").alias("phone"),
        normalize_email("_email").alias("email"),
        "manager_name",
        parse_date("open_date", cleaned=True).alias("open_date"),
        parse_date("close_date", cleaned=True).alias("close_date"),
        F.col("source_file"), F.col("source_row"), F.col("loaded_at"), F.col("batch_date"),
    )
    return with_rules(df, {
        "missing_code": F.col("store_code").isNotNull(),
        "missing_name": F.col("store_name").isNotNull(),
        "missing_city": F.col("city").isNotNull(),
    })


def prepare_stores(store_feed: DataFrame, tenants: DataFrame, as_of, per_batch: bool = False) -> DataFrame:
    """One row per (tenant, store code), last in file order, with store age and active flag."""
    as_of = lit_date(as_of)
    df = keep_valid(conform_stores(store_feed, tenants),
                   _dedup_keys(["tenant_id", "store_code"], per_batch), last=True)
    return df.withColumns({
        "store_age_days": F.when(F.col("open_date").isNull(), F.lit(None).cast("int"))
        .otherwise(F.greatest(F.datediff(as_of, F.col("open_date")), F.lit(0))).cast("int"),
        "is_active": F.col("close_date").isNull(),
    })


# ---------------------------------------------------------------- suppliers

SUPPLIER_COLUMNS = [
    "supplier_code", "supplier_name", "contact_name", "phone", "email", "city", "country",
    "tax_code", "payment_terms",
]


def conform_suppliers(supplier_feed: DataFrame) -> DataFrame:
    base = _cleaned(
        supplier_feed,
        upper=["supplier_code", "supplier_name", "contact_name", "address", "city", "country"],
        plain=["contact_title", "phone", "tax_code", "payment_terms"],
        keep=[F.col("email").alias("_email")])
    df = base.select(
        "supplier_code", "supplier_name", "contact_name", "contact_title",
        normalize_phone("phone").alias("phone"),
        normalize_email("_email").alias("email"),
        "address", "city", "country", "tax_code", "payment_terms",
        F.col("source_file"), F.col("source_row"), F.col("loaded_at"), F.col("batch_date"),
    )
    return with_rules(df, {
        "missing_code": F.col("supplier_code").isNotNull(),
        "missing_name": F.col("supplier_name").isNotNull(),
    })


def prepare_suppliers(supplier_feed: DataFrame, per_batch: bool = False) -> DataFrame:
    """One row per supplier code, last in file order."""
    return keep_valid(conform_suppliers(supplier_feed), _dedup_keys(["supplier_code"], per_batch), last=True)
