"""Dimension loads: calendar, type-2 product and customer history, type-1
supplier, store and employee dimensions, and their surrogate keys.

A batch is every row of the files that landed on one date. Each dimension is
computed from the prepared rows of all batches at once; the SCD operators
replay the batches in date order with windows partitioned by business key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from khohang.functions.dates import date_key
from khohang.operators.keys import assign_keys
from khohang.operators.scd import history, state_intervals
from khohang.plans import prepare as P

#: Stores a table that the next step reads more than once.
Keep = Callable[[DataFrame], DataFrame]


def _as_is(df: DataFrame) -> DataFrame:
    return df


# ---------------------------------------------------------------- calendar

# Public holidays on fixed days of every year: (month, day, name).
FIXED_HOLIDAYS = [
    (1, 1, "Tết Dương lịch"),
    (4, 30, "Ngày Giải phóng miền Nam"),
    (5, 1, "Ngày Quốc tế Lao động"),
    (9, 2, "Ngày Quốc khánh"),
]

# Lunar New Year days marked as holidays, 2015 to 2030.
LUNAR_NEW_YEAR = [
    "2015-02-14", "2015-02-15", "2015-02-16", "2016-02-08", "2017-01-28", "2018-02-16",
    "2019-02-05", "2020-01-25", "2021-02-12", "2022-02-01", "2023-01-22", "2024-02-10",
    "2025-01-29", "2026-02-17", "2027-02-06", "2028-01-26", "2029-02-13", "2030-02-03",
]

CALENDAR_START = "2015-01-01"
CALENDAR_END = "2030-12-31"
FISCAL_OFFSET_MONTHS = 3


def holidays(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """(full_date, holiday_name) for every listed holiday inside the range."""
    y0, y1 = int(start[:4]), int(end[:4])
    rows = [(_dt.date(y, m, d), name) for y in range(y0, y1 + 1) for m, d, name in FIXED_HOLIDAYS]
    rows += [(_dt.date.fromisoformat(d), f"Tết Nguyên đán {d[:4]}") for d in LUNAR_NEW_YEAR]
    df = spark.createDataFrame(rows, "full_date date, holiday_name string")
    return df.where(F.col("full_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def build_date_dimension(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                         fiscal_offset_months: int = FISCAL_OFFSET_MONTHS) -> DataFrame:
    """One row per day. Sunday is weekday 1; week 1 holds 1 January and weeks
    start on Sunday; the fiscal year and quarter are those of the date plus
    ``fiscal_offset_months``. The table is bounded by the date range."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    d = F.col("full_date")
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    fiscal = F.add_months(d, fiscal_offset_months)
    cal = days.select(
        date_key(d).alias("date_key"),
        d,
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int").alias("week_of_year"),
        (F.year(d) * 100 + F.month(d)).alias("month_key"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_of_year"),
        F.quarter(d).alias("quarter_key"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"),
        F.year(d).alias("year_key"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.year(fiscal).alias("fiscal_year"),
        F.quarter(fiscal).alias("fiscal_quarter"),
    )
    cal = cal.join(F.broadcast(holidays(spark, start, end)), "full_date", "left")
    return cal.withColumn("is_holiday", F.col("holiday_name").isNotNull()).select(
        "date_key", "full_date", "day_name", "day_of_week", "day_of_month", "day_of_year", "week_of_year",
        "month_key", "month_name", "month_of_year", "quarter_key", "quarter_name", "year_key", "year_month",
        "is_weekend", "is_holiday", "holiday_name", "fiscal_year", "fiscal_quarter",
    )


# ---------------------------------------------------------------- products

PRODUCT_TRACKED = ["product_name", "brand", "category", "subcategory", "unit_cost", "list_price", "sku", "barcode"]
# Defaults applied before versions are compared (prices default to 0 when prepared).
PRODUCT_DEFAULTS = {"brand": "Khác", "category": "Khác"}
PRODUCT_HISTORY_COLUMNS = [
    "product_key", "product_code", "product_name", "brand", "category", "subcategory", "unit_cost",
    "list_price", "sku", "barcode", "effective_date", "expiration_date", "is_current",
]


def product_history(product_feed: DataFrame, keep: Keep = _as_is) -> DataFrame:
    """Type-2 history of the shared product dimension over landing-day batches."""
    batches = P.prepare_products(product_feed, per_batch=True)
    batches = batches.withColumns({
        "unit_cost": F.coalesce("unit_cost", F.lit(0).cast("decimal(18,2)")),
        "list_price": F.coalesce("list_price", F.lit(0).cast("decimal(18,2)")),
    })
    versions = history(batches, ["product_code"], PRODUCT_TRACKED, defaults=PRODUCT_DEFAULTS)
    keyed = assign_keys(keep(versions), "effective_date", ["product_code"], "product_key")
    return keyed.select(PRODUCT_HISTORY_COLUMNS)


# ---------------------------------------------------------------- customers

CUSTOMER_TRACKED = ["full_name", "customer_type", "city", "loyalty_tier", "phone", "address", "email"]
CUSTOMER_DEFAULTS = {"customer_type": "Khách lẻ", "loyalty_tier": "Bronze"}
CUSTOMER_HISTORY_COLUMNS = [
    "customer_key", "tenant_id", "customer_code", "full_name", "customer_type", "city", "loyalty_tier",
    "loyalty_points", "phone", "address", "email", "gender", "birth_date", "effective_date",
    "expiration_date", "is_current",
]


def customer_history(customer_feed: DataFrame, tenants: DataFrame, as_of, keep: Keep = _as_is) -> DataFrame:
    """Type-2 history of each tenant's customers; an incoming NULL carries the
    earlier value forward, and points, gender and birth date never version."""
    batches = P.prepare_customers(customer_feed, tenants, as_of, per_batch=True)
    batches = batches.withColumn("loyalty_points", F.coalesce("loyalty_points", F.lit(0)))
    versions = history(batches, ["tenant_id", "customer_code"], CUSTOMER_TRACKED,
                       defaults=CUSTOMER_DEFAULTS, carry_nulls=True)
    keyed = assign_keys(keep(versions), "effective_date", ["tenant_id", "customer_code"], "customer_key")
    return keyed.select(CUSTOMER_HISTORY_COLUMNS)


# ---------------------------------------------------------------- suppliers

SUPPLIER_DIMENSION_COLUMNS = [
    "supplier_key", "supplier_code", "supplier_name", "contact_name", "phone", "email", "city",
    "country", "tax_code", "payment_terms", "is_active", "created_at",
]
DEFAULT_COUNTRY = "Việt Nam"


def supplier_states(supplier_feed: DataFrame) -> DataFrame:
    """Type-1 supplier state after each batch; country is insert-only."""
    batches = P.prepare_suppliers(supplier_feed, per_batch=True)
    return state_intervals(batches, ["supplier_code"], insert_only={"country": DEFAULT_COUNTRY})


def supplier_dimension(supplier_feed: DataFrame, keep: Keep = _as_is) -> DataFrame:
    states = supplier_states(supplier_feed).where("is_latest")
    states = states.withColumns({"is_active": F.lit(True), "created_at": F.col("first_date")})
    keyed = assign_keys(keep(states), "first_date", ["supplier_code"], "supplier_key")
    return keyed.select(SUPPLIER_DIMENSION_COLUMNS + ["first_date"])


# ---------------------------------------------------------------- stores

STORE_DIMENSION_COLUMNS = [
    "store_key", "tenant_id", "store_code", "store_name", "city", "store_type", "district", "region",
    "open_date", "close_date", "is_active",
]
DEFAULT_STORE_TYPE = "Cửa hàng truyền thống"


def store_states(store_feed: DataFrame, tenants: DataFrame, as_of) -> DataFrame:
    batches = P.prepare_stores(store_feed, tenants, as_of, per_batch=True)
    return state_intervals(batches, ["tenant_id", "store_code"], keep_on_null={"store_type": DEFAULT_STORE_TYPE})


def store_dimension(store_feed: DataFrame, tenants: DataFrame, as_of, keep: Keep = _as_is) -> DataFrame:
    """Type-1 store dimension: latest attributes, store type kept on NULL."""
    states = store_states(store_feed, tenants, as_of).where("is_latest")
    keyed = assign_keys(keep(states), "first_date", ["tenant_id", "store_code"], "store_key")
    return keyed.select(STORE_DIMENSION_COLUMNS + ["first_date"])


# ---------------------------------------------------------------- employees

EMPLOYEE_DIMENSION_COLUMNS = [
    "employee_key", "tenant_id", "employee_code", "full_name", "position", "department", "shift",
    "hire_date", "termination_date", "is_active",
]
DEFAULT_SHIFT = "Sáng"


def employee_states(employee_feed: DataFrame, tenants: DataFrame, as_of) -> DataFrame:
    """Type-1 employee state after each batch, with the shift kept on NULL."""
    batches = P.prepare_employees(employee_feed, tenants, as_of, per_batch=True)
    return state_intervals(batches, ["tenant_id", "employee_code"], keep_on_null={"shift": DEFAULT_SHIFT})


def employee_keys(states: DataFrame) -> DataFrame:
    firsts = states.where("is_latest")
    return assign_keys(firsts, "first_date", ["tenant_id", "employee_code"], "employee_key").select(
        "tenant_id", "employee_code", "employee_key")


def employee_dimension(employee_feed: DataFrame, tenants: DataFrame, as_of) -> DataFrame:
    states = employee_states(employee_feed, tenants, as_of)
    latest = states.where("is_latest")
    keyed = assign_keys(latest, "first_date", ["tenant_id", "employee_code"], "employee_key")
    return keyed.select(EMPLOYEE_DIMENSION_COLUMNS + ["first_date"])


# ---------------------------------------------------------------- key registry

def surrogate_key_registry(products: DataFrame, customers: DataFrame, suppliers: DataFrame,
                           stores: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per dimension member or version with its surrogate key."""
    def rows(df, name, key_cols, key, eff):
        return df.select(
            F.lit(name).alias("dimension"),
            F.concat_ws("|", *[F.col(c) for c in key_cols]).alias("business_key"),
            (F.col(eff) if eff else F.lit(None).cast("date")).alias("effective_date"),
            F.col(key).alias("surrogate_key"),
        )
    return (
        rows(products, "product", ["product_code"], "product_key", "effective_date")
        .unionByName(rows(customers, "customer", ["tenant_id", "customer_code"], "customer_key", "effective_date"))
        .unionByName(rows(suppliers, "supplier", ["supplier_code"], "supplier_key", None))
        .unionByName(rows(stores, "store", ["tenant_id", "store_code"], "store_key", None))
        .unionByName(rows(employees, "employee", ["tenant_id", "employee_code"], "employee_key", None))
    )


def product_price_history(products: DataFrame) -> DataFrame:
    """Versions whose list price or cost differs from the previous version."""
    w = Window.partitionBy("product_code").orderBy("effective_date")
    df = products.select(
        "product_code", "effective_date", "list_price", "unit_cost",
        F.lag("list_price").over(w).alias("previous_list_price"),
        F.lag("unit_cost").over(w).alias("previous_unit_cost"),
        F.lag("effective_date").over(w).alias("_prev"),
    )
    df = df.where(F.col("_prev").isNotNull() & (
        ~F.col("list_price").eqNullSafe(F.col("previous_list_price"))
        | ~F.col("unit_cost").eqNullSafe(F.col("previous_unit_cost"))))
    change = F.when(F.col("previous_list_price") != 0, F.round(
        F.try_divide((F.col("list_price") - F.col("previous_list_price")).cast("decimal(28,2)"),
                     F.col("previous_list_price").cast("decimal(18,2)")) * 100, 2))
    return df.select(
        "product_code", "effective_date", "previous_list_price", "list_price", "previous_unit_cost",
        "unit_cost", change.cast("decimal(18,2)").alias("list_price_change_pct"),
    )
