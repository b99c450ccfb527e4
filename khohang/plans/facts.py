"""Fact loads with dimension lookups, quarantine and load reconciliation.

Each transaction row belongs to the batch of the day its file landed, and
its lookups see the dimensions as they stood after that day's master-data
batches: the product version effective on the batch date, a store or
supplier first seen on or before it, the customer version and the employee
state covering it. All lookups are equi-joins on the business key with an
interval condition, so Spark can pick broadcast or sort-merge joins (and
split hot keys) on its own.

Every prepared row gets exactly one outcome. A row whose key an earlier
batch already inserted is ``skipped``; otherwise a row failing a lookup is
``rejected``; otherwise it is ``inserted``. For the stock fact, a later batch
replaces the row of its key instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khohang.functions.dates import date_key
from khohang.functions.numbers import MONEY
from khohang.operators.dedup import keep_first, keep_last
from khohang.operators.scd import as_of_condition

INSERTED, SKIPPED, REJECTED = "inserted", "skipped", "rejected"

# Prefix that no cleaned code can carry (control characters are deleted by
# cleansing); used to spread rows without a code over the shuffle instead of
# sending them all to the partition of NULL.
_NO_CODE = "\u0000"


def _spread_nulls(code: Column, *salt: Column) -> Column:
    return F.coalesce(code, F.concat(F.lit(_NO_CODE), F.xxhash64(*salt).cast("string")))


def _lookup_product(df: DataFrame, products: DataFrame, prefix: str = "p_") -> DataFrame:
    p = products.select(
        F.col("product_code").alias(f"{prefix}code"),
        F.col("product_key").alias(f"{prefix}key"),
        F.col("unit_cost").alias(f"{prefix}unit_cost"),
        F.col("effective_date").alias(f"{prefix}from"),
        F.col("expiration_date").alias(f"{prefix}to"),
    )
    cond = (F.col("product_code") == F.col(f"{prefix}code")) & as_of_condition(
        F.col("batch_date"), F.col(f"{prefix}from"), F.col(f"{prefix}to"))
    return df.join(p, cond, "left").drop(f"{prefix}code", f"{prefix}from", f"{prefix}to")


def _lookup_first_seen(df: DataFrame, dim: DataFrame, keys: list[str], key_col: str, prefix: str) -> DataFrame:
    d = dim.select(*[F.col(k).alias(prefix + k) for k in keys], F.col(key_col).alias(prefix + "key"),
                   F.col("first_date").alias(prefix + "from"))
    cond = F.col(prefix + "from") <= F.col("batch_date")
    for k in keys:
        cond = cond & (F.col(k) == F.col(prefix + k))
    return df.join(d, cond, "left").drop(*[prefix + k for k in keys], prefix + "from")


def _lookup_customer(df: DataFrame, customers: DataFrame, salt: list[str]) -> DataFrame:
    c = customers.select(
        F.col("tenant_id").alias("c_tenant"), F.col("customer_code").alias("c_code"),
        F.col("customer_key").alias("c_key"), F.col("effective_date").alias("c_from"),
        F.col("expiration_date").alias("c_to"))
    probe = df.withColumn("_c_probe", _spread_nulls(F.col("customer_code"), *[F.col(s) for s in salt]))
    cond = ((F.col("tenant_id") == F.col("c_tenant")) & (F.col("_c_probe") == F.col("c_code"))
            & as_of_condition(F.col("batch_date"), F.col("c_from"), F.col("c_to")))
    return probe.join(c, cond, "left").drop("c_tenant", "c_code", "c_from", "c_to", "_c_probe")


def _lookup_employee(df: DataFrame, employee_states: DataFrame, salt: list[str]) -> DataFrame:
    e = employee_states.select(
        F.col("tenant_id").alias("e_tenant"), F.col("employee_code").alias("e_code"),
        F.col("employee_key").alias("e_key"), F.col("is_active").alias("e_active"),
        F.col("valid_from").alias("e_from"), F.col("valid_to").alias("e_to"))
    probe = df.withColumn("_e_probe", _spread_nulls(F.col("employee_code"), *[F.col(s) for s in salt]))
    cond = ((F.col("tenant_id") == F.col("e_tenant")) & (F.col("_e_probe") == F.col("e_code"))
            & as_of_condition(F.col("batch_date"), F.col("e_from"), F.col("e_to")))
    out = probe.join(e, cond, "left").drop("e_tenant", "e_code", "e_from", "e_to", "_e_probe")
    return out.withColumn("e_key", F.when(F.col("e_active"), F.col("e_key"))).drop("e_active")


def _classify(df: DataFrame, keys: list[str], passes: Column) -> DataFrame:
    """Outcome per row: skipped after an earlier inserting batch, else rejected
    on a failed lookup, else inserted."""
    w = Window.partitionBy(*keys)
    first_ok = F.min(F.when(passes, F.col("batch_date"))).over(w)
    df = df.withColumn("_first_ok", first_ok).withColumn("_passes", passes)
    outcome = (F.when(F.col("_first_ok").isNotNull() & (F.col("batch_date") > F.col("_first_ok")), SKIPPED)
               .when(F.col("_passes"), INSERTED).otherwise(REJECTED))
    return df.withColumn("outcome", outcome).drop("_first_ok", "_passes")


# ---------------------------------------------------------------- sales

SALES_KEY = ["tenant_id", "invoice_number", "product_code"]
SALES_FACT_COLUMNS = [
    "tenant_id", "invoice_number", "product_code", "line_number", "date_key", "product_key", "store_key",
    "customer_key", "employee_key", "quantity", "unit_price", "discount_amount", "gross_sales_amount",
    "net_sales_amount", "cost_amount", "gross_profit_amount", "payment_method", "sales_channel",
    "sales_group", "return_flag", "return_reason",
]


def sales_outcomes(sales_batches: DataFrame, products: DataFrame, stores: DataFrame,
                   customers: DataFrame, employee_states: DataFrame) -> DataFrame:
    """Prepared sales rows of every batch with their lookups and outcome."""
    df = _lookup_product(sales_batches, products)
    df = _lookup_first_seen(df, stores, ["tenant_id", "store_code"], "store_key", "s_")
    df = _lookup_customer(df, customers, SALES_KEY)
    df = _lookup_employee(df, employee_states, SALES_KEY)
    passes = F.col("p_key").isNotNull() & F.col("s_key").isNotNull()
    return _classify(df, SALES_KEY, passes)


def sales_fact(outcomes: DataFrame) -> DataFrame:
    """Inserted sales lines with keys, amounts and profit (net is not floored)."""
    df = outcomes.where(F.col("outcome") == INSERTED)
    gross = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    net = (gross - F.col("discount")).cast(MONEY)
    cost = (F.col("quantity") * F.coalesce(F.col("p_unit_cost"), F.lit(0))).cast(MONEY)
    return df.select(
        "tenant_id", "invoice_number", "product_code", "line_number",
        date_key("sale_date").alias("date_key"),
        F.col("p_key").alias("product_key"),
        F.col("s_key").alias("store_key"),
        F.coalesce(F.col("c_key"), F.lit(-1)).cast("bigint").alias("customer_key"),
        F.coalesce(F.col("e_key"), F.lit(-1)).cast("bigint").alias("employee_key"),
        "quantity", "unit_price",
        F.col("discount").alias("discount_amount"),
        gross.alias("gross_sales_amount"),
        net.alias("net_sales_amount"),
        cost.alias("cost_amount"),
        (net - cost).cast(MONEY).alias("gross_profit_amount"),
        F.coalesce("payment_method", F.lit("Tiền mặt")).alias("payment_method"),
        F.coalesce("sales_channel", F.lit("InStore")).alias("sales_channel"),
        F.coalesce("sales_group", F.lit("Bán lẻ")).alias("sales_group"),
        F.col("is_return").alias("return_flag"),
        "return_reason",
        "sale_date", "batch_date", "store_code", "customer_code", "employee_code",
    )


def _raw_data(cols: list[str]) -> Column:
    return F.concat_ws(";", *[F.concat(F.lit(c + "="), F.coalesce(F.col(c).cast("string"), F.lit("")))
                              for c in cols])


def sales_rejects(outcomes: DataFrame) -> DataFrame:
    """One error row per failed lookup of a rejected sales line (earliest batch)."""
    df = outcomes.where(F.col("outcome") == REJECTED)
    reasons = F.filter(F.array(
        F.when(F.col("p_key").isNull(), F.struct(F.lit("DIMENSION_NOT_FOUND").alias("error_type"),
                                                 F.col("product_code").alias("source_key"))),
        F.when(F.col("s_key").isNull(), F.struct(F.lit("STORE_NOT_FOUND").alias("error_type"),
                                                 F.col("store_code").alias("source_key"))),
    ), lambda x: x.isNotNull())
    raw = _raw_data(["invoice_number", "line_number", "sale_date", "product_code", "store_code",
                     "customer_code", "employee_code", "quantity", "unit_price", "discount", "source_file",
                     "source_row"])
    out = df.select("tenant_id", "invoice_number", "product_code", "sale_date", "batch_date",
                    raw.alias("raw_data"), F.explode(reasons).alias("r"))
    out = out.select(
        "tenant_id", "invoice_number", "product_code", "r.error_type", "r.source_key",
        F.lit("staging_sales").alias("source_table"), F.col("sale_date").alias("error_batch_date"),
        "raw_data", F.col("batch_date").alias("load_batch"))
    out = keep_first(out, ["tenant_id", "invoice_number", "product_code", "error_type"], ["load_batch"])
    return out.select("tenant_id", "invoice_number", "product_code", "error_type", "source_key",
                      "source_table", F.col("error_batch_date").alias("batch_date"), "raw_data",
                      "load_batch")


# ---------------------------------------------------------------- purchases

PURCHASE_KEY = ["tenant_id", "order_number", "product_code", "line_number"]
PURCHASE_FACT_COLUMNS = [
    "tenant_id", "order_number", "product_code", "line_number", "date_key", "product_key", "supplier_key",
    "store_key", "quantity", "unit_cost", "total_cost", "discount_amount", "net_cost", "tax_amount",
    "received_qty", "grn_number", "received_date", "due_date", "payment_status", "payment_method",
    "quality_status",
]


def purchase_outcomes(purchase_batches: DataFrame, products: DataFrame, suppliers: DataFrame,
                      stores: DataFrame) -> DataFrame:
    df = _lookup_product(purchase_batches, products)
    df = _lookup_first_seen(df, suppliers, ["supplier_code"], "supplier_key", "u_")
    df = _lookup_first_seen(df, stores, ["tenant_id", "store_code"], "store_key", "s_")
    passes = F.col("p_key").isNotNull() & F.col("u_key").isNotNull() & F.col("s_key").isNotNull()
    return _classify(df, PURCHASE_KEY, passes)


def purchase_fact(outcomes: DataFrame) -> DataFrame:
    """Inserted purchase lines; the earliest batch of a line wins."""
    df = outcomes.where(F.col("outcome") == INSERTED)
    total = (F.col("quantity") * F.col("unit_cost")).cast(MONEY)
    return df.select(
        "tenant_id", "order_number", "product_code", "line_number",
        date_key("purchase_date").alias("date_key"),
        F.col("p_key").alias("product_key"), F.col("u_key").alias("supplier_key"),
        F.col("s_key").alias("store_key"),
        "quantity", "unit_cost",
        total.alias("total_cost"),
        F.col("discount").alias("discount_amount"),
        (total - F.col("discount")).cast(MONEY).alias("net_cost"),
        F.col("tax").alias("tax_amount"),
        F.coalesce("received_qty", "quantity").cast("int").alias("received_qty"),
        "grn_number", "received_date", "due_date",
        F.coalesce("payment_status", F.lit("Pending")).alias("payment_status"),
        F.coalesce("payment_method", F.lit("Tiền mặt")).alias("payment_method"),
        F.coalesce("quality_status", F.lit("Passed")).alias("quality_status"),
        "purchase_date", "batch_date", "store_code", "supplier_code",
    )


def purchase_rejects(outcomes: DataFrame) -> DataFrame:
    """One row per rejected purchase line (earliest rejecting batch)."""
    df = outcomes.where(F.col("outcome") == REJECTED)
    missing = (F.when(F.col("p_key").isNull(), "product").when(F.col("u_key").isNull(), "supplier")
               .otherwise("store"))
    etype = F.when(F.col("p_key").isNull() | F.col("u_key").isNull(), "DIMENSION_NOT_FOUND") \
        .otherwise("STORE_NOT_FOUND")
    out = df.select(*PURCHASE_KEY, etype.alias("error_type"), missing.alias("missing"),
                    F.col("product_code").alias("source_key"), F.col("purchase_date").alias("error_batch_date"),
                    F.col("batch_date").alias("load_batch"))
    out = keep_first(out, PURCHASE_KEY, ["load_batch"])
    return out.select(*PURCHASE_KEY, "error_type", "missing", "source_key",
                      F.col("error_batch_date").alias("batch_date"), "load_batch")


# ---------------------------------------------------------------- stock

STOCK_KEY = ["tenant_id", "snapshot_date", "product_code", "store_code"]
STOCK_FACT_COLUMNS = [
    "tenant_id", "snapshot_date", "product_code", "store_code", "date_key", "product_key", "store_key",
    "opening_qty", "received_qty", "sold_qty", "returned_qty", "adjusted_qty", "closing_qty", "unit_cost",
    "opening_value", "received_value", "sold_value", "closing_value", "reorder_level", "days_of_stock",
    "stock_status", "movement_type",
]


def stock_lookups(stock_batches: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    df = _lookup_product(stock_batches, products)
    df = _lookup_first_seen(df, stores, ["tenant_id", "store_code"], "store_key", "s_")
    return df.withColumn("passes", F.col("p_key").isNotNull() & F.col("s_key").isNotNull())


def stock_status(closing: Column, reorder: Column) -> Column:
    return (F.when(closing == 0, "Out of Stock").when(closing <= reorder, "Low")
            .when(closing > reorder * 5, "Overstock").otherwise("Normal"))


def stock_fact(lookups: DataFrame) -> DataFrame:
    """Upserted daily snapshots: per key, the row of the latest batch that
    passed its lookups."""
    df = keep_last(lookups.where("passes"), STOCK_KEY, ["batch_date"])
    cost = F.coalesce(F.col("unit_cost"), F.col("p_unit_cost")).cast(MONEY)
    closing = (F.col("opening_qty") + F.col("received_qty") - F.col("sold_qty")
               + F.col("returned_qty") + F.col("adjusted_qty")).cast("int")
    df = df.withColumns({"_cost": cost, "_closing": closing})

    def value(c: str) -> Column:
        return (F.col(c) * F.col("_cost")).cast(MONEY)

    sold = F.col("sold_qty")
    days = F.when(sold > 0, F.round(F.try_divide((F.col("opening_qty") + F.col("received_qty")).cast("decimal(18,2)"),
                                                 sold.cast("decimal(18,2)")), 2)).otherwise(F.lit(999))
    return df.select(
        "tenant_id", "snapshot_date", "product_code", "store_code",
        date_key("snapshot_date").alias("date_key"),
        F.col("p_key").alias("product_key"), F.col("s_key").alias("store_key"),
        "opening_qty", "received_qty", "sold_qty", "returned_qty", "adjusted_qty",
        F.col("_closing").alias("closing_qty"),
        F.col("_cost").alias("unit_cost"),
        value("opening_qty").alias("opening_value"),
        value("received_qty").alias("received_value"),
        value("sold_qty").alias("sold_value"),
        (F.col("_closing") * F.col("_cost")).cast(MONEY).alias("closing_value"),
        "reorder_level",
        days.cast("decimal(10,2)").alias("days_of_stock"),
        stock_status(F.col("_closing"), F.col("reorder_level")).alias("stock_status"),
        F.coalesce("movement_type", F.lit("Daily Count")).alias("movement_type"),
        "batch_date",
    )


def stock_rejects(lookups: DataFrame) -> DataFrame:
    """Stock rows quarantined for an unknown product or store."""
    df = lookups.where(~F.col("passes"))
    etype = F.when(F.col("p_key").isNull(), "DIMENSION_NOT_FOUND").otherwise("STORE_NOT_FOUND")
    key = F.when(F.col("p_key").isNull(), F.col("product_code")).otherwise(F.col("store_code"))
    return df.select(*STOCK_KEY, etype.alias("error_type"), key.alias("source_key"),
                     F.lit("staging_inventory").alias("source_table"),
                     F.col("snapshot_date").alias("batch_date"), F.col("batch_date").alias("load_batch"))


# ---------------------------------------------------------------- reconciliation

def reconciliation(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rows per (fact, tenant, landing day) by outcome; processed is their sum."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("tenant_id", "batch_date").agg(
            F.count(F.lit(1)).alias("rows_processed"),
            F.count_if(F.col("outcome") == INSERTED).alias("rows_inserted"),
            F.count_if(F.col("outcome") == SKIPPED).alias("rows_skipped"),
            F.count_if(F.col("outcome") == REJECTED).alias("rows_rejected"),
        ).select(F.lit(name).alias("fact_table"), "tenant_id", "batch_date", "rows_processed",
                 "rows_inserted", "rows_skipped", "rows_rejected")
    return count(sales, "sales").unionByName(count(purchases, "purchase"))
