"""Marts: per-tenant summaries rebuilt from the facts.

Facts join their dimensions by surrogate key; dimensions are small next to
the facts, so adaptive execution turns those joins into broadcasts when the
measured side is under the broadcast threshold and keeps sort-merge joins
otherwise. Ratios are 0 unless the denominator is positive; amounts have 2
places and percentages 4, rounded half-up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khohang.functions.numbers import pct, ratio
from khohang.operators import ranking
from khohang.operators.dedup import keep_last


def _date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def _calendar_parts(date_key: Column) -> dict[str, Column]:
    month = (F.floor(date_key / 100) % 100).cast("int")
    return {
        "year": F.floor(date_key / 10000).cast("int"),
        "quarter": F.floor((month + 2) / 3).cast("int"),
        "month": month,
    }


# ---------------------------------------------------------------- sales summary

SALES_SUMMARY_COLUMNS = [
    "tenant_id", "date_key", "store_code", "category", "brand", "year", "quarter", "month",
    "total_revenue", "total_gross_profit", "total_cost", "total_discount", "total_orders", "total_qty",
    "total_returns", "avg_order_value", "avg_qty_per_order", "gross_margin_pct",
]


def sales_summary(sales_fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """By tenant, day, store, category and brand; returns are summed unnegated."""
    p = products.select("product_key", "category", "brand")
    s = stores.select("store_key", F.col("store_code").alias("_store_code"))
    df = sales_fact.join(p, "product_key", "inner").join(s, "store_key", "inner")
    agg = df.groupBy("tenant_id", "date_key", F.col("_store_code").alias("store_code"), "category", "brand").agg(
        F.sum("net_sales_amount").alias("total_revenue"),
        F.sum("gross_profit_amount").alias("total_gross_profit"),
        F.sum("cost_amount").alias("total_cost"),
        F.sum("discount_amount").alias("total_discount"),
        F.countDistinct("invoice_number").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.coalesce(F.sum(F.when(F.col("return_flag"), F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("total_returns"),
    )
    return agg.withColumns({
        **_calendar_parts(F.col("date_key")),
        "avg_order_value": ratio("total_revenue", "total_orders", 2, "decimal(18,2)"),
        "avg_qty_per_order": ratio("total_qty", "total_orders", 2, "decimal(18,2)"),
        "gross_margin_pct": pct("total_gross_profit", "total_revenue", 4, "decimal(18,4)"),
    }).select(SALES_SUMMARY_COLUMNS)


# ---------------------------------------------------------------- stock alerts

STOCK_ALERT_COLUMNS = [
    "tenant_id", "product_code", "store_code", "snapshot_date", "current_qty", "sold_qty", "reorder_level",
    "closing_value", "alert_level", "alert_message", "max_stock_level", "suggested_order_qty",
    "days_of_stock", "days_since_last_sale",
]

# Message shown for each alert level; Normal has none.
ALERT_MESSAGES = {
    "Out of Stock": "Hết hàng - cần nhập hàng ngay",
    "Low": "Tồn kho thấp - cần bổ sung hàng",
    "Overstock": "Tồn kho vượt mức tối đa",
}


def stock_alerts(stock_fact: DataFrame, sales_fact: DataFrame) -> DataFrame:
    """Latest snapshot per tenant, product and store, with alert details."""
    key = ["tenant_id", "product_code", "store_code"]
    latest = keep_last(stock_fact, key, ["snapshot_date"])
    last_sale = (sales_fact.where(~F.col("return_flag")).groupBy(*key)
                 .agg(F.max("sale_date").alias("_last_sale")))
    df = latest.join(last_sale, key, "left")
    msg = F.lit(None).cast("string")
    for level, text in ALERT_MESSAGES.items():
        msg = F.when(F.col("stock_status") == level, F.lit(text)).otherwise(msg)
    closing, reorder = F.col("closing_qty"), F.col("reorder_level")
    since = F.when(F.col("sold_qty") > 0, F.lit(0)).when(
        F.col("_last_sale").isNotNull(), F.datediff("snapshot_date", "_last_sale"))
    return df.select(
        *key, "snapshot_date",
        closing.alias("current_qty"), "sold_qty", "reorder_level", "closing_value",
        F.col("stock_status").alias("alert_level"),
        msg.alias("alert_message"),
        (reorder * 5).cast("int").alias("max_stock_level"),
        F.when(closing <= reorder, reorder * 2 - closing).otherwise(F.lit(0)).cast("int").alias("suggested_order_qty"),
        "days_of_stock",
        since.cast("int").alias("days_since_last_sale"),
    )


# ---------------------------------------------------------------- customer RFM

RFM_BASE_COLUMNS = [
    "tenant_id", "customer_code", "city", "customer_type", "loyalty_tier", "has_purchased",
    "first_purchase_date", "last_purchase_date", "recency_days", "lifetime_days", "frequency_orders",
    "monetary_amount", "last_90_days_revenue", "last_30_days_revenue",
]


def rfm_base(sales_fact: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Per current customer: purchase dates, recency, lifetime, orders, spend
    and recent revenue over non-return sales of any of its versions."""
    as_of = _date(as_of)
    versions = customers.select("customer_key", F.col("tenant_id").alias("_t"), F.col("customer_code").alias("_c"))
    sales = (sales_fact.where(~F.col("return_flag") & (F.col("customer_key") > 0))
             .join(versions, "customer_key", "inner"))
    money0 = F.lit(0).cast("decimal(28,2)")
    agg = sales.groupBy(F.col("_t").alias("tenant_id"), F.col("_c").alias("customer_code")).agg(
        F.min("sale_date").alias("_first"),
        F.max("sale_date").alias("_last"),
        F.countDistinct("invoice_number").alias("_orders"),
        F.sum("net_sales_amount").alias("_spend"),
        F.sum(F.when(F.col("sale_date") >= F.date_sub(as_of, 90), F.col("net_sales_amount"))).alias("_r90"),
        F.sum(F.when(F.col("sale_date") >= F.date_sub(as_of, 30), F.col("net_sales_amount"))).alias("_r30"),
    )
    current = customers.where("is_current").select("tenant_id", "customer_code", "city", "customer_type",
                                                    "loyalty_tier")
    df = current.join(agg, ["tenant_id", "customer_code"], "left")
    bought = F.col("_last").isNotNull()
    first = F.coalesce("_first", as_of)
    last = F.coalesce("_last", as_of)
    return df.select(
        "tenant_id", "customer_code",
        F.coalesce("city", F.lit("Khác")).alias("city"),
        F.coalesce("customer_type", F.lit("Khách lẻ")).alias("customer_type"),
        F.coalesce("loyalty_tier", F.lit("Bronze")).alias("loyalty_tier"),
        bought.alias("has_purchased"),
        first.alias("first_purchase_date"),
        last.alias("last_purchase_date"),
        F.datediff(as_of, last).cast("int").alias("recency_days"),
        F.datediff(last, first).cast("int").alias("lifetime_days"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("frequency_orders"),
        F.coalesce("_spend", money0).cast("decimal(28,2)").alias("monetary_amount"),
        F.coalesce("_r90", money0).cast("decimal(28,2)").alias("last_90_days_revenue"),
        F.coalesce("_r30", money0).cast("decimal(28,2)").alias("last_30_days_revenue"),
    )


RFM_SCORE_COLUMNS = ["tenant_id", "customer_code", "recency_score", "frequency_score", "monetary_score",
                     "rfm_score", "rfm_grade"]

# Score cut points on the rounded percent rank: p <= 0.2 gives 1, ... else 5.
SCORE_CUTS = [0.2, 0.4, 0.6, 0.8]


def _score(p: Column) -> Column:
    p = F.round(p, 4)
    expr = None
    for i, cut in enumerate(SCORE_CUTS, start=1):
        c = p <= F.lit(cut).cast("decimal(5,4)")
        expr = F.when(c, i) if expr is None else expr.when(c, i)
    return expr.otherwise(len(SCORE_CUTS) + 1).cast("int")


def rfm_scores(base: DataFrame) -> DataFrame:
    """Scores 1-5 from percent ranks within each tenant; the most recent
    customers rank highest on recency.

    The three measures are ranked in one pass over a long table of
    (tenant, measure, value), so the base is scanned and joined back once."""
    value_type = "decimal(30,2)"
    measures = F.array(
        F.struct(F.lit("R").alias("m"), (-F.col("recency_days")).cast(value_type).alias("v")),
        F.struct(F.lit("F").alias("m"), F.col("frequency_orders").cast(value_type).alias("v")),
        F.struct(F.lit("M").alias("m"), F.col("monetary_amount").cast(value_type).alias("v")),
    )
    long = base.select("tenant_id", "customer_code", F.explode(measures).alias("x")).select(
        "tenant_id", "customer_code", F.col("x.m").alias("measure"), F.col("x.v").alias("value"))
    ranked = ranking.percent_rank(long, ["tenant_id", "measure"], "value", "p")
    ranked = ranked.withColumn("score", _score(F.col("p")))

    def pick(m: str) -> Column:
        return F.max(F.when(F.col("measure") == m, F.col("score"))).cast("int")

    df = ranked.groupBy("tenant_id", "customer_code").agg(
        pick("R").alias("recency_score"), pick("F").alias("frequency_score"), pick("M").alias("monetary_score"))
    return df.withColumns({
        "rfm_score": (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int"),
        "rfm_grade": F.concat(F.col("recency_score").cast("string"), F.col("frequency_score").cast("string"),
                              F.col("monetary_score").cast("string")),
    }).select(RFM_SCORE_COLUMNS)


# Segments, first match wins: (name, description, condition on R and F and M).
def _segments() -> list[tuple[str, str, Column]]:
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return [
        ("Champions", "Mua gần đây, mua thường xuyên và chi tiêu nhiều", (r >= 4) & (f >= 4) & (m >= 4)),
        ("Loyal Customers", "Mua hàng đều đặn, phản hồi tốt với khuyến mãi", (r >= 3) & (f >= 3)),
        ("Potential Loyalists", "Khách gần đây, có tiềm năng trở thành trung thành", (r >= 3) & (f <= 2)),
        ("New Customers", "Khách mới mua lần đầu gần đây", (r >= 4) & (f <= 2)),
        ("At Risk", "Từng mua thường xuyên nhưng đã lâu không quay lại", r.between(2, 3) & (f >= 3)),
        ("Can't Lose Them", "Khách giá trị cao sắp rời bỏ", (r <= 2) & (f >= 3)),
        ("Lost Customers", "Đã lâu không mua và mua ít", (r <= 2) & (f <= 2)),
    ]


UNCLASSIFIED = ("Unclassified", "Chưa phân loại")

# Churn risk by recency: (days above which, score), checked in order.
CHURN_STEPS = [(180, 90), (90, 70), (60, 50), (30, 30), (14, 15)]

CUSTOMER_RFM_COLUMNS = [
    "tenant_id", "customer_code", "recency_days", "frequency_orders", "monetary_amount", "recency_score",
    "frequency_score", "monetary_score", "rfm_score", "rfm_grade", "segment", "segment_desc",
    "churn_risk_score", "avg_order_value",
]


def customer_rfm(base: DataFrame, scores: DataFrame) -> DataFrame:
    df = base.join(scores, ["tenant_id", "customer_code"], "inner")
    seg = desc = None
    for name, text, cond in _segments():
        seg = F.when(cond, name) if seg is None else seg.when(cond, name)
        desc = F.when(cond, text) if desc is None else desc.when(cond, text)
    seg = seg.otherwise(UNCLASSIFIED[0])
    desc = desc.otherwise(UNCLASSIFIED[1])
    churn = None
    for days, score in CHURN_STEPS:
        c = F.col("recency_days") > days
        churn = F.when(c, score) if churn is None else churn.when(c, score)
    churn = churn.otherwise(0)
    return df.withColumns({
        "segment": seg, "segment_desc": desc, "churn_risk_score": churn.cast("int"),
        "avg_order_value": ratio("monetary_amount", "frequency_orders", 2, "decimal(18,2)"),
    }).select(CUSTOMER_RFM_COLUMNS + ["city", "customer_type", "loyalty_tier", "last_90_days_revenue",
                                      "last_30_days_revenue", "has_purchased"])


# ---------------------------------------------------------------- employee performance

EMPLOYEE_PERFORMANCE_COLUMNS = [
    "tenant_id", "employee_code", "date_key", "total_revenue", "total_gross_profit", "total_orders",
    "total_qty_sold", "total_returns", "avg_order_value", "gross_margin_pct", "conversion_rate",
    "top_product_code", "top_product_qty",
]


def employee_performance(sales_fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Per active employee and day; the top product is the largest non-return
    quantity, ties to the smallest code."""
    active = employees.where("is_active").select("employee_key", F.col("employee_code").alias("_emp"))
    df = sales_fact.where(F.col("employee_key") > 0).join(active, "employee_key", "inner")
    key = ["tenant_id", "_emp", "date_key"]
    per_product = df.where(~F.col("return_flag")).groupBy(*key, "product_code").agg(
        F.sum("quantity").cast("bigint").alias("_pq"))
    top = per_product.groupBy(*key).agg(F.min(F.struct((-F.col("_pq")).alias("nq"),
                                                       F.col("product_code").alias("code"))).alias("_top"))
    agg = df.groupBy(*key).agg(
        F.sum("net_sales_amount").alias("total_revenue"),
        F.sum("gross_profit_amount").alias("total_gross_profit"),
        F.countDistinct("invoice_number").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_qty_sold"),
        F.coalesce(F.sum(F.when(F.col("return_flag"), F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("total_returns"),
    )
    out = agg.join(top, key, "left")
    return out.select(
        "tenant_id", F.col("_emp").alias("employee_code"), "date_key",
        "total_revenue", "total_gross_profit", "total_orders", "total_qty_sold", "total_returns",
        ratio("total_revenue", "total_orders", 2, "decimal(18,2)").alias("avg_order_value"),
        pct("total_gross_profit", "total_revenue", 4, "decimal(18,4)").alias("gross_margin_pct"),
        F.lit(100).cast("decimal(5,2)").alias("conversion_rate"),
        F.col("_top.code").alias("top_product_code"),
        (-F.col("_top.nq")).cast("bigint").alias("top_product_qty"),
    )


# ---------------------------------------------------------------- purchase summary

PURCHASE_SUMMARY_COLUMNS = [
    "tenant_id", "date_key", "supplier_code", "store_code", "category", "year", "quarter", "month",
    "total_purchase_cost", "total_net_cost", "total_discount", "total_tax", "total_orders", "total_qty",
    "total_received_qty", "total_rejected_qty", "avg_unit_cost", "fill_rate_pct", "total_pending_payment",
    "total_paid_payment", "total_overdue_payment",
]


def purchase_summary(purchase_fact: DataFrame, products: DataFrame, suppliers: DataFrame,
                     stores: DataFrame) -> DataFrame:
    p = products.select("product_key", "category")
    u = suppliers.select("supplier_key", F.col("supplier_code").alias("_sup"))
    s = stores.select("store_key", F.col("store_code").alias("_store"))
    df = purchase_fact.join(p, "product_key", "inner").join(u, "supplier_key", "inner").join(s, "store_key", "inner")

    def net_if(status: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("payment_status") == status, F.col("net_cost"))),
                          F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")

    agg = df.groupBy("tenant_id", "date_key", F.col("_sup").alias("supplier_code"),
                     F.col("_store").alias("store_code"), "category").agg(
        F.sum("total_cost").alias("total_purchase_cost"),
        F.sum("net_cost").alias("total_net_cost"),
        F.sum("discount_amount").alias("total_discount"),
        F.sum("tax_amount").alias("total_tax"),
        F.countDistinct("order_number").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum("received_qty").cast("bigint").alias("total_received_qty"),
        F.sum(F.abs(F.col("quantity") - F.col("received_qty"))).cast("bigint").alias("total_rejected_qty"),
        net_if("Pending").alias("total_pending_payment"),
        net_if("Paid").alias("total_paid_payment"),
        net_if("Overdue").alias("total_overdue_payment"),
    )
    return agg.withColumns({
        **_calendar_parts(F.col("date_key")),
        "avg_unit_cost": ratio("total_net_cost", "total_qty", 2, "decimal(18,2)"),
        "fill_rate_pct": pct("total_received_qty", "total_qty", 4, "decimal(18,4)"),
    }).select(PURCHASE_SUMMARY_COLUMNS)


SUPPLIER_FILL_COLUMNS = ["tenant_id", "supplier_code", "year", "month", "ordered_qty", "received_qty",
                         "short_qty", "orders", "net_cost", "fill_rate_pct", "fill_rank"]


def supplier_fill_rates(purchase_fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Monthly fill rate per supplier, dense-ranked best first within the tenant-month."""
    u = suppliers.select("supplier_key", F.col("supplier_code").alias("_sup"))
    df = purchase_fact.join(u, "supplier_key", "inner").withColumns(_calendar_parts(F.col("date_key")))
    agg = df.groupBy("tenant_id", F.col("_sup").alias("supplier_code"), "year", "month").agg(
        F.sum("quantity").cast("bigint").alias("ordered_qty"),
        F.sum("received_qty").cast("bigint").alias("received_qty"),
        F.sum(F.greatest(F.col("quantity") - F.col("received_qty"), F.lit(0))).cast("bigint").alias("short_qty"),
        F.countDistinct("order_number").alias("orders"),
        F.sum("net_cost").cast("decimal(28,2)").alias("net_cost"),
    )
    agg = agg.withColumn("fill_rate_pct", pct("received_qty", "ordered_qty", 4, "decimal(18,4)"))
    # One row per supplier and month: a tenant-month holds at most its suppliers.
    w = Window.partitionBy("tenant_id", "year", "month").orderBy(F.col("fill_rate_pct").desc())
    return agg.withColumn("fill_rank", F.dense_rank().over(w).cast("int")).select(SUPPLIER_FILL_COLUMNS)
