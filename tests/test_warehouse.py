"""The warehouse chain on the smallest sample tables: invariants that hold
between prepared rows, facts, rejects and marts."""

from __future__ import annotations

from pyspark.sql import functions as F

from khohang import jobs


def test_reconciliation_accounts_for_every_row(spark, sample_dir):
    rec = jobs.load_reconciliation(spark, sample_dir)
    bad = rec.where("rows_processed <> rows_inserted + rows_skipped + rows_rejected")
    assert bad.count() == 0
    inserted = rec.where("fact_table like '%sales%'").agg(F.sum("rows_inserted")).first()[0]
    assert inserted == jobs.sales_fact(spark, sample_dir).count()


def test_sales_fact_has_one_row_per_line(spark, sample_dir):
    fact = jobs.sales_fact(spark, sample_dir)
    assert fact.groupBy("tenant_id", "invoice_number", "line_number", "product_code").count() \
        .where("count > 1").count() == 0


def test_sales_mart_totals_equal_fact_totals(spark, sample_dir):
    fact = jobs.sales_fact(spark, sample_dir).groupBy("tenant_id").agg(
        F.sum("net_sales_amount").alias("net"), F.sum("gross_profit_amount").alias("gp"))
    mart = jobs.sales_summary(spark, sample_dir).groupBy("tenant_id").agg(
        F.sum("total_revenue").alias("rev"), F.sum("total_gross_profit").alias("mgp"))
    rows = fact.join(mart, "tenant_id", "full").collect()
    assert rows
    for r in rows:
        assert r.net == r.rev and r.gp == r.mgp


def test_rfm_scores_are_in_range(spark, sample_dir):
    rfm = jobs.customer_rfm(spark, sample_dir)
    assert rfm.count() > 0
    out = rfm.where(
        ~F.col("recency_score").between(1, 5) | ~F.col("frequency_score").between(1, 5)
        | ~F.col("monetary_score").between(1, 5) | ~F.col("rfm_grade").rlike("^[1-5]{3}$"))
    assert out.count() == 0


def test_tables_are_read_by_column_and_small_ones_broadcast(spark, sample_dir):
    w = jobs.warehouse(spark, sample_dir)
    plan = w.sales_fact.join(w.stores.select("store_key"), "store_key").select("invoice_number")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<store_key:bigint>" in plan
    assert "BroadcastHashJoin" in plan
