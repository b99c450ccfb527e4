"""A landed file is one row group more often than not, so one task reads it."""

from __future__ import annotations

import pytest

from khohang.plans.warehouse import Warehouse
from khohang.streaming import sales, stock


class _Seen(Exception):
    """Carries the rows that were about to be cleansed."""


@pytest.mark.parametrize("load, name", [(sales.sales_batch_writer, "prepare_sales"), (stock.stock_batch_writer, "prepare_stock")])
def test_rows_of_a_file_are_dealt_out_before_cleansing(spark, sample_dir, tmp_path, monkeypatch, load, name):
    def prepare(rows, *_, **__):
        raise _Seen(rows)

    monkeypatch.setattr(f"khohang.plans.prepare.{name}", prepare)
    batch = spark.range(8).selectExpr("'sales.csv' AS source_file", "id AS source_row").coalesce(1)
    with pytest.raises(_Seen) as seen:
        load(Warehouse(spark, sample_dir), str(tmp_path))(batch, 0)
    rows = seen.value.args[0]
    assert "REPARTITION_BY_COL" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 8
