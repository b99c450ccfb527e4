"""Restartable file-stream load of the sales fact.

Landed sales files are read with ``readStream`` in micro-batches. The stream's
checkpoint records which files were consumed, so after a stop the next start
reads only files it has not committed. Each micro-batch runs the same jobs as
the batch load (prepare, dimension lookups, outcome per key, fact columns)
and then appends:

* fact rows whose key (tenant, invoice, product) is not yet in the fact,
* reject rows whose (key, error type) is not yet quarantined,
* one log row per micro-batch id.

Every append is an anti-join against what is already stored, so a
micro-batch replayed after a crash between its write and its commit adds
nothing. Files are expected to land in landing-time order (as they do when
they arrive); a key's first landed valid line is the one that stays.

The fact is stored partitioned by tenant, so the anti-join of a micro-batch
reads the key columns of the tenants it touches only (dynamic partition
pruning on ``tenant_id``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from khohang.plans import facts as FX
from khohang.plans import prepare as P
from khohang.plans.warehouse import Warehouse
from khohang.sources.storage import stored_table

FACT = "sales_fact"
REJECTS = "sales_rejects"
LOG = "batch_log"
REJECT_KEY = FX.SALES_KEY + ["error_type"]
# Fact columns plus the business date and store code the stream reports.
STORED_COLUMNS = FX.SALES_FACT_COLUMNS + [c for c in ("sale_date", "store_code") if c not in FX.SALES_FACT_COLUMNS]


def _append_new(df: DataFrame, path: str, keys: list[str], partition: list[str]) -> int:
    """Append the rows of ``df`` whose ``keys`` are not stored yet; return their count."""
    stored = stored_table(df.sparkSession, path)
    if stored is not None:
        df = df.join(stored.select(*keys), keys, "left_anti")
    df = df.checkpoint(eager=True)
    n = df.count()
    if n:
        writer = df.write.mode("append")
        if partition:
            writer = writer.partitionBy(*partition)
        writer.parquet(path)
    return n


def sales_batch_writer(warehouse: Warehouse, out_dir: str):
    """The ``foreachBatch`` function that loads one micro-batch of landed sales rows."""
    fact_path = os.path.join(out_dir, FACT)
    rejects_path = os.path.join(out_dir, REJECTS)
    log_path = os.path.join(out_dir, LOG)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One task reads a landed file of one row group; its rows are dealt out before they are cleansed.
        rows = batch.repartition("source_file", "source_row")
        prepared = P.prepare_sales(rows, warehouse.feeds.tenants, per_batch=True)
        outcomes = FX.sales_outcomes(prepared, warehouse.products, warehouse.stores, warehouse.customers,
                                     warehouse.employee_states).checkpoint(eager=True)
        stored = stored_table(spark, fact_path)
        if stored is not None:
            # Keys already loaded by an earlier micro-batch are skipped, and a
            # line rejected now but loaded before is not quarantined again.
            outcomes = outcomes.join(stored.select(*FX.SALES_KEY), FX.SALES_KEY, "left_anti")
        fact = FX.sales_fact(outcomes)
        inserted = _append_new(fact.select(STORED_COLUMNS), fact_path,
                               FX.SALES_KEY, ["tenant_id"])
        rejected = _append_new(FX.sales_rejects(outcomes), rejects_path, REJECT_KEY, ["tenant_id"])
        log = spark.createDataFrame(
            [(int(batch_id), inserted, rejected)],
            "batch_id bigint, rows_inserted bigint, rows_rejected bigint",
        ).withColumn("logged_at", F.current_timestamp())
        _append_new(log, log_path, ["batch_id"], [])

    return write


def start_sales_stream(spark: SparkSession, landing_dir: str, feed_schema: StructType, warehouse: Warehouse,
                       out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the tables under ``out_dir``.

    ``checkpoint_dir`` holds the stream's consumed-file log and must survive
    restarts (a shared folder on a cluster). With ``available_now`` the stream
    consumes every file present at start, in micro-batches of
    ``files_per_batch`` files, and then stops.
    """
    stream = (spark.readStream.schema(feed_schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(sales_batch_writer(warehouse, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed sales fact as stored."""
    return spark.read.parquet(os.path.join(out_dir, FACT))
