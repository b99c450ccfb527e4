"""Restartable file-stream upsert of the stock fact.

Landed stock-count files are read with ``readStream``; the stream checkpoint
records consumed files. Each micro-batch prepares its rows and looks up
their dimensions as the batch load does, then upserts on (tenant, snapshot
date, product, store): for every (tenant, snapshot month) partition the
micro-batch touches, its rows and the stored rows of that partition are
merged, the row of the latest landing batch wins, and only those partitions
are rewritten (dynamic partition overwrite). A replayed micro-batch merges to
the same rows, so the state does not change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from khohang.operators.dedup import keep_last
from khohang.plans import facts as FX
from khohang.plans import prepare as P
from khohang.plans.warehouse import Warehouse
from khohang.sources.storage import stored_table

FACT = "stock_fact"
PARTITIONS = ["tenant_id", "snapshot_month"]


def stock_batch_writer(warehouse: Warehouse, out_dir: str):
    """The ``foreachBatch`` function that upserts one micro-batch of landed stock rows."""
    path = os.path.join(out_dir, FACT)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One task reads a landed file of one row group; its rows are dealt out before they are cleansed.
        counts = batch.repartition("source_file", "source_row")
        prepared = P.prepare_stock(counts, warehouse.feeds.tenants, per_batch=True)
        rows = FX.stock_fact(FX.stock_lookups(prepared, warehouse.products, warehouse.stores))
        rows = rows.withColumn("snapshot_month", F.date_format("snapshot_date", "yyyy-MM"))
        stored = stored_table(spark, path)
        if stored is not None:
            touched = rows.select(*PARTITIONS).distinct()
            old = stored.join(touched, PARTITIONS, "left_semi").select(rows.columns)
            rows = keep_last(rows.unionByName(old), FX.STOCK_KEY, ["batch_date"])
        # The merged rows are written before the partitions they came from are replaced.
        merged = rows.checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).parquet(path))

    return write


def start_stock_stream(spark: SparkSession, landing_dir: str, feed_schema: StructType, warehouse: Warehouse,
                       out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Consume every landed file present at start, ``files_per_batch`` per micro-batch, then stop."""
    stream = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    return (stream.writeStream.foreachBatch(stock_batch_writer(warehouse, out_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def loaded_stock(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed stock fact as stored."""
    return spark.read.parquet(os.path.join(out_dir, FACT)).drop("snapshot_month")
