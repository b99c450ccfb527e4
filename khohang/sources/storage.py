"""Tables in any store that Spark can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` exists and holds data, asked of its own file system."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return False
    return any(not entry.getPath().getName().startswith(("_", ".")) for entry in store.listStatus(folder))


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write; a failed read is an error."""
    return spark.read.parquet(path) if has_files(spark, path) else None
