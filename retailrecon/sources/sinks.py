"""Writers that are safe to rerun: day-partition overwrite, append-only logs and a
keyed merge for the product table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, target: str, partition_cols: list[str]) -> None:
    """Overwrite exactly the partitions present in ``df``; others are untouched.

    Spark's dynamic overwrite writes into a staging folder and moves whole
    partitions at commit, so a stopped job leaves no partial partition.  The
    rows are rebalanced on the partition columns first: adaptive execution then
    gives each partition folder few files, splits very large partitions over
    several tasks and merges small ones into one task.
    """
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(target))


def append_rows(df: DataFrame, target: str) -> None:
    """Append to a log table."""
    df.write.mode("append").parquet(target)


def read_or_empty(spark: SparkSession, table: str, schema) -> DataFrame:
    """The Parquet table at ``table``, without rows before its first write."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_current(spark: SparkSession, table: str, schema) -> DataFrame:
    """The latest committed version of a versioned table (empty when none)."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(table, f"version={versions[-1]}"))


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of ``table``, current only once complete, and return it."""
    versions = _versions(df.sparkSession, table)
    target = os.path.join(table, f"version={versions[-1] + 1 if versions else 1}")
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def merge_by_key(spark: SparkSession, batch: DataFrame, table: str, key: str,
                 order: str | None = None) -> DataFrame:
    """Upsert ``batch`` into the versioned table at ``table`` by ``key``.

    New keys are inserted and existing keys take every column of the batch row
    (the last by ``order`` when the batch repeats a key).  The merged table is
    written as a new version and becomes current only once complete, so
    readers never see a half-written table; merging the same batch again gives
    the same rows.
    """
    schema = batch.schema
    current = read_current(spark, table, schema)
    if order is not None:
        w = Window.partitionBy(key).orderBy(F.desc(order))
        batch = batch.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    else:
        batch = batch.dropDuplicates([key])
    return write_version(batch.unionByName(current.join(batch.select(key), key, "left_anti")), table)


def upsert_products(batch: DataFrame, table: str) -> DataFrame:
    """Merge a catalogue batch into the product table by ``product_id``."""
    return merge_by_key(batch.sparkSession, batch, table, "product_id")


def upsert_products_job(spark, data_dir):
    from ..session import work_path
    from ..tables import read_table
    return upsert_products(read_table(spark, data_dir, "products"), work_path(spark, "products"))
