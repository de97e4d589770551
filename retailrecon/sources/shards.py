"""Tables kept in shards by the hash of a key, which join shard by shard without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_shards(df: DataFrame, name: str, path: str, keys: list[str], shards: int) -> DataFrame:
    """Write ``df`` at ``path`` as table ``name``, one sorted file per shard, and return it.

    Tables with the same ``keys`` and number of ``shards`` join on these keys where they lie.
    """
    (df.repartition(shards, *keys).write.mode("overwrite").option("path", path)
     .bucketBy(shards, *keys).sortBy(*keys).saveAsTable(name))
    return df.sparkSession.table(name)


def read_shard(spark: SparkSession, name: str, path: str, shard: int) -> DataFrame:
    """One shard of the table, counted from 0; no file of another is opened."""
    return spark.read.schema(spark.table(name).schema).option("pathGlobFilter", f"*_{shard:05d}.c*").parquet(path)
