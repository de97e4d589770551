"""Building blocks shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """The URI of a new folder for one run, under the folder ``spark.checkpoint.dir`` names."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_kept: dict[tuple, Any] = {}


def kept_by_worker(make: Callable, *args: Any) -> Any:
    """``make(*args)``, shared by the tasks that a Python worker runs one after another.

    A worker keeps one such object at a time.  Workers outlive the jobs of a session, so the tables of
    each earlier job would otherwise stay in memory.
    """
    if (make, args) not in _kept:
        free_worker_memory()
        _kept[make, args] = make(*args)
    return _kept[make, args]


def free_worker_memory(everything: bool = True) -> None:
    """Return unused memory to the system; with ``everything``, also the object that the worker keeps."""
    if everything:
        _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only in some C libraries
        trim(0)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps then read the table instead of repeating the work, and a lost
    executor costs only its running tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def spread_sample(df: DataFrame, key: str, size: int, by: list[str] | None = None) -> DataFrame:
    """At most ``size`` rows of ``df`` (per value of ``by``), chosen by a hash of ``key``.

    Keys fall into ``size`` hash buckets and each bucket gives its key of
    smallest hash, so the choice is repeatable and needs only a partial
    aggregation of the keys, however many rows there are.  Rows without a key
    are never chosen; of rows with equal keys one stays.
    """
    by, name = by or [], unused_name(df, "_key")
    score = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    chosen = (df.filter(F.col(key).isNotNull())
              .groupBy(*by, F.pmod(score, F.lit(size)).alias("_bucket"))
              .agg(F.min(F.struct(score.alias("s"), F.col(key).alias("k"))).alias("_best"))
              .select(F.col("_best.k").alias(name)).distinct())
    # At most size keys per group: a bounded broadcast.
    return (df.join(F.broadcast(chosen), F.col(key) == F.col(name), "left_semi")
            .dropDuplicates([key]))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node but the smallest of each component.
    Alternates between pointing larger neighbours (large star) and smaller
    neighbours (small star) at the smallest one until the links no longer
    change; a node with very many links costs only partial aggregations and
    joins, which adaptive execution can split.
    """
    def stars(edges: DataFrame) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        large = (both.join(least, F.col("a") == F.col("n")).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("n")).filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return small.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = saved(stars(edges), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
