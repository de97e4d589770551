"""Positions and samples without a global window.

A global ``row_number()`` would move every row to one task.  Instead rows are
range-partitioned on the sort key, sorted within each partition, numbered
locally, and shifted by the row counts of the partitions before them (one small
row per partition), which is how a distributed index is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def with_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """``df`` with the 0-based position of each row in ``order`` (ascending, unique keys).

    The numbered rows are checkpointed, so the range bounds, the local numbers
    and the partition offsets all come from one materialisation.
    """
    spark = df.sparkSession
    # The checkpoint goes to the shared folder named by spark.checkpoint.dir.
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id())
             .checkpoint())
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the row's index within the partition in the lower 33.
    local = local.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    # One row per partition: a bounded broadcast.
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_idx"))
            .drop("_pid", "_mid", "_idx", "_off"))


def sample_stride(df: DataFrame, order: list[str], step: int = 10, take: int = 1) -> DataFrame:
    """The first ``take`` rows of every block of ``step`` rows in ``order``, with positions."""
    pos = with_positions(df, order)
    return pos.filter(F.pmod(F.col("position"), F.lit(step)) < take)


def sample_whole_groups(df: DataFrame, order: list[str], group: str, start: int, end: int) -> DataFrame:
    """Rows of every group that has a row at positions ``start`` .. ``end`` of ``order``,
    so that no group is cut in half."""
    pos = with_positions(df, order)
    groups = pos.filter(F.col("position").between(start, end)).select(group).distinct()
    return df.join(groups, group, "left_semi")


def sample_per_group(df: DataFrame, group: str, key: str, n: int, seed: int) -> DataFrame:
    """Up to ``n`` rows per group, chosen by a seeded hash of ``key``: uniform-looking,
    without repeats and repeatable for the same seed and input."""
    score: Column = F.xxhash64(F.col(key), F.lit(seed))
    w = Window.partitionBy(group).orderBy(score, F.col(key))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")



def with_group_positions(df: DataFrame, groups: list[str], order: list, name: str = "rank") -> DataFrame:
    """``df`` with the 1-based position of each row within its group in ``order``
    (column names or sort columns such as ``F.desc(c)``; the order must make rows
    unique within a group).

    A ``row_number`` window would put each whole group in one task, and one group may
    hold a large share of the rows.  Here rows are numbered over the whole table in
    (group, order) with :func:`with_positions`, and each group's first position,
    found by a partial aggregation, is subtracted.  A hot group is spread over
    several range partitions, and adaptive execution splits it again in the join
    with its single start row.  Null group keys form their own group.
    """
    pos = with_positions(df, [*groups, *order], "_gpos")
    starts = pos.groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups]).agg(F.min("_gpos").alias("_start"))
    cond = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups])
    return (pos.join(starts, cond)
            .withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("int"))
            .drop("_gpos", "_start", *[f"_g_{g}" for g in groups]))
