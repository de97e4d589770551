"""How long suppliers take to ship what customers paid for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import safe_ratio
from ..functions.sqltext import sql_ratio
from ..session import work_path
from ..sources.shards import write_shards
from ..tables import read_table
from .common import sales_of

KEYS = ["order_id", "line_id"]


def line_days(lines: DataFrame, stage: str) -> DataFrame:
    """First day and supplier of each order line in a stage."""
    return (lines.filter(sales_of(stage) & F.col("order_id").isNotNull() & F.col("line_id").isNotNull())
            .groupBy(*KEYS).agg(F.min("day").alias("day"), F.min("supplier_id").alias("supplier_id")))


def shipping_days(paid: DataFrame, shipped: DataFrame) -> DataFrame:
    """Per supplier and month of payment: lines paid, lines shipped, and mean and most days between the two.

    ``paid`` and ``shipped`` come from :func:`line_days`.  Stored in shards by order and line, they join without a shuffle.
    """
    days = F.datediff("shipped_day", "day")
    joined = paid.join(shipped.select(*KEYS, F.col("day").alias("shipped_day")), KEYS, "left")
    return (joined.groupBy("supplier_id", F.trunc("day", "month").alias("month"))
            .agg(F.count("*").alias("lines"), F.count("shipped_day").alias("shipped"), F.sum(days).alias("days"), F.max(days).alias("most_days"))
            .select("supplier_id", "month", "lines", "shipped", safe_ratio("days", "shipped", 2).alias("mean_days"), "most_days"))


def sharded_line_days(lines: DataFrame, shards: int) -> list[DataFrame]:
    """The paid and the shipped lines as two tables in shards by order and line."""
    spark, run = lines.sparkSession, uuid.uuid4().hex[:12]
    return [write_shards(line_days(lines, s), f"{s}_lines_{run}", work_path(spark, f"{s}_lines"), KEYS, shards) for s in ("paid", "shipped")]


def shipping_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many shards as the session has shuffle partitions."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shipping_days(*sharded_line_days(read_table(spark, data_dir, "order_lines"), shards))


SHIPPING_DAYS_SQL = f"""
WITH l AS (SELECT stage, order_id, line_id, min(day) AS day, min(supplier_id) AS supplier_id FROM order_lines
           WHERE NOT coalesce(is_return, false) AND order_id IS NOT NULL AND line_id IS NOT NULL GROUP BY ALL),
     j AS (SELECT p.supplier_id, p.day, s.day - p.day AS days FROM (SELECT * FROM l WHERE stage = 'paid') p
           LEFT JOIN (SELECT * FROM l WHERE stage = 'shipped') s USING (order_id, line_id))
SELECT supplier_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS lines, count(days) AS shipped,
       {sql_ratio("sum(days)", "count(days)", 2)} AS mean_days, max(days) AS most_days FROM j GROUP BY 1, 2"""
