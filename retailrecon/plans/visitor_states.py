"""Exact distinct visitors over any run of days, from one small bitmap state per day.

Devices get whole numbers from a dictionary that each load extends, and a day's visitors become
bitmaps over those numbers.  Bitmaps of several days merge without reading a visit again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import DIVISION_MEMBERS, division_bucket
from ..functions.sqltext import DIVISION_BUCKET_SQL
from ..operators.numbering import number_ids
from ..session import work_path
from ..tables import read_table

SET = ["member", "chunk"]


def add_visitors(visits: DataFrame, state: str) -> None:
    """Add the devices of ``visits`` to the daily sets at ``state``.

    A load may bring rows for any day, also one that has a state.  Loading rows again changes no set.
    """
    seen = visits.select("day", division_bucket("division_id").alias("member"), "device_id")
    numbered = seen.join(number_ids(visits, f"{state}/devices", "device_id"), "device_id")
    sets = (numbered.groupBy("day", "member", F.bitmap_bucket_number("number").alias("chunk"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    sets.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{state}/days")


def _widen(sets: DataFrame, days: int, wanted: int) -> DataFrame:
    """Sets over ``days`` days up to each day, as sets over ``wanted`` days.

    Each step joins a set with the one some days before it, so the span doubles.
    """
    while days < wanted:
        step = min(days, wanted - days)
        both = F.explode(F.array("day", F.date_add("day", step))).alias("day")
        sets = sets.select(*SET, both, "bits").groupBy(*SET, "day").agg(F.bitmap_or_agg("bits").alias("bits"))
        days += step
    return sets


def rolling_visitors(spark: SparkSession, state: str, start, end, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct visitors per division bucket, and for ``all``, in the last 1, 7 and 28 days up to each day
    from ``start`` to ``end``.

    Days on which a bucket had no visitor in the longest span have no row.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = spark.read.parquet(f"{state}/days").filter(F.col("day").between(F.date_sub(first, max(spans) - 1), last))
    # All later steps keep a bucket's chunk where this puts it.  Bitmaps are far larger in memory than on
    # disk, so there is a partition for about each of them: more devices make more tasks, not larger ones.
    groups = (days.agg(F.max("chunk")).first()[0] or 1) * (len(DIVISION_MEMBERS) + 1)
    sets = (days.select("day", F.explode(F.array("member", F.lit("all"))).alias("member"), "chunk", "bits").repartition(groups, *SET)
            .groupBy(*SET, "day").agg(F.bitmap_or_agg("bits").alias("bits")))
    counts, width = None, 1
    for span in sorted(spans):
        sets, width = _widen(sets, width, span), span
        found = sets.select("day", "member", F.lit(span).alias("span"), F.bitmap_count("bits").alias("n"))
        counts = found if counts is None else counts.unionByName(found)
    return (counts.filter(F.col("day").between(first, last)).groupBy("day", "member")
            .agg(*[F.coalesce(F.sum(F.when(F.col("span") == s, F.col("n"))), F.lit(0)).alias(f"visitors_{s}d") for s in spans]))


def rolling_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the visits table."""
    visits, state = read_table(spark, data_dir, "visits"), work_path(spark, "visitor_states")
    add_visitors(visits, state)
    start, end = visits.agg(F.min("day"), F.max("day")).first()
    return rolling_visitors(spark, state, start, end)


ROLLING_VISITORS_SQL = f"""
WITH b AS (SELECT DISTINCT day, device_id, {DIVISION_BUCKET_SQL} AS member FROM visits WHERE device_id IS NOT NULL),
     v AS (SELECT * FROM b UNION ALL SELECT DISTINCT day, device_id, 'all' FROM b),
     d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM visits)
SELECT d.day, member, count(DISTINCT device_id) FILTER (v.day = d.day) AS visitors_1d,
       count(DISTINCT device_id) FILTER (v.day > d.day - 7) AS visitors_7d, count(DISTINCT device_id) AS visitors_28d
FROM d JOIN v ON v.day BETWEEN d.day - 27 AND d.day GROUP BY ALL"""
