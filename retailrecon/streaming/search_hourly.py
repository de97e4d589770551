"""Hourly running search totals per day and word, kept current from the search log
stream.

Each micro-batch is reduced to counts per word, hour and device and kept in a log with one
folder per day and, in it, one per batch (a replayed batch overwrites its own).  The totals
of the days it touched are then recomputed from those days' folders alone and replace
their partitions of the hourly table.  Both writes are idempotent, so the table after any
stop and restart equals the batch computation over all rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_word
from ..plans.search import SEARCH
from ..sources.sinks import write_partitions
from .files import read_file_stream

LOG_SCHEMA = "word string, hour int, device_id string, n bigint, day date, batch_id bigint"
HOURLY_SCHEMA = "day date, hour int, word string, searches_to_h bigint, users_to_h bigint"


def search_counts(events: DataFrame) -> DataFrame:
    """Searches ``n`` per ``day``, ``hour``, normalised ``word`` and ``device_id``."""
    return (events.filter(F.col("event_kind") == SEARCH)
            .select(F.to_date("ts").alias("day"), F.hour("ts").alias("hour"),
                    normalize_word("word").alias("word"), "device_id")
            .filter(F.col("word").isNotNull())
            .groupBy("day", "hour", "word", "device_id").agg(F.count("*").alias("n")))


def hourly_running_totals(searches: DataFrame) -> DataFrame:
    """Per day, word and hour with a search: searches up to that hour and distinct
    devices up to it (each device counted from its first hour), from search counts.

    Both inputs of the running sums are first reduced to at most 24 rows per day
    and word, so the window partitions stay tiny even for the hottest word.
    """
    counts = searches.groupBy("day", "word", "hour").agg(F.sum("n").alias("n"))
    firsts = (searches.filter(F.col("device_id").isNotNull())
              .groupBy("day", "word", "device_id").agg(F.min("hour").alias("hour"))
              .groupBy("day", "word", "hour").agg(F.count("*").alias("new_users")))
    j = counts.join(firsts, ["day", "word", "hour"], "left")
    w = Window.partitionBy("day", "word").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("day", "hour", "word",
                    F.sum("n").over(w).cast("bigint").alias("searches_to_h"),
                    F.sum(F.coalesce("new_users", F.lit(0))).over(w).cast("bigint").alias("users_to_h"))


def stream_search_hourly(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly stream over the files present (resuming from ``checkpoint``) and
    return the hourly table at ``table``."""
    log, hourly = f"{table}/log", f"{table}/hourly"

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = search_counts(batch).withColumn("batch_id", F.lit(batch_id))
        write_partitions(counts, log, ["day", "batch_id"])
        # The distinct days of one micro-batch (a handful of values), taken from the raw
        # events so the word normalisation runs once.
        days = [str(r["day"]) for r in batch.filter(F.col("event_kind") == SEARCH)
                .select(F.to_date("ts").alias("day")).distinct().collect()]
        if not days:
            return
        try:
            touched = (spark.read.schema(LOG_SCHEMA).option("basePath", log)
                       .parquet(f"{log}/day={{{','.join(days)}}}"))
        except AnalysisException as missing:
            # None of these days has a word yet.
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        write_partitions(hourly_running_totals(touched), hourly, ["day"])

    events = read_file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    q = (events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(HOURLY_SCHEMA).parquet(hourly).select("day", "hour", "word", "searches_to_h",
                                                                    "users_to_h")


def stream_search_hourly_job(spark, data_dir):
    from ..session import work_path
    from ..tables import SEARCH_EVENTS_SCHEMA, table_path
    base = work_path(spark, "search_hourly")
    return stream_search_hourly(spark, table_path(data_dir, "search_events"), SEARCH_EVENTS_SCHEMA,
                                f"{base}/table", f"{base}/checkpoint")
