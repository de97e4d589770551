"""Search log ingest: known event kinds with normalised words, appended by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_word
from ..plans.search import KNOWN_KINDS
from .files import read_file_stream


def ingest_search_events(spark: SparkSession, source: str, schema, target: str, quarantine: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream search-log files into ``target`` (partitioned by day) with ``word_norm``
    added; rows of unknown event kinds go to ``quarantine``.

    Both outputs are file sinks with their own checkpoints: a file sink commits
    each micro-batch in its metadata log, and readers of the table see only
    committed files, so a restart resumes from the checkpoint with no loss and
    no repeats.  Runs until the files present are consumed and returns the table.
    """
    events = read_file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    known = F.coalesce(F.col("event_kind").isin(*KNOWN_KINDS), F.lit(False))
    cols = []
    for c in events.columns:
        cols.append(c)
        if c == "word":
            cols.append("word_norm")
    kept = events.filter(known).withColumn("word_norm", normalize_word("word")).select(*cols)
    bad = events.filter(~known).withColumn("reason", F.lit("unknown_event_kind"))
    queries = [
        kept.writeStream.format("parquet").partitionBy("day").option("checkpointLocation", f"{checkpoint}/kept")
        .trigger(availableNow=True).start(target),
        bad.writeStream.format("parquet").partitionBy("day").option("checkpointLocation", f"{checkpoint}/bad")
        .trigger(availableNow=True).start(quarantine),
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(kept.schema).parquet(target).select(*cols)


def ingest_search_events_job(spark, data_dir):
    from ..session import work_path
    from ..tables import SEARCH_EVENTS_SCHEMA, table_path
    base = work_path(spark, "search_events_ingest")
    return ingest_search_events(spark, table_path(data_dir, "search_events"), SEARCH_EVENTS_SCHEMA,
                                f"{base}/events", f"{base}/quarantine", f"{base}/checkpoint")
