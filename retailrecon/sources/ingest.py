"""Loading raw order lines into the clean, stage-and-day partitioned line table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import row_digests

STAGES = ["created", "paid", "shipped", "cancelled"]


def rules():
    """Validity rules in the order they are checked; a row's reason is the first
    rule it breaks."""
    return [
        ("unknown_stage", ~F.coalesce(F.col("stage").isin(STAGES), F.lit(False))),
        ("missing_day", F.col("day").isNull()),
        ("missing_line_id", F.col("line_id").isNull() | (F.trim(F.col("line_id")) == "")),
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("zero_quantity", F.col("quantity") == 0),
        ("sign_mismatch", (F.col("quantity") < 0) != F.coalesce(F.col("is_return"), F.lit(False))),
        ("return_not_shipped", F.coalesce(F.col("is_return"), F.lit(False)) & (F.col("stage") != "shipped")),
    ]


def invalid_reason():
    expr = None
    for name, broken in rules():
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def existing_rows(like: DataFrame, target: str) -> DataFrame | None:
    """The rows that ``target`` already holds; None before the first load."""
    try:
        return like.sparkSession.read.schema(like.schema).parquet(target).select(*like.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_rows(rows: DataFrame, target: str, partition_cols: tuple[str, ...] = ("stage", "day")) -> None:
    """Add to ``target`` those of ``rows`` that it does not hold yet, each once.

    Only new files are written, to the partitions that the rows belong to; nothing that is there is
    moved or deleted.  A load that was stopped half-way has lost nothing, and running
    it again adds what is missing.
    """
    by = list(partition_cols)
    rows = rows.dropDuplicates()
    if (known := existing_rows(rows, target)) is not None:
        touched = F.broadcast(rows.select(*by).distinct())  # the partitions of one load
        known = known.join(touched, by, "left_semi").select(*by, *row_digests(rows.columns))
        rows = (rows.select("*", *row_digests(rows.columns)).join(known, [*by, "_digest0", "_digest1"], "left_anti")
                .drop("_digest0", "_digest1"))
    (rows.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(target))


def ingest_order_lines(raw: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Add valid lines to ``target`` (partitioned by stage and day) and invalid ones, with
    their reason, to ``quarantine`` (partitioned by day), each row once; return the
    partitions that the load belongs to.

    Late-loaded rows join the rows of their own ``day``.  Loading the same input again, or after a
    stop, gives the same tables.
    """
    tagged = raw.withColumn("_reason", invalid_reason())
    valid = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    add_rows(valid, target)
    add_rows(bad.withColumn("day", F.coalesce("day", F.lit("1970-01-01").cast("date"))), quarantine, ("day",))
    written = existing_rows(raw, target)
    if written is None:
        return valid
    days = valid.select("stage", "day").distinct()
    return written.join(F.broadcast(days), ["stage", "day"], "left_semi").select(*raw.columns)


def read_clean_lines(spark, target: str, schema) -> DataFrame:
    """The clean line table written by :func:`ingest_order_lines`, marked as free of
    duplicates so that reports skip their deduplication shuffle; filters on stage
    and day prune partition folders."""
    from ..tables import mark_deduplicated
    return mark_deduplicated(spark.read.schema(schema).parquet(target))


def ingest_order_lines_job(spark, data_dir):
    from ..session import work_path
    from ..tables import read_table
    base = work_path(spark, "order_lines_clean")
    return ingest_order_lines(read_table(spark, data_dir, "order_lines"), f"{base}/lines", f"{base}/quarantine")
