"""Lines that many documents share, removed from all of them.

Every line is compared by a 64-bit hash of its normalised form.  Documents are
counted per hash, and lines whose hash is in too many documents are dropped by
their position.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import saved

BROADCAST_ROWS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column | str) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    line = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # lower() also changes other letters, but is much faster where there are none.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` (before) and ``n_dropped`` of every row.

    Lines end at line feeds.  Those that have ``least_chars`` characters after
    normalisation and stand in ``least_documents`` documents or more are dropped
    wherever they stand; the others stay as they are, in their order.  A null or
    empty text is one empty line.  Rows with the same doc_id (or none) and text
    count as one document, and each returns a row.  Columns besides ``doc_id``
    and ``text`` are not read.  A task holds the lines of one document at a time.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("*", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("row_key"))
    key = line_key("line")
    lines = saved(texts.select("row_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
                  .filter(F.char_length(key) >= least_chars)
                  .select("row_key", "at", F.xxhash64(key).alias("line_hash")), "lines")
    common = saved(lines.select("line_hash", "row_key").distinct().groupBy("line_hash").count()
                   .filter(F.col("count") >= least_documents).select("line_hash"), "repeated-lines")
    common = F.broadcast(common) if common.count() <= BROADCAST_ROWS else common
    dropped = (lines.join(common, "line_hash", "left_semi").groupBy("row_key")
               .agg(F.collect_set("at").alias("dropped")))
    # Split before the join, so that the lines are not split again for each line kept.
    split = texts.select("doc_id", "row_key", F.split("text", "\n").alias("lines")).join(dropped, "row_key", "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return split.select("doc_id", F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n").alias("text"),
                        F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lines and a SHA-256 digest of the text that is left of every document."""
    found = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
