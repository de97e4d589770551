"""Stable whole numbers for text ids, so that bitmaps can hold sets of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import append_rows, read_or_empty
from .sampling import with_positions


def number_ids(rows: DataFrame, dictionary: str, column: str) -> DataFrame:
    """Give each id of ``rows`` that has no number yet the next free one, and return the whole dictionary.

    Known ids keep their numbers and only new ones are written.  After a stop in the middle of a write,
    the ids written stay and the next run numbers the others.  One load at a time may write.
    """
    spark, schema = rows.sparkSession, f"{column} string, number bigint"
    known = read_or_empty(spark, dictionary, schema)
    new = rows.select(column).filter(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")
    first = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    append_rows(with_positions(new, [column]).select(column, (F.col("position") + first).alias("number")), dictionary)
    return read_or_empty(spark, dictionary, schema)
