"""Published sales that late rows changed.

Order lines arrive in daily loads, and some belong to an earlier day.  The loads are
applied in order to a clean table kept by stage and day; a day that a load touches keeps
the rows it already held.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import period_end, period_start_col
from ..functions.numbers import money
from ..session import work_path
from ..sources.ingest import add_rows, read_clean_lines
from ..tables import read_table


def loads_in_order(lines: DataFrame, grain: str) -> Iterator[DataFrame]:
    """The rows of ``lines`` loaded in each ``grain`` (day, week, month, quarter or year), in order."""
    loaded = F.to_date("loaded_at")
    starts = lines.select(loaded.alias("load")).select(period_start_col("load", grain).alias("start")).distinct()
    for row in starts.filter("start is not null").orderBy("start").collect():  # one row per period of the table's life
        yield lines.filter(loaded.between(row.start, period_end(row.start, grain)))


def replay_loads(lines: DataFrame, target: str, grain: str = "month") -> DataFrame:
    """Apply the loads of ``lines`` to the clean table at ``target`` in the order of their days,
    and return that table.

    All loads of a ``grain`` (day, week, month, quarter or year) are applied at once.  Rows keep
    the time they were loaded at, so the table is the same for every grain.
    """
    for load in loads_in_order(lines, grain):
        add_rows(load, target)
    return read_clean_lines(lines.sparkSession, target, lines.schema)


def restated_sales(clean: DataFrame) -> DataFrame:
    """Every stage and day that rows loaded after the next day changed: its amount as first
    published and now, and how many rows and loads came late.

    Needs each row once.
    """
    load = F.to_date("loaded_at")
    late = load > F.date_add("day", 1)
    return (clean.groupBy("stage", "day")
            .agg(money(F.coalesce(F.sum(F.when(~late, F.col("sale_amount"))), F.lit(0))).alias("first_amount"),
                 money(F.sum("sale_amount")).alias("final_amount"), F.count_if(late).alias("late_rows"),
                 F.countDistinct(F.when(late, load)).alias("restatements"), F.max(F.when(late, load)).alias("last_load"))
            .filter("late_rows > 0"))


def restate_late_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_sales(replay_loads(read_table(spark, data_dir, "order_lines"), work_path(spark, "order_line_loads")))


RESTATED_SALES_SQL = """
WITH d AS (SELECT *, CAST(loaded_at AS DATE) AS load, CAST(loaded_at AS DATE) > day + 1 AS late
           FROM (SELECT DISTINCT * FROM order_lines))
SELECT stage, day, coalesce(sum(sale_amount) FILTER (WHERE NOT late), 0) AS first_amount, sum(sale_amount) AS final_amount,
       count(*) FILTER (WHERE late) AS late_rows, count(DISTINCT load) FILTER (WHERE late) AS restatements,
       max(load) FILTER (WHERE late) AS last_load
FROM d GROUP BY 1, 2 HAVING bool_or(late)"""
