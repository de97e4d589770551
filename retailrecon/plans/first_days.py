"""The day on which each customer first appears in an order stage, kept in a table, and
what first purchases tell: how many customers of a month come back later.

A load brings the table up to date by itself: only its own rows are read, and a row that
arrives late can move a customer's first day back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import money, safe_ratio
from ..session import work_path
from ..sources.sinks import read_current, write_version
from ..tables import distinct_rows, read_table
from .common import not_return, sales_of
from .restatements import loads_in_order

FIRST_DAYS_SCHEMA = ("stage string, customer_id bigint, first_day date, first_known date, first_load date, "
                     "corrections bigint")
KEYS = ["stage", "customer_id"]


def first_days_of(lines: DataFrame) -> DataFrame:
    """``first_day`` of every stage and customer, from the whole of ``lines``."""
    return lines.filter(not_return()).groupBy(*KEYS).agg(F.min("day").alias("first_day"))


def add_first_days(current: DataFrame, load: DataFrame) -> DataFrame:
    """``current`` with the customers of ``load`` added and earlier first days corrected.

    ``load`` may hold the rows of several days; they count in the order they were loaded.
    ``corrections`` counts the loads that moved a first day back.  Adding a load again
    changes nothing.
    """
    # Merged, as a table of all customers that still fits a broadcast would go through the driver with every load.
    known = current.select(*KEYS, F.col("first_day").alias("_first")).hint("merge")
    days = (load.filter(not_return()).groupBy(*KEYS, F.to_date("loaded_at").alias("load")).agg(F.min("day").alias("day"))
            .join(known, KEYS, "left"))
    # One row per load that holds the customer, so the largest account is no larger than the calendar.
    earlier = Window.partitionBy(*KEYS).orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    before = F.least("_first", F.min("day").over(earlier))
    changes = (days.withColumn("_moved", F.coalesce(F.col("day") < before, F.lit(False))).groupBy(*KEYS)
               .agg(F.min("day").alias("_day"), F.min(F.struct("load", "day")).alias("_known"), F.count_if("_moved").alias("_moved")))
    return (current.join(changes, KEYS, "full")
            .select(*KEYS, F.least("first_day", "_day").alias("first_day"),
                    F.coalesce("first_known", "_known.day").alias("first_known"),
                    F.coalesce("first_load", "_known.load").alias("first_load"),
                    (F.coalesce("corrections", F.lit(0)) + F.coalesce("_moved", F.lit(0))).cast("bigint").alias("corrections")))


def update_first_days(load: DataFrame, table: str) -> DataFrame:
    """Bring the table of first days at ``table`` up to date with ``load`` and return it."""
    return write_version(add_first_days(read_current(load.sparkSession, table, FIRST_DAYS_SCHEMA), load), table)


def first_purchase_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of first days after every month of loads, applied in order."""
    table = work_path(spark, "first_days")
    for load in loads_in_order(read_table(spark, data_dir, "order_lines"), "month"):
        update_first_days(load, table)
    return read_current(spark, table, FIRST_DAYS_SCHEMA)


FIRST_PURCHASE_DAYS_SQL = """
WITH loads AS (SELECT stage, customer_id, CAST(loaded_at AS DATE) AS load, min(day) AS day
               FROM order_lines WHERE NOT is_return GROUP BY 1, 2, 3),
     seen AS (SELECT *, min(day) OVER (PARTITION BY stage, customer_id ORDER BY load
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM loads)
SELECT stage, customer_id, min(day) AS first_day, arg_min(day, load) AS first_known, min(load) AS first_load,
       count(*) FILTER (WHERE day < before) AS corrections
FROM seen GROUP BY 1, 2"""


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since: the customers who paid again,
    their orders and amount, and the share of the cohort that they are."""
    rows = distinct_rows(lines.filter(sales_of("paid")), ["customer_id", "order_id", "day", "sale_amount"])
    # Orders first, so that a customer's lines meet their first day once per order and month.
    orders = (rows.groupBy("customer_id", "order_id", F.trunc("day", "month").alias("month"))
              .agg(F.sum("sale_amount").alias("amount")))
    firsts = (lines.filter(sales_of("paid")).groupBy("customer_id")
              .agg(F.trunc(F.min("day"), "month").alias("cohort_month")))
    since = F.months_between("month", "cohort_month").cast("int")
    found = (orders.join(firsts, "customer_id").groupBy("cohort_month", since.alias("months_since"))
             .agg(F.countDistinct("customer_id").alias("buyers"), F.countDistinct("order_id").alias("orders"),
                  money(F.sum("amount")).alias("amount")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return (found.withColumn("customers", size)
            .select("cohort_month", "months_since", "customers", "buyers", "orders", "amount",
                    safe_ratio("buyers", "customers", 4).alias("retention")))


def customer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohorts(read_table(spark, data_dir, "order_lines"))


CUSTOMER_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' AND NOT is_return),
     f AS (SELECT customer_id, date_trunc('month', min(day)) AS cohort FROM d GROUP BY 1),
     g AS (SELECT cohort, datediff('month', cohort, day) AS since, count(DISTINCT customer_id) AS buyers,
                  count(DISTINCT order_id) AS orders, sum(sale_amount) AS amount
           FROM d JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort_month, since AS months_since, customers, buyers, orders, amount,
       (buyers * 20000 + customers) // (2 * customers) / 10000 AS retention
FROM g JOIN (SELECT cohort, count(*) AS customers FROM f GROUP BY 1) USING (cohort)"""
