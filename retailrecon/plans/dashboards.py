"""Stored dashboard responses checked against sales recomputed from the order lines.

A response holds one day's sales in three views: the overview, the breakdown by division
and the trend over the last seven days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import division_bucket
from ..functions.text import parse_metric_value
from ..operators.diff import diff_tolerant
from ..tables import distinct_rows
from .common import sales_of

VIEWS = ["overview", "breakdown", "trend"]
KEYS = ["day", "view", "member", "metric"]
METRICS = ["amount", "orders"]
RESPONSE_SCHEMA = ", ".join(f"{view} array<struct<member: string, amount: string, orders: string>>" for view in VIEWS)
TREND_DAYS = 7


def dashboard_views(lines: DataFrame) -> DataFrame:
    """``day``, ``view``, ``member``, ``amount`` and ``orders`` of every day with paid sales.

    Trend days without sales have 0.
    """
    rows = distinct_rows(lines.filter(sales_of("paid")), ["day", "division_id", "order_id", "sale_amount"])
    # An order can have lines in several divisions, so it is counted per day and per division.
    sums = (rows.withColumn("member", division_bucket("division_id"))
            .groupingSets([["day"], ["day", "member"]], "day", "member")
            .agg(F.sum("sale_amount").alias("amount"), F.countDistinct("order_id").alias("orders")))
    days = sums.filter(F.col("member").isNull()).drop("member")
    shown = F.explode(F.sequence(F.date_sub("day", TREND_DAYS - 1), "day")).alias("shown")
    trend = (days.select("day", shown).join(days.withColumnRenamed("day", "shown"), "shown", "left")
             .withColumns({"member": F.col("shown").cast("string"), **{m: F.coalesce(m, F.lit(0)) for m in METRICS}}))
    views = [("overview", days.withColumn("member", F.lit("all"))),
             ("breakdown", sums.filter(F.col("member").isNotNull())), ("trend", trend)]
    return reduce(DataFrame.unionByName, [df.select("day", F.lit(view).alias("view"), "member", *METRICS) for view, df in views])


def read_responses(responses: DataFrame) -> DataFrame:
    """Stored responses (``day``, JSON text ``body``) as metric rows: ``day``, ``view``, ``member``,
    ``metric`` and ``value``, null for a placeholder such as ``--``."""
    views = F.from_json("body", RESPONSE_SCHEMA)
    parts = [responses.select("day", F.lit(view).alias("view"), F.inline(views[view])) for view in VIEWS]
    rows = reduce(DataFrame.unionByName, parts).unpivot(["day", "view", "member"], METRICS, "metric", "text")
    return rows.select(*KEYS, parse_metric_value("text")["number"].cast("decimal(18,2)").alias("value"))


def reconcile_dashboard(lines: DataFrame, responses: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Metrics of stored ``responses`` that differ from the recomputed ones by more than
    ``tolerance``, are missing or hold no number."""
    views = dashboard_views(lines).withColumns({m: F.col(m).cast("decimal(18,2)") for m in METRICS})
    return diff_tolerant(views.unpivot(["day", "view", "member"], METRICS, "metric", "value"), read_responses(responses),
                         KEYS, "value", tolerance)
