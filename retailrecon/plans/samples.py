"""Samples of order lines for spot checks: per-day random lines, every tenth paid
order, and a row range widened to whole customers.  All are exact and
repeatable and none passes rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sampling import sample_per_group, sample_stride, sample_whole_groups
from ..tables import read_table
from .common import stage_is


def sample_lines(lines: DataFrame, n: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``n`` created line ids per day, chosen by a seeded hash."""
    ids = lines.filter(stage_is("created")).select("day", "line_id").distinct()
    return sample_per_group(ids, "day", "line_id", n, seed).select("day", "line_id")


def sample_paid_orders(lines: DataFrame, step: int = 10) -> DataFrame:
    """Every ``step``-th distinct paid order id (positions 0, step, 2 step ...)."""
    ids = lines.filter(stage_is("paid")).select("order_id").distinct()
    return sample_stride(ids, ["order_id"], step, 1).select("position", "order_id")


def sample_whole_customers(lines: DataFrame, start: int = 1000, end: int = 1999) -> DataFrame:
    """Created lines at positions ``start`` .. ``end`` by customer and line id, widened
    to every created line of each customer found there."""
    rows = lines.filter(stage_is("created")).select("customer_id", "line_id", "day", "sale_amount").distinct()
    return sample_whole_groups(rows, ["customer_id", "line_id", "day", "sale_amount"], "customer_id", start, end) \
        .select("customer_id", "line_id", "day", "sale_amount")


def sample_lines_job(spark, data_dir):
    return sample_lines(read_table(spark, data_dir, "order_lines"))


def sample_stride_job(spark, data_dir):
    return sample_paid_orders(read_table(spark, data_dir, "order_lines"))


def sample_whole_customers_job(spark, data_dir):
    return sample_whole_customers(read_table(spark, data_dir, "order_lines"))
