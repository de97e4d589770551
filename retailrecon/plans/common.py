"""Row selections shared by the order-line reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAGES = ("created", "paid", "shipped", "cancelled")


def not_return() -> Column:
    """Sale rows (returns carry ``is_return`` true)."""
    return ~F.coalesce(F.col("is_return"), F.lit(False))


def stage_is(stage: str) -> Column:
    return F.col("stage") == F.lit(stage)


def sales_of(stage: str) -> Column:
    """Non-return rows of one stage."""
    return stage_is(stage) & not_return()
