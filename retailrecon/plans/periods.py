"""Period comparison and trends over any fact table.

``comparison_periods`` (in functions.dates) names the current range and its
bases; ``tag_periods`` keeps only rows in those ranges (literal bounds, so the
scan prunes) and labels them; ``compare_periods`` aggregates once per role and
member and reports each metric's changes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date, comparison_periods, day_between, period_start
from ..functions.numbers import pct_change
from ..operators.compare import METRIC_TYPE


def tag_periods(df: DataFrame, periods: dict, day: str = "day", hour_max: int | None = None) -> DataFrame:
    """Rows inside any of the ``role -> (start, end)`` ranges, with their role.

    A row can fall in several ranges (e.g. overlapping bases); it then appears
    once per role.  The input is read once.
    """
    inside = {role: day_between(day, start, end) for role, (start, end) in periods.items()}
    rows = df.filter(reduce(lambda a, b: a | b, inside.values()))
    if hour_max is not None:
        rows = rows.filter(F.col("hour") <= hour_max)
    roles = F.array_compact(F.array(*[F.when(test, F.lit(role)) for role, test in inside.items()]))
    return rows.withColumn("role", F.explode(roles))


def compare_periods(df: DataFrame, measures: dict[str, Column], periods: dict, keys=(),
                    derived: dict[str, Column] | None = None, day: str = "day") -> DataFrame:
    """Value on the current range and its change against each base, per key and metric.

    ``measures`` are aggregate columns; ``derived`` are expressions over them
    (ratios), computed after the aggregation.  Rows exist only where the current
    range has data; a zero or missing base gives a null change.
    """
    keys = list(keys)
    agg = tag_periods(df, periods, day).groupBy(*keys, "role").agg(*[c.alias(n) for n, c in measures.items()])
    for name, expr in (derived or {}).items():
        agg = agg.withColumn(name, expr)
    metrics = list(measures) + list(derived or {})
    long = agg.select(*keys, "role", *[F.col(m).cast(METRIC_TYPE).alias(m) for m in metrics]) \
        .unpivot([*keys, "role"], metrics, "metric", "value")
    bases = [r for r in periods if r != "cur"]
    g = long.groupBy(*keys, "metric").agg(
        F.max(F.col("role") == "cur").alias("_has"),
        *[F.max(F.when(F.col("role") == r, F.col("value"))).alias(f"_{r}") for r in ["cur", *bases]])
    return g.filter("_has").select(*keys, "metric", F.col("_cur").cast("double").alias("value"),
                                   *[pct_change("_cur", f"_{r}").alias(f"{r}_pct") for r in bases])


def trend_range(anchor, grain: str) -> tuple[dt.date, dt.date, str]:
    """Range and bucket grain of a trend: hours of the day, 7 days, 7 whole weeks, the
    months of the year so far (at most 7) or the quarters of the year so far."""
    a = as_date(anchor)
    if grain == "hour":
        return a, a, "hour"
    if grain == "day":
        return a - dt.timedelta(days=6), a, "day"
    if grain == "week":
        start = period_start(a, "week") - dt.timedelta(weeks=6)
        return start, a, "week"
    if grain == "month":
        start = max(dt.date(a.year, 1, 1), add_months(period_start(a, "month"), -6))
        return start, a, "month"
    return dt.date(a.year, 1, 1), a, "quarter"


def trend(df: DataFrame, measures: dict[str, Column], anchor, grain: str, day: str = "day") -> DataFrame:
    """Each bucket's measures over the trend range (not cumulative)."""
    start, end, bucket = trend_range(anchor, grain)
    rows = df.filter(day_between(day, start, end))
    if bucket == "hour":
        key = F.col("hour")
    elif bucket == "day":
        key = F.col(day)
    elif bucket == "week":
        key = F.date_trunc("week", F.col(day)).cast("date")
    else:
        key = F.trunc(F.col(day), bucket)
    return rows.groupBy(key.alias("bucket")).agg(*[c.alias(n) for n, c in measures.items()])


__all__ = ["comparison_periods", "tag_periods", "compare_periods", "trend_range", "trend"]
