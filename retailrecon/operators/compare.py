"""Period comparison: a metric's value on the current day against base days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import pct_change

# Common type of metric values while they are unpivoted; wide enough for
# money sums and four-decimal ratios, exact so that changes round half up.
METRIC_TYPE = "decimal(30,8)"
BASE_ROLES = ("prev", "week", "year")


def compare_days(agg: DataFrame, keys: list[str], metrics: list[str], days: dict,
                 bases=BASE_ROLES) -> DataFrame:
    """Long comparison rows from per-day aggregates.

    ``agg`` holds one row per key and day with one column per metric.  The
    result has one row per key and metric that has a row on the current day:
    its value there and ``round((value - base) / base * 100, 2)`` for each base
    role (null when the base is 0, null or has no row).  The input is already
    aggregated, so this step is small whatever the fact table's size.
    """
    cur = days["cur"]
    typed = agg.select(*keys, "day", *[F.col(m).cast(METRIC_TYPE).alias(m) for m in metrics])
    long = typed.unpivot([*keys, "day"], metrics, "metric", "value")
    roles = {"cur": cur, **{r: days[r] for r in bases}}
    g = long.groupBy(*keys, "metric").agg(
        F.max(F.col("day") == F.lit(cur)).alias("_has_cur"),
        *[F.max(F.when(F.col("day") == F.lit(d), F.col("value"))).alias(f"_{r}")
          for r, d in roles.items()])
    return g.filter("_has_cur").select(
        *keys, "metric", F.col("_cur").cast("double").alias("value"),
        *[pct_change("_cur", f"_{r}").alias(f"{r}_pct") for r in bases])
