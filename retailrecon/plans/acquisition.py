"""App acquisition: which channel brought each device into the app, and what it bought.

For every device and day with an app open, the first open of the day gives the
client system and a tracking id; the device's install record, when it has one,
gives a better tracking id and tells whether the device is new that day.  The
day's credit goes to the highest-priority ad feed that reported the device,
else to the download channel its tracking id resolves to, else to ``other``.
Created and shipped app orders of the device on that day are attached as flags
and amounts, with a new-buyer flag when one of its customers bought at that
stage for the first time.

Every input is reduced to one row per (device, day) or device before it is
joined, so joins never multiply rows; the reductions are partial aggregations,
so a very busy device or customer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import platform_bucket
from ..functions.dates import day_between
from ..functions.numbers import money
from ..tables import distinct_rows
from .attribution import channel_of_tracking_id
from .common import not_return, stage_is

OTHER = "other"
KEYS = ["device_id", "day"]


def _known_device(col: str = "device_id"):
    return F.col(col).isNotNull() & (F.trim(col) != "")


def _in_span(df: DataFrame, start, end) -> DataFrame:
    if start is not None and end is not None:
        return df.filter(day_between("day", start, end))
    return df


def first_opens(opens: DataFrame, start=None, end=None) -> DataFrame:
    """The first app open of each device and day: its client system and tracking id."""
    rows = _in_span(opens, start, end).filter(_known_device())
    return (rows.groupBy(*KEYS)
            .agg(F.min_by(F.struct("app_os", "tracking_id"), F.struct("ts", "tracking_id")).alias("o"))
            .select(*KEYS, "o.app_os", F.col("o.tracking_id").alias("open_tracking_id")))


def first_installs(installs: DataFrame) -> DataFrame:
    """Each device's earliest install: its day and tracking id (blank ids count as none)."""
    tid = F.when(F.trim("tracking_id") != "", F.col("tracking_id"))
    return (installs.filter(_known_device())
            .groupBy("device_id")
            .agg(F.min_by(F.struct(F.col("day").alias("install_day"), tid.alias("install_tracking_id")),
                          F.struct("day", "ts")).alias("i"))
            .select("device_id", "i.install_day", "i.install_tracking_id"))


def top_ad_feed(ad_feeds: DataFrame, start=None, end=None) -> DataFrame:
    """Per device and day, the ad feed of highest priority (lowest number) that reported it."""
    rows = _in_span(ad_feeds, start, end).filter(_known_device())
    return rows.groupBy(*KEYS).agg(F.min_by("feed", F.struct("priority", "ts", "feed")).alias("ad_feed"))


def _stage_outcome(lines: DataFrame, stage_rows, name: str, amounts: dict, start, end) -> DataFrame:
    """Per device and day: amounts of the stage and whether a customer bought at that stage
    for the first time that day."""
    # Replayed duplicate rows are dropped after the filters, on the slice summed only.
    rows = distinct_rows(_in_span(lines, start, end)
                         .filter(stage_rows & (platform_bucket() == "app") & _known_device()))
    # One row per device, day and customer first; this map-side combine shrinks a
    # hot customer to a handful of rows before the join below.
    per_customer = rows.groupBy(*KEYS, "customer_id").agg(
        *[F.sum(src).alias(out) for out, src in amounts.items()])
    # A first day is a minimum, which repeated rows cannot change: no deduplication.
    history = lines.filter(stage_rows)
    if end is not None:
        history = history.filter(F.col("day") <= F.lit(end).cast("date"))
    firsts = history.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    joined = per_customer.join(firsts, "customer_id", "left")
    return joined.groupBy(*KEYS).agg(
        F.lit(True).alias(f"{name}_buyer"),
        F.coalesce(F.max(F.col("first_day") == F.col("day")), F.lit(False)).alias(f"{name}_new_buyer"),
        *[money(F.sum(out)).alias(out) for out in amounts])


def order_outcomes(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Created and shipped app-order outcomes per device and day (shipped counts returns)."""
    created = _stage_outcome(lines, stage_is("created") & not_return(), "created",
                             {"created_amount": "sale_amount"}, start, end)
    shipped = _stage_outcome(lines, stage_is("shipped"), "shipped",
                             {"shipped_amount": "sale_amount", "shipped_net_sales": "net_sales"}, start, end)
    return created.join(shipped, KEYS, "full")


def attribute_app_installs(opens: DataFrame, installs: DataFrame, ad_feeds: DataFrame, channels: DataFrame,
                           lines: DataFrame, start=None, end=None) -> DataFrame:
    """One row per device and day with an app open in [start, end] (all days when None).

    ``opens``: device_id, ts, day, app_os, tracking_id.  ``installs``: device_id, ts, day,
    tracking_id.  ``ad_feeds``: device_id, ts, day, feed, priority.  ``channels``: the
    tracking-id rules.  ``lines``: order lines.
    """
    days = first_opens(opens, start, end)
    with_feeds = days.join(top_ad_feed(ad_feeds, start, end), KEYS, "left")
    with_orders = with_feeds.join(order_outcomes(lines, start, end), KEYS, "left")
    joined = with_orders.join(first_installs(installs), "device_id", "left")
    tid = F.coalesce("install_tracking_id", "open_tracking_id")
    base = joined.select(*KEYS, "app_os", tid.alias("tracking_id"),
                         F.coalesce(F.col("install_day") == F.col("day"), F.lit(False)).alias("is_new"),
                         "ad_feed", *[F.coalesce(c, F.lit(False)).alias(c) for c in
                                      ("created_buyer", "created_new_buyer", "shipped_buyer", "shipped_new_buyer")],
                         *[F.coalesce(c, F.lit(0).cast("decimal(18,2)")).alias(c) for c in
                           ("created_amount", "shipped_amount", "shipped_net_sales")])
    named = channel_of_tracking_id(base, channels, KEYS, prefix="download_")
    return named.select(
        *KEYS, "app_os", "tracking_id", "is_new", F.col("download_channel1").alias("download_channel"), "ad_feed",
        F.coalesce("ad_feed", "download_channel1", F.lit(OTHER)).alias("credited_channel"),
        "created_buyer", "created_new_buyer", "created_amount",
        "shipped_buyer", "shipped_new_buyer", "shipped_amount", "shipped_net_sales")


def acquisition_kpis(attributed: DataFrame, keys=("day", "credited_channel")) -> DataFrame:
    """Newly acquired devices per channel: count, created and shipped buyers and new buyers,
    created and shipped amounts and shipped net sales."""
    new = attributed.filter("is_new")
    return new.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("new_devices"),
        F.count_if("created_buyer").alias("created_buyers"),
        F.count_if("created_new_buyer").alias("created_new_buyers"),
        money(F.sum("created_amount")).alias("created_amount"),
        F.count_if("shipped_buyer").alias("shipped_buyers"),
        F.count_if("shipped_new_buyer").alias("shipped_new_buyers"),
        money(F.sum("shipped_amount")).alias("shipped_amount"),
        money(F.sum("shipped_net_sales")).alias("shipped_net_sales"))

