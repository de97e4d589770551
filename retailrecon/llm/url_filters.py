"""Captures checked against dated block lists.

A list changes over time, so a capture must be judged by the entries that were
active when it was fetched.  Dated additions and removals become validity
intervals, and each capture takes the most specific listed domain among its host and
the domains above it at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

BROADCAST_ROWS = 500_000


def host_of(url: Column | str) -> Column:
    """Lower-case host of a URL without user, port and final dot; empty if it has none."""
    return F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?:[:/?#\s]|$)", 1)


def domains_of(host: Column | str) -> Column:
    """A host and every domain above it, top-level domains left out unless the host is one."""
    labels = F.split(host, r"\.")
    starts = F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``category``, ``valid_from`` and ``valid_to`` (exclusive, null if still listed).

    ``entries`` has ``domain``, ``category``, ``changed_on`` (date) and ``listed`` (true: added,
    false: removed).  Of changes on one day a removal counts.  Rows with a null
    domain, date or ``listed`` are left out.
    """
    # One row per day first, so that no domain brings more rows than there are days.
    days = (entries.filter("domain is not null and changed_on is not null and listed is not null")
            .groupBy(F.lower("domain").alias("domain"), "category", "changed_on").agg(F.min("listed").alias("listed")))
    changes = Window.partitionBy("domain", "category").orderBy("changed_on")
    return (days.withColumn("valid_to", F.lead("changed_on").over(changes)).filter("listed")
            .select("domain", "category", F.col("changed_on").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_on`` of every capture with the entry that blocks it:
    ``blocked``, ``category``, ``domain`` and ``valid_from`` (null if none does).

    The most specific domain wins, then the latest entry, then the first category by name.  A capture with a
    null or malformed URL or without a fetch date is not blocked.  Repeated captures
    give one row.  Other columns are not read.
    """
    intervals = saved(validity_intervals(entries), "intervals")
    intervals = F.broadcast(intervals) if intervals.count() <= BROADCAST_ROWS else intervals
    rows = captures.select("page_id", "url", "fetched_on", F.explode(domains_of(F.coalesce(host_of("url"), F.lit("")))).alias("host"))
    active = ((F.col("host") == F.col("domain")) & (F.col("fetched_on") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to"))))
    return (rows.join(intervals, active, "left")
            .groupBy("page_id", "url", "fetched_on", "domain", "valid_from").agg(F.min("category").alias("category"))
            .groupBy("page_id", "url", "fetched_on")
            .agg(F.max(F.struct(F.length("domain").alias("size"), "valid_from", "domain", "category")).alias("best"))
            .select("page_id", "url", "fetched_on", F.col("best.domain").isNotNull().alias("blocked"),
                    "best.category", "best.domain", "best.valid_from"))
