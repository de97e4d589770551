"""Calendar arithmetic for report periods (real calendar, no clock reads)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(day) -> dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def add_months(day: dt.date, n: int) -> dt.date:
    """Month shift clamped to the month end (31 March - 1 month = 28/29 February)."""
    month0 = day.month - 1 + n
    year, month = day.year + month0 // 12, month0 % 12 + 1
    for d in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)


def same_day_last_year(day: dt.date) -> dt.date:
    """Same month and day a year earlier; 29 February becomes 28 February."""
    return add_months(day, -12)


def comparison_days(day) -> dict[str, dt.date]:
    """Current day and its three bases: prior day, same weekday last week, last year."""
    d = as_date(day)
    return {
        "cur": d,
        "prev": d - dt.timedelta(days=1),
        "week": d - dt.timedelta(days=7),
        "year": same_day_last_year(d),
    }


def period_start(day, grain: str) -> dt.date:
    """First day of the day, Monday week, month or quarter holding ``day``."""
    d = as_date(day)
    if grain == "day":
        return d
    if grain == "week":
        return d - dt.timedelta(days=d.weekday())
    if grain == "month":
        return d.replace(day=1)
    if grain == "quarter":
        return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    if grain == "year":
        return dt.date(d.year, 1, 1)
    raise ValueError(f"unknown grain {grain!r}")


def period_end(day, grain: str) -> dt.date:
    """Last day of the period holding ``day``."""
    start = period_start(day, grain)
    if grain == "day":
        return start
    if grain == "week":
        return start + dt.timedelta(days=6)
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    return add_months(start, months) - dt.timedelta(days=1)


def span_bounds(day, span: str) -> tuple[dt.date, dt.date]:
    """Day, week to date or month to date ending on ``day``."""
    d = as_date(day)
    return period_start(d, span), d


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a ``YYYY-MM`` month."""
    start = dt.date.fromisoformat(f"{month}-01")
    return start, period_end(start, "month")


def comparison_periods(anchor, grain: str, as_of=None) -> dict[str, tuple[dt.date, dt.date]]:
    """Current range and its bases for a grain, each clamped to its own period.

    day: the anchor, the prior day, a week back and the same day last year.
    week: start of week to ``min(end, as_of)`` and the same span a week back.
    month: month to date, the prior month's first n days, last year's.
    quarter: quarter to date, the prior quarter up to the day three months before
    the end, and last year's first n days.
    """
    a = as_date(anchor)
    as_of = as_date(as_of) if as_of is not None else a
    if grain in ("day", "hour"):
        days = comparison_days(a)
        return {k: (v, v) for k, v in days.items()}
    start = period_start(a, grain)
    end = min(period_end(a, grain), as_of)
    n = (end - start).days
    out = {"cur": (start, end)}
    if grain == "week":
        w = dt.timedelta(days=7)
        out["prev"] = (start - w, end - w)
        return out
    months = 1 if grain == "month" else 3
    for role, shift in (("prev", -months), ("year", -12)):
        b_start = add_months(start, shift)
        b_end = (add_months(end, shift) if (grain, role) == ("quarter", "prev")
                 else min(b_start + dt.timedelta(days=n), period_end(b_start, grain)))
        out[role] = (b_start, b_end)
    return out


def days_between(start, end) -> list[dt.date]:
    """Every day from ``start`` to ``end`` inclusive."""
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def date_spine(spark, start, end):
    """One-column DataFrame ``day`` with every day in the range (generated on executors)."""
    s, e = as_date(start), as_date(end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day"))


def day_in(col: str, days) -> Column:
    """Membership test on literal days, so Parquet row groups and partitions are pruned."""
    return F.col(col).isin([as_date(d) for d in days])


def day_between(col: str, start, end) -> Column:
    """Inclusive literal range on a date column (pushed down to the scan)."""
    return F.col(col).between(F.lit(as_date(start)), F.lit(as_date(end)))


# ------------------------------------------------------------------ column versions

def period_start_col(col: str, grain: str) -> Column:
    """First day of the day, Monday week, month, quarter or year of a date column."""
    c = F.col(col)
    if grain == "day":
        return c
    if grain == "week":
        return F.date_trunc("week", c).cast("date")
    return F.trunc(c, {"month": "month", "quarter": "quarter", "year": "year"}[grain])


def period_label(col: str, grain: str) -> Column:
    """Period keys: 2021-05-27, 2021-w21 (ISO week-year), 2021-05, 2021-q2, 2021."""
    c = F.col(col)
    if grain == "day":
        return F.date_format(c, "yyyy-MM-dd")
    if grain == "week":
        return F.format_string("%d-w%02d", F.expr(f"extract(YEAROFWEEK FROM {col})"), F.weekofyear(c))
    if grain == "month":
        return F.date_format(c, "yyyy-MM")
    if grain == "quarter":
        return F.format_string("%d-q%d", F.year(c), F.quarter(c))
    return F.year(c).cast("string")


def event_time(col: str, unit: str = "s") -> Column:
    """Epoch seconds or milliseconds (number or text) to a timestamp."""
    n = F.col(col).cast("string").try_cast("long")
    return F.timestamp_millis(n) if unit == "ms" else F.timestamp_seconds(n)


def last_complete_hour(ts: str = "ts") -> Column:
    """The hour before the one a timestamp falls in (an hour is complete once it ends)."""
    return F.hour(F.col(ts) - F.expr("INTERVAL 1 HOUR"))
