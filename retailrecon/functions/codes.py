"""Business code maps as Column expressions (evaluated inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Division buckets: bucket name and the raw division ids it holds.  Any other
# id, including null, is "other".
DIVISION_BUCKETS = [
    ("books", [5, 12]),
    ("general", [1, 4, 9, 15, 16]),
    ("digital", [6]),
    ("apparel", [3]),
    ("creative", [20, 21, 23]),
]
DIVISION_MEMBERS = [name for name, _ in DIVISION_BUCKETS] + ["other"]

# Own-site client platform buckets: bucket name and platform codes.
PLATFORM_BUCKETS = [
    ("pc", [0]),
    ("app", [1, 2]),
    ("mini", [3, 4, 5, 6, 7, 8, 9]),
    ("mobile_web", [12, 20]),
]
PLATFORM_MEMBERS = [name for name, _ in PLATFORM_BUCKETS] + ["other", "outside"]

MINI_APP_PLATFORMS = [3, 4, 5, 6, 7, 8, 9]

# Stock rules: storage areas whose physical quantity is saleable in business
# unit 4, and business units whose good quantity is saleable when the area is
# unknown.
SALEABLE_AREAS = ["2", "3", "003", "004"]
SALEABLE_PHYSICAL_UNIT = "4"
SALEABLE_GOOD_UNITS = ["2", "3", "5"]


def _bucket(col: Column, buckets, default: str) -> Column:
    expr = None
    for name, codes in buckets:
        cond = col.isin(codes)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def division_bucket(division_id: Column | str = "division_id") -> Column:
    """Raw division id to its reporting bucket; unknown and null ids are 'other'."""
    return _bucket(F.col(division_id) if isinstance(division_id, str) else division_id,
                   DIVISION_BUCKETS, "other")


def platform_bucket(source: str = "source", platform: str = "platform") -> Column:
    """Client platform bucket: outside marketplaces first, then own-site platforms."""
    own = _bucket(F.col(platform), PLATFORM_BUCKETS, "other")
    return F.when(F.col(source) == 1, own).otherwise(F.lit("outside"))


def is_mini_app(source: str = "source", platform: str = "platform") -> Column:
    """Own-site mini-app rows."""
    return (F.col(source) == 1) & F.col(platform).isin(MINI_APP_PLATFORMS)


def sales_channel(source: str = "source") -> Column:
    """Sales channel of a source: own site, outside marketplaces or unknown."""
    s = F.col(source)
    return (F.when(s == 1, F.lit("own"))
            .when(s.isin(2, 3, 4), F.lit("outside"))
            .otherwise(F.lit("unknown")))


def saleable_quantity() -> Column:
    """Saleable units of one stock row."""
    area, unit = F.col("storage_area"), F.col("business_unit")
    return (F.when(area.isin(SALEABLE_AREAS) & (unit == SALEABLE_PHYSICAL_UNIT),
                   F.col("physical_quantity"))
            .when(area.isNull() & unit.isin(SALEABLE_GOOD_UNITS),
                  F.coalesce(F.col("good_quantity"), F.lit(0)))
            .otherwise(F.lit(0)))


def category_ancestor(path: Column | str, level: int) -> Column:
    """Ancestor of a six-segment category path at ``level``, padded with ``00``.

    ``01.04.02.00.00.00`` at level 2 is ``01.04.00.00.00.00``.  Null stays null.
    """
    p = F.col(path) if isinstance(path, str) else path
    head = F.substring(p, 1, 3 * level - 1)
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(head, F.lit(".00" * (6 - level))))


def category_depth(path: Column | str) -> Column:
    """Number of leading segments that are not ``00``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.size(F.filter(F.split(p, r"\."), lambda s: s != "00"))
