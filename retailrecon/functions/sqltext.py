"""SQL text for exact half-up rounding of ratios in a DuckDB cross-check.

DuckDB divides decimals as doubles, so ``round(24.69 / 2, 2)`` gives 12.34
there.  These helpers scale both sides to integers and round with integer
division, which matches the decimal arithmetic of the Spark reports.  Inputs
must carry at most four decimals.
"""

from __future__ import annotations


def sql_ratio(num: str, den: str, digits: int, scale: int = 1) -> str:
    """``round(num * scale / den, digits)`` half away from zero, null for a 0 or null ``den``."""
    n = f"CAST(round(({num}) * 10000) AS HUGEINT)"
    d = f"CAST(round(({den}) * 10000) AS HUGEINT)"
    factor = scale * 10 ** digits
    return (f"(CASE WHEN ({den}) IS NULL OR ({num}) IS NULL OR {d} = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {factor} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {10 ** digits} END)")


def sql_pct(value: str, base: str) -> str:
    """``round((value - base) / base * 100, 2)``; null when the base is 0 or null."""
    return sql_ratio(f"({value}) - ({base})", base, 2, scale=100)


# Division buckets as a SQL CASE (same buckets as functions.codes.DIVISION_BUCKETS).
DIVISION_BUCKET_SQL = ("CASE WHEN division_id IN (5, 12) THEN 'books' "
                       "WHEN division_id IN (1, 4, 9, 15, 16) THEN 'general' "
                       "WHEN division_id = 6 THEN 'digital' WHEN division_id = 3 THEN 'apparel' "
                       "WHEN division_id IN (20, 21, 23) THEN 'creative' ELSE 'other' END")

# Client platform buckets as a SQL CASE.
PLATFORM_BUCKET_SQL = ("CASE WHEN source IS DISTINCT FROM 1 THEN 'outside' WHEN platform = 0 THEN 'pc' "
                       "WHEN platform IN (1, 2) THEN 'app' WHEN platform BETWEEN 3 AND 9 THEN 'mini' "
                       "WHEN platform IN (12, 20) THEN 'mobile_web' ELSE 'other' END")


def sql_date(d) -> str:
    return f"DATE '{d}'"


def sql_compare_days(per_day: str, keys: list[str], metrics: list[str], days: dict,
                     bases=("prev", "week", "year")) -> str:
    """Long comparison rows from a per-day SELECT with one DOUBLE column per metric.

    ``per_day`` must yield ``keys``, ``day`` and the metrics.  Output: keys,
    metric, value on the current day and one change column per base.
    """
    k = ", ".join(f"c.{x}" for x in keys)
    k = k + ", " if k else ""
    joins = []
    for r in bases:
        on = " AND ".join([f"{r}.{x} = c.{x}" for x in keys] + [f"{r}.metric = c.metric",
                                                                 f"{r}.day = {sql_date(days[r])}"])
        joins.append(f"LEFT JOIN m AS {r} ON {on}")
    pcts = ", ".join(f"{sql_pct('c.v', f'{r}.v')} AS {r}_pct" for r in bases)
    kc = "".join(f"{x}, " for x in keys)
    long = " UNION ALL ".join(f"SELECT {kc}day, '{m}' AS metric, CAST({m} AS DOUBLE) AS v FROM a" for m in metrics)
    return (f"WITH a AS ({per_day}), m AS ({long}) "
            f"SELECT {k}c.metric, c.v AS value, {pcts} FROM m AS c {' '.join(joins)} "
            f"WHERE c.day = {sql_date(days['cur'])}")
