"""Exact ratio and change arithmetic.

Ratios are computed on decimals and rounded half up, so a value such as
24.69 / 2 rounds to 12.35 exactly as written, not as its nearest double.
A zero or missing denominator gives null (``try_divide``), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(24,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_decimal(num, den, digits: int, scale: int = 1) -> Column:
    """``round(num * scale / den, digits)`` as an exact decimal; null when ``den`` is 0 or null."""
    n = _col(num).cast(_WIDE)
    if scale != 1:
        n = n * F.lit(scale)
    return F.round(F.try_divide(n.cast(_WIDE), _col(den).cast(_WIDE)), digits)


def safe_ratio(num, den, digits: int, scale: int = 1) -> Column:
    """``round(num * scale / den, digits)`` as a double; null when ``den`` is 0 or null."""
    return ratio_decimal(num, den, digits, scale).cast("double")


def pct_change(value, base) -> Column:
    """``round((value - base) / base * 100, 2)``; null when the base is 0, null or absent."""
    v, b = _col(value).cast(_WIDE), _col(base).cast(_WIDE)
    return F.round(F.try_divide(((v - b) * F.lit(100)).cast("decimal(26,6)"), b), 2).cast("double")


def money(c) -> Column:
    """A money sum back to ``decimal(18,2)``."""
    return _col(c).cast("decimal(18,2)")
