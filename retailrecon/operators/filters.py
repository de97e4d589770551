"""Request filters as Column predicates, so they fold into the scan's pushed filters.

Each function returns a predicate (or a bucketing expression); "all" or None
means no test.  Code maps are arguments with defaults, so callers can pass
their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.codes import DIVISION_BUCKETS


def _true() -> Column:
    return F.lit(True)


# Client platform families of the own site and their member codes.
PLATFORM_FAMILIES = {"pc": [0], "app": [1, 2], "mini": [3, 4, 5, 6, 7, 8, 9], "mobile_web": [12, 20]}
# Order platform code to the traffic platform codes that represent it intraday.
TRAFFIC_PLATFORMS = {1: [2], 2: [3, 7], 3: [26], 4: [21], 5: [23], 6: [24], 7: [25], 8: [27], 9: [28]}
# Order types excluded as corporate and as distributor orders.
CORPORATE_ORDER_TYPES = [28]
DISTRIBUTOR_ORDER_TYPES = [29, 30]


def filter_platform(source=None, family: str | None = None, platform: int | None = None) -> Column:
    """Source 'all' (or None) means sources 1-4 and ignores the platform; a family
    expands to its codes; a single platform code overrides its family."""
    if source in (None, "all"):
        return F.col("source").isin(1, 2, 3, 4)
    cond = F.col("source") == int(source)
    if platform is not None:
        return cond & (F.col("platform") == platform)
    if family not in (None, "all"):
        return cond & F.col("platform").isin(PLATFORM_FAMILIES[family])
    return cond


def filter_platform_intraday(platforms=None, mapping=None) -> Column:
    """Order platform codes translated to their traffic platform codes."""
    if platforms in (None, "all"):
        return _true()
    mapping = mapping or TRAFFIC_PLATFORMS
    codes = sorted({c for p in platforms for c in mapping.get(p, [p])})
    return F.col("traffic_platform").isin(codes)


def filter_division(division=None, raw: bool = False, buckets=DIVISION_BUCKETS) -> Column:
    """A division bucket (or 'other', the complement of all known ids); raw mode
    compares the id directly."""
    if division in (None, "all"):
        return _true()
    col = F.col("division_id")
    if raw:
        return col == int(division)
    if division == "other":
        known = [c for _, codes in buckets for c in codes]
        return col.isNull() | ~col.isin(known)
    return col.isin(dict(buckets)[division])


def filter_shop_type(shop_type=None, traffic: bool = False) -> Column:
    """Own stock (1) or third party (2); intraday traffic also counts code 0 as own stock."""
    if shop_type in (None, "all"):
        return _true()
    codes = [int(shop_type)] + ([0] if traffic and int(shop_type) == 1 else [])
    return F.col("shop_type").isin(codes)


def filter_exclusions(kinds=(), unknown: bool = True) -> Column:
    """Drop construction, bulk, risky, corporate or distributor orders ('all' = all five).

    ``unknown`` says whether an order whose construction, bulk or risk flag is null stays; one
    without an order type always does.
    """
    if "all" in kinds:
        kinds = ("construction", "bulk", "risky", "corporate", "distributor")
    preds = {
        "construction": ~F.coalesce(F.col("is_construction"), F.lit(not unknown)),
        "bulk": ~F.coalesce(F.col("is_bulk"), F.lit(not unknown)),
        "risky": ~F.coalesce(F.col("is_risky"), F.lit(not unknown)),
        "corporate": ~F.coalesce(F.col("order_type").isin(CORPORATE_ORDER_TYPES), F.lit(False)),
        "distributor": ~F.coalesce(F.col("order_type").isin(DISTRIBUTOR_ORDER_TYPES), F.lit(False)),
    }
    return reduce(lambda a, b: a & b, [preds[k] for k in kinds], _true())


def category_level_of(path: str) -> int:
    """Depth of a literal category path: the number of segments that are not '00'."""
    return sum(1 for s in path.split(".") if s != "00")


def filter_category_level(path: str | None) -> tuple[Column, int]:
    """Rows under a category path, and the level to group by next (one deeper, at most 3)."""
    if path in (None, "all"):
        return _true(), 1
    level = category_level_of(path)
    prefix = ".".join(path.split(".")[:level])
    return F.col("category_path").startswith(prefix + "."), min(level + 1, 3)


def filter_valid_keys(cols_nonblank=(), positive=(), deny: dict | None = None) -> Column:
    """Non-blank text keys, positive numeric ids, and deny lists that let nulls through."""
    preds = [F.col(c).isNotNull() & (F.trim(F.col(c)) != "") for c in cols_nonblank]
    preds += [F.col(c).try_cast("long") > 0 for c in positive]
    preds += [F.col(c).isNull() | ~F.col(c).isin(list(vals)) for c, vals in (deny or {}).items()]
    return reduce(lambda a, b: a & b, preds, _true())


def filter_active_interval(day, start: str = "start_date", end: str = "end_date") -> Column:
    """Rows whose inclusive validity range holds ``day``; a null bound is open."""
    d = F.lit(day).cast("date")
    return ((F.col(start).isNull() | (F.col(start) <= d)) & (F.col(end).isNull() | (F.col(end) >= d)))


def filter_rule_chain(rules, precedence: str = "sql") -> Column:
    """Combine ``(connective, column, op, threshold)`` rules; a missing value fails its rule.

    ``precedence='left'`` folds left to right, starting from true; ``'sql'`` binds AND before OR.
    """
    ops = {">=": lambda c, t: c >= t, ">": lambda c, t: c > t, "<=": lambda c, t: c <= t,
           "<": lambda c, t: c < t, "=": lambda c, t: c == t, "!=": lambda c, t: c != t}
    tests = [(conn, F.coalesce(ops[op](F.col(col), F.lit(th)), F.lit(False))) for conn, col, op, th in rules]
    if not tests:
        return _true()
    if precedence == "left":
        expr = _true()
        for conn, t in tests:
            expr = (expr & t) if conn == "and" else (expr | t)
        return expr
    groups, current = [], tests[0][1]
    for conn, t in tests[1:]:
        if conn == "and":
            current = current & t
        else:
            groups.append(current)
            current = t
    groups.append(current)
    return reduce(lambda a, b: a | b, groups)


def filter_channel_tree(levels: dict) -> Column:
    """Select by channel levels with 'all' wildcards, e.g. {'channel1': 'ads', 'channel2': 'all'}."""
    preds = [F.col(k) == v for k, v in levels.items() if v not in (None, "all")]
    return reduce(lambda a, b: a & b, preds, _true())


# ------------------------------------------------------------------ metric scope

# Metrics counted on the traffic log, and the registration metric; every other
# metric is counted on order lines.
TRAFFIC_METRICS = ("uv", "new_uv", "new_share")
REGISTRATION_METRICS = ("registrations",)
# Raw division left out of daily and longer reports (registrations excepted).
EXCLUDED_DIVISION = 6


def filter_metric_scope(metric: str, grain: str = "day", division=None, shop_type=None,
                        exclusions=()) -> Column:
    """The rows one metric counts for a request, at a grain.

    At day grain or above: raw division 6 is left out except for registrations (a
    null division stays); the exclusions of :func:`filter_exclusions` apply to order
    metrics only; traffic within a chosen division counts product pages only; new
    visitors and new buyers are the rows flagged new at the grain (``is_new`` for a
    day, ``is_new_week``, ``is_new_month`` or ``is_new_quarter`` otherwise).
    Intraday (grain ``hour``) only the division and shop-type choices apply, and
    traffic counts shop type 0 as own stock.
    """
    intraday = grain == "hour"
    traffic = metric in TRAFFIC_METRICS
    registration = metric in REGISTRATION_METRICS
    preds = [filter_division(division), filter_shop_type(shop_type, traffic=traffic and intraday)]
    if not intraday:
        if not registration:
            preds.append(F.coalesce(F.col("division_id") != EXCLUDED_DIVISION, F.lit(True)))
        if not traffic and not registration:
            preds.append(filter_exclusions(exclusions))
        if traffic and division not in (None, "all"):
            preds.append(F.col("page_type") == "product")
        if metric == "new_uv" or metric.startswith("new_buyers"):
            flag = "is_new" if grain == "day" else f"is_new_{grain}"
            preds.append(F.coalesce(F.col(flag), F.lit(False)))
    return reduce(lambda a, b: a & b, preds)


# ------------------------------------------------------------ report parameters

# Request parameter name to the column it tests.
REPORT_PARAM_COLUMNS = {"product": "product_id", "app": "app_id", "division": "division_id",
                        "category": "category_path", "page": "page_type", "module": "module_id",
                        "word": "word", "search_type": "search_type"}


def filter_report_params(start, end, day_col: str = "day", columns=None, **params) -> Column:
    """Inclusive date range plus optional parameters: each is a value, a list of values
    or "all" / None for no test.  A category selects every row under its path."""
    columns = {**REPORT_PARAM_COLUMNS, **(columns or {})}
    pred = F.col(day_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    for name, value in params.items():
        if value is None or (isinstance(value, str) and value == "all"):
            continue
        col = F.col(columns.get(name, name))
        if name == "category":
            test = reduce(lambda a, b: a | b, [filter_category_level(p)[0] for p in
                                               (value if isinstance(value, (list, tuple, set)) else [value])])
        elif isinstance(value, (list, tuple, set)):
            test = col.isin(list(value))
        else:
            test = col == F.lit(value)
        pred = pred & test
    return pred
