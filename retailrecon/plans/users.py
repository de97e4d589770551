"""Visitor and buyer reports: daily and intraday overviews, new-visitor share,
intraday category and division reports against last year.

Traffic and order facts are aggregated separately to one row per key and day
and joined afterwards (never row against row), so the join is tiny whatever
the size of the fact tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import division_bucket
from ..functions.dates import as_date, comparison_days, comparison_periods, day_in, same_day_last_year
from ..functions.numbers import pct_change, ratio_decimal, safe_ratio
from ..operators.compare import compare_days
from ..operators.filters import (EXCLUDED_DIVISION, filter_division, filter_exclusions, filter_platform,
                                 filter_shop_type)
from ..tables import distinct_rows, read_table
from .common import not_return, stage_is
from .first_days import first_days_of
from .periods import tag_periods

DEFAULT_DAY = "2025-06-30"
BUYER_STAGES = ("created", "paid", "shipped")


def _day_frame(spark, days) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(days))], "day date")


def _visitor_counts(visits: DataFrame, days, hour_max: int | None) -> DataFrame:
    cond = day_in("day", days)
    if hour_max is not None:
        cond = cond & (F.col("hour") <= hour_max)
    return (visits.filter(cond).groupBy("day")
            .agg(F.countDistinct("device_id").alias("uv"),
                 F.countDistinct(F.when(F.col("is_new"), F.col("device_id"))).alias("new_uv")))


def _buyer_counts(lines: DataFrame, days, hour_max: int | None, with_orders: bool,
                  first_days: DataFrame | None) -> DataFrame:
    """Buyers, new buyers (first ever row of the stage on that day) and orders per day."""
    sale = F.col("stage").isin(*BUYER_STAGES) & not_return()
    cond = sale & day_in("day", days)
    if hour_max is not None:
        cond = cond & (F.col("hour") <= hour_max)
    rows = lines.filter(cond).select("stage", "day", "customer_id", "order_id")
    # Without a table of first days they come from all history up to the last day asked
    # for; partial aggregation keeps the shuffle at one row per customer.
    first = (first_days_of(lines.filter(sale & (F.col("day") <= F.lit(max(days))))) if first_days is None
             else first_days.select("stage", "customer_id", "first_day").filter(day_in("first_day", days)))
    tagged = rows.join(first, ["stage", "customer_id"], "left") \
        .withColumn("is_new", F.col("first_day") == F.col("day"))
    aggs = []
    for s in BUYER_STAGES:
        st = stage_is(s)
        aggs.append(F.countDistinct(F.when(st, F.col("customer_id"))).alias(f"buyers_{s}"))
        aggs.append(F.countDistinct(F.when(st & F.col("is_new"), F.col("customer_id"))).alias(f"new_buyers_{s}"))
        if with_orders and s in ("created", "paid"):
            aggs.append(F.countDistinct(F.when(st, F.col("order_id"))).alias(f"_orders_{s}"))
    return tagged.groupBy("day").agg(*aggs)


def _user_report(visits: DataFrame, lines: DataFrame, day, hour_max: int | None,
                 first_days: DataFrame | None) -> DataFrame:
    days = comparison_days(day)
    spark = lines.sparkSession
    with_orders = hour_max is None
    per_day = (_day_frame(spark, days.values())
               .join(_visitor_counts(visits, days.values(), hour_max), "day", "left")
               .join(_buyer_counts(lines, days.values(), hour_max, with_orders, first_days), "day", "left"))
    counts = [c for c in per_day.columns if c != "day"]
    per_day = per_day.fillna(0, subset=counts)
    per_day = per_day.withColumn("new_share", ratio_decimal("new_uv", "uv", 2, scale=100))
    metrics = ["uv", "new_uv", "new_share"]
    metrics += [f"buyers_{s}" for s in BUYER_STAGES] + [f"new_buyers_{s}" for s in BUYER_STAGES]
    if with_orders:
        for s in ("created", "paid"):
            per_day = per_day.withColumn(f"orders_per_buyer_{s}",
                                         ratio_decimal(f"_orders_{s}", f"buyers_{s}", 2))
            metrics.append(f"orders_per_buyer_{s}")
    return compare_days(per_day, [], metrics, days)


def user_overview(visits: DataFrame, lines: DataFrame, day=DEFAULT_DAY, first_days: DataFrame | None = None) -> DataFrame:
    """Visitors, new visitors and share, buyers and new buyers per stage and orders
    per buyer on a day, with prior-day, week and year changes.

    With ``first_days``, the table that :mod:`.first_days` keeps, only the four days are
    read from ``lines``; otherwise new buyers take a scan of all history."""
    return _user_report(visits, lines, day, None, first_days)


def user_overview_intraday(visits: DataFrame, lines: DataFrame, day=DEFAULT_DAY, hour: int = 14,
                           first_days: DataFrame | None = None) -> DataFrame:
    """The nine visitor and buyer metrics up to ``hour`` (inclusive) on the day and
    on each base day; ``first_days`` as in :func:`user_overview`."""
    return _user_report(visits, lines, day, hour, first_days)


def new_visitor_share(visits: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """New visitors over visitors per traffic platform, with the share's own changes."""
    days = comparison_days(day)
    per = (visits.filter(day_in("day", days.values()))
           .groupBy("traffic_platform", "day")
           .agg(F.countDistinct("device_id").alias("uv"),
                F.countDistinct(F.when(F.col("is_new"), F.col("device_id"))).alias("new_uv"))
           .withColumn("share", ratio_decimal("new_uv", "uv", 2, scale=100)))
    g = per.groupBy("traffic_platform").agg(
        F.max(F.col("day") == F.lit(days["cur"])).alias("_has"),
        *[F.max(F.when(F.col("day") == F.lit(d), F.col(c))).alias(f"{c}_{r}")
          for r, d in days.items() for c in (["uv", "new_uv", "share"] if r == "cur" else ["share"])])
    return g.filter("_has").select(
        "traffic_platform", F.col("uv_cur").alias("uv"), F.col("new_uv_cur").alias("new_uv"),
        F.col("share_cur").cast("double").alias("share"),
        *[pct_change("share_cur", f"share_{r}").alias(f"{r}_pct") for r in ("prev", "week", "year")])


# ------------------------------------------------------------------ intraday by member

def _intraday_member_report(lines: DataFrame, visits: DataFrame, day, hour: int,
                            member_of_lines, member_of_visits) -> DataFrame:
    d = as_date(day)
    days = {"cur": d, "year": same_day_last_year(d)}
    keep = day_in("day", days.values()) & (F.col("hour") < hour)
    created, paid, cancelled = stage_is("created"), stage_is("paid"), stage_is("cancelled")
    rows = (lines.filter(keep & not_return() & F.col("stage").isin("created", "paid", "cancelled"))
            .withColumn("member", member_of_lines))
    counts = rows.groupBy("day", "member").agg(
        F.countDistinct(F.when(paid, F.col("parcel_id"))).alias("parcels"),
        F.countDistinct(F.when(paid, F.col("customer_id"))).alias("buyers"))
    per_order = (rows.groupBy("day", "member", "order_id")
                 .agg(F.max(created).alias("c"), F.max(paid).alias("p"), F.max(cancelled).alias("x"))
                 .groupBy("day", "member")
                 .agg(F.count_if(F.col("c")).alias("created_orders"),
                      F.count_if(F.col("p")).alias("paid_orders"),
                      F.count_if(F.col("x")).alias("cancelled_orders"),
                      F.count_if(F.col("p") & F.col("x")).alias("paid_cancelled_orders")))
    amount = (distinct_rows(rows.filter(created)).groupBy("day", "member")
              .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("created_amount")))
    uv = (visits.filter(keep).withColumn("member", member_of_visits)
          .groupBy("day", "member").agg(F.countDistinct("device_id").alias("uv")))
    per_day = (counts.join(per_order, ["day", "member"], "full")
               .join(amount, ["day", "member"], "full")
               .join(uv, ["day", "member"], "full"))
    per_day = per_day.fillna(0, subset=["parcels", "buyers", "created_orders", "paid_orders",
                                        "cancelled_orders", "paid_cancelled_orders", "uv"])
    per_day = per_day.withColumn("created_amount", F.coalesce("created_amount", F.lit(0)))
    per_day = per_day.select(
        "day", "member", "uv", "created_amount", "parcels", "buyers",
        ratio_decimal("cancelled_orders", "created_orders", 2, scale=100).alias("created_cancel_rate"),
        ratio_decimal("paid_cancelled_orders", "paid_orders", 2, scale=100).alias("paid_cancel_rate"))
    metrics = ["uv", "created_amount", "parcels", "buyers", "created_cancel_rate", "paid_cancel_rate"]
    return compare_days(per_day, ["member"], metrics, days, bases=("year",))


def _top_segment(path: str = "category_path"):
    return F.coalesce(F.split_part(F.col(path), F.lit("."), F.lit(1)), F.lit("other"))


def intraday_category_report(lines: DataFrame, visits: DataFrame, day=DEFAULT_DAY, hour: int = 15) -> DataFrame:
    """Traffic, created amount, paid parcels and buyers and cancel rates per top-level
    category for hours before ``hour``, against the same day last year."""
    return _intraday_member_report(lines, visits, day, hour, _top_segment(), _top_segment())


def intraday_division_report(lines: DataFrame, visits: DataFrame, day=DEFAULT_DAY, hour: int = 15) -> DataFrame:
    """The intraday report per division bucket; a bucket without visits has uv 0."""
    return _intraday_member_report(lines, visits, day, hour,
                                   division_bucket("division_id"), division_bucket("division_id"))


# Traffic platform codes of the own site's client families.
TRAFFIC_FAMILIES = {"pc": [0], "app": [2, 3, 7], "mini": [6, 8, 9, 21, 23, 26], "mobile_web": [12, 20]}


def filtered_user_report(visits: DataFrame, lines: DataFrame, day="2025-06-20", source=1, family: str = "app", division: str = "books",
                         shop_type=1, exclusions=("all",), first_days: DataFrame | None = None) -> DataFrame:
    """Month-to-date visitors and buyers under a dashboard request's filters, with changes against as
    many days of the prior month and of the month a year before.

    Filters are those of the filtered sales report, and division 6 never counts.  Visits have no order
    exclusions, and within a chosen division only product pages count.  New buyers had their first day in the
    stage, under no filter, in the period; ``first_days`` spares a scan of all history for them.
    """
    periods = comparison_periods(day, "month")
    common = (filter_division(division) & filter_shop_type(shop_type)
              & F.coalesce(F.col("division_id") != EXCLUDED_DIVISION, F.lit(True)))
    seen = filter_platform(source) & common
    if source != "all" and family != "all":
        seen = seen & F.col("traffic_platform").isin(TRAFFIC_FAMILIES[family])
    if division != "all":
        seen = seen & (F.col("page_type") == "product")
    visitors = (tag_periods(visits.filter(seen), periods).groupBy("role", "device_id")
                .agg(F.max(F.coalesce("is_new", F.lit(False))).alias("is_new")).filter("device_id is not null").groupBy("role")
                .agg(F.count("*").alias("visitors"), F.count_if("is_new").alias("new_visitors")))

    bought = (filter_platform(source, family) & common & filter_exclusions(exclusions, unknown=False)
              & F.col("stage").isin(*BUYER_STAGES) & not_return())
    rows = tag_periods(lines.filter(bought), periods).groupBy("role", "stage", "customer_id", "order_id").agg(F.lit(1).alias("_"))
    firsts = first_days_of(lines) if first_days is None else first_days.select("stage", "customer_id", "first_day")
    starts = tag_periods(firsts, periods, "first_day").select("role", "stage", "customer_id", F.lit(True).alias("is_new"))
    customers = (rows.groupBy("role", "stage", "customer_id").agg(F.lit(1).alias("_")).join(starts, ["role", "stage", "customer_id"], "left"))
    buyers = customers.groupBy("role").agg(*[F.count_if(stage_is(s)).alias(f"buyers_{s}") for s in BUYER_STAGES],
                                           *[F.count_if(stage_is(s) & F.col("is_new")).alias(f"new_buyers_{s}") for s in BUYER_STAGES])
    orders = (rows.select("role", "stage", "order_id").distinct().groupBy("role")
              .agg(*[F.count_if(stage_is(s)).alias(f"_orders_{s}") for s in ("created", "paid")]))

    # A period stands for its first day; one without rows keeps its zeros.
    days = {role: start for role, (start, _) in periods.items()}
    per = lines.sparkSession.createDataFrame(list(days.items()), "role string, day date")
    for part in (visitors, buyers, orders):
        per = per.join(part, "role", "left")
    per = per.fillna(0).withColumn("new_share", ratio_decimal("new_visitors", "visitors", 2, scale=100))
    for s in ("created", "paid"):
        per = per.withColumn(f"orders_per_buyer_{s}", ratio_decimal(f"_orders_{s}", f"buyers_{s}", 2))
    metrics = ["visitors", "new_visitors", "new_share", *[f"{k}_{s}" for k in ("buyers", "new_buyers") for s in BUYER_STAGES],
               "orders_per_buyer_created", "orders_per_buyer_paid"]
    return compare_days(per, [], metrics, days, bases=("prev", "year"))


# ------------------------------------------------------------------------------- jobs

def filtered_user_report_job(spark, data_dir):
    return filtered_user_report(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "order_lines"))


def user_overview_job(spark, data_dir, day=DEFAULT_DAY):
    return user_overview(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "order_lines"), day)


def user_overview_intraday_job(spark, data_dir, day=DEFAULT_DAY, hour=14):
    return user_overview_intraday(read_table(spark, data_dir, "visits"),
                                  read_table(spark, data_dir, "order_lines"), day, hour)


def new_visitor_share_job(spark, data_dir, day=DEFAULT_DAY):
    return new_visitor_share(read_table(spark, data_dir, "visits"), day)


def intraday_category_report_job(spark, data_dir, day=DEFAULT_DAY, hour=15):
    return intraday_category_report(read_table(spark, data_dir, "order_lines"),
                                    read_table(spark, data_dir, "visits"), day, hour)


def intraday_division_report_job(spark, data_dir, day=DEFAULT_DAY, hour=15):
    return intraday_division_report(read_table(spark, data_dir, "order_lines"),
                                    read_table(spark, data_dir, "visits"), day, hour)


# --------------------------------------------------------------------- cross-check SQL

from ..functions.sqltext import DIVISION_BUCKET_SQL, sql_compare_days, sql_date, sql_ratio


def user_overview_sql(day=DEFAULT_DAY, hour: int | None = None) -> str:
    days = comparison_days(day)
    in_days = ", ".join(sql_date(d) for d in days.values())
    hv = f" AND hour <= {hour}" if hour is not None else ""
    hl = f" AND l.hour <= {hour}" if hour is not None else ""
    stages = ("created", "paid", "shipped")
    buyer_cols = []
    for s in stages:
        buyer_cols.append(f"count(DISTINCT CASE WHEN l.stage = '{s}' THEN l.customer_id END) AS buyers_{s}")
        buyer_cols.append(f"count(DISTINCT CASE WHEN l.stage = '{s}' AND f.first_day = l.day "
                          f"THEN l.customer_id END) AS new_buyers_{s}")
    for s in ("created", "paid"):
        buyer_cols.append(f"count(DISTINCT CASE WHEN l.stage = '{s}' THEN l.order_id END) AS orders_{s}")
    metrics = ["uv", "new_uv", "new_share"] + [f"buyers_{s}" for s in stages] + [f"new_buyers_{s}" for s in stages]
    out_cols = ["coalesce(v.uv, 0) AS uv", "coalesce(v.new_uv, 0) AS new_uv",
                f"{sql_ratio('coalesce(v.new_uv, 0)', 'coalesce(v.uv, 0)', 2, 100)} AS new_share"]
    out_cols += [f"coalesce(b.buyers_{s}, 0) AS buyers_{s}" for s in stages]
    out_cols += [f"coalesce(b.new_buyers_{s}, 0) AS new_buyers_{s}" for s in stages]
    if hour is None:
        for s in ("created", "paid"):
            out_cols.append(f"{sql_ratio(f'coalesce(b.orders_{s}, 0)', f'coalesce(b.buyers_{s}, 0)', 2)} "
                            f"AS orders_per_buyer_{s}")
            metrics.append(f"orders_per_buyer_{s}")
    per_day = (
        f"SELECT d.day, {', '.join(out_cols)} FROM (SELECT unnest([{in_days}]) AS day) d "
        f"LEFT JOIN (SELECT day, count(DISTINCT device_id) AS uv, "
        f"count(DISTINCT CASE WHEN is_new THEN device_id END) AS new_uv FROM visits "
        f"WHERE day IN ({in_days}){hv} GROUP BY day) v ON v.day = d.day "
        f"LEFT JOIN (SELECT l.day, {', '.join(buyer_cols)} FROM order_lines l JOIN "
        f"(SELECT stage, customer_id, min(day) AS first_day FROM order_lines WHERE NOT is_return "
        f"AND stage IN ('created', 'paid', 'shipped') GROUP BY 1, 2) f "
        f"ON f.stage = l.stage AND f.customer_id = l.customer_id "
        f"WHERE NOT l.is_return AND l.stage IN ('created', 'paid', 'shipped') AND l.day IN ({in_days}){hl} "
        f"GROUP BY l.day) b ON b.day = d.day")
    return sql_compare_days(per_day, [], metrics, days)


def new_visitor_share_sql(day=DEFAULT_DAY) -> str:
    days = comparison_days(day)
    in_days = ", ".join(sql_date(d) for d in days.values())
    per = (f"SELECT traffic_platform, day, count(DISTINCT device_id) AS uv, "
           f"count(DISTINCT CASE WHEN is_new THEN device_id END) AS new_uv FROM visits WHERE day IN ({in_days}) "
           f"GROUP BY 1, 2")
    share = f"{sql_ratio('new_uv', 'uv', 2, 100)}"
    joins = " ".join(f"LEFT JOIN s AS {r} ON {r}.traffic_platform = c.traffic_platform "
                     f"AND {r}.day = {sql_date(days[r])}" for r in ("prev", "week", "year"))
    from ..functions.sqltext import sql_pct
    pcts = ", ".join(f"{sql_pct('c.share', f'{r}.share')} AS {r}_pct" for r in ("prev", "week", "year"))
    return (f"WITH s AS (SELECT *, {share} AS share FROM ({per})) "
            f"SELECT c.traffic_platform, c.uv, c.new_uv, c.share, {pcts} FROM s AS c {joins} "
            f"WHERE c.day = {sql_date(days['cur'])}")


def _intraday_sql(member_sql: str, day, hour: int) -> str:
    d = as_date(day)
    days = {"cur": d, "year": same_day_last_year(d)}
    in_days = ", ".join(sql_date(x) for x in days.values())
    lines = (f"SELECT *, {member_sql} AS member FROM order_lines WHERE day IN ({in_days}) AND hour < {hour} "
             f"AND NOT is_return AND stage IN ('created', 'paid', 'cancelled')")
    per_day = (
        f"WITH l AS ({lines}), "
        f"c AS (SELECT day, member, count(DISTINCT CASE WHEN stage = 'paid' THEN parcel_id END) AS parcels, "
        f"count(DISTINCT CASE WHEN stage = 'paid' THEN customer_id END) AS buyers FROM l GROUP BY 1, 2), "
        f"o AS (SELECT day, member, count(*) FILTER (WHERE c) AS co, count(*) FILTER (WHERE p) AS po, "
        f"count(*) FILTER (WHERE x) AS xo, count(*) FILTER (WHERE p AND x) AS pxo FROM ("
        f"SELECT day, member, order_id, bool_or(stage = 'created') AS c, bool_or(stage = 'paid') AS p, "
        f"bool_or(stage = 'cancelled') AS x FROM l GROUP BY 1, 2, 3) GROUP BY 1, 2), "
        f"am AS (SELECT day, member, sum(unit_price * quantity) AS created_amount FROM "
        f"(SELECT DISTINCT * FROM l WHERE stage = 'created') GROUP BY 1, 2), "
        f"v AS (SELECT day, {member_sql} AS member, count(DISTINCT device_id) AS uv FROM visits "
        f"WHERE day IN ({in_days}) AND hour < {hour} GROUP BY 1, 2), "
        f"k AS (SELECT day, member FROM c UNION SELECT day, member FROM o UNION SELECT day, member FROM am "
        f"UNION SELECT day, member FROM v) "
        f"SELECT k.member, k.day, coalesce(v.uv, 0) AS uv, coalesce(am.created_amount, 0) AS created_amount, "
        f"coalesce(c.parcels, 0) AS parcels, coalesce(c.buyers, 0) AS buyers, "
        f"{sql_ratio('coalesce(o.xo, 0)', 'coalesce(o.co, 0)', 2, 100)} AS created_cancel_rate, "
        f"{sql_ratio('coalesce(o.pxo, 0)', 'coalesce(o.po, 0)', 2, 100)} AS paid_cancel_rate "
        f"FROM k LEFT JOIN c USING (day, member) LEFT JOIN o USING (day, member) "
        f"LEFT JOIN am USING (day, member) LEFT JOIN v USING (day, member)")
    metrics = ["uv", "created_amount", "parcels", "buyers", "created_cancel_rate", "paid_cancel_rate"]
    inner = per_day.split("SELECT k.member", 1)
    ctes = inner[0].rstrip().removesuffix(",")
    body = "SELECT k.member" + inner[1]
    compare = sql_compare_days(body, ["member"], metrics, days, bases=("year",))
    # Put the helper CTEs in front of the comparison's own WITH list.
    return ctes + ", " + compare.removeprefix("WITH ")


def intraday_category_report_sql(day=DEFAULT_DAY, hour: int = 15) -> str:
    return _intraday_sql("coalesce(split_part(category_path, '.', 1), 'other')", day, hour)


def intraday_division_report_sql(day=DEFAULT_DAY, hour: int = 15) -> str:
    return _intraday_sql(DIVISION_BUCKET_SQL, day, hour)


USER_OVERVIEW_SQL = user_overview_sql()
USER_OVERVIEW_INTRADAY_SQL = user_overview_sql(hour=14)
NEW_VISITOR_SHARE_SQL = new_visitor_share_sql()
INTRADAY_CATEGORY_REPORT_SQL = intraday_category_report_sql()
INTRADAY_DIVISION_REPORT_SQL = intraday_division_report_sql()


# ----------------------------------------------------------------------- drills

USER_DRILL_VIEWS = ("trend", "platform", "division", "new_returning")


def user_drill(visits: DataFrame, lines: DataFrame, day=DEFAULT_DAY, view: str = "platform") -> DataFrame:
    """Visitor and buyer metrics of a day as a trend or a breakdown.

    ``trend``: the seven days ending on ``day``, one row per day with visitors,
    new visitors and buyers per stage.  Breakdowns compare the day with its bases
    (prior day, last week, last year) per member: ``platform`` splits visitors by
    traffic platform and buyers by the traffic platform of their order rows;
    ``division`` splits buyers by division bucket (divisions apply to order metrics
    only); ``new_returning`` splits visitors by their new flag and buyers by whether
    the day is their first at that stage.  Unknown members are ``unknown``.
    """
    sale = F.col("stage").isin(*BUYER_STAGES) & not_return()

    def buyers(rows, keys):
        # One row per key, stage and customer first (a partial aggregation), then a
        # count per stage: no row is repeated for each distinct count.
        once = rows.select(*keys, "stage", "customer_id").distinct()
        return once.groupBy(*keys).agg(*[F.count_if(stage_is(s)).alias(f"buyers_{s}") for s in BUYER_STAGES])
    if view == "trend":
        d = as_date(day)
        days = [d - dt.timedelta(days=i) for i in range(6, -1, -1)]
        v = (visits.filter(day_in("day", days)).groupBy("day")
             .agg(F.countDistinct("device_id").alias("uv"),
                  F.countDistinct(F.when(F.col("is_new"), F.col("device_id"))).alias("new_uv")))
        b = buyers(lines.filter(sale & day_in("day", days)), ["day"])
        out = _day_frame(lines.sparkSession, days).join(v, "day", "left").join(b, "day", "left")
        return out.fillna(0, subset=[c for c in out.columns if c != "day"]).orderBy("day")
    if view not in USER_DRILL_VIEWS:
        raise ValueError(f"unknown view {view!r}")
    days = comparison_days(day)
    vis = visits.filter(day_in("day", days.values()))
    rows = lines.filter(sale & day_in("day", days.values()))
    unknown = F.lit("unknown")
    if view == "platform":
        vis = vis.withColumn("member", F.coalesce(F.col("traffic_platform").cast("string"), unknown))
        rows = rows.withColumn("member", F.coalesce(F.col("traffic_platform").cast("string"), unknown))
    elif view == "division":
        vis = None
        rows = rows.withColumn("member", division_bucket("division_id"))
    else:
        vis = vis.withColumn("member", F.when(F.col("is_new"), "new").otherwise("returning"))
        first = (lines.filter(sale & (F.col("day") <= F.lit(days["cur"])))
                 .groupBy("stage", "customer_id").agg(F.min("day").alias("_first")))
        rows = (rows.join(first, ["stage", "customer_id"], "left")
                .withColumn("member", F.when(F.col("_first") == F.col("day"), "new").otherwise("returning")))
    per = buyers(rows, ["member", "day"])
    metrics = [f"buyers_{s}" for s in BUYER_STAGES]
    if vis is not None:
        v = vis.groupBy("member", "day").agg(F.countDistinct("device_id").alias("uv"))
        per = v.join(per, ["member", "day"], "full")
        metrics = ["uv", *metrics]
    per = per.fillna(0, subset=metrics)
    return compare_days(per, ["member"], metrics, days)


def user_drill_job(spark, data_dir, day=DEFAULT_DAY, view="platform"):
    return user_drill(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "order_lines"), day, view)


FILTERED_USER_REPORT_SQL = sql_compare_days(f"""
WITH p(day, a, b) AS (VALUES (DATE '2025-06-01', DATE '2025-06-01', DATE '2025-06-20'), (DATE '2025-05-01', DATE '2025-05-01', DATE '2025-05-20'),
                             (DATE '2024-06-01', DATE '2024-06-01', DATE '2024-06-20')),
     v AS (SELECT p.day, count(DISTINCT device_id) AS visitors, count(DISTINCT device_id) FILTER (WHERE is_new) AS new_visitors
           FROM visits JOIN p ON visits.day BETWEEN a AND b WHERE source = 1 AND traffic_platform IN (2, 3, 7) AND division_id IN (5, 12)
           AND shop_type = 1 AND page_type = 'product' GROUP BY 1),
     f AS (SELECT stage, customer_id, min(day) AS first_day FROM order_lines WHERE NOT is_return GROUP BY 1, 2),
     o AS (SELECT p.day, stage, count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders,
                  count(DISTINCT customer_id) FILTER (WHERE first_day BETWEEN a AND b) AS new_buyers
           FROM order_lines JOIN p ON order_lines.day BETWEEN a AND b JOIN f USING (stage, customer_id)
           WHERE NOT is_return AND source = 1 AND platform IN (1, 2) AND division_id IN (5, 12) AND shop_type = 1
           AND NOT is_construction AND NOT is_bulk AND NOT is_risky AND coalesce(order_type NOT IN (28, 29, 30), true) GROUP BY 1, 2),
     c AS (SELECT p.day, coalesce(visitors, 0) AS visitors, coalesce(new_visitors, 0) AS new_visitors,
                  {", ".join(f"(SELECT coalesce(sum({k}), 0) FROM o WHERE o.day = p.day AND stage = '{s}') AS {k}_{s}"
                             for s in BUYER_STAGES for k in ("buyers", "new_buyers", "orders"))}
           FROM p LEFT JOIN v ON v.day = p.day)
SELECT *, {sql_ratio("new_visitors", "visitors", 2, 100)} AS new_share,
       {", ".join(f"{sql_ratio(f'orders_{s}', f'buyers_{s}', 2)} AS orders_per_buyer_{s}" for s in ("created", "paid"))} FROM c""",
    [], ["visitors", "new_visitors", "new_share", *[f"{k}_{s}" for k in ("buyers", "new_buyers") for s in BUYER_STAGES],
         "orders_per_buyer_created", "orders_per_buyer_paid"],
    {"cur": "2025-06-01", "prev": "2025-05-01", "year": "2024-06-01"}, bases=("prev", "year"))
