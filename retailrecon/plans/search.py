"""Search analytics: the per-word search funnel, result depth, the daily app report,
and the hourly board, surges, word cloud and trend over published snapshots.

Words from the log are normalised once per row (NFKC, trim, lower case) in an
Arrow-batched UDF placed after the event-kind filter, so each branch of a
report normalises only its own rows.  Clicks and orders are tied to searches
with semi and anti joins on (request, day, word), never by multiplying rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, comparison_days, day_between, day_in
from ..functions.numbers import money, pct_change, ratio_decimal, safe_ratio
from ..functions.text import normalize_word
from ..operators.relational import upper_median
from ..operators.compare import compare_days
from ..operators.filters import filter_rule_chain
from ..session import shared_dir, work_path
from ..operators.sampling import with_positions
from ..tables import read_table

SEARCH = 4311
EXPOSURE = 6403
CLICKS = (4201, 4031)
ORDER = 4400
KNOWN_KINDS = (SEARCH, EXPOSURE, *CLICKS, ORDER)
DEFAULT_DAY = "2025-06-30"


def with_word(events: DataFrame, kinds) -> DataFrame:
    """Events of the given kinds with ``word`` replaced by its normal form; empty words dropped."""
    return (events.filter(F.col("event_kind").isin(*kinds))
            .withColumn("word", normalize_word("word"))
            .filter(F.col("word").isNotNull()))


def normalized_events(events: DataFrame, kinds, columns) -> DataFrame:
    """Events of the given kinds with normalised words (as :func:`with_word`), only
    ``columns`` kept, checkpointed to the shared folder.  Reports that read these rows
    in several branches then run the Python word normalisation once per row rather
    than once per branch."""
    shared_dir(events.sparkSession)
    return with_word(events, kinds).select(*columns).checkpoint()


def search_word_kpis(events: DataFrame) -> DataFrame:
    """Daily per-word funnel: searches, visitors, clicks, buyers, orders, units, amount,
    zero-result and no-click searches, and the rates between them."""
    rows = normalized_events(events, [SEARCH, *CLICKS, ORDER],
                             ["event_kind", "day", "word", "request_id", "root_request_id", "device_id",
                              "result_count", "ts", "product_id", "order_id", "quantity", "paid_amount"])
    searches = rows.filter((F.col("event_kind") == SEARCH) & (F.col("request_id") == F.col("root_request_id")))
    keys = searches.select("request_id", "day", "word").distinct()
    follow = (rows.filter(F.col("event_kind").isin(*CLICKS, ORDER))
              .join(keys, ["request_id", "day", "word"], "left_semi"))
    clicks = follow.filter(F.col("event_kind").isin(*CLICKS))
    orders = follow.filter((F.col("event_kind") == ORDER) & (F.col("order_id") >= 0))
    s = searches.groupBy("day", "word").agg(
        F.countDistinct("request_id").alias("searches"),
        F.countDistinct("device_id").alias("uv"),
        F.countDistinct(F.when(F.col("result_count") == 0, F.col("request_id"))).alias("zero_result"))
    clicked = clicks.select("request_id", "day", "word").distinct()
    no_click = (keys.join(clicked, ["request_id", "day", "word"], "left_anti")
                .groupBy("day", "word").agg(F.count("*").alias("no_click")))
    c = clicks.groupBy("day", "word").agg(
        F.countDistinct(F.struct("device_id", "ts", "product_id")).alias("clicks"),
        F.countDistinct("device_id").alias("click_uv"))
    o = orders.groupBy("day", "word").agg(
        F.countDistinct("order_id").alias("orders"), F.countDistinct("device_id").alias("buyers"),
        F.sum("quantity").alias("units"), F.sum("paid_amount").alias("amount"))
    out = (s.join(c, ["day", "word"], "left").join(o, ["day", "word"], "left")
           .join(no_click, ["day", "word"], "left")
           .fillna(0, subset=["clicks", "click_uv", "orders", "buyers", "units", "no_click"]))
    amount = F.coalesce(F.col("amount"), F.lit(0))
    return out.select(
        "day", "word", "searches", "uv", "clicks", "click_uv", "orders", "buyers",
        F.col("units").cast("bigint").alias("units"), money(amount).alias("amount"),
        "zero_result", "no_click",
        safe_ratio("click_uv", "uv", 4).alias("click_rate"),
        safe_ratio("buyers", "uv", 4).alias("buyer_rate"),
        safe_ratio("zero_result", "searches", 4).alias("zero_rate"),
        (ratio_decimal(amount, "searches", 2) * 1000).cast("double").alias("rpm"))


def search_depth(events: DataFrame) -> DataFrame:
    """Exposure and click depth per day and word: the rounded mean (halves to even) and
    the upper median of each request's deepest position, plus one."""
    rows = with_word(events, [EXPOSURE, *CLICKS]).filter(F.col("request_id").isNotNull())
    exposed = F.col("event_kind") == EXPOSURE
    per_request = rows.groupBy("day", "word", "request_id").agg(
        F.max(F.when(exposed, F.col("position"))).alias("e"),
        F.max(F.when(~exposed, F.col("position"))).alias("c"))

    def mean_plus_one(c):
        return (F.bround(F.try_divide(F.sum(c).cast("decimal(24,6)"), F.count(c).cast("decimal(24,6)")), 0)
                .cast("bigint") + 1)

    def upper_median_plus_one(c):
        return upper_median(c).cast("bigint") + 1

    return per_request.groupBy("day", "word").agg(
        mean_plus_one("e").alias("mean_exposed"), upper_median_plus_one("e").alias("median_exposed"),
        mean_plus_one("c").alias("mean_clicked"), upper_median_plus_one("c").alias("median_clicked"))


def search_kpi_daily(events: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Searches, visitors, clicks, buyers and amount per app, search type and word on a day.

    A request takes app and search type from its first search row of the day.
    Clicks and orders are tied to it by request id and count under their own word;
    events of requests without a search row that day are left out.
    """
    d = as_date(day)
    on_day = events.filter(F.col("day") == F.lit(d))
    searches = with_word(on_day, [SEARCH])
    requests = (on_day.filter((F.col("event_kind") == SEARCH) & F.col("request_id").isNotNull())
                .groupBy("request_id")
                .agg(F.min_by(F.struct("app_id", "search_type"), F.struct("ts", "device_id", "app_id", "search_type"))
                     .alias("r"))
                .select("request_id", "r.app_id", "r.search_type"))
    keys = ["app_id", "search_type", "word"]
    s = searches.groupBy(*keys).agg(F.count("*").alias("searches"), F.countDistinct("device_id").alias("uv"))
    follow = (with_word(on_day, [*CLICKS, ORDER])
              .select("request_id", "word", "event_kind", "customer_id", "paid_amount", "order_id")
              .join(requests, "request_id", "inner"))
    is_order = (F.col("event_kind") == ORDER) & (F.col("order_id") >= 0)
    f = follow.groupBy(*keys).agg(
        F.count_if(F.col("event_kind").isin(*CLICKS)).alias("clicks"),
        F.countDistinct(F.when(is_order, F.col("customer_id"))).alias("buyers"),
        F.sum(F.when(is_order, F.col("paid_amount"))).alias("amount"))
    return (s.join(f, keys, "full")
            .select(F.lit(d).alias("day"), *keys, F.coalesce("searches", F.lit(0)).alias("searches"),
                    F.coalesce("uv", F.lit(0)).alias("uv"),
                    F.coalesce("clicks", F.lit(0)).alias("clicks"),
                    F.coalesce("buyers", F.lit(0)).alias("buyers"),
                    money(F.coalesce("amount", F.lit(0))).alias("amount")))


def write_search_kpi_daily(events: DataFrame, target: str, day=DEFAULT_DAY) -> DataFrame:
    """Compute the daily app report and overwrite its ``day`` partition in ``target``."""
    d = as_date(day)
    out = search_kpi_daily(events, d)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))
    back = events.sparkSession.read.schema(out.schema).parquet(target).filter(F.col("day") == F.lit(d))
    return back.select(*out.columns)


# ------------------------------------------------------------------- snapshot reports

MEASURES = ["search_pv", "search_uv", "click_pv", "click_uv", "buyers", "orders", "amount"]


def qualifying(snapshots: DataFrame, hour: int) -> DataFrame:
    """Rows at ``hour`` whose word passes the traffic rule: search PV of at least
    ``min(hour, 10)`` and a main product."""
    return snapshots.filter((F.col("hour") == hour) & (F.col("search_pv") >= min(hour, 10))
                            & F.col("main_product_id").isNotNull())


def search_board(snapshots: DataFrame, day=DEFAULT_DAY, hour: int = 20) -> DataFrame:
    """Seven measures, click and buyer rates, amount per visitor and per thousand searches
    per qualifying word, with day, week and year changes (not for the two rates)."""
    days = comparison_days(day)
    rows = qualifying(snapshots.filter(day_in("day", days.values())), hour)
    per = rows.select(
        "word", "day", *MEASURES,
        ratio_decimal("click_uv", "search_uv", 4).alias("click_rate"),
        ratio_decimal("buyers", "search_uv", 4).alias("buyer_rate"),
        ratio_decimal("amount", "search_uv", 2).alias("uv_value"),
        ratio_decimal("amount", "search_pv", 2, scale=1000).alias("rpm"))
    metrics = [*MEASURES, "click_rate", "buyer_rate", "uv_value", "rpm"]
    out = compare_days(per, ["word"], metrics, days)
    is_rate = F.col("metric").isin("click_rate", "buyer_rate")
    return out.select("word", "metric", "value",
                      *[F.when(~is_rate, F.col(c)).alias(c) for c in ("prev_pct", "week_pct", "year_pct")])


def search_surges(snapshots: DataFrame, day=DEFAULT_DAY, hour: int = 20, ratio: float = 1.5) -> DataFrame:
    """Words whose search PV at the hour is at least ``ratio`` times yesterday's at the same
    hour (the ratio is rounded to 2 decimals first)."""
    d = as_date(day)
    y = d - dt.timedelta(days=1)
    at = snapshots.filter((F.col("hour") == hour) & day_in("day", [d, y]))
    today = at.filter(F.col("day") == F.lit(d)).select("word", F.col("search_pv").alias("pv_today"))
    before = at.filter(F.col("day") == F.lit(y)).select("word", F.col("search_pv").alias("pv_yesterday"))
    r = ratio_decimal("pv_today", "pv_yesterday", 2)
    return (today.join(before, "word").filter(F.col("pv_yesterday") > 0)
            .withColumn("ratio", r).filter(F.col("ratio") >= F.lit(ratio))
            .select("word", "pv_today", "pv_yesterday", F.col("ratio").cast("double")))


def search_word_cloud(snapshots: DataFrame, day=DEFAULT_DAY, hour: int = 20, n: int = 50) -> DataFrame:
    """The ``n`` qualifying words of the hour with most searches (ties by word).

    ``orderBy().limit()`` is a distributed top-k: each partition keeps its own
    best ``n`` before the final merge, so only ``n`` rows per task move.
    """
    d = as_date(day)
    rows = qualifying(snapshots.filter(F.col("day") == F.lit(d)), hour)
    top = rows.select("word", "search_pv").orderBy(F.desc("search_pv"), "word").limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("search_pv"), "word")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "search_pv")


def search_trend(snapshots: DataFrame, day=DEFAULT_DAY, days: int = 8) -> DataFrame:
    """Per day of the eight ending on ``day``: totals of the day's latest snapshot hour
    (latest over the whole day, not per word) and rates from those totals."""
    end = as_date(day)
    start = end - dt.timedelta(days=days - 1)
    rows = snapshots.filter(day_between("day", start, end))
    latest = rows.groupBy("day").agg(F.max("hour").alias("hour"))
    at_latest = rows.join(latest, ["day", "hour"], "left_semi")
    sums = at_latest.groupBy("day", "hour").agg(
        *[F.sum(c).alias(c) for c in ("search_pv", "search_uv", "click_pv", "click_uv", "buyers", "amount")])
    return sums.select(
        "day", "hour", *[F.col(c).cast("bigint").alias(c) for c in ("search_pv", "search_uv", "click_pv",
                                                                       "click_uv", "buyers")],
        money("amount").alias("amount"),
        safe_ratio("click_uv", "search_uv", 4).alias("click_rate"),
        safe_ratio("buyers", "search_uv", 4).alias("buyer_rate"))


# ------------------------------------------------------------------------------- jobs

def search_word_kpis_job(spark, data_dir):
    return search_word_kpis(read_table(spark, data_dir, "search_events"))


def search_depth_job(spark, data_dir):
    return search_depth(read_table(spark, data_dir, "search_events"))


def search_kpi_daily_job(spark, data_dir, day=DEFAULT_DAY):
    return write_search_kpi_daily(read_table(spark, data_dir, "search_events"),
                                  work_path(spark, "search_kpi_daily"), day)


def search_board_job(spark, data_dir, day=DEFAULT_DAY, hour=20):
    return search_board(read_table(spark, data_dir, "search_snapshots"), day, hour)


def search_surges_job(spark, data_dir, day=DEFAULT_DAY, hour=20):
    return search_surges(read_table(spark, data_dir, "search_snapshots"), day, hour)


def search_word_cloud_job(spark, data_dir, day=DEFAULT_DAY, hour=20):
    return search_word_cloud(read_table(spark, data_dir, "search_snapshots"), day, hour)


def search_trend_job(spark, data_dir, day=DEFAULT_DAY):
    return search_trend(read_table(spark, data_dir, "search_snapshots"), day)


# --------------------------------------------------------------------- cross-check SQL
# Statements over the search log call ``nfkc_word(word)``, the word
# normalisation, which the checking connection must provide as a function
# (DuckDB has no NFKC); the snapshot statements are plain SQL.

from ..functions.sqltext import sql_compare_days, sql_date, sql_pct, sql_ratio

_NORM = "(SELECT *, nfkc_word(word) AS nw FROM search_events WHERE event_kind IN ({kinds}))"


def search_word_kpis_sql() -> str:
    s = _NORM.format(kinds=SEARCH)
    f = _NORM.format(kinds=", ".join(str(k) for k in (*CLICKS, ORDER)))
    return (
        f"WITH s AS (SELECT day, nw AS word, request_id, device_id, result_count FROM {s} "
        f"WHERE nw IS NOT NULL AND request_id = root_request_id), "
        f"k AS (SELECT DISTINCT request_id, day, word FROM s), "
        f"f AS (SELECT e.*, e.nw AS w FROM {f} e WHERE EXISTS (SELECT 1 FROM k WHERE k.request_id = e.request_id "
        f"AND k.day = e.day AND k.word = e.nw)), "
        f"a AS (SELECT day, word, count(DISTINCT request_id) AS searches, count(DISTINCT device_id) AS uv, "
        f"count(DISTINCT CASE WHEN result_count = 0 THEN request_id END) AS zero_result FROM s GROUP BY 1, 2), "
        f"c AS (SELECT day, w AS word, count(DISTINCT {{'d': device_id, 't': ts, 'p': product_id}}) AS clicks, "
        f"count(DISTINCT device_id) AS click_uv FROM f WHERE event_kind IN (4201, 4031) GROUP BY 1, 2), "
        f"o AS (SELECT day, w AS word, count(DISTINCT order_id) AS orders, count(DISTINCT device_id) AS buyers, "
        f"sum(quantity) AS units, sum(paid_amount) AS amount FROM f WHERE event_kind = 4400 AND order_id >= 0 "
        f"GROUP BY 1, 2), "
        f"n AS (SELECT day, word, count(*) AS no_click FROM k WHERE NOT EXISTS (SELECT 1 FROM f "
        f"WHERE f.event_kind IN (4201, 4031) AND f.request_id = k.request_id AND f.day = k.day AND f.w = k.word) "
        f"GROUP BY 1, 2) "
        f"SELECT a.day, a.word, searches, uv, coalesce(clicks, 0) AS clicks, coalesce(click_uv, 0) AS click_uv, "
        f"coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers, coalesce(units, 0) AS units, "
        f"coalesce(amount, 0) AS amount, zero_result, coalesce(no_click, 0) AS no_click, "
        f"{sql_ratio('coalesce(click_uv, 0)', 'uv', 4)} AS click_rate, "
        f"{sql_ratio('coalesce(buyers, 0)', 'uv', 4)} AS buyer_rate, "
        f"{sql_ratio('zero_result', 'searches', 4)} AS zero_rate, "
        f"{sql_ratio('coalesce(amount, 0)', 'searches', 2)} * 1000 AS rpm "
        f"FROM a LEFT JOIN c USING (day, word) LEFT JOIN o USING (day, word) LEFT JOIN n USING (day, word)")


def search_depth_sql() -> str:
    rows = _NORM.format(kinds=", ".join(str(k) for k in (EXPOSURE, *CLICKS)))
    return (
        f"SELECT day, word, CAST(round_even(avg(e), 0) AS BIGINT) + 1 AS mean_exposed, "
        f"list_sort(list(e) FILTER (WHERE e IS NOT NULL))[count(e) // 2 + 1] + 1 AS median_exposed, "
        f"CAST(round_even(avg(c), 0) AS BIGINT) + 1 AS mean_clicked, "
        f"list_sort(list(c) FILTER (WHERE c IS NOT NULL))[count(c) // 2 + 1] + 1 AS median_clicked FROM ("
        f"SELECT day, nw AS word, request_id, max(position) FILTER (WHERE event_kind = {EXPOSURE}) AS e, "
        f"max(position) FILTER (WHERE event_kind <> {EXPOSURE}) AS c FROM {rows} "
        f"WHERE nw IS NOT NULL AND request_id IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2")


def search_kpi_daily_sql(day=DEFAULT_DAY) -> str:
    d = sql_date(day)
    s = _NORM.format(kinds=SEARCH)
    return (
        f"WITH s AS (SELECT * FROM {s} WHERE day = {d} AND nw IS NOT NULL), "
        f"r AS (SELECT request_id, arg_min({{'a': app_id, 't': search_type}}, "
        f"{{'ts': ts, 'd': device_id, 'a': app_id, 't': search_type}}) AS m FROM search_events "
        f"WHERE day = {d} AND event_kind = {SEARCH} AND request_id IS NOT NULL GROUP BY 1), "
        f"a AS (SELECT app_id, search_type, nw AS word, count(*) AS searches, count(DISTINCT device_id) AS uv "
        f"FROM s GROUP BY 1, 2, 3), "
        f"f AS (SELECT r.m.a AS app_id, r.m.t AS search_type, e.nw AS word, "
        f"count(*) FILTER (WHERE e.event_kind IN (4201, 4031)) AS clicks, "
        f"count(DISTINCT e.customer_id) FILTER (WHERE e.event_kind = 4400 AND e.order_id >= 0) AS buyers, "
        f"sum(e.paid_amount) FILTER (WHERE e.event_kind = 4400 AND e.order_id >= 0) AS amount "
        f"FROM {_NORM.format(kinds='4201, 4031, 4400')} e JOIN r USING (request_id) WHERE e.day = {d} "
        f"AND e.nw IS NOT NULL GROUP BY 1, 2, 3) "
        f"SELECT {d} AS day, app_id, search_type, word, coalesce(searches, 0) AS searches, "
        f"coalesce(uv, 0) AS uv, coalesce(clicks, 0) AS clicks, "
        f"coalesce(buyers, 0) AS buyers, coalesce(amount, 0) AS amount FROM a FULL JOIN f "
        f"USING (app_id, search_type, word)")


def search_board_sql(day=DEFAULT_DAY, hour: int = 20) -> str:
    days = comparison_days(day)
    in_days = ", ".join(sql_date(d) for d in days.values())
    per_day = (f"SELECT word, day, {', '.join(f'CAST({m} AS DOUBLE) AS {m}' for m in MEASURES)}, "
               f"{sql_ratio('click_uv', 'search_uv', 4)} AS click_rate, "
               f"{sql_ratio('buyers', 'search_uv', 4)} AS buyer_rate, "
               f"{sql_ratio('amount', 'search_uv', 2)} AS uv_value, "
               f"{sql_ratio('amount', 'search_pv', 2, 1000)} AS rpm FROM search_snapshots "
               f"WHERE hour = {hour} AND search_pv >= {min(hour, 10)} AND main_product_id IS NOT NULL "
               f"AND day IN ({in_days})")
    metrics = [*MEASURES, "click_rate", "buyer_rate", "uv_value", "rpm"]
    inner = sql_compare_days(per_day, ["word"], metrics, days)
    rate = "metric IN ('click_rate', 'buyer_rate')"
    return (f"SELECT word, metric, value, " + ", ".join(
        f"CASE WHEN {rate} THEN NULL ELSE {c} END AS {c}" for c in ("prev_pct", "week_pct", "year_pct"))
        + f" FROM ({inner})")


def search_surges_sql(day=DEFAULT_DAY, hour: int = 20) -> str:
    d = as_date(day)
    return (f"SELECT word, pv_today, pv_yesterday, r AS ratio FROM (SELECT t.word, t.search_pv AS pv_today, "
            f"y.search_pv AS pv_yesterday, {sql_ratio('t.search_pv', 'y.search_pv', 2)} AS r "
            f"FROM search_snapshots t JOIN search_snapshots y ON y.word = t.word AND y.hour = t.hour "
            f"AND y.day = {sql_date(d - dt.timedelta(days=1))} WHERE t.day = {sql_date(d)} AND t.hour = {hour} "
            f"AND y.search_pv > 0) WHERE r >= 1.5")


def search_word_cloud_sql(day=DEFAULT_DAY, hour: int = 20) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY search_pv DESC, word) AS INTEGER) AS rank, word, search_pv "
            f"FROM search_snapshots WHERE day = {sql_date(day)} AND hour = {hour} "
            f"AND search_pv >= {min(hour, 10)} AND main_product_id IS NOT NULL "
            f"ORDER BY search_pv DESC, word LIMIT 50")


def search_trend_sql(day=DEFAULT_DAY) -> str:
    end = as_date(day)
    start = end - dt.timedelta(days=7)
    return (f"SELECT day, hour, sum(search_pv) AS search_pv, sum(search_uv) AS search_uv, sum(click_pv) AS click_pv, "
            f"sum(click_uv) AS click_uv, sum(buyers) AS buyers, sum(amount) AS amount, "
            f"{sql_ratio('sum(click_uv)', 'sum(search_uv)', 4)} AS click_rate, "
            f"{sql_ratio('sum(buyers)', 'sum(search_uv)', 4)} AS buyer_rate FROM search_snapshots s "
            f"WHERE day BETWEEN {sql_date(start)} AND {sql_date(end)} "
            f"AND hour = (SELECT max(hour) FROM search_snapshots x WHERE x.day = s.day) GROUP BY day, hour")


SEARCH_WORD_KPIS_SQL = search_word_kpis_sql()
SEARCH_DEPTH_SQL = search_depth_sql()
SEARCH_KPI_DAILY_SQL = search_kpi_daily_sql()
SEARCH_BOARD_SQL = search_board_sql()
SEARCH_SURGES_SQL = search_surges_sql()
SEARCH_WORD_CLOUD_SQL = search_word_cloud_sql()
SEARCH_TREND_SQL = search_trend_sql()


# ------------------------------------------------------------- placement product report

def reco_product_kpis(events: DataFrame, start=None, end=None) -> DataFrame:
    """Exposure, click, order and depth metrics per placement (app, search type) and
    product over the exposure log.

    Clicks are deduplicated on (device, time, product).  Click rates are in
    percent of exposures; ``order_rate`` is order lines per hundred clicks;
    ``mean_device_depth`` is the rounded mean (halves to even) of each device's
    deepest exposed position in the placement.
    """
    rows = events.filter(F.col("event_kind").isin(EXPOSURE, *CLICKS, ORDER) & F.col("product_id").isNotNull())
    if start is not None:
        rows = rows.filter(day_between("day", start, end))
    exposed = F.col("event_kind") == EXPOSURE
    clicked = F.col("event_kind").isin(*CLICKS)
    ordered = (F.col("event_kind") == ORDER) & (F.col("order_id") >= 0)
    keys = ["app_id", "search_type", "product_id"]
    per = rows.groupBy(*keys).agg(
        F.count_if(exposed).alias("exposure_pv"),
        F.countDistinct(F.when(exposed, F.col("device_id"))).alias("exposure_uv"),
        F.countDistinct(F.when(clicked, F.struct("device_id", "ts"))).alias("click_pv"),
        F.countDistinct(F.when(clicked, F.col("device_id"))).alias("click_uv"),
        F.count_if(ordered).alias("order_lines"),
        F.countDistinct(F.when(ordered, F.col("order_id"))).alias("orders"),
        F.sum(F.when(ordered, F.col("paid_amount"))).alias("amount"),
        F.countDistinct(F.when(ordered, F.col("customer_id"))).alias("buyers"),
        F.max(F.when(exposed, F.col("position"))).alias("max_exposed_position"),
        F.max(F.when(clicked, F.col("position"))).alias("max_clicked_position"))
    device_depth = (rows.filter(exposed & F.col("device_id").isNotNull())
                    .groupBy(*keys, "device_id").agg(F.max("position").alias("d"))
                    .groupBy(*keys).agg(F.bround(F.try_divide(F.sum("d").cast("decimal(24,6)"),
                                                              F.count("d").cast("decimal(24,6)")), 0)
                                        .cast("bigint").alias("mean_device_depth")))
    return (per.join(device_depth, keys, "left")
            .select(*keys, "exposure_pv", "exposure_uv", "click_pv", "click_uv",
                    safe_ratio("click_pv", "exposure_pv", 2, scale=100).alias("click_rate_pv"),
                    safe_ratio("click_uv", "exposure_uv", 2, scale=100).alias("click_rate_uv"),
                    "order_lines", "orders", money(F.coalesce("amount", F.lit(0))).alias("amount"), "buyers",
                    safe_ratio("order_lines", "click_pv", 2, scale=100).alias("order_rate"),
                    safe_ratio("click_pv", "click_uv", 2).alias("clicks_per_user"),
                    "max_exposed_position", "max_clicked_position", "mean_device_depth"))


def reco_product_kpis_job(spark, data_dir):
    return reco_product_kpis(read_table(spark, data_dir, "search_events"))


# -------------------------------------------------------------------------- next words

def search_next_words(events: DataFrame) -> DataFrame:
    """How often, and on how many devices, one search word directly follows another, per day and app.

    Searches of one device, app and day are taken in order of time, then word; further
    pages of a search do not count, and the same word again is no follow-up.  The
    searches are numbered over the whole log and each is joined to the next number,
    so a very busy device is spread over many tasks.
    """
    order = ["device_id", "app_id", "day", "ts", "word"]
    rows = (with_word(events.withColumn("day", F.to_date("ts")), [SEARCH])
            .filter((F.col("request_id") == F.col("root_request_id")) & F.col("device_id").isNotNull()).select(*order))
    numbered = with_positions(rows, order)
    following = numbered.select((F.col("position") - 1).alias("position"), F.col("device_id").alias("_device"),
                                F.col("app_id").alias("_app"), F.col("day").alias("_day"), F.col("word").alias("next_word"))
    same = (F.col("device_id") == F.col("_device")) & F.col("app_id").eqNullSafe(F.col("_app")) & (F.col("day") == F.col("_day"))
    return (numbered.join(following, "position").filter(same & (F.col("word") != F.col("next_word")))
            .groupBy("day", "app_id", "word", "next_word")
            .agg(F.count("*").alias("times"), F.countDistinct("device_id").alias("devices")))


def search_next_words_job(spark, data_dir):
    return search_next_words(read_table(spark, data_dir, "search_events"))


# ------------------------------------------------------------------------------- alerts

# Connective, metric, what is judged (its level, or its change against the day, week or year
# before) and the least value that passes.
ALERT_RULES = (("and", "search_pv", "level", 100), ("and", "click_rate", "level", 0.2),
               ("or", "search_pv", "prev", 50), ("and", "amount", "level", 400))


def search_alerts(snapshots: DataFrame, rules=ALERT_RULES) -> DataFrame:
    """Qualifying words of every day and hour that pass a chain of rules, which fold from left to
    right.  A missing value fails its rule.

    Changes compare with the same hour of a base day on which the word qualifies too.
    """
    rates = {"click_rate": ratio_decimal("click_uv", "search_uv", 4), "buyer_rate": ratio_decimal("buyers", "search_uv", 4),
             "uv_value": ratio_decimal("amount", "search_uv", 2), "rpm": ratio_decimal("amount", "search_pv", 2, scale=1000)}
    rows = (snapshots.filter((F.col("search_pv") >= F.least("hour", F.lit(10))) & F.col("main_product_id").isNotNull())
            .select("day", "hour", "word", *MEASURES, *[c.alias(n) for n, c in rates.items()]))
    base_day = {"prev": F.date_sub("day", 1), "week": F.date_sub("day", 7), "year": F.add_months("day", -12)}
    judged = {("search_pv", "prev"), *[(metric, basis) for _, metric, basis, _ in rules if basis != "level"]}
    found = rows
    for basis in sorted({b for _, b in judged}):
        metrics = sorted(m for m, b in judged if b == basis)
        base = rows.select(F.col("day").alias("_day"), "hour", "word", *[F.col(m).alias(f"_{m}") for m in metrics])
        found = (found.withColumn("_day", base_day[basis]).join(base, ["_day", "hour", "word"], "left")
                 .withColumns({f"{m}_{basis}_pct": pct_change(m, f"_{m}") for m in metrics})
                 .drop("_day", *[f"_{m}" for m in metrics]))
    chain = [(connective, metric if basis == "level" else f"{metric}_{basis}_pct", ">=", least)
             for connective, metric, basis, least in rules]
    return (found.filter(filter_rule_chain(chain, precedence="left"))
            .select("day", "hour", "word", "search_pv", F.col("click_rate").cast("double").alias("click_rate"),
                    F.col("search_pv_prev_pct").alias("pv_prev_pct"), "amount"))


def search_alerts_job(spark, data_dir):
    return search_alerts(read_table(spark, data_dir, "search_snapshots"))


SEARCH_ALERTS_SQL = f"""
WITH q AS (SELECT *, {sql_ratio("click_uv", "search_uv", 4)} AS click_rate FROM search_snapshots
           WHERE search_pv >= least(hour, 10) AND main_product_id IS NOT NULL),
     c AS (SELECT q.*, {sql_pct("q.search_pv", "b.search_pv")} AS pv_prev_pct
           FROM q LEFT JOIN q b ON b.day = q.day - 1 AND b.hour = q.hour AND b.word = q.word)
SELECT day, hour, word, search_pv, click_rate, pv_prev_pct, amount FROM c
WHERE ((search_pv >= 100 AND coalesce(click_rate >= 0.2, false)) OR coalesce(pv_prev_pct >= 50, false)) AND coalesce(amount >= 400, false)"""
