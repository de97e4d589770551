"""Channel attribution for mini-app traffic and orders.

Visits get a five-level channel from their tracking id or page; order lines
get the channel of their latest touch within a look-back window.  Touches are
first reduced to the latest one per key and day (a partial aggregation that
absorbs hot keys), so each line meets at most one touch per day of its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import is_mini_app
from ..functions.numbers import money, safe_ratio
from ..functions.text import affiliate_id, launch_scene, tracking_id
from ..tables import distinct_rows, read_table
from .common import sales_of, stage_is

CHANNELS = [f"channel{i}" for i in range(1, 6)]
ORGANIC = "organic"


def parse_tracking_ids(visits: DataFrame) -> DataFrame:
    """Tracking id, affiliate id and launch scene of every mini-app visit."""
    tid = tracking_id("url")
    return visits.select("visit_id", tid.alias("tracking_id"),
                         affiliate_id(tid).alias("affiliate_id"),
                         launch_scene("launch_json").alias("scene"))


def _token_prefixes(tid: str = "tracking_id"):
    """Prefixes of a dash-separated id with at least two tokens and fewer than all."""
    tokens = F.split(F.col(tid), "-")
    n = F.size(tokens)
    return F.when(n > 2, F.transform(F.sequence(n - 1, F.lit(2), F.lit(-1)),
                                     lambda k: F.array_join(F.slice(tokens, 1, k), "-")))


def numbered_rules(channels: DataFrame) -> DataFrame:
    """One rule per lower-cased key, that of lowest priority, numbered from the longest key down."""
    best = (channels.filter(F.length("match_key") > 0).groupBy(F.lower("match_key").alias("key"))
            .agg(F.min(F.struct("priority", *CHANNELS)).alias("rule")))
    # The rule table has a fixed size, so one task can number it.
    number = F.row_number().over(Window.orderBy(F.desc(F.length("key")), "key")).cast("long")
    return best.select("key", number.alias("rule_number"), *[F.col(f"rule.{c}").alias(c) for c in CHANNELS])


def rule_of_visit(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """``(visit_id, rule_number)`` of the visits that a rule matches.

    A visit looks up its tracking id, the id's first tokens and the beginnings of its URL as whole keys,
    in as many lengths as rules have, so its work doesn't grow with their number.
    """
    shapes = rules.select(F.length("key").alias("chars"), (F.length("key") - F.length(F.replace("key", F.lit("-"))) + 1).alias("tokens"))
    # Distinct lengths of keys: a few dozen numbers.
    sizes = shapes.distinct().collect()
    found = [(1, F.col("tracking_id"))]
    found += [(2, F.substring_index("tracking_id", "-", n)) for n in sorted({r.tokens for r in sizes}) if n > 1]
    found += [(3, F.substring(F.lower("url"), 1, n)) for n in sorted({r.chars for r in sizes})]
    keys = F.array(*[F.struct(F.lit(kind).cast("long").alias("kind"), key.alias("key")) for kind, key in found])
    # The least number is that of the best kind of match and, within it, of the longest key.
    ranked = F.col("kind") * F.lit(1 << 32) + F.col("rule_number")
    return (visits.select("visit_id", F.inline(keys)).join(F.broadcast(rules.select("key", "rule_number")), "key")
            .groupBy("visit_id").agg(F.min(ranked).alias("best"))
            .select("visit_id", F.col("best").bitwiseAND(F.lit((1 << 32) - 1)).alias("rule_number")))


def attribute_visits_detail(visits: DataFrame, channels: DataFrame) -> DataFrame:
    """``attribute_visits`` plus the visitor id, for reports that count visitors."""
    base = visits.select("visit_id", "day", "ts", "visitor_id", "url", tracking_id("url").alias("tracking_id"))
    rules = numbered_rules(channels)
    known = F.col("visitor_id").isNotNull() & (F.trim("visitor_id") != "")
    firsts = (base.filter(known).groupBy("visitor_id", "day")
              .agg(F.min(F.struct("ts", "visit_id")).alias("f"))
              .select(F.col("f.visit_id").alias("visit_id"), F.lit(True).alias("is_first")))
    organic = F.col("rule_number").isNull()
    return (base.join(rule_of_visit(base, rules), "visit_id", "left").join(firsts, "visit_id", "left")
            .join(F.broadcast(rules), "rule_number", "left")
            .select("visit_id", "day", "visitor_id", "tracking_id",
                    F.when(organic, F.lit(ORGANIC)).otherwise(F.col("channel1")).alias("channel1"), *CHANNELS[1:],
                    F.coalesce("is_first", F.lit(False)).alias("is_first")))


def attribute_visits(visits: DataFrame, channels: DataFrame) -> DataFrame:
    """Five-level channel of every mini-app visit, with its first-visit flag.

    Precedence: the rule equal to the tracking id; the rule equal to its longest
    dash-token prefix (two tokens at least); the rule with the longest key that
    starts the URL; else organic.  Among equal candidates the lowest priority
    wins.  The first visit of a visitor and day is the earliest by time, then
    visit id; blank visitors are never first.
    """
    return attribute_visits_detail(visits, channels).drop("visitor_id")


# ------------------------------------------------------------------------ order lines

def latest_touch_per_day(touches: DataFrame, key: str) -> DataFrame:
    """The latest touch per key and day (ties: greatest channel path)."""
    order = F.struct("ts", *CHANNELS)
    return (touches.groupBy(key, "day")
            .agg(F.max_by(F.struct(*CHANNELS), order).alias("t"), F.max("ts").alias("ts"))
            .select(key, F.col("day").alias("touch_day"), "ts", *[F.col(f"t.{c}").alias(c) for c in CHANNELS]))


def attach_latest_touch(facts: DataFrame, touches: DataFrame, key: str, months_back: int | None) -> DataFrame:
    """Left-join each fact row (one per key) to its latest touch with the same key whose
    day lies in ``add_months(day, -months_back)`` .. ``day`` (the same day when None).
    Facts without a touch are organic."""
    daily = latest_touch_per_day(touches, key)
    if months_back is None:
        cond = F.col("touch_day") == F.col("day")
    else:
        cond = F.col("touch_day").between(F.add_months(F.col("day"), -months_back), F.col("day"))
    # The join is on the key alone, so the output stays partitioned by it and
    # the grouping below needs no further shuffle; touches outside the window
    # get a null ordering, which max_by skips.
    joined = facts.join(daily, [key], "left")
    fact_cols = list(facts.columns)
    best = (joined.groupBy(*fact_cols)
            .agg(F.max_by(F.struct(*CHANNELS), F.when(cond, F.struct("ts", *CHANNELS))).alias("t")))
    none = F.col("t").isNull()
    return best.select(*fact_cols,
                       F.when(none, F.lit(ORGANIC)).otherwise(F.col("t.channel1")).alias("channel1"),
                       *[F.col(f"t.{c}").alias(c) for c in CHANNELS[1:]])


def _mini_lines(lines: DataFrame, cond) -> DataFrame:
    return distinct_rows(lines.filter(cond & is_mini_app()))


def _one_per_line(rows: DataFrame, amount: str) -> DataFrame:
    return rows.groupBy("line_id").agg(F.min("day").alias("day"), F.min("order_id").alias("order_id"),
                                       F.min("customer_id").alias("customer_id"),
                                       money(F.sum(amount)).alias(amount))


def attribute_created_orders(lines: DataFrame, touches: DataFrame) -> DataFrame:
    """Channel of each created mini-app line from its latest same-day touch."""
    facts = _one_per_line(_mini_lines(lines, stage_is("created")), "sale_amount")
    return attach_latest_touch(facts, touches, "line_id", None)


def attribute_paid_orders(lines: DataFrame, touches: DataFrame, months_back: int = 2) -> DataFrame:
    """Channel of each paid mini-app sale line from its latest touch in the two months
    before payment."""
    facts = _one_per_line(_mini_lines(lines, sales_of("paid")), "cash_paid")
    return attach_latest_touch(facts, touches, "line_id", months_back)


def attribute_shipped_orders(lines: DataFrame, touches: DataFrame, months_back: int = 12) -> DataFrame:
    """Channel of shipped mini-app parcels (summed per parcel, return flag, division and
    day first) from the latest parcel touch in the year before shipping."""
    rows = _mini_lines(lines, stage_is("shipped"))
    facts = (rows.groupBy("parcel_id", "is_return", "division_id", "day")
             .agg(money(F.sum("net_sales")).alias("net_sales"), F.sum("quantity").cast("bigint").alias("quantity")))
    return attach_latest_touch(facts, touches, "parcel_id", months_back)


def channel_funnel(visits: DataFrame, channels: DataFrame, lines: DataFrame, touches: DataFrame) -> DataFrame:
    """Per day and top-level channel: visitors, first visitors, paying customers, cash paid
    and conversion (buyers / visitors)."""
    v = attribute_visits_detail(visits, channels)
    known = F.col("visitor_id").isNotNull() & (F.trim("visitor_id") != "")
    # A channel with only blank visitors keeps its row, with no visitors.
    traffic = (v.groupBy("day", "channel1")
               .agg(F.countDistinct(F.when(known, F.col("visitor_id"))).alias("uv"),
                    F.countDistinct(F.when(known & F.col("is_first"), F.col("visitor_id"))).alias("first_uv")))
    paid = (attribute_paid_orders(lines, touches).groupBy("day", "channel1")
            .agg(F.countDistinct("customer_id").alias("buyers"), F.sum("cash_paid").alias("cash_paid")))
    out = traffic.join(paid, ["day", "channel1"], "full").select(
        "day", "channel1",
        F.coalesce("uv", F.lit(0)).alias("uv"), F.coalesce("first_uv", F.lit(0)).alias("first_uv"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        money(F.coalesce("cash_paid", F.lit(0))).alias("cash_paid"))
    return out.withColumn("conversion", safe_ratio("buyers", "uv", 4))


# ------------------------------------------------------------------------------- jobs

def parse_tracking_ids_job(spark, data_dir):
    return parse_tracking_ids(read_table(spark, data_dir, "mini_visits"))


def attribute_visits_job(spark, data_dir):
    return attribute_visits(read_table(spark, data_dir, "mini_visits"), read_table(spark, data_dir, "channels"))


def attribute_created_orders_job(spark, data_dir):
    return attribute_created_orders(read_table(spark, data_dir, "order_lines"),
                                    read_table(spark, data_dir, "order_touches"))


def attribute_paid_orders_job(spark, data_dir):
    return attribute_paid_orders(read_table(spark, data_dir, "order_lines"),
                                 read_table(spark, data_dir, "order_touches"))


def attribute_shipped_orders_job(spark, data_dir):
    return attribute_shipped_orders(read_table(spark, data_dir, "order_lines"),
                                    read_table(spark, data_dir, "order_touches"))


def channel_funnel_job(spark, data_dir):
    return channel_funnel(read_table(spark, data_dir, "mini_visits"), read_table(spark, data_dir, "channels"),
                          read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "order_touches"))


# --------------------------------------------------------------------- cross-check SQL

_CH = ", ".join(CHANNELS)

TRACKING_ID_SQL = (
    "(CASE WHEN trim(lower(CASE WHEN instr(url, 'ch=') > 1 THEN split_part(substr(url, instr(url, 'ch=') + 3), '|', 1) "
    "WHEN instr(url, 'unionid=') > 1 THEN split_part(substr(url, instr(url, 'unionid=') + 8), '&', 1) END)) <> '' "
    "THEN lower(CASE WHEN instr(url, 'ch=') > 1 THEN split_part(substr(url, instr(url, 'ch=') + 3), '|', 1) "
    "WHEN instr(url, 'unionid=') > 1 THEN split_part(substr(url, instr(url, 'unionid=') + 8), '&', 1) END) END)")

PARSE_TRACKING_IDS_SQL = (
    f"SELECT visit_id, tid AS tracking_id, CASE WHEN split_part(tid, '-', 1) = 'p' "
    f"THEN regexp_replace(split_part(tid, '-', 2), '[m ]+$', '') END AS affiliate_id, "
    f"CASE WHEN json_valid(launch_json) AND json_type(launch_json, '$.scene') IN ('BIGINT', 'UBIGINT') "
    f"THEN TRY_CAST(json_extract(launch_json, '$.scene') AS INTEGER) END AS scene "
    f"FROM (SELECT *, {TRACKING_ID_SQL} AS tid FROM mini_visits)")

VISIT_CHANNELS_SQL = (
    f"r AS (SELECT lower(match_key) AS key, priority, {_CH} FROM channels), "
    f"v AS (SELECT visit_id, day, ts, visitor_id, url, {TRACKING_ID_SQL} AS tid FROM mini_visits), "
    f"cand AS (SELECT v.visit_id, 1 AS cls, 0 AS neg_len, r.priority, {', '.join('r.' + c for c in CHANNELS)} "
    f"FROM v JOIN r ON r.key = v.tid "
    f"UNION ALL SELECT p.visit_id, 2, -length(r.key), r.priority, {', '.join('r.' + c for c in CHANNELS)} FROM "
    f"(SELECT visit_id, array_to_string(string_split(tid, '-')[1:k], '-') AS prefix FROM "
    f"(SELECT visit_id, tid, unnest(generate_series(2, len(string_split(tid, '-')) - 1)) AS k FROM v "
    f"WHERE len(string_split(tid, '-')) > 2)) p JOIN r ON r.key = p.prefix "
    f"UNION ALL SELECT v.visit_id, 3, -length(r.key), r.priority, {', '.join('r.' + c for c in CHANNELS)} "
    f"FROM v JOIN r ON length(r.key) > 0 AND starts_with(lower(v.url), r.key) "
    f"UNION ALL SELECT visit_id, 9, 0, 0, 'organic', NULL, NULL, NULL, NULL FROM v), "
    f"best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY cls, neg_len, priority, "
    f"{', '.join(c + ' NULLS FIRST' for c in CHANNELS)}) AS k FROM cand) WHERE k = 1), "
    f"firsts AS (SELECT arg_min(visit_id, {{'ts': ts, 'id': visit_id}}) AS visit_id FROM v "
    f"WHERE trim(visitor_id) <> '' GROUP BY visitor_id, day), "
    f"av AS (SELECT v.visit_id, v.day, v.visitor_id, v.tid AS tracking_id, {', '.join('b.' + c for c in CHANNELS)}, "
    f"v.visit_id IN (SELECT visit_id FROM firsts) AS is_first FROM v JOIN best b USING (visit_id))")

ATTRIBUTE_VISITS_SQL = (f"WITH {VISIT_CHANNELS_SQL} SELECT visit_id, day, tracking_id, {_CH}, is_first FROM av")


def _touch_sql(facts: str, key: str, window: str, cols: str) -> str:
    order = ", ".join(f"t.{c} DESC NULLS LAST" for c in CHANNELS)
    return (f"SELECT {cols}, coalesce(t.channel1, 'organic') AS channel1, "
            f"{', '.join('t.' + c for c in CHANNELS[1:])} FROM ({facts}) f LEFT JOIN (SELECT * FROM ("
            f"SELECT f2.{key} AS fk, {', '.join('f2.' + c for c in cols_of(cols))}, o.ts, "
            f"{', '.join('o.' + c for c in CHANNELS)}, row_number() OVER (PARTITION BY "
            f"{', '.join('f2.' + c for c in cols_of(cols))} ORDER BY o.ts DESC, "
            f"{', '.join('o.' + c + ' DESC NULLS LAST' for c in CHANNELS)}) AS k "
            f"FROM ({facts}) f2 JOIN order_touches o ON o.{key} = f2.{key} AND {window}) WHERE k = 1) t "
            f"ON {' AND '.join(f't.{c} IS NOT DISTINCT FROM f.{c}' for c in cols_of(cols))}")


def cols_of(cols: str) -> list[str]:
    return [c.strip().split(".")[-1] for c in cols.split(",")]


_MINI = "SELECT DISTINCT * FROM order_lines WHERE source = 1 AND platform BETWEEN 3 AND 9"

ATTRIBUTE_CREATED_ORDERS_SQL = _touch_sql(
    f"SELECT line_id, min(day) AS day, min(order_id) AS order_id, min(customer_id) AS customer_id, "
    f"sum(sale_amount) AS sale_amount FROM ({_MINI} AND stage = 'created') GROUP BY line_id",
    "line_id", "o.day = f2.day", "f.line_id, f.day, f.order_id, f.customer_id, f.sale_amount")

_PAID_FACTS = (f"SELECT line_id, min(day) AS day, min(order_id) AS order_id, min(customer_id) AS customer_id, "
               f"sum(cash_paid) AS cash_paid FROM ({_MINI} AND stage = 'paid' AND NOT is_return) GROUP BY line_id")

ATTRIBUTE_PAID_ORDERS_SQL = _touch_sql(
    _PAID_FACTS, "line_id", "o.day BETWEEN f2.day - INTERVAL 2 MONTH AND f2.day",
    "f.line_id, f.day, f.order_id, f.customer_id, f.cash_paid")

ATTRIBUTE_SHIPPED_ORDERS_SQL = _touch_sql(
    f"SELECT parcel_id, is_return, division_id, day, sum(net_sales) AS net_sales, sum(quantity) AS quantity "
    f"FROM ({_MINI} AND stage = 'shipped') GROUP BY 1, 2, 3, 4",
    "parcel_id", "o.day BETWEEN f2.day - INTERVAL 12 MONTH AND f2.day",
    "f.parcel_id, f.is_return, f.division_id, f.day, f.net_sales, f.quantity")

CHANNEL_FUNNEL_SQL = (
    f"WITH {VISIT_CHANNELS_SQL}, ap AS ({ATTRIBUTE_PAID_ORDERS_SQL}), "
    f"tr AS (SELECT day, channel1, count(DISTINCT visitor_id) FILTER (WHERE trim(visitor_id) <> '') AS uv, "
    f"count(DISTINCT visitor_id) FILTER (WHERE is_first AND trim(visitor_id) <> '') AS first_uv FROM av "
    f"GROUP BY 1, 2), "
    f"py AS (SELECT day, channel1, count(DISTINCT customer_id) AS buyers, sum(cash_paid) AS cash_paid FROM ap "
    f"GROUP BY 1, 2) "
    f"SELECT day, channel1, coalesce(uv, 0) AS uv, coalesce(first_uv, 0) AS first_uv, coalesce(buyers, 0) AS buyers, "
    f"coalesce(cash_paid, 0) AS cash_paid, CASE WHEN coalesce(uv, 0) = 0 THEN NULL ELSE "
    f"CAST((2 * coalesce(buyers, 0) * 10000 + uv) // (2 * uv) AS DOUBLE) / 10000 END AS conversion "
    f"FROM tr FULL JOIN py USING (day, channel1)")


# ------------------------------------------------------------------- tracking ids

def channel_of_tracking_id(df: DataFrame, channels: DataFrame, keys: list[str], tid: str = "tracking_id",
                           prefix: str = "") -> DataFrame:
    """``df`` (one row per ``keys``) with the channel levels of its tracking id, named
    ``prefix + channelN``: the rule equal to the id (case-insensitive), else the rule
    equal to its longest dash-token prefix of two tokens or more; among rules with one
    key the lowest priority wins.  Ids that match no rule keep null levels.

    Each row is exploded into its few candidate keys, most specific first, which meet
    the rule table in a broadcast hash join (the table has a fixed size), and the rows
    are folded back per key taking the best candidate.  The copies of a row sit in
    one partition, so the map-side partial aggregation folds them before the shuffle,
    and ``df`` is computed once.
    """
    rules = F.broadcast(channels.filter(F.col("match_key").isNotNull())
                        .groupBy(F.lower("match_key").alias("_key"))
                        .agg(F.min(F.struct("priority", *CHANNELS)).alias("_r")))
    others = [c for c in df.columns if c not in keys]
    low = F.lower(F.col(tid))
    with_low = df.withColumn("_tid", low)
    candidates = F.concat(F.array("_tid"), F.coalesce(_token_prefixes("_tid"), F.array().cast("array<string>")))
    exploded = with_low.select("*", F.posexplode_outer(F.when(F.col("_tid").isNotNull(), candidates))
                               .alias("_rank", "_cand"))
    joined = exploded.join(rules, F.col("_cand") == F.col("_key"), "left")
    folded = joined.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in others],
        F.min_by("_r", F.when(F.col("_r").isNotNull(), F.col("_rank"))).alias("_best"))
    return folded.select(*df.columns, *[F.col(f"_best.{c}").alias(prefix + c) for c in CHANNELS])
