"""Reports on every node of a tree: client platforms, and the channels of the mini-app.

A visitor or customer counts once per node, however many branches below it they used.  Facts are
reduced to one row per member and leaf before they are copied to the nodes above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import money, safe_ratio
from ..tables import read_table
from .attribution import ATTRIBUTE_PAID_ORDERS_SQL, VISIT_CHANNELS_SQL, attribute_paid_orders, attribute_visits_detail
from .common import not_return, sales_of, stage_is
from .first_days import first_days_of

STAGES = ("created", "paid", "shipped")

# Codes of each leaf of the platform tree, in the traffic log and on order lines.
TRAFFIC_LEAVES = {"pc": [0], "android": [2], "ios": [3, 7], "mini": [6, 8, 9, 21, 23, 26], "mobile_web": [12, 20]}
ORDER_LEAVES = {"pc": [0], "android": [1], "ios": [2], "mini": [3, 4, 5, 6, 7, 8, 9], "mobile_web": [12, 20]}
APP_SYSTEMS = ["android", "ios"]


def leaf_of(code: str, leaves: dict[str, list[int]]) -> Column:
    """The platform leaf of a code on the own site; unknown codes are 'other', other sites have none."""
    return F.when(F.col("source") == 1, F.coalesce(*[F.when(F.col(code).isin(codes), F.lit(k)) for k, codes in leaves.items()], F.lit("other")))


def platform_nodes() -> Column:
    """The nodes above and at ``leaf``: source, family and app system."""
    app = F.col("leaf").isin(APP_SYSTEMS)
    family = F.when(app, F.lit("app")).otherwise(F.col("leaf"))
    everything = F.lit("all")
    return F.array_compact(F.array(
        F.struct(everything.alias("family"), everything.alias("system")),
        F.when(F.col("leaf").isNotNull(), F.struct(family.alias("family"), everything.alias("system"))),
        F.when(app, F.struct(family.alias("family"), F.col("leaf").alias("system")))))


def platform_drill(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Visitors, new visitors and the buyers of each stage per month, source, platform family and
    app system; rolled-up levels read 'all'."""
    node = ["month", "source", "family", "system"]

    def per_node(rows: DataFrame, leaf: Column, member: str, flags: dict[str, Column]) -> DataFrame:
        """Members per node that have each flag in some row."""
        rows = rows.filter(F.col("source").isin(1, 2, 3, 4)).withColumns({"month": F.trunc("day", "month"), "leaf": leaf})
        once = rows.groupBy("month", "source", "leaf", member).agg(*[F.max(c).alias(k) for k, c in flags.items()])
        once = once.select("month", "source", F.inline(platform_nodes()), member, *flags)
        return (once.groupBy(*node, member).agg(*[F.max(k).alias(k) for k in flags]).groupBy(*node)
                .agg(*[F.count_if(F.col(k) & F.col(member).isNotNull()).alias(k) for k in flags]))

    traffic = per_node(visits, leaf_of("traffic_platform", TRAFFIC_LEAVES), "device_id",
                       {"visitors": F.lit(True), "new_visitors": F.coalesce("is_new", F.lit(False))})
    buyers = {f"{s}_buyers": stage_is(s) for s in STAGES}
    orders = per_node(lines.filter(F.col("stage").isin(*STAGES) & not_return()), leaf_of("platform", ORDER_LEAVES), "customer_id", buyers)
    return (traffic.join(orders, node, "full").fillna(0, subset=["visitors", "new_visitors", *buyers])
            .select(*node, "visitors", "new_visitors", *buyers))


def platform_drill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_drill(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "order_lines"))


PLATFORM_DRILL_SQL = """
WITH v AS (SELECT date_trunc('month', day) AS m, source, device_id, is_new, NULL AS stage, NULL AS customer_id,
                  CASE WHEN traffic_platform = 0 THEN 'pc' WHEN traffic_platform = 2 THEN 'android' WHEN traffic_platform IN (3, 7) THEN 'ios'
                       WHEN traffic_platform IN (6, 8, 9, 21, 23, 26) THEN 'mini' WHEN traffic_platform IN (12, 20) THEN 'mobile_web' ELSE 'other' END AS leaf
           FROM visits WHERE source BETWEEN 1 AND 4),
     o AS (SELECT date_trunc('month', day), source, NULL, NULL, stage, customer_id,
                  CASE WHEN platform = 0 THEN 'pc' WHEN platform = 1 THEN 'android' WHEN platform = 2 THEN 'ios'
                       WHEN platform BETWEEN 3 AND 9 THEN 'mini' WHEN platform IN (12, 20) THEN 'mobile_web' ELSE 'other' END
           FROM order_lines WHERE source BETWEEN 1 AND 4 AND NOT is_return AND stage <> 'cancelled'),
     f AS (SELECT *, CASE WHEN leaf IN ('android', 'ios') THEN 'app' ELSE leaf END AS branch FROM (SELECT * FROM v UNION ALL SELECT * FROM o)),
     n AS (SELECT *, 'all' AS family, 'all' AS system FROM f
           UNION ALL SELECT *, branch, 'all' FROM f WHERE source = 1
           UNION ALL SELECT *, branch, leaf FROM f WHERE source = 1 AND branch = 'app')
SELECT CAST(m AS DATE) AS month, source, family, system, count(DISTINCT device_id) AS visitors,
       count(DISTINCT device_id) FILTER (WHERE is_new) AS new_visitors,
       count(DISTINCT customer_id) FILTER (WHERE stage = 'created') AS created_buyers,
       count(DISTINCT customer_id) FILTER (WHERE stage = 'paid') AS paid_buyers,
       count(DISTINCT customer_id) FILTER (WHERE stage = 'shipped') AS shipped_buyers
FROM n GROUP BY ALL"""


GRAINS = ("day", "week", "month", "quarter")
LEVELS = ["channel1", "channel2", "channel3"]


def channel_tree_report(visits: DataFrame, channels: DataFrame, lines: DataFrame, touches: DataFrame) -> DataFrame:
    """Mini-app visitors, buyers, cash paid and conversion at every node of the channel tree, for days,
    weeks (from Monday), months and quarters; new ones had their first day in the period.

    Rolled-up levels read 'all'; a level that a channel lacks stays null.
    """
    node = ["grain", "period_start", *LEVELS]

    def start(grain: str, day: str) -> Column:
        return F.col(day) if grain == "day" else F.trunc(day, grain)

    periods = F.array(*[F.struct(F.lit(g).alias("grain"), start(g, "day").alias("period_start"),
                                 ((F.col("place") == 1) | ~start(g, "day").eqNullSafe(start(g, "day_before"))).alias("is_first"),
                                 F.coalesce(start(g, "day") == start(g, "first_day"), F.lit(False)).alias("is_new")) for g in GRAINS])
    nodes = F.array(*[F.struct(*[(F.col(c) if i < depth else F.lit("all")).alias(c) for i, c in enumerate(LEVELS)])
                      for depth in range(len(LEVELS) + 1)])

    def per_node(rows: DataFrame, member: str, amount: Column, members: str) -> DataFrame:
        """Members, new ones and cash paid per node and period.

        A member's days at a node are read in order, and the first of each period counts.
        """
        leaves = rows.groupBy("day", "first_day", member, *LEVELS).agg(amount.alias("cash_paid"))
        # Tasks are sized by the bytes they read, so rows are copied to the nodes before they are spread over tasks.
        copies = leaves.select(member, "day", "first_day", "cash_paid", F.inline(nodes)).repartition(member, *LEVELS)
        in_order = Window.partitionBy(member, *LEVELS).orderBy("day")
        copies = copies.withColumns({"place": F.row_number().over(in_order), "day_before": F.lag("day").over(in_order)})
        counts = F.col(member).isNotNull() & F.col("is_first")
        return (copies.select(member, "cash_paid", *LEVELS, F.inline(periods)).groupBy(*node)
                .agg(F.count_if(counts).alias(members), F.count_if(counts & F.col("is_new")).alias(f"new_{members}"),
                     F.sum("cash_paid").alias("cash_paid")))

    seen = attribute_visits_detail(visits, channels)
    seen = seen.withColumn("visitor_id", F.when(F.trim("visitor_id") != "", F.col("visitor_id")))
    first_seen = visits.filter(F.trim("visitor_id") != "").groupBy("visitor_id").agg(F.min("day").alias("first_day"))
    traffic = per_node(seen.join(first_seen, "visitor_id", "left"), "visitor_id", F.lit(0), "visitors").drop("cash_paid")
    firsts = first_days_of(lines.filter(sales_of("paid"))).select("customer_id", "first_day")
    paid = per_node(attribute_paid_orders(lines, touches).join(firsts, "customer_id", "left"), "customer_id", F.sum("cash_paid"), "buyers")
    # Stacked rather than joined, as absent levels are null.
    counts = ["visitors", "new_visitors", "buyers", "new_buyers"]
    both = traffic.unionByName(paid, allowMissingColumns=True).groupBy(*node).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        money(F.coalesce(F.sum("cash_paid"), F.lit(0))).alias("cash_paid"))
    return both.withColumn("conversion", safe_ratio("buyers", "visitors", 4))


def channel_tree_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_tree_report(*[read_table(spark, data_dir, t) for t in ("mini_visits", "channels", "order_lines", "order_touches")])


CHANNEL_TREE_REPORT_SQL = f"""
WITH {VISIT_CHANNELS_SQL}, ap AS ({ATTRIBUTE_PAID_ORDERS_SQL}),
     fv AS (SELECT visitor_id, min(day) AS first_day FROM mini_visits WHERE trim(visitor_id) <> '' GROUP BY 1),
     fc AS (SELECT customer_id, min(day) AS first_day FROM order_lines WHERE stage = 'paid' AND NOT is_return GROUP BY 1),
     f AS (SELECT day, first_day, CASE WHEN trim(visitor_id) <> '' THEN visitor_id END AS v, NULL AS c, 0 AS cash,
                  channel1 AS c1, channel2 AS c2, channel3 AS c3 FROM av LEFT JOIN fv USING (visitor_id)
           UNION ALL SELECT day, first_day, NULL, customer_id, cash_paid, channel1, channel2, channel3 FROM ap LEFT JOIN fc USING (customer_id)),
     g AS (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain, unnest([0, 1, 2, 3]) AS _ FROM f),
     p AS (SELECT *, CAST(CASE grain WHEN 'day' THEN day ELSE date_trunc(grain, day) END AS DATE) AS period_start,
                  CAST(CASE grain WHEN 'day' THEN first_day ELSE date_trunc(grain, first_day) END AS DATE) AS first_start FROM g),
     n AS (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM p),
     t AS (SELECT grain, period_start, CASE WHEN depth > 0 THEN c1 ELSE 'all' END AS channel1, CASE WHEN depth > 1 THEN c2 ELSE 'all' END AS channel2,
                  CASE WHEN depth > 2 THEN c3 ELSE 'all' END AS channel3, count(DISTINCT v) AS visitors,
                  count(DISTINCT v) FILTER (WHERE period_start = first_start) AS new_visitors, count(DISTINCT c) AS buyers,
                  count(DISTINCT c) FILTER (WHERE period_start = first_start) AS new_buyers, coalesce(sum(cash), 0) AS cash_paid FROM n GROUP BY ALL)
SELECT *, CASE WHEN visitors > 0 THEN (buyers * 20000 + visitors) // (2 * visitors) / 10000 END AS conversion FROM t"""
