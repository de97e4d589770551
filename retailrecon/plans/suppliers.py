"""Supplier reports: trade over a span at three channel levels, trade by source,
product and stock-out rankings, monthly operations and the traffic funnel.

Facts are first reduced to one row per supplier, channel, source and order
(partial aggregation happens before the shuffle); the three-level rollup and
its exact distinct counts then run over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import sales_channel, saleable_quantity
from ..functions.dates import as_date, day_between, month_bounds, span_bounds
from ..functions.numbers import money, safe_ratio
from ..operators.sampling import with_group_positions
from ..tables import distinct_rows, read_table
from .common import sales_of, stage_is

DEFAULT_DAY = "2025-06-30"


def _span_facts(lines: DataFrame, day, span: str) -> tuple[DataFrame, tuple]:
    start, end = span_bounds(day, span)
    facts = lines.filter(sales_of("paid") & day_between("day", start, end)
                         & ~F.col("division_id").eqNullSafe(6)
                         & F.col("supplier_id").isNotNull())
    return distinct_rows(facts), (start, end)


def _with_levels(df: DataFrame) -> DataFrame:
    """Channel and sub-channel labels from the rollup's grouping id; rolled-up levels read 'all'.

    In ``rollup(supplier_id, channel, sub_channel)`` bit 1 of the grouping id
    marks a rolled-up sub-channel and bit 2 a rolled-up channel.
    """
    gid = F.col("_gid")
    return df.select(
        "supplier_id",
        F.when((gid.bitwiseAND(2)) != 0, F.lit("all")).otherwise(F.col("channel")).alias("channel"),
        F.when((gid.bitwiseAND(1)) != 0, F.lit("all")).otherwise(F.col("sub_channel")).alias("sub_channel"),
        *[c for c in df.columns if c not in ("supplier_id", "channel", "sub_channel", "_gid")])


def supplier_trade_overview(lines: DataFrame, day=DEFAULT_DAY, span: str = "month") -> DataFrame:
    """List and sale amount, buyers, orders, units, cancelled orders and their ratios per
    supplier at supplier, channel and sub-channel level over a day, week or month to date.

    Unknown channels are left out of every row but count in the share's
    denominator (the supplier's whole sale amount).
    """
    facts, (start, end) = _span_facts(lines, day, span)
    facts = facts.withColumn("channel", sales_channel("source")) \
        .withColumn("sub_channel", F.col("source").cast("string"))
    totals = facts.groupBy("supplier_id").agg(F.sum("sale_amount").alias("_supplier_amount"))
    cancelled = (lines.filter(stage_is("cancelled") & day_between("day", start, end))
                 .select("order_id").distinct().withColumn("_cancelled", F.lit(True)))
    per_order = (facts.filter(F.col("channel") != "unknown")
                 .groupBy("supplier_id", "channel", "sub_channel", "order_id", "customer_id")
                 .agg(F.sum("list_amount").alias("list_amount"), F.sum("sale_amount").alias("sale_amount"),
                      F.sum("quantity").alias("units"))
                 .join(cancelled, "order_id", "left"))
    rolled = (per_order.rollup("supplier_id", "channel", "sub_channel")
              .agg(F.sum("list_amount").alias("list_amount"), F.sum("sale_amount").alias("sale_amount"),
                   F.countDistinct("customer_id").alias("buyers"),
                   F.countDistinct("order_id").alias("orders"),
                   F.sum("units").alias("units"),
                   F.countDistinct(F.when(F.col("_cancelled"), F.col("order_id"))).alias("cancelled"),
                   F.grouping_id().alias("_gid")))
    # grouping id 7 is the grand total, which has no supplier.
    rolled = _with_levels(rolled.filter((F.col("_gid") != 7) & F.col("supplier_id").isNotNull()))
    return (rolled.join(totals, "supplier_id", "left")
            .select("supplier_id", "channel", "sub_channel",
                    money("list_amount").alias("list_amount"), money("sale_amount").alias("sale_amount"),
                    "buyers", "orders", F.col("units").cast("bigint").alias("units"), "cancelled",
                    safe_ratio("sale_amount", "_supplier_amount", 4).alias("share"),
                    safe_ratio("sale_amount", "buyers", 2).alias("amount_per_buyer"),
                    safe_ratio("cancelled", "orders", 4).alias("cancel_rate")))


def supplier_trade_by_channel(lines: DataFrame, day=DEFAULT_DAY, span: str = "month") -> DataFrame:
    """Sales per supplier and source over a span, unknown sources kept, with the share of
    the supplier's total."""
    facts, _ = _span_facts(lines, day, span)
    per = (facts.groupBy("supplier_id", "source")
           .agg(F.sum("sale_amount").alias("sale_amount"),
                F.countDistinct("customer_id").alias("buyers"),
                F.countDistinct("order_id").alias("orders"),
                F.sum("quantity").alias("units")))
    # One row per supplier and source at this point, so the window is small.
    total = F.sum("sale_amount").over(Window.partitionBy("supplier_id"))
    return per.select("supplier_id", "source", money("sale_amount").alias("sale_amount"),
                      "buyers", "orders", F.col("units").cast("bigint").alias("units"),
                      safe_ratio(F.col("sale_amount"), total, 4).alias("share"))


def supplier_product_ranking(lines: DataFrame, products: DataFrame, month: str = "2025-06") -> DataFrame:
    """Shipped sales per book product in a month, ranked within each supplier by list
    amount, then units, then product id."""
    start, end = month_bounds(month)
    books = products.filter(F.col("isbn").isNotNull()).select("product_id")
    rows = distinct_rows(lines.filter(sales_of("shipped") & day_between("day", start, end)
                                      & F.col("supplier_id").isNotNull()))
    per = (rows.join(books, "product_id", "left_semi")
           .groupBy("supplier_id", "product_id")
           .agg(F.sum("list_amount").alias("list_amount"), F.sum("quantity").alias("units")))
    ranked = with_group_positions(per, ["supplier_id"], [F.desc("list_amount"), F.desc("units"), "product_id"])
    return ranked.select("supplier_id", "product_id", money("list_amount").alias("list_amount"),
                         F.col("units").cast("bigint").alias("units"), "rank")


def supplier_stockout_ranking(stock: DataFrame, lines: DataFrame, month: str = "2025-06") -> DataFrame:
    """Products whose saleable stock summed over the month's snapshots is at most 0 in a
    warehouse that shipped them, ranked per supplier and warehouse."""
    start, end = month_bounds(month)
    saleable = (stock.filter(day_between("day", start, end))
                .groupBy("warehouse_id", "product_id")
                .agg(F.sum(saleable_quantity()).alias("saleable"))
                .filter(F.col("saleable") <= 0))
    shipped = distinct_rows(lines.filter(stage_is("shipped") & day_between("day", start, end)))
    sold = (shipped.groupBy("supplier_id", "warehouse_id", "product_id")
            .agg(F.sum("quantity").alias("units"), F.sum("list_amount").alias("list_amount")))
    joined = sold.join(saleable, ["warehouse_id", "product_id"], "inner")
    ranked = with_group_positions(joined, ["supplier_id", "warehouse_id"],
                                  [F.desc("list_amount"), F.desc("units"), "product_id"])
    return ranked.select("supplier_id", "warehouse_id", "product_id",
                         F.col("saleable").cast("bigint").alias("saleable"),
                         money("list_amount").alias("list_amount"),
                         F.col("units").cast("bigint").alias("units"), "rank")


def supplier_operations(lines: DataFrame, stock: DataFrame, purchases: DataFrame, month: str = "2025-06") -> DataFrame:
    """Monthly supplier health from shipments and stock snapshots.

    Per supplier: list sales and cost of sales of shipped rows (returns
    included); turnover days = mean of the first and last snapshot day's good
    stock cost / cost of sales x days in the month; sell-through = sold SKUs /
    stocked SKUs; margin = gross profit / net sales; closing SKUs with saleable
    stock and their cost on the last snapshot day; stock-out share = SKUs with no
    saleable stock in any warehouse on the last snapshot day / stocked SKUs.
    Purchase-return rate = value of goods sent back to the supplier / value bought.
    """
    start, end = month_bounds(month)
    days_in_month = (end - start).days + 1
    shipped = distinct_rows(lines.filter(stage_is("shipped") & day_between("day", start, end)
                                         & F.col("supplier_id").isNotNull()))
    sales = shipped.groupBy("supplier_id").agg(
        F.sum("list_amount").alias("list_sales"), F.sum("cost").alias("cost_of_sales"),
        F.sum("gross_profit").alias("gross_profit"), F.sum("net_sales").alias("net_sales"),
        F.countDistinct(F.when(~F.col("is_return"), F.col("product_id"))).alias("sold_skus"))
    snaps = stock.filter(day_between("day", start, end) & F.col("supplier_id").isNotNull()) \
        .withColumn("saleable", saleable_quantity())
    bounds = snaps.groupBy("supplier_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    s = snaps.join(bounds, "supplier_id")
    per_product_last = (s.filter(F.col("day") == F.col("_last"))
                        .groupBy("supplier_id", "product_id")
                        .agg(F.sum("saleable").alias("saleable"), F.sum("good_cost").alias("good_cost")))
    closing = per_product_last.groupBy("supplier_id").agg(
        F.count_if(F.col("saleable") > 0).alias("closing_skus"),
        F.sum(F.when(F.col("saleable") > 0, F.col("good_cost"))).alias("closing_cost"),
        F.count_if(F.col("saleable") <= 0).alias("_out_skus"))
    stock_cost = s.groupBy("supplier_id").agg(
        F.sum(F.when(F.col("day") == F.col("_first"), F.col("good_cost"))).alias("_first_cost"),
        F.sum(F.when(F.col("day") == F.col("_last"), F.col("good_cost"))).alias("_last_cost"),
        F.countDistinct("product_id").alias("stocked_skus"))
    value = F.col("quantity") * F.col("purchase_price")
    bought = (purchases.filter(day_between("day", start, end) & F.col("supplier_id").isNotNull()).groupBy("supplier_id")
              .agg(F.sum(F.when(~F.col("is_return"), value)).alias("purchases"),
                   F.sum(F.when(F.col("is_return"), value)).alias("purchase_returns")))
    out = (sales.join(stock_cost, "supplier_id", "full").join(bought, "supplier_id", "full")
           .join(closing, "supplier_id", "left"))
    avg_cost = (F.coalesce("_first_cost", F.lit(0)) + F.coalesce("_last_cost", F.lit(0))) / 2
    return out.select(
        "supplier_id", money("list_sales").alias("list_sales"), money("cost_of_sales").alias("cost_of_sales"),
        safe_ratio(avg_cost * days_in_month, "cost_of_sales", 2).alias("turnover_days"),
        F.coalesce("sold_skus", F.lit(0)).alias("sold_skus"),
        F.coalesce("stocked_skus", F.lit(0)).alias("stocked_skus"),
        safe_ratio("sold_skus", "stocked_skus", 4).alias("sell_through"),
        safe_ratio("gross_profit", "net_sales", 4).alias("margin"),
        F.coalesce("closing_skus", F.lit(0)).alias("closing_skus"),
        money("closing_cost").alias("closing_cost"),
        safe_ratio("_out_skus", "stocked_skus", 4).alias("stockout_share"),
        money(F.coalesce("purchases", F.lit(0))).alias("purchases"),
        money(F.coalesce("purchase_returns", F.lit(0))).alias("purchase_returns"),
        safe_ratio(F.coalesce("purchase_returns", F.lit(0)), "purchases", 4).alias("purchase_return_rate"))


OWN_SITE = 1


def supplier_traffic_funnel(visits: DataFrame, lines: DataFrame, wishes: DataFrame, carts: DataFrame,
                            products: DataFrame, day=DEFAULT_DAY, span: str = "month") -> DataFrame:
    """Product-page views, visitors, wish-list, cart and paying customers per supplier at
    supplier, channel and sub-channel level, with views per visitor and each step's share
    of the visitors.

    Wishes and carts happen on the own site; their supplier is that of the product.
    Every step is reduced to one row per supplier, source and person before the steps are
    stacked, so the distinct counts of the three-level rollup run over compact rows.
    """
    start, end = span_bounds(day, span)
    views = (visits.filter(day_between("day", start, end) & F.col("supplier_id").isNotNull()
                           & (F.col("page_type") == "product"))
             .groupBy("supplier_id", "source", "device_id").agg(F.count("*").alias("pv"))
             .select("supplier_id", "source", "pv", F.col("device_id").alias("visitor")))
    buyers = (lines.filter(sales_of("paid") & day_between("day", start, end) & F.col("supplier_id").isNotNull())
              .select("supplier_id", "source", F.col("customer_id").alias("buyer")).distinct())
    suppliers = products.filter(F.col("supplier_id").isNotNull()).select("product_id", "supplier_id")

    def listed(entries: DataFrame, person: str) -> DataFrame:
        return (entries.filter(day_between("day", start, end)).select("product_id", "customer_id").distinct()
                .join(suppliers, "product_id")
                .select("supplier_id", F.lit(OWN_SITE).alias("source"), F.col("customer_id").alias(person)).distinct())

    stacked = views
    for step in (listed(wishes, "wisher"), listed(carts, "carter"), buyers):
        stacked = stacked.unionByName(step, allowMissingColumns=True)
    stacked = stacked.withColumn("channel", sales_channel("source")) \
        .withColumn("sub_channel", F.col("source").cast("string"))
    rolled = (stacked.rollup("supplier_id", "channel", "sub_channel")
              .agg(F.sum("pv").alias("pv"), F.countDistinct("visitor").alias("uv"),
                   F.countDistinct("wisher").alias("wishers"), F.countDistinct("carter").alias("carters"),
                   F.countDistinct("buyer").alias("buyers"), F.grouping_id().alias("_gid")))
    rolled = _with_levels(rolled.filter((F.col("_gid") != 7) & F.col("supplier_id").isNotNull()))
    return rolled.select("supplier_id", "channel", "sub_channel",
                         F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv"), "uv", "wishers", "carters", "buyers",
                         safe_ratio("pv", "uv", 2).alias("pv_per_uv"),
                         safe_ratio("wishers", "uv", 4).alias("wisher_rate"), safe_ratio("carters", "uv", 4).alias("carter_rate"),
                         safe_ratio("buyers", "uv", 4).alias("buyer_rate"))


# ------------------------------------------------------------------------------- jobs

def supplier_trade_overview_job(spark, data_dir, day=DEFAULT_DAY, span="month"):
    return supplier_trade_overview(read_table(spark, data_dir, "order_lines"), day, span)


def supplier_trade_by_channel_job(spark, data_dir, day=DEFAULT_DAY, span="month"):
    return supplier_trade_by_channel(read_table(spark, data_dir, "order_lines"), day, span)


def supplier_product_ranking_job(spark, data_dir, month="2025-06"):
    return supplier_product_ranking(read_table(spark, data_dir, "order_lines"),
                                    read_table(spark, data_dir, "products"), month)


def supplier_stockout_ranking_job(spark, data_dir, month="2025-06"):
    return supplier_stockout_ranking(read_table(spark, data_dir, "stock"),
                                     read_table(spark, data_dir, "order_lines"), month)


def supplier_operations_job(spark, data_dir, month="2025-06"):
    return supplier_operations(read_table(spark, data_dir, "order_lines"),
                               read_table(spark, data_dir, "stock"), read_table(spark, data_dir, "purchases"), month)


def supplier_traffic_funnel_job(spark, data_dir, day=DEFAULT_DAY, span="month"):
    tables = [read_table(spark, data_dir, t) for t in ("visits", "order_lines", "wishes", "carts", "products")]
    return supplier_traffic_funnel(*tables, day, span)


# --------------------------------------------------------------------- cross-check SQL

from ..functions.sqltext import sql_date, sql_ratio


def _facts_sql(day, span) -> str:
    start, end = span_bounds(day, span)
    return (f"SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' AND NOT is_return "
            f"AND day BETWEEN {sql_date(start)} AND {sql_date(end)} AND division_id IS DISTINCT FROM 6 "
            f"AND supplier_id IS NOT NULL")


def supplier_trade_overview_sql(day=DEFAULT_DAY, span: str = "month") -> str:
    start, end = span_bounds(day, span)
    aggs = ("sum(list_amount) AS list_amount, sum(sale_amount) AS sale_amount, "
            "count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders, sum(quantity) AS units, "
            "count(DISTINCT CASE WHEN canc THEN order_id END) AS cancelled")
    return (
        f"WITH f AS ({_facts_sql(day, span)}), "
        f"t AS (SELECT supplier_id, sum(sale_amount) AS tot FROM f GROUP BY 1), "
        f"x AS (SELECT DISTINCT order_id FROM order_lines WHERE stage = 'cancelled' "
        f"AND day BETWEEN {sql_date(start)} AND {sql_date(end)}), "
        f"k AS (SELECT f.*, CASE WHEN source = 1 THEN 'own' ELSE 'outside' END AS ch, "
        f"CAST(source AS VARCHAR) AS sub, x.order_id IS NOT NULL AS canc FROM f LEFT JOIN x USING (order_id) "
        f"WHERE source IN (1, 2, 3, 4)), "
        f"g AS (SELECT supplier_id, 'all' AS channel, 'all' AS sub_channel, {aggs} FROM k GROUP BY 1 "
        f"UNION ALL SELECT supplier_id, ch, 'all', {aggs} FROM k GROUP BY 1, 2 "
        f"UNION ALL SELECT supplier_id, ch, sub, {aggs} FROM k GROUP BY 1, 2, 3) "
        f"SELECT g.supplier_id, channel, sub_channel, list_amount, sale_amount, buyers, orders, units, cancelled, "
        f"{sql_ratio('sale_amount', 't.tot', 4)} AS share, {sql_ratio('sale_amount', 'buyers', 2)} AS amount_per_buyer, "
        f"{sql_ratio('cancelled', 'orders', 4)} AS cancel_rate FROM g JOIN t USING (supplier_id)")


def supplier_trade_by_channel_sql(day=DEFAULT_DAY, span: str = "month") -> str:
    return (f"WITH f AS ({_facts_sql(day, span)}), t AS (SELECT supplier_id, sum(sale_amount) AS tot FROM f GROUP BY 1), "
            f"g AS (SELECT supplier_id, source, sum(sale_amount) AS sale_amount, count(DISTINCT customer_id) AS buyers, "
            f"count(DISTINCT order_id) AS orders, sum(quantity) AS units FROM f GROUP BY 1, 2) "
            f"SELECT g.supplier_id, source, sale_amount, buyers, orders, units, "
            f"{sql_ratio('sale_amount', 't.tot', 4)} AS share FROM g JOIN t USING (supplier_id)")


def supplier_product_ranking_sql(month: str = "2025-06") -> str:
    start, end = month_bounds(month)
    return (f"SELECT supplier_id, product_id, list_amount, units, CAST(row_number() OVER (PARTITION BY supplier_id "
            f"ORDER BY list_amount DESC, units DESC, product_id) AS INTEGER) AS rank FROM ("
            f"SELECT supplier_id, product_id, sum(list_amount) AS list_amount, sum(quantity) AS units FROM "
            f"(SELECT DISTINCT * FROM order_lines WHERE stage = 'shipped' AND NOT is_return "
            f"AND day BETWEEN {sql_date(start)} AND {sql_date(end)} AND supplier_id IS NOT NULL "
            f"AND product_id IN (SELECT product_id FROM products WHERE isbn IS NOT NULL)) GROUP BY 1, 2)")


def supplier_stockout_ranking_sql(month: str = "2025-06") -> str:
    start, end = month_bounds(month)
    rng = f"day BETWEEN {sql_date(start)} AND {sql_date(end)}"
    saleable = ("CASE WHEN storage_area IN ('2', '3', '003', '004') AND business_unit = '4' THEN physical_quantity "
                "WHEN storage_area IS NULL AND business_unit IN ('2', '3', '5') THEN coalesce(good_quantity, 0) "
                "ELSE 0 END")
    return (f"WITH s AS (SELECT warehouse_id, product_id, sum({saleable}) AS saleable FROM stock WHERE {rng} "
            f"GROUP BY 1, 2 HAVING sum({saleable}) <= 0), "
            f"o AS (SELECT supplier_id, warehouse_id, product_id, sum(quantity) AS units, "
            f"sum(list_amount) AS list_amount FROM (SELECT DISTINCT * FROM order_lines WHERE stage = 'shipped' "
            f"AND {rng}) GROUP BY 1, 2, 3) "
            f"SELECT o.supplier_id, o.warehouse_id, o.product_id, s.saleable, o.list_amount, o.units, "
            f"CAST(row_number() OVER (PARTITION BY o.supplier_id, o.warehouse_id ORDER BY o.list_amount DESC, "
            f"o.units DESC, o.product_id) AS INTEGER) AS rank FROM o JOIN s ON s.warehouse_id = o.warehouse_id "
            f"AND s.product_id = o.product_id")


SUPPLIER_TRADE_OVERVIEW_SQL = supplier_trade_overview_sql()
SUPPLIER_TRADE_BY_CHANNEL_SQL = supplier_trade_by_channel_sql()
SUPPLIER_PRODUCT_RANKING_SQL = supplier_product_ranking_sql()
SUPPLIER_STOCKOUT_RANKING_SQL = supplier_stockout_ranking_sql()
