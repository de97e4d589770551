"""Customer reports and audiences: lifecycle stages, net book purchases, reading
profiles, book totals, favourite categories, one-sided buyers and audience
selection with member lists.

Per-customer results come from one grouped pass over the lines (partial
aggregation before the shuffle); top-k per customer uses ``row_number`` with a
bound, which Spark turns into a group limit applied before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import category_ancestor
from ..functions.dates import add_months, as_date, day_between
from ..operators.relational import resolve_identity
from ..tables import distinct_rows, read_table
from .common import not_return, sales_of, stage_is

DEFAULT_DAY = "2025-12-31"
BOOK_ROOT = "01."


def customer_lifecycle(lines: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Lifecycle stage of every customer from paid orders in the 24 months to ``day``.

    No order: prospect; one: growing; several: mature when the last is at most
    90 days old, dormant up to 180 days, churned beyond.
    """
    d = as_date(day)
    lo = add_months(d, -24)
    in_window = sales_of("paid") & (F.col("day") > F.lit(lo)) & (F.col("day") <= F.lit(d))
    per = lines.groupBy("customer_id").agg(
        F.countDistinct(F.when(in_window, F.col("order_id"))).alias("orders"),
        F.max(F.when(in_window, F.col("day"))).alias("last_day"))
    gap = F.datediff(F.lit(d), F.col("last_day"))
    stage = (F.when(F.col("orders") == 0, F.lit("prospect"))
             .when(F.col("orders") == 1, F.lit("growing"))
             .when(gap <= 90, F.lit("mature"))
             .when(gap <= 180, F.lit("dormant"))
             .otherwise(F.lit("churned")))
    return per.select("customer_id", "orders", "last_day", stage.alias("stage"))


def net_purchases(lines: DataFrame, day=DEFAULT_DAY, root: str = BOOK_ROOT) -> DataFrame:
    """Net book units per customer and product: created lines less cancelled parcels,
    plus signed return rows; positive totals only."""
    d = as_date(day)
    upto = (F.col("day") <= F.lit(d)) & F.col("category_path").startswith(root)
    created = lines.filter(stage_is("created") & upto)
    cancelled = lines.filter(stage_is("cancelled") & (F.col("day") <= F.lit(d))).select("parcel_id")
    kept = created.join(cancelled, "parcel_id", "left_anti")
    returns = lines.filter(stage_is("shipped") & F.col("is_return") & upto)
    rows = distinct_rows(kept.unionByName(returns))
    return (rows.groupBy("customer_id", "product_id")
            .agg(F.sum("quantity").alias("net_units"), F.max("day").alias("last_day"))
            .filter(F.col("net_units") > 0))


# Assumed words per unit when a book's length is unknown: children's books
# (category 01.04) and all others.
CHILDREN_PREFIX = "01.04."
CHILDREN_WORDS = 50000
DEFAULT_WORDS = 150000


def customer_reading_profile(purchases: DataFrame, products: DataFrame, recent_n: int = 200) -> DataFrame:
    """Units, titles, most recent products, top three level-2 categories and words read
    (in units of 10,000, truncated) per customer."""
    prod = products.select("product_id", "category_path", "word_count")
    # Three aggregations read these rows; checkpointing them (to the session's
    # checkpoint folder) computes the purchases once and cuts the lineage.
    rows = purchases.join(prod, "product_id", "left").checkpoint()
    words = F.coalesce(F.col("word_count"),
                       F.when(F.col("category_path").startswith(CHILDREN_PREFIX), F.lit(CHILDREN_WORDS))
                       .otherwise(F.lit(DEFAULT_WORDS)))
    totals = rows.groupBy("customer_id").agg(
        F.sum("net_units").alias("units"), F.count("*").alias("titles"),
        F.floor(F.sum(F.col("net_units") * words) / 10000).cast("bigint").alias("words_10k"))
    w_recent = Window.partitionBy("customer_id").orderBy(F.desc("last_day"), F.desc("product_id"))
    recent = (rows.withColumn("_r", F.row_number().over(w_recent)).filter(F.col("_r") <= recent_n)
              .groupBy("customer_id")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", "product_id"))),
                               lambda s: s["product_id"]).alias("recent")))
    cats = (rows.filter(F.col("category_path").isNotNull())
            .withColumn("category", category_ancestor("category_path", 2))
            .groupBy("customer_id", "category").agg(F.sum("net_units").alias("u")))
    w_cat = Window.partitionBy("customer_id").orderBy(F.desc("u"), "category")
    top = (cats.withColumn("_r", F.row_number().over(w_cat)).filter(F.col("_r") <= 3)
           .groupBy("customer_id")
           .agg(*[F.max(F.when(F.col("_r") == i, F.col("category"))).alias(f"cat{i}") for i in (1, 2, 3)]))
    return (totals.join(recent, "customer_id", "left").join(top, "customer_id", "left")
            .select("customer_id", F.col("units").cast("bigint").alias("units"),
                    F.col("titles").cast("bigint").alias("titles"), "recent", "cat1", "cat2", "cat3",
                    "words_10k"))


def customer_book_totals(lines: DataFrame, day=DEFAULT_DAY, links: DataFrame | None = None,
                         root: str = BOOK_ROOT) -> DataFrame:
    """Lifetime and year-to-date paid book units per main account, less cancelled parcels.

    ``links`` maps customers to their main accounts; without it every customer is its
    own main account.
    """
    d = as_date(day)
    year_start = dt.date(d.year, 1, 1)
    paid = lines.filter(sales_of("paid") & (F.col("day") <= F.lit(d)) & F.col("category_path").startswith(root))
    cancelled = lines.filter(stage_is("cancelled") & (F.col("day") <= F.lit(d))).select("parcel_id")
    rows = distinct_rows(paid).join(cancelled, "parcel_id", "left_anti")
    if links is not None:
        rows = resolve_identity(rows, links)
    return rows.groupBy(F.col("customer_id").alias("main_customer_id")).agg(
        F.sum("quantity").alias("lifetime_units"),
        F.coalesce(F.sum(F.when(F.col("day") >= F.lit(year_start), F.col("quantity"))), F.lit(0))
        .alias("ytd_units"))


def pivot_top_categories(lines: DataFrame) -> DataFrame:
    """Each customer's three level-2 categories with most created units, side by side."""
    rows = distinct_rows(lines.filter(stage_is("created") & F.col("category_path").isNotNull()))
    per = (rows.withColumn("category", category_ancestor("category_path", 2))
           .groupBy("customer_id", "category").agg(F.sum("quantity").alias("units")))
    w = Window.partitionBy("customer_id").orderBy(F.desc("units"), "category")
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 3)
    pivoted = ranked.groupBy("customer_id").pivot("rank", [1, 2, 3]).agg(F.first("category"))
    return pivoted.select("customer_id", F.col("1").alias("first"), F.col("2").alias("second"),
                          F.col("3").alias("third"))


def set_difference_buyers(lines: DataFrame) -> DataFrame:
    """Customers with created rows but no paid rows, and the reverse, in one grouped pass."""
    flags = (lines.filter(F.col("stage").isin("created", "paid"))
             .groupBy("customer_id")
             .agg(F.max(stage_is("created")).alias("c"), F.max(stage_is("paid")).alias("p")))
    return (flags.filter(F.col("c") != F.col("p"))
            .select("customer_id", F.when(F.col("c"), F.lit("created_only")).otherwise(F.lit("paid_only"))
                    .alias("side")))


# ----------------------------------------------------------------------------- audiences

def audience_condition(lines: DataFrame, day=DEFAULT_DAY, window_days: int = 90,
                       category_prefix: str = BOOK_ROOT, threshold: int = 2) -> DataFrame:
    """Customers with at least ``threshold`` distinct paid orders in a category over the
    trailing window ending on ``day``."""
    d = as_date(day)
    start = d - dt.timedelta(days=window_days - 1)
    rows = lines.filter(sales_of("paid") & day_between("day", start, d)
                        & F.col("category_path").startswith(category_prefix))
    return (rows.groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders"))
            .filter(F.col("orders") >= threshold))


def audience_combine(lines: DataFrame, day=DEFAULT_DAY, window_days: int = 30) -> DataFrame:
    """(Created in the window AND NOT paid in it) OR the book-buyer condition.

    Each condition is one flag per customer from a grouped pass; the boolean
    combination is then a filter, and the union of the two groups is resolved
    per customer with 'unpaid' taking precedence.
    """
    d = as_date(day)
    start = d - dt.timedelta(days=window_days - 1)
    created, paid = stage_is("created"), sales_of("paid")
    flags = (lines.filter(day_between("day", start, d) & (created | paid))
             .groupBy("customer_id").agg(F.max(created).alias("a"), F.max(paid).alias("b")))
    unpaid = flags.filter(F.col("a") & ~F.col("b")).select("customer_id", F.lit("unpaid").alias("reason"))
    books = audience_condition(lines, d).select("customer_id", F.lit("books").alias("reason"))
    return unpaid.unionByName(books).groupBy("customer_id").agg(F.max("reason").alias("reason"))


def audience_members(audience: DataFrame, lines: DataFrame) -> DataFrame:
    """Member list with each member's latest order-line day and the audience size.

    The size is a scalar subquery, evaluated once and inlined, so no row is
    moved to a single partition to count them.
    """
    last = lines.groupBy("customer_id").agg(F.max("day").alias("last_day"))
    members = audience.select("customer_id").distinct()
    size = members.agg(F.count("*")).scalar()
    return (members.join(last, "customer_id", "left")
            .select("customer_id", "last_day", size.cast("bigint").alias("size")))


# ------------------------------------------------------------------------------- jobs

def _lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


def customer_lifecycle_job(spark, data_dir, day=DEFAULT_DAY):
    return customer_lifecycle(_lines(spark, data_dir), day)


def net_purchases_job(spark, data_dir, day=DEFAULT_DAY):
    return net_purchases(_lines(spark, data_dir), day)


def customer_reading_profile_job(spark, data_dir, day=DEFAULT_DAY):
    return customer_reading_profile(net_purchases(_lines(spark, data_dir), day),
                                    read_table(spark, data_dir, "products"))


def customer_book_totals_job(spark, data_dir, day=DEFAULT_DAY):
    return customer_book_totals(_lines(spark, data_dir), day, read_table(spark, data_dir, "account_links"))


def pivot_top_categories_job(spark, data_dir):
    return pivot_top_categories(_lines(spark, data_dir))


def set_difference_buyers_job(spark, data_dir):
    return set_difference_buyers(_lines(spark, data_dir))


def audience_condition_job(spark, data_dir, day=DEFAULT_DAY):
    return audience_condition(_lines(spark, data_dir), day)


def audience_combine_job(spark, data_dir, day=DEFAULT_DAY):
    return audience_combine(_lines(spark, data_dir), day)


def audience_members_job(spark, data_dir, day=DEFAULT_DAY):
    lines = _lines(spark, data_dir)
    return audience_members(audience_combine(lines, day), lines)


# --------------------------------------------------------------------- cross-check SQL

from ..functions.sqltext import sql_date


def customer_lifecycle_sql(day=DEFAULT_DAY) -> str:
    d = as_date(day)
    lo = add_months(d, -24)
    w = f"stage = 'paid' AND NOT is_return AND day > {sql_date(lo)} AND day <= {sql_date(d)}"
    return (f"SELECT customer_id, orders, last_day, CASE WHEN orders = 0 THEN 'prospect' "
            f"WHEN orders = 1 THEN 'growing' WHEN {sql_date(d)} - last_day <= 90 THEN 'mature' "
            f"WHEN {sql_date(d)} - last_day <= 180 THEN 'dormant' ELSE 'churned' END AS stage FROM ("
            f"SELECT c.customer_id, count(DISTINCT w.order_id) AS orders, max(w.day) AS last_day FROM "
            f"(SELECT DISTINCT customer_id FROM order_lines) c LEFT JOIN (SELECT * FROM order_lines WHERE {w}) w "
            f"USING (customer_id) GROUP BY 1)")


def net_purchases_sql(day=DEFAULT_DAY) -> str:
    d = sql_date(day)
    return (f"SELECT customer_id, product_id, sum(quantity) AS net_units, max(day) AS last_day FROM ("
            f"SELECT DISTINCT * FROM (SELECT * FROM order_lines WHERE stage = 'created' AND day <= {d} "
            f"AND starts_with(category_path, '01.') AND parcel_id NOT IN (SELECT parcel_id FROM order_lines "
            f"WHERE stage = 'cancelled' AND day <= {d} AND parcel_id IS NOT NULL) "
            f"UNION ALL SELECT * FROM order_lines WHERE stage = 'shipped' AND is_return AND day <= {d} "
            f"AND starts_with(category_path, '01.'))) GROUP BY 1, 2 HAVING sum(quantity) > 0")


def customer_reading_profile_sql(day=DEFAULT_DAY) -> str:
    return (
        f"WITH np AS ({net_purchases_sql(day)}), "
        f"r AS (SELECT np.*, p.category_path, p.word_count FROM np LEFT JOIN products p USING (product_id)), "
        f"t AS (SELECT customer_id, sum(net_units) AS units, count(*) AS titles, "
        f"CAST(floor(sum(net_units * coalesce(word_count, CASE WHEN starts_with(category_path, '01.04.') "
        f"THEN 50000 ELSE 150000 END)) / 10000) AS BIGINT) AS words_10k, "
        f"list(product_id ORDER BY last_day DESC, product_id DESC) AS all_recent FROM r GROUP BY 1), "
        f"c AS (SELECT customer_id, cat, row_number() OVER (PARTITION BY customer_id ORDER BY u DESC, cat) AS k "
        f"FROM (SELECT customer_id, substr(category_path, 1, 5) || '.00.00.00.00' AS cat, sum(net_units) AS u "
        f"FROM r WHERE category_path IS NOT NULL GROUP BY 1, 2)) "
        f"SELECT t.customer_id, t.units, t.titles, all_recent[1:200] AS recent, "
        f"max(CASE WHEN k = 1 THEN cat END) AS cat1, max(CASE WHEN k = 2 THEN cat END) AS cat2, "
        f"max(CASE WHEN k = 3 THEN cat END) AS cat3, t.words_10k FROM t LEFT JOIN c USING (customer_id) "
        f"GROUP BY t.customer_id, t.units, t.titles, all_recent, t.words_10k")


PIVOT_TOP_CATEGORIES_SQL = (
    "SELECT customer_id, max(CASE WHEN k = 1 THEN cat END) AS first, max(CASE WHEN k = 2 THEN cat END) AS second, "
    "max(CASE WHEN k = 3 THEN cat END) AS third FROM (SELECT customer_id, cat, row_number() OVER "
    "(PARTITION BY customer_id ORDER BY u DESC, cat) AS k FROM (SELECT customer_id, "
    "substr(category_path, 1, 5) || '.00.00.00.00' AS cat, sum(quantity) AS u FROM (SELECT DISTINCT * FROM "
    "order_lines WHERE stage = 'created' AND category_path IS NOT NULL) GROUP BY 1, 2)) GROUP BY customer_id")

SET_DIFFERENCE_BUYERS_SQL = (
    "(SELECT customer_id, 'created_only' AS side FROM order_lines WHERE stage = 'created' "
    "EXCEPT SELECT customer_id, 'created_only' FROM order_lines WHERE stage = 'paid') UNION ALL "
    "(SELECT customer_id, 'paid_only' FROM order_lines WHERE stage = 'paid' "
    "EXCEPT SELECT customer_id, 'paid_only' FROM order_lines WHERE stage = 'created')")


def audience_condition_sql(day=DEFAULT_DAY) -> str:
    d = as_date(day)
    return (f"SELECT customer_id, count(DISTINCT order_id) AS orders FROM order_lines WHERE stage = 'paid' "
            f"AND NOT is_return AND day BETWEEN {sql_date(d - dt.timedelta(days=89))} AND {sql_date(d)} "
            f"AND starts_with(category_path, '01.') GROUP BY 1 HAVING count(DISTINCT order_id) >= 2")


def audience_combine_sql(day=DEFAULT_DAY) -> str:
    d = as_date(day)
    rng = f"day BETWEEN {sql_date(d - dt.timedelta(days=29))} AND {sql_date(d)}"
    return (f"WITH a AS (SELECT DISTINCT customer_id FROM order_lines WHERE stage = 'created' AND {rng}), "
            f"b AS (SELECT DISTINCT customer_id FROM order_lines WHERE stage = 'paid' AND NOT is_return AND {rng}), "
            f"c AS ({audience_condition_sql(d)}), "
            f"u AS (SELECT customer_id FROM a EXCEPT SELECT customer_id FROM b) "
            f"SELECT customer_id, 'unpaid' AS reason FROM u UNION ALL "
            f"SELECT customer_id, 'books' FROM c WHERE customer_id NOT IN (SELECT customer_id FROM u)")


def audience_members_sql(day=DEFAULT_DAY) -> str:
    return (f"WITH m AS ({audience_combine_sql(day)}) SELECT m.customer_id, "
            f"(SELECT max(day) FROM order_lines o WHERE o.customer_id = m.customer_id) AS last_day, "
            f"(SELECT count(*) FROM m) AS size FROM m")


CUSTOMER_LIFECYCLE_SQL = customer_lifecycle_sql()
NET_PURCHASES_SQL = net_purchases_sql()
CUSTOMER_READING_PROFILE_SQL = customer_reading_profile_sql()
AUDIENCE_CONDITION_SQL = audience_condition_sql()
AUDIENCE_COMBINE_SQL = audience_combine_sql()
AUDIENCE_MEMBERS_SQL = audience_members_sql()


def risky_device_customers(lines: DataFrame) -> DataFrame:
    """Customers who used a device that appears on a line flagged as risky, with the
    number of such devices.

    Both sides are reduced to distinct (device, customer) pairs and distinct
    flagged devices before the join, so a hot device costs one row, not its lines.
    """
    pairs = (lines.filter(F.col("device_id").isNotNull())
             .select("device_id", "customer_id").distinct())
    flagged = lines.filter(F.coalesce(F.col("is_risky"), F.lit(False))).select("device_id").distinct()
    return (pairs.join(flagged, "device_id", "left_semi")
            .groupBy("customer_id").agg(F.count("*").alias("risky_devices")))


def risky_device_customers_job(spark, data_dir):
    return risky_device_customers(_lines(spark, data_dir))
