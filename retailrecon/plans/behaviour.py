"""Behaviour tables: one page-view table from the site and mini-app logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import read_table


def visitor_customers(touches: DataFrame, lines: DataFrame) -> DataFrame:
    """Mini-app visitor id to customer, from touches tied to order lines (the smallest
    customer id when a visitor ordered for several)."""
    t = touches.filter(F.col("visitor_id").isNotNull() & (F.trim("visitor_id") != "")) \
        .select("visitor_id", "line_id").distinct()
    owners = lines.select("line_id", "customer_id").distinct()
    return t.join(owners, "line_id").groupBy("visitor_id").agg(F.min("customer_id").alias("customer_id"))


def unify_page_views(visits: DataFrame, mini_visits: DataFrame, touches: DataFrame, lines: DataFrame) -> DataFrame:
    """Own-site views and mini-app visits stacked into one table of identified views.

    Site views keep their customer; mini-app visits get the customer of their
    visitor id.  Anonymous rows are dropped, exact repeats are kept once, and an
    unknown product or supplier is -1 / '-1'.
    """
    site = visits.filter(F.col("customer_id").isNotNull()).select(
        "day", "ts", "customer_id", F.lit("site").alias("channel"),
        F.coalesce("product_id", F.lit(-1)).alias("product_id"),
        F.coalesce("supplier_id", F.lit("-1")).alias("supplier_id"), "device_id")
    mini = (mini_visits.join(visitor_customers(touches, lines), "visitor_id")
            .select("day", "ts", "customer_id", F.lit("mini").alias("channel"), F.lit(-1).cast("bigint").alias("product_id"),
                    F.lit("-1").alias("supplier_id"), "device_id"))
    return site.unionByName(mini).distinct()


def unify_page_views_job(spark, data_dir):
    return unify_page_views(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "mini_visits"),
                            read_table(spark, data_dir, "order_touches"), read_table(spark, data_dir, "order_lines"))


def campaign_followup_views(views: DataFrame, sends: DataFrame, reach_type: int = 2) -> DataFrame:
    """Page views made the day after a campaign reached a customer, one row per send.

    ``views``: day, customer_id, product_id, supplier_id (as from
    :func:`unify_page_views`).  ``sends``: day, customer_id, task_id, shop_id,
    supplier_id, product_id, reach_type.  Each send of ``reach_type`` is matched on
    customer to the views of the next day: all of them, those of the sent product
    and those of the sent supplier.  Sends whose customer viewed nothing that day
    are left out.  Views are counted per customer first, so a customer with many
    sends and many views never pairs them row by row.
    """
    known = views.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") > 0))
    # One aggregation of the views; the three counts below are rolled up from it, so
    # the view log is read once (the three branches share its exchange).
    per = (known.groupBy("customer_id", F.col("day").alias("view_day"), "product_id", "supplier_id")
           .agg(F.count("*").alias("n")))
    total = per.groupBy("customer_id", "view_day").agg(F.sum("n").alias("views"))
    by_product = per.groupBy("customer_id", "view_day", "product_id").agg(F.sum("n").alias("product_views"))
    by_supplier = per.groupBy("customer_id", "view_day", "supplier_id").agg(F.sum("n").alias("supplier_views"))
    s = (sends.filter(F.col("reach_type") == reach_type)
         .select(F.col("day").alias("send_day"), F.date_add("day", 1).alias("view_day"), "customer_id", "task_id",
                 "shop_id", "supplier_id", "product_id").distinct())
    keys = ["customer_id", "view_day"]
    return (s.join(total, keys)
            .join(by_product, [*keys, "product_id"], "left")
            .join(by_supplier, [*keys, "supplier_id"], "left")
            .select("send_day", "view_day", "customer_id", "task_id", "shop_id", "supplier_id", "product_id",
                    "views", F.coalesce("product_views", F.lit(0)).alias("product_views"),
                    F.coalesce("supplier_views", F.lit(0)).alias("supplier_views")))


def wishlist_detail(wishes: DataFrame, products: DataFrame) -> DataFrame:
    """Wish-list entries per day, customer, product and shop, with the product's brand,
    category and supplier.  Rows are counted before the catalogue join, which is one
    to one on the product id."""
    counts = (wishes.filter(F.col("customer_id").isNotNull())
              .groupBy("day", "customer_id", "product_id", "shop_id").agg(F.count("*").alias("wishes")))
    attrs = products.select("product_id", "brand", "category_path", "supplier_id")
    return (counts.join(attrs, "product_id", "left")
            .select("day", "customer_id", "product_id", "shop_id", "brand", "category_path", "supplier_id",
                    "wishes"))


def wishlist_detail_job(spark, data_dir):
    """Wish-list counts over the whole table; rows logged twice count once."""
    return wishlist_detail(read_table(spark, data_dir, "wishes").dropDuplicates(), read_table(spark, data_dir, "products"))
