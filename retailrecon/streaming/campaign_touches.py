"""Product views and wishes with the campaign send that came before them, as all three streams arrive.

Events and sends meet in an interval join of two streams: each side waits in the state store
until the watermark says that no partner can come any more, so it doesn't matter which arrives first.
Matches and enriched events are appended to two tables by exactly-once file sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..tables import read_table, table_path
from .files import read_file_stream

TARGET = ["customer_id", "supplier_id", "shop_id"]


def product_events(visits: DataFrame, wishes: DataFrame, products: DataFrame) -> DataFrame:
    """Product views of known customers and wishes, with the product's supplier and shop."""
    columns = ["ts", "customer_id", "product_id"]
    views = visits.filter("customer_id is not null").select(F.lit("view").alias("event"), *columns)
    events = views.unionByName(wishes.select(F.lit("wish").alias("event"), *columns)).filter("product_id is not null")
    return events.join(products.select("product_id", "supplier_id", "shop_id"), "product_id", "left").select("event", *columns, "supplier_id", "shop_id")


def campaign_matches(events: DataFrame, sends: DataFrame, days: int, lateness: str) -> DataFrame:
    """Every send to an event's customer for its supplier and shop, earlier by at most ``days``.

    Works on streams and tables.  On streams, a row that arrives more than ``lateness`` behind the
    latest one may find its partners gone.
    """
    e = events.filter("supplier_id is not null").select(*TARGET, "ts", F.col("ts").cast("timestamp").alias("event_time"))
    s = sends.select(*[F.col(c).alias(f"sent_{c}") for c in TARGET], F.col("ts").alias("sent_at"), F.col("ts").cast("timestamp").alias("send_time"))
    same = [F.col(c) == F.col(f"sent_{c}") for c in TARGET]
    within = (F.col("send_time") < F.col("event_time")) & (F.col("send_time") >= F.col("event_time") - F.expr(f"INTERVAL {days} DAYS"))
    return (e.withWatermark("event_time", lateness).join(s.withWatermark("send_time", lateness), [*same, within])
            .select(*TARGET, "ts", "sent_at"))


def with_latest_send(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Every event once, with the latest send that matches it."""
    latest = matches.groupBy(*TARGET, "ts").agg(F.max("sent_at").alias("sent_at"))
    return (events.join(latest, [*TARGET, "ts"], "left")
            .select("event", "ts", "customer_id", "product_id", "supplier_id", "shop_id", "sent_at"))


def stream_campaign_touches(visits: DataFrame, wishes: DataFrame, sends: DataFrame, products: DataFrame, table: str, checkpoint: str,
                            days: int = 30, lateness: str = "3 days") -> DataFrame:
    """Process the files present in the streams ``visits``, ``wishes`` and ``sends`` (``ts``,
    ``customer_id``, ``supplier_id``, ``shop_id``), going on from ``checkpoint``, and return all events so far.

    A send that arrives after its event still counts.  A restart neither loses nor repeats events.
    """
    events = product_events(visits, wishes, products)
    found = {"events": events, "matches": campaign_matches(events, sends, days, lateness)}
    running = [df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True)
               .start(f"{table}/{name}") for name, df in found.items()]
    for query in running:
        query.awaitTermination()
    return with_latest_send(*[events.sparkSession.read.schema(df.schema).parquet(f"{table}/{name}") for name, df in found.items()])


def cart_sends(carts: DataFrame, products: DataFrame) -> DataFrame:
    """A send for each product put in a cart, to its customer and for the product's supplier and shop."""
    return (carts.select("ts", "customer_id", "product_id").join(products.select("product_id", "supplier_id", "shop_id"), "product_id")
            .select("ts", *TARGET))


def stream_campaign_touches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts stand in for campaign sends.  The files hold years of rows in no order, so state is kept for as long."""
    products, base = read_table(spark, data_dir, "products"), work_path(spark, "campaign_touches")
    visits, wishes, carts = (read_file_stream(spark, table_path(data_dir, t), read_table(spark, data_dir, t).schema) for t in ("visits", "wishes", "carts"))
    return stream_campaign_touches(visits, wishes, cart_sends(carts, products), products, f"{base}/table", f"{base}/checkpoint", lateness="1000 days")


CAMPAIGN_TOUCHES_SQL = """
WITH s AS (SELECT DISTINCT c.ts AS sent, c.customer_id, supplier_id, p.shop_id FROM carts c JOIN products p USING (product_id)),
     e AS (SELECT 'view' AS event, ts, customer_id, product_id FROM visits WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
           UNION ALL SELECT 'wish', ts, customer_id, product_id FROM wishes WHERE product_id IS NOT NULL),
     k AS (SELECT e.*, supplier_id, shop_id FROM e LEFT JOIN products USING (product_id)),
     m AS (SELECT k.customer_id, k.supplier_id, k.shop_id, ts, max(sent) AS sent_at FROM (SELECT DISTINCT customer_id, supplier_id, shop_id, ts FROM k) k
           JOIN s ON s.customer_id = k.customer_id AND s.supplier_id = k.supplier_id AND s.shop_id = k.shop_id
           AND sent < ts AND sent >= ts - INTERVAL 30 DAY GROUP BY ALL)
SELECT event, ts, customer_id, product_id, supplier_id, shop_id, sent_at FROM k LEFT JOIN m USING (customer_id, supplier_id, shop_id, ts)"""
