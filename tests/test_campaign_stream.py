"""Campaign sends joined to views and wishes while all of them arrive."""

import datetime as dt

from retailrecon.streaming import campaign_touches as ct
from retailrecon.streaming.files import read_file_stream
from retailrecon.tables import read_table
from tests.conftest import data_dirs
from tests.helpers import assert_matches_sql, assert_same_rows


def test_touches_equal_sql_after_restart(spark, scratch):
    """Files arrive in two halves, in no order of time; the second run goes on from the first."""
    data_dir = data_dirs()[-1]
    products = read_table(spark, data_dir, "products")
    tables = {t: read_table(spark, data_dir, t) for t in ("visits", "wishes", "carts")}
    halves = {t: df.randomSplit([0.5, 0.5], seed=4) for t, df in tables.items()}
    for i in range(2):
        for t, parts in halves.items():
            parts[i].write.mode("append").parquet(f"{scratch}/{t}")
        streams = {t: read_file_stream(spark, f"{scratch}/{t}", df.schema) for t, df in tables.items()}
        found = ct.stream_campaign_touches(streams["visits"], streams["wishes"], ct.cart_sends(streams["carts"], products), products,
                                           f"{scratch}/table", f"{scratch}/checkpoint", lateness="1000 days")
    assert_matches_sql(found, ct.CAMPAIGN_TOUCHES_SQL, data_dir)
    assert found.filter("sent_at is not null").count() > 0


def test_sends_that_come_late_or_never(spark, scratch):
    # Made-up events on consecutive days, and sends that arrive one file after them.
    products = spark.createDataFrame([(1, "S1", 0), (2, None, 0)], "product_id long, supplier_id string, shop_id long")

    def at(day, hour=0):
        return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, hours=hour)

    columns = {"visits": "ts timestamp_ntz, customer_id long, product_id long", "wishes": "ts timestamp_ntz, customer_id long, product_id long",
               "sends": "ts timestamp_ntz, customer_id long, supplier_id string, shop_id long"}
    first = {"visits": [(at(40), 7, 1), (at(40), 7, 1), (at(40), 8, 1), (at(40), None, 1), (at(40), 7, 2), (at(40), 7, 9)], "wishes": [(at(41), 7, 1)], "sends": []}
    second = {"visits": [], "wishes": [(at(42), 7, None)], "sends": [(at(10), 7, "S1", 0), (at(9, 23), 8, "S1", 0), (at(40), 7, "S1", 0), (at(39), 7, "S2", 0)]}
    for rows in (first, second):
        for t, values in rows.items():
            spark.createDataFrame(values, columns[t]).coalesce(1).write.mode("append").parquet(f"{scratch}/{t}")
        streams = [read_file_stream(spark, f"{scratch}/{t}", columns[t]) for t in columns]
        found = ct.stream_campaign_touches(*streams, products, f"{scratch}/table", f"{scratch}/checkpoint", lateness="60 days")
    assert_same_rows(found.select("event", "customer_id", "product_id", "sent_at").collect(), [
        ("view", 7, 1, at(10)), ("view", 7, 1, at(10)), ("view", 8, 1, None), ("view", 7, 2, None), ("view", 7, 9, None), ("wish", 7, 1, at(40))])
