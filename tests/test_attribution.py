"""Channel attribution against DuckDB statements and worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailrecon.plans import attribution as a
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql


def test_tracking_ids_and_visits(spark, data_dir):
    visits = read_table(spark, data_dir, "mini_visits")
    channels = read_table(spark, data_dir, "channels")
    assert_matches_sql(a.parse_tracking_ids(visits), a.PARSE_TRACKING_IDS_SQL, data_dir)
    assert_matches_sql(a.attribute_visits(visits, channels), a.ATTRIBUTE_VISITS_SQL, data_dir)


def test_order_attribution(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    touches = read_table(spark, data_dir, "order_touches")
    assert_matches_sql(a.attribute_created_orders(lines, touches), a.ATTRIBUTE_CREATED_ORDERS_SQL, data_dir)
    assert_matches_sql(a.attribute_paid_orders(lines, touches), a.ATTRIBUTE_PAID_ORDERS_SQL, data_dir)
    assert_matches_sql(a.attribute_shipped_orders(lines, touches), a.ATTRIBUTE_SHIPPED_ORDERS_SQL, data_dir)


def test_channel_funnel(spark, data_dir):
    out = a.channel_funnel(read_table(spark, data_dir, "mini_visits"), read_table(spark, data_dir, "channels"),
                           read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "order_touches"))
    assert_matches_sql(out, a.CHANNEL_FUNNEL_SQL, data_dir)


def test_worked_cases(spark):
    # Made-up URLs and rules.
    visits = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 9), "v1", "/home?unionid=P-77m-5&x=1", '{"scene": 1007}'),
         (2, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 8), "v1", "/x?ch=p-7-1-9|s=1", '{"scene": "1007"}'),
         (3, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 8), "v1", "/x?ch=p-7-10", "{bad"),
         (4, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 7), " ", "ch=p-7-1", None),
         (5, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 7), None, "/Pages/Shop/a?z=1", "null")],
        "visit_id long, day date, ts timestamp_ntz, visitor_id string, url string, launch_json string")
    rules = spark.createDataFrame(
        [("p-7", 5, False, "a", None, None, None, None), ("P-7-1", 3, False, "b", None, None, None, None),
         ("p-7-1", 1, False, "c", None, None, None, None), ("/pages/shop", 1, True, "d", None, None, None, None),
         ("/pages", 1, True, "e", None, None, None, None)],
        "match_key string, priority int, is_referral boolean, channel1 string, channel2 string, channel3 string, "
        "channel4 string, channel5 string")
    parsed = {r.visit_id: r for r in a.parse_tracking_ids(visits).collect()}
    assert (parsed[1].tracking_id, parsed[1].affiliate_id, parsed[1].scene) == ("p-77m-5", "77", 1007)
    assert parsed[2].scene is None and parsed[3].scene is None and parsed[5].scene is None
    assert parsed[4].tracking_id is None
    got = {r.visit_id: (r.channel1, r.is_first) for r in a.attribute_visits(visits, rules).collect()}
    assert got == {1: ("organic", False), 2: ("c", True), 3: ("a", False), 4: ("organic", False), 5: ("d", False)}


def test_longest_matching_key_wins(spark):
    """Nested keys, ties and ids without a rule against a search of every rule."""
    # Made-up URLs and rules.
    urls = [u for a in ("/a", "/A/b", "/a/b-c/d", "/b", "") for u in (a, f"{a}?ch=X-1", f"{a}?ch=x-1-2-3|s=1", f"{a}?unionid=x-1-2&k=1", f"{a}?ch=x--1-")] + [None]
    keys = ["/a", "/a/b", "/A/B", "/a/b-c", "/a/b-c/d?", "x", "x-1", "x-1-2", "X-1-2", "x-", "x--1", "", None, "/a?ch=x-1-2-3|s=1"]
    day = dt.date(2025, 1, 1)
    visits = spark.createDataFrame([(i, day, dt.datetime(2025, 1, 1), None, u) for i, u in enumerate(urls)],
                                   "visit_id long, day date, ts timestamp_ntz, visitor_id string, url string")
    rules = [(k, -i, f"c{i}", *[None] * 4) for i, k in enumerate(keys)]
    channels = spark.createDataFrame(rules, f"match_key string, priority int, {', '.join(f'{c} string' for c in a.CHANNELS)}")

    def best(url, tid):
        tokens = (tid or "").split("-")
        shorter = ["-".join(tokens[:n]) for n in range(2, len(tokens))]
        low = [(k.lower(), p, c) for k, p, c, *_ in rules if k]
        found = ([(1, 0, p, c) for k, p, c in low if k == tid] + [(2, -len(k), p, c) for k, p, c in low if k in shorter]
                 + [(3, -len(k), p, c) for k, p, c in low if (url or "").lower().startswith(k)])
        return min(found)[3] if found else "organic"

    got = a.attribute_visits(visits, channels).collect()
    assert len(got) == len(urls)
    assert {r.visit_id: r.channel1 for r in got} == {r.visit_id: best(urls[r.visit_id], r.tracking_id) for r in got}
    assert len({r.channel1 for r in got}) > 6
    assert {r.channel1 for r in a.attribute_visits(visits, channels.limit(0)).collect()} == {"organic"}


def test_touch_outside_window_is_organic(spark):
    # Made-up order line and touches: one touch too old, one in the window.
    lines = spark.createDataFrame(
        [("paid", dt.date(2025, 3, 31), "L1", 10, 100, 1, 3, False, "5.00")],
        "stage string, day date, line_id string, order_id long, customer_id long, source int, platform int, "
        "is_return boolean, cash_paid string").withColumn("cash_paid", F.col("cash_paid").cast("decimal(18,2)"))
    touches = spark.createDataFrame(
        [(dt.date(2025, 1, 30), dt.datetime(2025, 1, 30), "L1", 1, "old"),
         (dt.date(2025, 1, 31), dt.datetime(2025, 1, 31), "L1", 1, "new")],
        "day date, ts timestamp_ntz, line_id string, parcel_id long, channel1 string")
    for c in ("channel2", "channel3", "channel4", "channel5"):
        touches = touches.withColumn(c, F.lit(None).cast("string"))
    got = a.attribute_paid_orders(lines, touches).collect()
    assert [r.channel1 for r in got] == ["new"]
    got = a.attribute_paid_orders(lines, touches.filter("channel1 = 'old'")).collect()
    assert [r.channel1 for r in got] == ["organic"]


def test_tracking_id_rule_order(spark):
    from retailrecon.plans.attribution import channel_of_tracking_id
    channels = spark.createDataFrame([
        ("p-1-2-3", 5, "exact"), ("p-1-2", 1, "prefix3"), ("p-1", 1, "prefix2"),
        ("P-9-9", 4, "late"), ("p-9-9", 2, "early"),          # one key twice: lowest priority wins
    ], "match_key string, priority int, channel1 string").selectExpr(
        "match_key", "priority", "channel1", "false AS is_referral",
        *[f"CAST(NULL AS STRING) AS channel{i}" for i in range(2, 6)])
    df = spark.createDataFrame([
        (1, "P-1-2-3"), (2, "p-1-2-3-4"), (3, "p-1-7"), (4, "p-9-9-1"), (5, None), (6, "q-1-2"), (7, "p-1"),
    ], "id int, tracking_id string")
    got = {r.id: r.channel1 for r in channel_of_tracking_id(df, channels, ["id"]).collect()}
    # An exact id beats any prefix; prefixes need two tokens and fewer than all of them.
    assert got == {1: "exact", 2: "exact", 3: "prefix2", 4: "early", 5: None, 6: None, 7: "prefix2"}
