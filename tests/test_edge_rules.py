"""Worked cases for rules at the edges: late loads, broken markup, own words, circles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailrecon.functions.dates import comparison_periods
from retailrecon.operators.diff import diff_nested, diff_tolerant
from retailrecon.plans import attribution, customers, merchandising, pages, sales, search
from retailrecon.sources.ingest import ingest_order_lines
from retailrecon.sources.scans import scan_stanza_dump, scan_stanza_lists
from retailrecon.tables import read_table

from .helpers import assert_matches_sql

D = dt.date


def test_stanza_ids_of_any_length(spark, scratch):
    with open(f"{scratch}/dump.txt", "w") as f:
        f.write("ic_key\t58.01\ndoc_info\t123 12345678901 22\n")
    assert [tuple(r) for r in scan_stanza_dump(spark, scratch).orderBy("position").collect()] == [
        ("58.01", 1, 123), ("58.01", 2, 12345678901)]


def test_late_rows_join_the_day_they_belong_to(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "order_lines").filter("stage = 'paid' AND day BETWEEN '2025-04-01' AND '2025-04-03'")
    late = (F.col("day") == "2025-04-02") & (F.pmod("order_id", F.lit(7)) == 0)
    everything = ingest_order_lines(lines, f"{scratch}/once", f"{scratch}/q1")
    ingest_order_lines(lines.filter(~late), f"{scratch}/twice", f"{scratch}/q2")
    again = ingest_order_lines(lines.filter(late), f"{scratch}/twice", f"{scratch}/q2")
    assert {r.day for r in again.select("day").distinct().collect()} <= {D(2025, 4, 2)}
    table = spark.read.schema(lines.schema).parquet(f"{scratch}/twice")
    assert table.count() == everything.count()
    assert table.select(lines.columns).exceptAll(everything).isEmpty()


@pytest.mark.parametrize("html,text,link", [
    ("<article>a<div><nav><a href='x'>n</a></div>b</article>c<a href='no'>", "anb", "http://h/a/x"),
    ("<div><article>a</div>b", "a", None),
    ("<article/>a<br/>b</article>c", "ab", None),
    ("</article><article>a<![foo[ b>c<![CDATA[d]]>e", "ace", None),
    ("<nav><a href='?p=2'></a></nav>", None, "http://h/a/?p=2"),
    ("<nav><a href='http://[bad'></a></nav>", None, "http://[bad"),
    ("<article>a</article><article>b</article>", "a", None),
])
def test_broken_markup_reads_as_in_a_browser(html, text, link):
    assert pages.parse_page("http://h/a/b.html?q=1", html) == (text, link)


def test_clicks_count_under_their_own_word(spark):
    ts = dt.datetime(2025, 6, 30, 9)
    rows = [(4311, "A", 1, 2, "r", "d", None, None, None), (4201, "a ", 9, 9, "r", "d", None, None, None),
            (4201, "b", 9, 9, "r", "d", None, None, None), (4400, "b", 9, 9, "r", "d", 5, 7, 3), (4400, "b", 9, 9, "r", "d", -1, 8, 3),
            (4201, "a", 9, 9, "other", "d", None, None, None)]
    events = spark.createDataFrame([(D(2025, 6, 30), ts, *r) for r in rows],
                                   "day date, ts timestamp, event_kind int, word string, app_id int, search_type int, request_id string, "
                                   "device_id string, order_id long, customer_id long, paid_amount int")
    got = {r.word: (r.app_id, r.search_type, r.searches, r.clicks, r.buyers, int(r.amount)) for r in search.search_kpi_daily(events).collect()}
    assert got == {"a": (1, 2, 1, 1, 0, 0), "b": (1, 2, 0, 1, 1, 3)}


def test_blank_visitors_keep_their_channel(spark, data_dir):
    read = lambda t: read_table(spark, data_dir, t)
    visits = read("mini_visits").filter("visitor_id IS NULL OR trim(visitor_id) = ''")
    got = attribution.channel_funnel(visits, read("channels"), read("order_lines").limit(0), read("order_touches")).collect()
    assert got and all((r.uv, r.first_uv, r.buyers, r.conversion) == (0, 0, 0, None) for r in got)


def test_links_that_expire_later_are_live(spark):
    links = spark.createDataFrame([(1, "01.02.00.00.00.00", D(2025, 7, 1)), (1, "01.03.00.00.00.00", D(2025, 6, 1))],
                                  "division_id int, category_path string, expiration_date date")
    divisions = spark.createDataFrame([(1, "Books", True)], "division_id int, division_name string, is_enabled boolean")
    names = spark.createDataFrame([], "category_path string, name string, changed_at timestamp")
    got = merchandising.division_category_map(links, divisions, names, "2025-06-15").collect()
    assert [r.category_path for r in got] == ["01.02.00.00.00.00"]
    soon = links.withColumn("expiration_date", F.date_add(F.current_date(), F.when(F.col("category_path") < "01.03", 9).otherwise(-9)))
    assert merchandising.division_category_map(soon, divisions, names).count() == 1


def test_prior_quarter_ends_three_months_back():
    assert comparison_periods("2025-05-31", "quarter")["prev"] == (D(2025, 1, 1), D(2025, 2, 28))
    assert comparison_periods("2025-05-31", "quarter")["year"] == (D(2024, 4, 1), D(2024, 5, 31))


def test_nan_equals_only_nan(spark):
    nan = float("nan")
    a = spark.createDataFrame([(1, nan), (2, nan), (3, 1.0), (4, 1.0)], "k int, v double")
    b = spark.createDataFrame([(1, nan), (2, 1.0), (3, nan), (4, 1.4)], "k int, v double")
    assert {r.k for r in diff_tolerant(a, b, ["k"], "v").collect()} == {2, 3}
    assert {r.k for r in diff_nested(a, b, ["k"]).collect()} == {2, 3}


def test_book_totals_of_main_accounts(spark):
    row = lambda stage, day, customer, parcel, n: (stage, day, customer, parcel, n, False, "01.01.00.00.00.00")
    lines = spark.createDataFrame([
        row("paid", D(2024, 5, 1), 1, 10, 2), row("paid", D(2025, 5, 1), 2, 11, 3), row("paid", D(2025, 5, 2), 3, 12, 4),
        row("cancelled", D(2025, 5, 3), 3, 12, 4), row("paid", D(2025, 5, 4), 4, 13, 5), row("paid", D(2025, 5, 4), 4, 13, 5)],
        "stage string, day date, customer_id long, parcel_id long, quantity long, is_return boolean, category_path string")
    links = spark.createDataFrame([(1, 2), (2, 3)], "customer_id long, main_customer_id long")
    got = customers.customer_book_totals(lines, "2025-06-30", links, root="01").collect()
    assert {tuple(r) for r in got} == {(3, 5, 3), (4, 5, 5)}


def test_new_customer_sales(spark, data_dir):
    assert_matches_sql(sales.new_customer_sales_job(spark, data_dir), sales.NEW_CUSTOMER_SALES_SQL, data_dir)


def test_next_words_against_brute_force(spark, data_dir):
    from itertools import groupby, pairwise
    events = read_table(spark, data_dir, "search_events")
    rows = (search.with_word(events, [search.SEARCH]).filter("request_id = root_request_id AND device_id IS NOT NULL")
            .selectExpr("device_id", "app_id", "to_date(ts)", "ts", "word").collect())
    want: dict = {}
    for (device, app, day), found in groupby(sorted(tuple(r) for r in rows), lambda r: r[:3]):
        for a, b in pairwise(r[4] for r in found):
            if a != b:
                want.setdefault((day, app, a, b), []).append(device)
    got = {tuple(r)[:4]: (r.times, r.devices) for r in search.search_next_words(events).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_one_large_stanza_file_is_read_by_many_tasks(spark, scratch):
    """Splits of 200 bytes fall anywhere, also between a category line and its ids."""
    want = [(f"0{i % 7}.00", i * 1000 + k) for i in range(1, 300) for k in range(i % 5)]
    text = "".join(f"ic_key\t0{i % 7}.00\r\ndoc_info\t{' '.join(str(i * 1000 + k) for k in range(i % 5))}\n" for i in range(1, 300))
    with open(f"{scratch}/dump.txt", "w", encoding="utf-8") as f:
        f.write("doc_info 777\n" + text)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lists = scan_stanza_lists(spark, scratch)
        assert lists.rdd.getNumPartitions() > 20 and lists.filter("size(ids) = 0").count() == 59
        found = scan_stanza_dump(spark, scratch).orderBy("category_path", "position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert tuple(found[0]) == (None, 1, 777)
    places = {key: [p for c, p in want if c == key] for key, _ in want}
    assert [tuple(r) for r in found[1:]] == [(key, i, p) for key in sorted(places) for i, p in enumerate(places[key], 1)]
