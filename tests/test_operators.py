"""Worked cases for the reusable operators and calendar helpers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailrecon.functions import dates
from retailrecon.functions.text import composite_key, extract_records, fill_placeholders, parse_metric_value
from retailrecon.operators import filters
from retailrecon.plans import customers, periods

D = dt.date


def test_comparison_periods_calendar_edges():
    p = dates.comparison_periods("2021-03-31", "month")
    assert p == {"cur": (D(2021, 3, 1), D(2021, 3, 31)), "prev": (D(2021, 2, 1), D(2021, 2, 28)),
                 "year": (D(2020, 3, 1), D(2020, 3, 31))}
    assert dates.comparison_periods("2021-02-28", "month")["prev"] == (D(2021, 1, 1), D(2021, 1, 28))
    assert dates.comparison_periods("2021-02-10", "quarter")["prev"] == (D(2020, 10, 1), D(2020, 11, 10))
    assert dates.comparison_days("2024-02-29")["year"] == D(2023, 2, 28)
    assert periods.trend_range("2021-03-10", "month")[:2] == (D(2021, 1, 1), D(2021, 3, 10))


def test_compare_periods_changes(spark):
    rows = [(D(2025, 6, 30), Decimal(100)), (D(2025, 6, 29), Decimal(120)), (D(2025, 6, 23), Decimal(90)),
            (D(2024, 6, 30), Decimal(80))]
    df = spark.createDataFrame(rows, "day date, amount decimal(18,2)")
    days = dates.comparison_days("2025-06-30")
    out = periods.compare_periods(df, {"amount": F.sum("amount")}, {k: (v, v) for k, v in days.items()}).collect()
    assert [(r.value, r.prev_pct, r.week_pct, r.year_pct) for r in out] == [(100.0, -16.67, 11.11, 25.0)]
    df2 = spark.createDataFrame([(D(2025, 6, 30), Decimal(100)), (D(2025, 6, 29), Decimal(0)),
                                 (D(2025, 6, 23), Decimal(50))], "day date, amount decimal(18,2)")
    out = periods.compare_periods(df2, {"amount": F.sum("amount")}, {k: (v, v) for k, v in days.items()}).collect()
    assert [(r.prev_pct, r.week_pct, r.year_pct) for r in out] == [(None, 100.0, None)]


def test_filters(spark):
    df = spark.createDataFrame([(1, 3, 5, 1, 28), (2, 101, 6, 2, 0), (1, 12, None, 0, 29), (3, 104, 99, 1, 0)],
                               "source int, platform int, division_id int, shop_type int, order_type int")
    df = (df.withColumn("is_construction", F.lit(False)).withColumn("is_bulk", F.lit(None).cast("boolean"))
          .withColumn("is_risky", F.lit(False)))

    def count(c):
        return df.filter(c).count()

    assert count(filters.filter_platform()) == 4
    assert count(filters.filter_platform(1, "mini")) == 1
    assert count(filters.filter_platform(1, "mini", 12)) == 1
    assert count(filters.filter_division("other")) == 2
    assert count(filters.filter_division("books")) == 1
    assert count(filters.filter_shop_type(1, traffic=True)) == 3
    assert count(filters.filter_exclusions(["all"])) == 2
    pred, level = filters.filter_category_level("01.04.00.00.00.00")
    assert level == 3


def test_lifecycle_boundaries(spark):
    d = D(2025, 12, 31)
    rows = []
    for cust, gap in ((1, 90), (2, 91), (3, 180), (4, 181)):
        last = d - dt.timedelta(days=gap)
        rows += [("paid", last, cust, cust * 10 + 1), ("paid", last - dt.timedelta(days=5), cust, cust * 10 + 2)]
    rows.append(("paid", d - dt.timedelta(days=400), 5, 51))
    rows.append(("created", d, 6, 61))
    df = spark.createDataFrame(rows, "stage string, day date, customer_id long, order_id long") \
        .withColumn("is_return", F.lit(False))
    got = {r.customer_id: r.stage for r in customers.customer_lifecycle(df, d).collect()}
    assert got == {1: "mature", 2: "dormant", 3: "dormant", 4: "churned", 5: "growing", 6: "prospect"}


def test_text_helpers(spark):
    df = spark.createDataFrame([(" -- ", "12.5%", "a:1;b:2")], "p string, m string, r string")
    row = df.select(fill_placeholders("p").alias("p"), parse_metric_value("m")["number"].alias("n"),
                    extract_records("r", r"(\w):(\d)", ["k", "v"]).alias("recs"),
                    composite_key(["m", "r"]).alias("ck")).collect()[0]
    assert row.p is None and row.n == Decimal("12.50") and row.ck == "12.5%/a:1;b:2"
    assert [(x.k, x.v) for x in row.recs] == [("a", "1"), ("b", "2")]
    lbl = spark.createDataFrame([(D(2021, 5, 27),), (D(2021, 1, 2),)], "day date").select(
        dates.period_label("day", "week").alias("w"), dates.period_label("day", "quarter").alias("q")).collect()
    assert [(r.w, r.q) for r in lbl] == [("2021-w21", "2021-q2"), ("2020-w53", "2021-q1")]


def test_sales_drill_views(spark, data_dir):
    from retailrecon.plans import sales
    from retailrecon.tables import read_table
    lines = read_table(spark, data_dir, "order_lines")
    div = sales.sales_drill(lines, "paid", "2025-04-07", "division", "day")
    direct = {(r.member, r.metric): r.value for r in sales.sales_by_division(lines, "paid", "2025-04-07").collect()}
    for r in div.collect():
        if (r.member, r.metric) in direct:
            assert r.value == direct[(r.member, r.metric)]
    nr = {r.member for r in sales.sales_drill(lines, "paid", "2025-04-30", "new_returning", "month").collect()}
    assert nr <= {"new", "returning"} and nr
    tr = sales.sales_drill(lines, "paid", "2025-04-07", "trend", "week").collect()
    assert 0 < len(tr) <= 7


def test_reconcile_report_aligns_published_text(spark):
    from retailrecon.plans.checks import reconcile_report
    # Made-up recomputed and published rows.
    rec = spark.createDataFrame([("a", 12.5), ("b", 3.0), ("c", None)], "k string, value double")
    pub = spark.createDataFrame([("a", "12.5%"), ("b", "4"), ("c", "--")], "k string, shown string")
    got = {(r.k, r.status) for r in reconcile_report(rec, pub, ["k"], renames={"shown": "value"}).collect()}
    assert got == {("b", "mismatch")}


def test_metric_scope_rules(spark):
    rows = [
        # id, division, shop, page, construction, order type, new, new this month
        (1, 6, 1, "home", False, 0, True, True),
        (2, 5, 1, "home", False, 0, True, False),
        (3, 5, 1, "product", True, 0, False, False),
        (4, None, 0, "product", False, 28, True, True),
        (5, 12, 2, "list", False, 0, False, True),
    ]
    df = spark.createDataFrame(rows, "id int, division_id int, shop_type int, page_type string, "
                                     "is_construction boolean, order_type int, is_new boolean, is_new_month boolean")
    df = df.withColumn("is_bulk", F.lit(False)).withColumn("is_risky", F.lit(None).cast("boolean"))

    def ids(pred):
        return sorted(r.id for r in df.filter(pred).collect())

    assert ids(filters.filter_metric_scope("uv")) == [2, 3, 4, 5]
    assert ids(filters.filter_metric_scope("registrations")) == [1, 2, 3, 4, 5]
    assert ids(filters.filter_metric_scope("amount", exclusions=("all",))) == [2, 5]
    assert ids(filters.filter_metric_scope("uv", exclusions=("all",))) == [2, 3, 4, 5]
    assert ids(filters.filter_metric_scope("uv", division="books")) == [3]
    assert ids(filters.filter_metric_scope("new_uv")) == [2, 4]
    assert ids(filters.filter_metric_scope("new_buyers_created", grain="month")) == [4, 5]
    assert ids(filters.filter_metric_scope("uv", grain="hour", shop_type=1)) == [1, 2, 3, 4]
    assert ids(filters.filter_metric_scope("amount", grain="hour", shop_type=1)) == [1, 2, 3]


def test_report_params(spark):
    rows = [(D(2025, 1, 1), 1, "01.02.03.00.00.00", "a"), (D(2025, 1, 2), 2, "01.03.00.00.00.00", "b"),
            (D(2025, 1, 3), 1, "02.01.00.00.00.00", "a"), (D(2025, 1, 4), 1, "01.02.04.00.00.00", None)]
    df = spark.createDataFrame(rows, "day date, app_id int, category_path string, word string")

    def days(pred):
        return sorted(r.day.day for r in df.filter(pred).collect())

    assert days(filters.filter_report_params("2025-01-01", "2025-01-03")) == [1, 2, 3]
    assert days(filters.filter_report_params("2025-01-01", "2025-01-04", app=1, word="all")) == [1, 3, 4]
    assert days(filters.filter_report_params("2025-01-01", "2025-01-04", category="01.02.00.00.00.00")) == [1, 4]
    assert days(filters.filter_report_params("2025-01-01", "2025-01-04", app=[1, 2], word=["a", "b"])) == [1, 2, 3]


def test_group_positions_match_row_number(spark):
    from retailrecon.operators.sampling import with_group_positions
    # One hot group holding most rows, a null group and ties on the first sort key.
    rows = [("hot", i % 7, i) for i in range(300)] + [("cold", 1, 5), ("cold", 1, 3), (None, 2, 9), (None, 0, 1)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    got = {(r.g, r.id): r.rank for r in with_group_positions(df, ["g"], [F.desc("score"), "id"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == want
