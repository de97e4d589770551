"""Filtered sales, nested audiences, search alerts and restated sales against SQL, and worked cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from retailrecon.plans import audiences, dashboards, restatements, sales, search
from retailrecon.sources.ingest import add_rows
from retailrecon.sources.scans import flatten_payloads
from retailrecon.tables import distinct_rows, read_table

from .helpers import assert_matches_sql, assert_same_rows

D = dt.date


@pytest.mark.parametrize("job,sql", [
    (sales.filtered_sales_report_job, sales.FILTERED_SALES_REPORT_SQL),
    (audiences.audience_nested_job, audiences.AUDIENCE_NESTED_SQL),
    (search.search_alerts_job, search.SEARCH_ALERTS_SQL),
    (restatements.restate_late_sales_job, restatements.RESTATED_SALES_SQL),
])
def test_reports_match_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_narrow_deduplication_keeps_rows_that_differ_elsewhere(spark):
    rows = [(1, None, 5, "x"), (1, 5, None, "x"), (1, 5, None, "x"), (1, 5, None, "y"), (1, None, None, None)]
    df = spark.createDataFrame(rows, "id int, a int, b int, c string")
    assert distinct_rows(df, ["id"]).columns == ["id"]
    assert distinct_rows(df, ["id"]).count() == df.distinct().count() == 4


def test_conditions_nest_to_any_depth(spark):
    rows = [("a", True, False, False), ("b", True, True, False), ("c", False, True, True), ("d", False, False, True)]
    df = spark.createDataFrame(rows, "id string, x boolean, y boolean, z boolean")
    tree = ("or", ("and", "x", ("not", ("or", "y", "z"))), ("and", "z", ("not", ("not", "y"))))
    assert [r.id for r in df.filter(audiences.accepts(tree)).orderBy("id").collect()] == ["a", "c"]
    with pytest.raises(ValueError):
        audiences.accepts(("xor", "x", "y"))


def test_loads_can_be_added_again(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "order_lines").filter("stage = 'paid' AND day BETWEEN '2025-03-28' AND '2025-04-03'")
    clean = restatements.replay_loads(lines, f"{scratch}/lines", grain="week")
    wanted = lines.distinct().groupBy("day").agg(F.count("*"), F.sum("sale_amount")).collect()
    add_rows(lines.filter(F.to_date("loaded_at") > F.date_add("day", 1)), f"{scratch}/lines")
    assert_same_rows(clean.groupBy("day").agg(F.count("*"), F.sum("sale_amount")).collect(), wanted)


def test_dashboard_faults_are_found(spark):
    ts = dt.datetime(2025, 1, 2)
    rows = [("paid", D(2025, 1, 1), 1, 5, "10.00", ts, False), ("paid", D(2025, 1, 1), 1, 6, "5.00", ts, False),
            ("paid", D(2025, 1, 3), 2, 5, "7.00", ts, False), ("paid", D(2025, 1, 3), 2, 5, "7.00", ts, False),
            ("paid", D(2025, 1, 3), 3, 5, "-7.00", ts, True)]
    lines = spark.createDataFrame(rows, "stage string, day date, order_id long, division_id int, amount string, "
                                        "loaded_at timestamp, is_return boolean")
    lines = lines.withColumn("sale_amount", F.col("amount").cast("decimal(18,2)")).drop("amount")
    trend = [{"member": f"2024-12-{d}", "amount": "0", "orders": "0"} for d in range(28, 32)]
    first = {"overview": [{"member": "all", "amount": "15.50", "orders": "--"}],
             "breakdown": [{"member": "books", "amount": "10.51", "orders": "1"}],
             "trend": [{"member": "2025-01-01", "amount": "15", "orders": "1"}, {"member": "2025-01-02", "amount": "0", "orders": "0"},
                       {"member": "2024-12-26", "amount": "0", "orders": "0"}, {"member": "2024-12-27", "amount": "0", "orders": "0"}, *trend]}
    responses = spark.createDataFrame([(D(2025, 1, 1), json.dumps(first))], "day date, body string")
    found = dashboards.reconcile_dashboard(lines.filter("day = '2025-01-01'"), responses).collect()
    assert_same_rows(found, [
        (D(2025, 1, 1), "overview", "all", "orders", "type_mismatch", 1, None),
        (D(2025, 1, 1), "breakdown", "books", "amount", "mismatch", 10, 10.51),
        (D(2025, 1, 1), "breakdown", "digital", "amount", "missing_in_actual", 5, None),
        (D(2025, 1, 1), "breakdown", "digital", "orders", "missing_in_actual", 1, None),
        (D(2025, 1, 1), "trend", "2025-01-02", "amount", "missing_in_expected", None, 0),
        (D(2025, 1, 1), "trend", "2025-01-02", "orders", "missing_in_expected", None, 0)])
    views = {(r.day.day, r.view, r.member): (float(r.amount), r.orders) for r in dashboards.dashboard_views(lines).collect()}
    assert views[3, "overview", "all"] == (7, 1) and views[3, "trend", "2025-01-01"] == (15, 1)
    assert views[3, "trend", "2025-01-02"] == (0, 0) and len(views) == 2 + 3 + 14


def test_payloads_of_both_layouts_give_metric_rows(spark):
    sub = {"ename": "amount", "name": "Amount", "value_ori": "12.50", "value_hb": "-3.10%", "tb_week": "--", "tb_year": "0.00%"}
    page = [{"name": "books", "path": "01", "children": [{"name": "x"}], "amount": "7", "orders": "--"}]
    bodies = {"overview": {"data": {"list": [{"name": "books", "sub": [sub]}]}}, "page": {"payload": {"total": 1, "modelList": page}},
              "results": {"payload": {"totalCount": 1, "resultList": page[:1]}}, "neither": {"error": 1}}
    rows = [(k, json.dumps(v)) for k, v in bodies.items()] + [("broken", "{"), ("null", None)]
    found = flatten_payloads(spark.createDataFrame(rows, "payload_id string, body string")).collect()
    assert_same_rows(found, [("overview", "books", "amount", 12.5, -3.1, None, 0)] + [
        (k, "books", metric, value, None, None, None) for k in ("page", "results") for metric, value in (("amount", 7), ("orders", None))])
