"""First days of customers, cohorts, and reports on every node or filter combination."""

import datetime as dt

from pyspark.sql import functions as F

from retailrecon.plans import first_days, metric_cube, trees, users
from retailrecon.plans.restatements import loads_in_order
from retailrecon.tables import read_table
from tests.conftest import data_dirs
from tests.helpers import assert_matches_sql, assert_same_rows


def test_first_days_kept_by_loads(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "order_lines")
    for load in loads_in_order(lines, "quarter"):
        table = first_days.update_first_days(load, f"{scratch}/first_days")
    assert_matches_sql(table, first_days.FIRST_PURCHASE_DAYS_SQL, data_dir)
    again = first_days.update_first_days(load, f"{scratch}/first_days")
    assert_same_rows(again.collect(), table.collect())
    # The table replaces the scan of history: the four days that a report compares are enough.
    visits, day = read_table(spark, data_dir, "visits"), "2025-04-07"
    days = lines.filter(F.col("day").isin(*map(dt.date.fromisoformat, (day, "2025-04-06", "2025-03-31", "2024-04-07"))))
    for hour in (None, 14):
        args = (day,) if hour is None else (day, hour)
        report = users.user_overview if hour is None else users.user_overview_intraday
        assert_same_rows(report(visits, days, *args, first_days=table).collect(), report(visits, lines, *args).collect())


def test_late_rows_move_a_first_day_back(spark):
    # Made-up loads: (customer, day, day of load).
    def load(*rows):
        return spark.createDataFrame([("paid", c, dt.date(2025, 1, d), dt.datetime(2025, 1, n, 5), False) for c, d, n in rows],
                                     "stage string, customer_id long, day date, loaded_at timestamp_ntz, is_return boolean")

    table = spark.createDataFrame([], first_days.FIRST_DAYS_SCHEMA)
    late = load((1, 7, 12), (1, 5, 13), (1, 6, 14), (2, 9, 12), (3, 12, 12))
    for rows in (load((1, 9, 10), (2, 8, 10)), late, late):
        table = first_days.add_first_days(table, rows)
    found = {r.customer_id: (r.first_day.day, r.first_known.day, r.first_load.day, r.corrections) for r in table.collect()}
    assert found == {1: (5, 9, 10, 2), 2: (8, 8, 10, 0), 3: (12, 12, 12, 0)}


def test_cohorts(spark, data_dir):
    found = first_days.customer_cohorts(read_table(spark, data_dir, "order_lines"))
    assert_matches_sql(found, first_days.CUSTOMER_COHORTS_SQL, data_dir)


def test_platform_tree(spark, data_dir):
    found = trees.platform_drill_job(spark, data_dir)
    assert_matches_sql(found, trees.PLATFORM_DRILL_SQL, data_dir)


def test_channel_tree(spark, data_dir):
    found = trees.channel_tree_report_job(spark, data_dir)
    assert_matches_sql(found, trees.CHANNEL_TREE_REPORT_SQL, data_dir)
    top = found.filter("channel1 = 'all' or channel2 = 'all' and channel3 = 'all'").groupBy("grain", "period_start")
    all_paid, parts = F.sum(F.when(F.col("channel1") == "all", F.col("cash_paid"))), F.sum(F.when(F.col("channel1") != "all", F.col("cash_paid")))
    assert top.agg(all_paid.alias("a"), parts.alias("b")).filter("a <> b").count() == 0


def test_filtered_user_report(spark, data_dir):
    visits, lines = read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "order_lines")
    found = users.filtered_user_report(visits, lines)
    assert_matches_sql(found, users.FILTERED_USER_REPORT_SQL, data_dir)
    assert users.filtered_user_report(visits.limit(0), lines.limit(0), source="all", division="all").count() == 11


def test_filter_grid(spark, data_dir):
    days = "2025-03-01", "2025-03-12"
    found = metric_cube.suspicious_filter_grid(read_table(spark, data_dir, "order_lines"), *days)
    assert_matches_sql(found, metric_cube.suspicious_filter_grid_sql(*days), data_dir)


def test_orders_spread_over_cells_count_once(spark):
    """A made-up order of two divisions, cancelled in one of them: half of the orders there, all of them above."""
    day = dt.date(2025, 1, 1)
    rows = [(stage, day, 7, 1, 0, division, 1, False, False, f"7-{division}", 10, 10, 10, 10) for stage, division in
            (("created", 5), ("created", 3), ("cancelled", 3), ("paid", 5))]
    rows += [("created", day, 8, 1, 0, 5, 1, None, False, "8-1", 10, 10, 10, 10)]
    lines = spark.createDataFrame(rows, "stage string, day date, order_id long, source int, platform int, division_id int, shop_type int, "
                                        "is_construction boolean, is_return boolean, line_id string, sale_amount int, cash_paid int, gross_profit int, net_sales int")
    cube = metric_cube.metric_cube(lines, day, day).filter("stage = 'created' and platform = 'all' and shop_type = 'all'")
    found = {(r.division, r.construction): r.cancel_rate and float(r.cancel_rate) for r in cube.collect()}
    assert found == {("all", "keep"): 50, ("all", "drop"): 100, ("books", "keep"): 0, ("books", "drop"): 0, ("apparel", "keep"): 100, ("apparel", "drop"): 100}


def test_known_first_days_are_not_broadcast(spark):
    day = "date'2025-01-05' AS "
    current = spark.range(2).selectExpr("'paid' AS stage", "id AS customer_id", *[day + c for c in ("first_day", "first_known", "first_load")],
                                        "0L AS corrections")
    load = spark.range(3).selectExpr("'paid' AS stage", "id AS customer_id", "false AS is_return", "date'2025-01-02' AS day",
                                     "timestamp'2025-01-09' AS loaded_at")
    found = first_days.add_first_days(current, load)
    assert sorted((r.customer_id, r.corrections) for r in found.collect()) == [(0, 1), (1, 1), (2, 0)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_filter_cube_has_a_partition_per_day(spark, data_dir):
    cube = metric_cube.metric_cube(read_table(spark, data_dir, "order_lines"), "2025-01-01", "2025-01-31")
    assert ", 31), REPARTITION_BY_NUM" in cube._jdf.queryExecution().toString()


def test_channel_tree_keeps_no_table_of_members_and_periods(spark, data_dir):
    """A hash table of each member's periods at all nodes takes far more memory than the rows that a task reads."""
    plan = trees.channel_tree_report_job(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.split("Aggregate [")[1].split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert any("period_start" in keys for keys in grouped)
    assert not [keys for keys in grouped if "period_start" in keys and ("visitor_id" in keys or "customer_id" in keys)]
    for member in ("visitor_id", "customer_id"):
        copied_and_spread = plan.split(f"RepartitionByExpression [{member}")[1].splitlines()[1:3]
        assert any("Generate inline" in line for line in copied_and_spread)


def test_channel_tree_counts_members_once_per_period(spark):
    """Made-up visits: one visitor on two channels across the end of a month within a week, then without a day."""
    rules = spark.createDataFrame([("p-1-1", 1, "ads", "a"), ("p-2-2", 1, "ads", "b")], "match_key string, priority int, channel1 string, channel2 string")
    rules = rules.selectExpr("*", *[f"CAST(NULL AS string) AS channel{i}" for i in (3, 4, 5)])
    seen = [(1, "2025-01-31", "p-1-1"), (2, "2025-01-31", "p-2-2"), (3, "2025-02-01", "p-1-1"), (4, None, "p-1-1"), (5, None, "p-2-2")]
    visits = spark.createDataFrame([(i, day, f"/pages/x?ch={rule}") for i, day, rule in seen], "visit_id long, day string, url string")
    visits = visits.selectExpr("visit_id", "CAST(day AS date) AS day", "timestamp_ntz'2025-01-31 10:00:00' AS ts", "'v' AS visitor_id", "url")
    lines, touches = (read_table(spark, data_dirs()[0], t).limit(0) for t in ("order_lines", "order_touches"))
    found = trees.channel_tree_report(visits, rules, lines, touches).filter("channel1 = 'ads' AND channel2 = 'all'")
    periods = {(r.grain, r.period_start and r.period_start.isoformat()): (r.visitors, r.new_visitors) for r in found.collect()}
    assert periods == {("day", "2025-01-31"): (1, 1), ("day", "2025-02-01"): (1, 0), ("week", "2025-01-27"): (1, 1), ("month", "2025-01-01"): (1, 1),
                       ("month", "2025-02-01"): (1, 0), ("quarter", "2025-01-01"): (1, 1), **{(g, None): (1, 0) for g in trees.GRAINS}}
