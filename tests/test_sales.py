"""Sales reports against independent DuckDB statements on the test tables."""

import pytest

from retailrecon.plans import sales
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.fixture
def lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


@pytest.mark.parametrize("stage", ["created", "paid", "shipped"])
@pytest.mark.parametrize("day", ["2025-04-07", "2025-06-30"])
def test_sales_overview(lines, data_dir, stage, day):
    assert_matches_sql(sales.sales_overview(lines, stage, day), sales.sales_overview_sql(stage, day), data_dir)


@pytest.mark.parametrize("day", ["2025-04-07", "2024-03-26"])
def test_sales_breakdowns(lines, data_dir, day):
    assert_matches_sql(sales.sales_by_division(lines, "paid", day), sales.sales_by_division_sql("paid", day), data_dir)
    assert_matches_sql(sales.sales_by_platform(lines, "created", day), sales.sales_by_platform_sql("created", day),
                       data_dir)


def test_sales_trend_and_cancel_rate(lines, data_dir):
    for day in ("2025-04-07", "2025-06-30"):
        assert_matches_sql(sales.sales_trend(lines, "paid", day), sales.sales_trend_sql("paid", day), data_dir)
        assert_matches_sql(sales.cancel_rate(lines, day), sales.cancel_rate_sql(day), data_dir)


def test_order_frequency_stats(lines, data_dir):
    for month in ("2025-04", "2025-06"):
        assert_matches_sql(sales.order_frequency_stats(lines, month), sales.order_frequency_stats_sql(month), data_dir)


def test_distinct_buyers_rollup_merges_states(lines, data_dir, scratch):
    out = sales.distinct_buyers_rollup(lines, "2025-04-01", "2025-04-30", f"{scratch}/state")
    assert_matches_sql(out, sales.distinct_buyers_rollup_sql("2025-04-01", "2025-04-30"), data_dir)
    # The same states answer a sub-range without rereading the lines.
    sub = sales.merge_daily_buyer_state(lines.sparkSession, f"{scratch}/state", "2025-04-07", "2025-04-13")
    assert_matches_sql(sub, sales.distinct_buyers_rollup_sql("2025-04-07", "2025-04-13"), data_dir)


def test_grid_scan_and_splice(lines, data_dir):
    assert_matches_sql(sales.expand_filter_grid(lines, "2025-04-07"), sales.expand_filter_grid_sql("2025-04-07"),
                       data_dir)
    assert_matches_sql(sales.scan_suspicious_metrics(lines), sales.SCAN_SUSPICIOUS_METRICS_SQL, data_dir)
    assert_matches_sql(sales.splice_history(lines), sales.SPLICE_HISTORY_SQL, data_dir)


def test_daily_partition_rerun_replaces(lines, data_dir, scratch):
    target = f"{scratch}/daily"
    first = sales.load_daily_sales_partition(lines, target, "2025-04-07")
    assert_matches_sql(first, sales.daily_supplier_sales_sql("2025-04-07"), data_dir)
    sales.load_daily_sales_partition(lines, target, "2024-03-26")
    again = sales.load_daily_sales_partition(lines, target, "2025-04-07")
    assert_matches_sql(again, sales.daily_supplier_sales_sql("2025-04-07"), data_dir)
    whole = lines.sparkSession.read.parquet(target)
    assert whole.count() == again.count() + sales.daily_supplier_sales(lines, "2024-03-26").count()
