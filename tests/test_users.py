"""Visitor and buyer reports against DuckDB statements."""

import pytest

from retailrecon.plans import users
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.fixture
def tables(spark, data_dir):
    return read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "order_lines")


@pytest.mark.parametrize("day", ["2025-04-07", "2025-01-27"])
def test_user_overview(tables, data_dir, day):
    visits, lines = tables
    assert_matches_sql(users.user_overview(visits, lines, day), users.user_overview_sql(day), data_dir)
    assert_matches_sql(users.user_overview_intraday(visits, lines, day, 14), users.user_overview_sql(day, 14),
                       data_dir)


@pytest.mark.parametrize("day", ["2025-01-27", "2025-06-30"])
def test_new_visitor_share(tables, data_dir, day):
    assert_matches_sql(users.new_visitor_share(tables[0], day), users.new_visitor_share_sql(day), data_dir)


@pytest.mark.parametrize("day,hour", [("2025-04-07", 15), ("2024-03-26", 20)])
def test_intraday_reports(tables, data_dir, day, hour):
    visits, lines = tables
    assert_matches_sql(users.intraday_category_report(lines, visits, day, hour),
                       users.intraday_category_report_sql(day, hour), data_dir)
    assert_matches_sql(users.intraday_division_report(lines, visits, day, hour),
                       users.intraday_division_report_sql(day, hour), data_dir)
