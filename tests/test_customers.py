"""Customer reports and audiences against DuckDB statements."""

import pytest

from retailrecon.plans import customers
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.fixture
def lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


@pytest.mark.parametrize("day", ["2025-12-31", "2025-04-07"])
def test_lifecycle_and_net_purchases(lines, data_dir, day):
    assert_matches_sql(customers.customer_lifecycle(lines, day), customers.customer_lifecycle_sql(day), data_dir)
    assert_matches_sql(customers.net_purchases(lines, day), customers.net_purchases_sql(day), data_dir)


def test_reading_profile(spark, lines, data_dir):
    products = read_table(spark, data_dir, "products")
    out = customers.customer_reading_profile(customers.net_purchases(lines), products)
    assert_matches_sql(out, customers.CUSTOMER_READING_PROFILE_SQL, data_dir)


def test_reading_profile_keeps_200_most_recent(spark):
    # Made-up purchases: one customer with 250 products on distinct days.
    import datetime as dt
    rows = [(1, 100 + i, 1, dt.date(2025, 1, 1) + dt.timedelta(days=i)) for i in range(250)]
    purchases = spark.createDataFrame(rows, "customer_id long, product_id long, net_units long, last_day date")
    products = spark.createDataFrame([], "product_id long, category_path string, word_count long")
    r = customers.customer_reading_profile(purchases, products).collect()[0]
    assert r.recent == [100 + i for i in range(249, 49, -1)]
    assert r.words_10k == 250 * 15 and r.cat1 is None


def test_pivot_and_set_difference(lines, data_dir):
    assert_matches_sql(customers.pivot_top_categories(lines), customers.PIVOT_TOP_CATEGORIES_SQL, data_dir)
    assert_matches_sql(customers.set_difference_buyers(lines), customers.SET_DIFFERENCE_BUYERS_SQL, data_dir)


@pytest.mark.parametrize("day", ["2025-12-31", "2025-04-30"])
def test_audiences(lines, data_dir, day):
    assert_matches_sql(customers.audience_condition(lines, day), customers.audience_condition_sql(day), data_dir)
    combined = customers.audience_combine(lines, day)
    assert_matches_sql(combined, customers.audience_combine_sql(day), data_dir)
    assert_matches_sql(customers.audience_members(combined, lines), customers.audience_members_sql(day), data_dir)
