"""Merchandising lists against DuckDB statements and worked cases."""

import pytest

from retailrecon.operators.hierarchy import transitive_closure
from retailrecon.plans import merchandising as m
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("month", ["2025-04", "2025-06"])
def test_bestsellers(spark, data_dir, month):
    lines = read_table(spark, data_dir, "order_lines")
    assert_matches_sql(m.category_bestsellers(lines, month), m.category_bestsellers_sql(month), data_dir)


@pytest.mark.parametrize("day", ["2025-12-31", "2023-01-01"])
def test_new_arrivals_and_pages(spark, data_dir, day):
    products = read_table(spark, data_dir, "products")
    assert_matches_sql(m.new_arrivals(products, day), m.new_arrivals_sql(day), data_dir)
    for page, size in ((3, 50), (1, 7), (40, 50)):
        assert_matches_sql(m.paginate_products(products, page, size), m.paginate_products_sql(page, size), data_dir)


def test_category_names_and_tree(spark, data_dir):
    cats = read_table(spark, data_dir, "categories")
    assert_matches_sql(m.current_category_names(cats), m.CURRENT_CATEGORY_NAMES_SQL, data_dir)
    assert_matches_sql(m.category_descendants(cats), m.CATEGORY_DESCENDANTS_SQL, data_dir)


def test_closure_stops_at_missing_parent(spark):
    # a <- b <- c, and d whose parent x is not a node of its own.
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "x")], "child string, parent string")
    got = {(r.ancestor, r.descendant, r.depth) for r in transitive_closure(edges).collect()}
    assert got == {("a", "b", 1), ("b", "c", 1), ("a", "c", 2), ("x", "d", 1)}


def test_merge_pinned_lists_worked_case(spark):
    base = spark.createDataFrame([("k", i + 1, p) for i, p in enumerate([1, 2, 3, 4])],
                                 "category string, position int, product_id long")
    pins = spark.createDataFrame([("k", 1, 3), ("k", 2, 9), ("k", 3, 3), ("z", 1, 5)],
                                 "category string, position int, product_id long")
    out = m.merge_pinned_lists(base, pins, 4).orderBy("category", "position").collect()
    assert [(r.category, r.product_id) for r in out] == [("k", 3), ("k", 9), ("k", 1), ("k", 2), ("z", 5)]
