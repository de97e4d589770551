"""Supplier reports against DuckDB statements, plus invariants of the two reports
whose layout is our own."""

import pytest
from pyspark.sql import functions as F

from retailrecon.plans import suppliers
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.fixture
def lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


@pytest.mark.parametrize("day,span", [("2025-04-07", "month"), ("2025-04-07", "week"), ("2025-06-30", "day"),
                                      ("2024-12-31", "month")])
def test_trade_reports(lines, data_dir, day, span):
    assert_matches_sql(suppliers.supplier_trade_overview(lines, day, span),
                       suppliers.supplier_trade_overview_sql(day, span), data_dir)
    assert_matches_sql(suppliers.supplier_trade_by_channel(lines, day, span),
                       suppliers.supplier_trade_by_channel_sql(day, span), data_dir)


@pytest.mark.parametrize("month", ["2025-04", "2024-06", "2025-10"])
def test_rankings(spark, lines, data_dir, month):
    products = read_table(spark, data_dir, "products")
    stock = read_table(spark, data_dir, "stock")
    assert_matches_sql(suppliers.supplier_product_ranking(lines, products, month),
                       suppliers.supplier_product_ranking_sql(month), data_dir)
    assert_matches_sql(suppliers.supplier_stockout_ranking(stock, lines, month),
                       suppliers.supplier_stockout_ranking_sql(month), data_dir)


def test_operations_and_funnel_invariants(spark, lines, data_dir):
    stock = read_table(spark, data_dir, "stock")
    ops = suppliers.supplier_operations(lines, stock, read_table(spark, data_dir, "purchases"), "2025-10").collect()
    assert ops, "no supplier rows"
    for r in ops:
        assert r.sold_skus >= 0 and r.stocked_skus >= 0
        assert (r.purchase_return_rate is None) == (r.purchases == 0)
        if r.sell_through is not None:
            assert r.stocked_skus > 0
    others = [read_table(spark, data_dir, t) for t in ("wishes", "carts", "products")]
    funnel = suppliers.supplier_traffic_funnel(read_table(spark, data_dir, "visits"), lines, *others, "2025-04-07")
    rows = funnel.collect()
    keys = [(r.supplier_id, r.channel, r.sub_channel) for r in rows]
    assert len(keys) == len(set(keys))
    # The supplier level counts every visitor of its channel levels at least once.
    by = {(r.supplier_id, r.channel, r.sub_channel): r for r in rows}
    for (s, c, sub), r in by.items():
        if c != "all":
            top = by[(s, "all", "all")]
            assert top.wishers >= r.wishers and top.carters >= r.carters
            assert top.uv >= r.uv and top.buyers >= r.buyers and top.pv >= r.pv
