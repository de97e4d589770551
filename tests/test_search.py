"""Search reports against DuckDB statements (with the word normalisation provided to
DuckDB as a Python function) and against hand-made snapshots."""

import datetime as dt
from decimal import Decimal
import unicodedata

import pytest

from retailrecon.plans import search
from retailrecon.tables import read_table
from tests import helpers
from tests.helpers import assert_matches_sql


def _nfkc(word):
    if word is None:
        return None
    w = unicodedata.normalize("NFKC", word).strip().lower()
    return w or None


@pytest.fixture(autouse=True)
def duck_with_nfkc(monkeypatch):
    original = helpers.duck

    def duck(data_dir):
        con = original(data_dir)
        con.create_function("nfkc_word", _nfkc, ["VARCHAR"], "VARCHAR", null_handling="special")
        return con

    monkeypatch.setattr(helpers, "duck", duck)


@pytest.fixture
def events(spark, data_dir):
    return read_table(spark, data_dir, "search_events")


def test_word_kpis_and_depth(events, data_dir):
    assert_matches_sql(search.search_word_kpis(events), search.SEARCH_WORD_KPIS_SQL, data_dir)
    assert_matches_sql(search.search_depth(events), search.SEARCH_DEPTH_SQL, data_dir)


@pytest.mark.parametrize("day", ["2025-08-19", "2024-10-09", "2025-06-30"])
def test_kpi_daily(spark, events, data_dir, day, scratch):
    out = search.write_search_kpi_daily(events, f"{scratch}/kpi", day)
    assert_matches_sql(out, search.search_kpi_daily_sql(day), data_dir)


@pytest.mark.parametrize("day,hour", [("2024-03-14", 17), ("2024-06-27", 12), ("2024-03-14", 10)])
def test_snapshot_reports(spark, data_dir, day, hour):
    snaps = read_table(spark, data_dir, "search_snapshots")
    assert_matches_sql(search.search_board(snaps, day, hour), search.search_board_sql(day, hour), data_dir)
    assert_matches_sql(search.search_word_cloud(snaps, day, hour), search.search_word_cloud_sql(day, hour), data_dir)
    assert_matches_sql(search.search_trend(snaps, day), search.search_trend_sql(day), data_dir)
    assert_matches_sql(search.search_surges(snaps, day, hour), search.search_surges_sql(day, hour), data_dir)


SNAP = ("day date, hour int, word string, category_name string, main_product_id long, search_pv long, "
        "search_uv long, click_pv long, click_uv long, buyers long, orders long, amount decimal(18,2)")


def test_board_changes_and_surges_on_made_up_snapshots(spark):
    # Made-up snapshot rows: word 'a' on the day, the day before, a week before
    # and a year before; 'b' fails the PV rule on the day before.
    d = dt.date(2025, 6, 30)
    rows = [
        (d, 20, "a", "c", 1, 1496, 100, 50, 40, 10, 10, 1000),
        (d - dt.timedelta(days=1), 20, "a", "c", 1, 1000, 80, 40, 20, 5, 5, 800),
        (d - dt.timedelta(days=7), 20, "a", "c", 1, 1200, 100, 50, 40, 10, 10, 0),
        (dt.date(2024, 6, 30), 20, "a", "c", None, 10, 10, 1, 1, 1, 1, 1),
        (d, 20, "b", "c", 2, 30, 10, 5, 4, 1, 1, 10),
        (d - dt.timedelta(days=1), 20, "b", "c", 2, 9, 9, 5, 4, 1, 1, 10),
    ]
    snaps = spark.createDataFrame([r[:-1] + (Decimal(r[-1]),) for r in rows], SNAP)
    board = {(r.word, r.metric): r for r in search.search_board(snaps, d, 20).collect()}
    a = board[("a", "search_pv")]
    assert (a.value, a.prev_pct, a.week_pct, a.year_pct) == (1496.0, 49.6, 24.67, None)
    assert board[("a", "click_rate")].prev_pct is None and board[("a", "click_rate")].value == 0.4
    assert board[("a", "amount")].week_pct is None
    assert board[("b", "search_pv")].prev_pct is None
    surges = {r.word: r.ratio for r in search.search_surges(snaps, d, 20).collect()}
    assert surges == {"a": 1.5, "b": 3.33}
    cloud = [(r.rank, r.word) for r in search.search_word_cloud(snaps, d, 20).collect()]
    assert cloud == [(1, "a"), (2, "b")]
