"""Reconciliation checks against DuckDB statements, planted faults and worked cases."""

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailrecon.operators.diff import diff_any_candidate, diff_exact, diff_nested, diff_tolerant
from retailrecon.plans import checks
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


def test_line_checks(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    assert_matches_sql(checks.created_vs_paid_lines(lines), checks.CREATED_VS_PAID_LINES_SQL, data_dir)
    assert_matches_sql(checks.created_vs_paid_tolerant(lines), checks.CREATED_VS_PAID_TOLERANT_SQL, data_dir)
    assert_matches_sql(checks.created_vs_paid_top_lists(lines), checks.DIFF_RANKED_LISTS_SQL, data_dir)


def test_snapshot_and_enrichment_checks(spark, data_dir):
    snaps = read_table(spark, data_dir, "search_snapshots")
    events = read_table(spark, data_dir, "search_events")
    assert_matches_sql(checks.reconcile_snapshot_counts(snaps, events), checks.RECONCILE_SNAPSHOT_COUNTS_SQL, data_dir)
    lines = read_table(spark, data_dir, "order_lines")
    products = read_table(spark, data_dir, "products")
    assert_matches_sql(checks.reconcile_enrichment(lines, products), checks.RECONCILE_ENRICHMENT_SQL, data_dir)


def test_summary_and_log(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "order_lines")
    summary = {r.check_name: r for r in checks.reconcile_summary(
        lines, read_table(spark, data_dir, "search_snapshots"), read_table(spark, data_dir, "search_events"),
        read_table(spark, data_dir, "products")).collect()}
    assert set(summary) == {"created_vs_paid_lines", "created_vs_paid_tolerant", "reconcile_snapshot_counts",
                            "reconcile_enrichment"}
    diff_keys = checks.created_vs_paid_lines(lines).select("line_id").distinct().count()
    s = summary["created_vs_paid_lines"]
    assert s.failed == diff_keys and s.total == s.passed + s.failed
    first = checks.check_log(lines, f"{scratch}/log").collect()
    second = checks.check_log(lines, f"{scratch}/log").collect()
    assert first == second and first[0].rows_failed == diff_keys and first[0].passed is False
    log = spark.read.parquet(f"{scratch}/log/verdicts")
    assert log.count() == 2
    assert spark.read.parquet(f"{scratch}/log/differences").select("run_id").distinct().count() == 2


def test_table_has_no_difference_from_itself(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    per = lines.groupBy("line_id").agg(F.sum("quantity").alias("q"), F.sum("sale_amount").alias("a"))
    assert diff_exact(per, per, ["line_id"], ["q", "a"]).count() == 0
    assert diff_tolerant(per, per, ["line_id"], "a").count() == 0


def _vals(spark, rows):
    return spark.createDataFrame(rows, "k string, v decimal(18,2)")


def test_planted_faults_are_found_once(spark):
    # Made-up expected and actual tables with one planted fault per key.
    expected = _vals(spark, [("drop", Decimal(1)), ("gap05", Decimal(10)), ("gap051", Decimal(10)),
                             ("tonull", Decimal(3)), ("same", Decimal(7)), ("bothnull", None)])
    actual = _vals(spark, [("extra", Decimal(1)), ("gap05", Decimal("10.5")), ("gap051", Decimal("10.51")),
                           ("tonull", None), ("same", Decimal(7)), ("bothnull", None)])
    got = {(r.k, r.status) for r in diff_tolerant(expected, actual, ["k"], "v").collect()}
    assert got == {("drop", "missing_in_actual"), ("extra", "missing_in_expected"), ("gap051", "mismatch"),
                   ("tonull", "type_mismatch")}
    # One-sided exact check: extra actual keys are ignored.
    e = spark.createDataFrame([("a", 100), ("b", 30)], "k string, v long")
    a = spark.createDataFrame([("a", 100), ("b", 20), ("c", 1)], "k string, v long")
    assert [(r.k, r.field, r.expected, r.actual) for r in diff_exact(e, a, ["k"], ["v"]).collect()] == \
        [("b", "v", "30", "20")]


def test_null_keys_match_null_safely(spark):
    e = spark.createDataFrame([(None, 1), ("x", 2)], "k string, v long")
    a = spark.createDataFrame([(None, 1), ("x", 3)], "k string, v long")
    assert [(r.k, r.status) for r in diff_tolerant(e, a, ["k"], "v", 0.5).collect()] == [("x", "mismatch")]


def test_any_candidate_and_nested(spark):
    e = spark.createDataFrame([("k", 1), ("k", 2), ("j", 5)], "key string, v long")
    a = spark.createDataFrame([("k", 2), ("k", 1), ("j", 6), ("j", 7)], "key string, v long")
    assert [(r.key, r.v) for r in diff_any_candidate(e, a, ["key"], ["v"]).collect()] == [("j", 5)]
    schema = "id long, s struct<a: double, b: struct<c: string>>"
    ne = spark.createDataFrame([(1, (1.0, ("x",))), (2, (2.0, ("y",)))], schema)
    na = spark.createDataFrame([(1, (1.4, ("x",))), (2, (2.0, ("z",)))], schema)
    got = [(r.id, r.path, r.status) for r in diff_nested(ne, na, ["id"]).collect()]
    assert got == [(2, "s.b.c", "mismatch")]
    na2 = spark.createDataFrame([(1, (1.6, ("x",))), (3, (0.0, ("x",)))], schema)
    got = {(r.id, r.path, r.status) for r in diff_nested(ne, na2, ["id"]).collect()}
    assert got == {(1, "s.a", "mismatch"), (2, None, "missing_in_actual"), (3, None, "missing_in_expected")}
