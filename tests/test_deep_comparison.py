"""Comparison of nested documents, and of large tables by digests of key ranges."""

import pytest
from pyspark.sql import functions as F

from retailrecon.operators.diff import diff_documents
from retailrecon.operators.hash_tree import diff_by_tree, differing_ranges
from retailrecon.plans import checks
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql


def found(df):
    return sorted(((r.id, r.path, r.status, r.expected, r.actual) for r in df.collect()), key=str)


def test_documents_report_paths(spark):
    # Made-up orders.
    expected = spark.sql("""
        SELECT * FROM VALUES (1, array(named_struct('sku', 'a', 'n', 1), named_struct('sku', 'b', 'n', 2)), map('x', 1.5, 'y', 2.5), 7),
        (2, array(), map('x', 1.0), 7), (3, null, null, null), (4, null, map(), 7), (null, null, null, 1) AS t(id, lines, prices, code)""")
    actual = spark.sql("""
        SELECT * FROM VALUES (1, array(named_struct('sku', 'a', 'n', 1), named_struct('sku', 'c', 'n', 9), named_struct('sku', 'd', 'n', 0)), map('x', 1.6, 'z', 2.5), '7'),
        (2, array(), map('x', 1.00), '7'), (3, null, null, null), (5, null, map(), '7'), (null, null, null, '1') AS t(id, lines, prices, code)""")
    assert found(diff_documents(expected, actual, ["id"])) == sorted([
        (1, "lines[1].sku", "mismatch", "b", "c"), (1, "lines[1].n", "mismatch", "2", "9"), (1, "lines[2].sku", "missing_in_expected", None, "d"),
        (1, "lines[2].n", "missing_in_expected", None, "0"), (1, "prices.y", "missing_in_actual", "2.5", None),
        (1, "prices.z", "missing_in_expected", None, "2.5"), (1, "code", "type_mismatch", "7", "7"), (2, "code", "type_mismatch", "7", "7"),
        (None, "code", "type_mismatch", "1", "1"), (4, None, "missing_in_actual", None, None), (5, None, "missing_in_expected", None, None)], key=str)
    assert found(diff_documents(expected, expected, ["id"])) == []


def test_variant_columns_of_any_depth(spark):
    sides = [spark.createDataFrame([(1, text)], "id int, text string").select("id", F.parse_json("text").alias("v"))
             for text in ('{"a": [{"b": {"c": [1, 2]}}], "d": true}', '{"a": [{"b": {"c": [1, null]}}], "d": "true"}')]
    assert found(diff_documents(*sides, ["id"])) == [(1, "v.a[0].b.c[1]", "type_mismatch", "2", None), (1, "v.d", "type_mismatch", "true", "true")]
    assert [r[1] for r in found(diff_documents(*sides, ["id"], variant_depth=2))] == ["v.a[0]", "v.d"]


def test_order_changes(spark, data_dir):
    assert_matches_sql(checks.order_changes_job(spark, data_dir).select("order_id", "path", "status"), checks.ORDER_CHANGES_SQL, data_dir)


@pytest.mark.parametrize("levels", [1, 2])
def test_tree_finds_single_changes(spark, data_dir, scratch, levels):
    lines = (read_table(spark, data_dir, "order_lines").filter("line_id is not null").groupBy("stage", "line_id")
             .agg(F.sum("quantity").alias("units"), F.max("parcel_id").alias("parcel_id")))
    one, gone = (r.line_id for r in lines.filter("stage = 'paid'").orderBy("line_id").limit(2).collect())
    copy = (lines.filter(~((F.col("stage") == "paid") & (F.col("line_id") == gone)))
            .withColumn("units", F.col("units") + F.when((F.col("stage") == "paid") & (F.col("line_id") == one), 1).otherwise(0))
            .unionByName(spark.createDataFrame([("paid", "new", 1, None)], "stage string, line_id string, units long, parcel_id long")))
    got = diff_by_tree(lines, copy, ["stage", "line_id"], f"{scratch}/t", levels).collect()
    assert {(r.line_id, r.field, r.status) for r in got} == {(one, "units", "mismatch"), (gone, None, "missing_in_actual"), ("new", None, "missing_in_expected")}
    assert len(got) == 3
    assert 1 <= differing_ranges(spark, f"{scratch}/t/expected", f"{scratch}/t/actual", levels).count() <= 3


def test_tree_sees_repeated_and_null_rows(spark, scratch):
    rows = spark.createDataFrame([(1, None, 2), (2, 2, None), (None, 1, 1)], "id int, a int, b int")
    moved = spark.createDataFrame([(1, 2, None), (2, 2, None), (None, 1, 1)], "id int, a int, b int")
    assert {(r.id, r.field) for r in diff_by_tree(rows, moved, ["id"], f"{scratch}/a").collect()} == {(1, "a"), (1, "b")}
    assert diff_by_tree(rows, rows, ["id"], f"{scratch}/b").count() == 0
    assert diff_by_tree(rows.limit(0), rows, ["id"], f"{scratch}/c").count() == 3
