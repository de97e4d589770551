"""Distinct visitors from daily sets of numbered devices."""

from pyspark.sql import functions as F

from retailrecon.operators.numbering import number_ids
from retailrecon.plans import visitor_states as v
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows


def test_rolling_visitors(spark, data_dir):
    assert_matches_sql(v.rolling_visitors_job(spark, data_dir), v.ROLLING_VISITORS_SQL, data_dir)


def test_later_loads_extend_states(spark, data_dir, scratch):
    """Rows of the same days in two loads, one of them twice, give what one load gives."""
    visits = read_table(spark, data_dir, "visits").filter("day between '2025-03-01' and '2025-03-31'")
    early = F.crc32("device_id") % 3 == 0
    for state, loads in {"parts": [visits.filter(early), visits, visits.filter(~early)], "whole": [visits]}.items():
        for load in loads:
            v.add_visitors(load, f"{scratch}/{state}")
    got, expected = (v.rolling_visitors(spark, f"{scratch}/{s}", "2025-03-10", "2025-03-20").collect() for s in ("parts", "whole"))
    assert got
    assert_same_rows(got, expected)


def test_numbers_stay(spark, scratch):
    ids = [["b"], ["a"], ["b"], [None], [""]]
    first = number_ids(spark.createDataFrame(ids, "id string"), f"{scratch}/d", "id").collect()
    assert sorted(r.number for r in first) == [0, 1, 2]
    more = number_ids(spark.createDataFrame([["c"], ["a"], ["0"]], "id string"), f"{scratch}/d", "id").collect()
    assert {*first} < {*more} and sorted(r.number for r in more) == [0, 1, 2, 3, 4]
    assert {*number_ids(spark.createDataFrame([], "id string"), f"{scratch}/d", "id").collect()} == {*more}


def test_partitions_follow_the_number_of_devices(spark, scratch):
    visits = spark.range(70_000).selectExpr("date'2025-01-01' AS day", "5 AS division_id", "concat('d', id) AS device_id")
    v.add_visitors(visits, scratch)
    found = v.rolling_visitors(spark, scratch, "2025-01-01", "2025-01-02")
    assert {tuple(r)[1:] for r in found.collect()} == {(m, n, 70_000, 70_000) for m in ("books", "all") for n in (70_000, 0)}
    assert ", 21), REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
