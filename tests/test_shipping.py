"""Shipping times, and joins of tables kept in shards."""

from retailrecon.plans import shipping
from retailrecon.sources.shards import read_shard, write_shards
from retailrecon.tables import read_table
from tests.helpers import assert_matches_sql


def test_shipping_days(spark, data_dir):
    assert_matches_sql(shipping.shipping_days_job(spark, data_dir), shipping.SHIPPING_DAYS_SQL, data_dir)


def test_shards_join_where_they_lie(spark, data_dir):
    paid, shipped = shipping.sharded_line_days(read_table(spark, data_dir, "order_lines"), 4)
    joined = paid.hint("merge").join(shipped, shipping.KEYS)
    joined.collect()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_one_shard_can_be_read_alone(spark, scratch):
    rows = spark.range(1000)
    write_shards(rows, "numbers_in_shards", f"{scratch}/t", ["id"], 4)
    shards = [{r.id for r in read_shard(spark, "numbers_in_shards", f"{scratch}/t", i).collect()} for i in range(4)]
    assert all(shards) and sum(map(len, shards)) == 1000 and set.union(*shards) == set(range(1000))
