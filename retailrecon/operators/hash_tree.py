"""Find the few rows in which two large tables differ without joining the tables.

Keys are spread over ranges by hash, and a tree holds a digest of every range and of every 256 nodes below
a node.  Two trees are compared from the top, going down only where digests differ.  A stored tree can be
compared with those of any later copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import row_digests
from .diff import diff_exact

BITS = 8
NODE_SCHEMA = "node bigint, digest bigint"


def _range_of(keys: list[str], levels: int) -> Column:
    return F.xxhash64(*keys).bitwiseAND(F.lit((1 << BITS * levels) - 1))


def write_hash_tree(df: DataFrame, keys: list[str], tree: str, levels: int = 2) -> None:
    """Write the digests of ``df``, one folder per level.

    ``levels`` of 2 make 65,536 ranges and 3 make 16.7 million; a range should hold some thousand rows.
    """
    spark = df.sparkSession
    rows = df.select(_range_of(keys, levels).alias("node"), *row_digests(df.columns))
    # The exclusive or alone would miss a pair of equal rows; the other sum stays within 64 bits for 2**32 rows.
    parts = [F.count("*"), F.bit_xor("_digest0"), F.sum(F.shiftrightunsigned("_digest1", 33))]
    nodes = rows.groupBy("node").agg(F.xxhash64("node", *parts).alias("digest"))
    for level in range(levels, 0, -1):
        nodes.write.mode("overwrite").parquet(f"{tree}/level={level}")
        below = spark.read.schema(NODE_SCHEMA).parquet(f"{tree}/level={level}")
        # A digest covers the number of its own node, so equal digests can't cancel each other.
        nodes = (below.select(F.shiftright("node", BITS).alias("node"), "digest").groupBy("node")
                 .agg(F.xxhash64("node", F.bit_xor("digest")).alias("digest")))


def differing_ranges(spark: SparkSession, expected_tree: str, actual_tree: str, levels: int = 2) -> DataFrame:
    """``node`` of each range whose rows differ between two trees of the same ``levels``."""
    found = None
    for level in range(1, levels + 1):
        sides = [spark.read.schema(NODE_SCHEMA).parquet(f"{tree}/level={level}") for tree in (expected_tree, actual_tree)]
        if found is not None:
            parents = found.withColumnRenamed("node", "parent")
            sides = [s.join(parents, F.shiftright("node", BITS) == F.col("parent"), "left_semi") for s in sides]
        expected, actual = sides
        found = (expected.join(actual.withColumnRenamed("digest", "other"), "node", "full")
                 .filter(~F.col("digest").eqNullSafe(F.col("other"))).select("node"))
    return found


def diff_by_tree(expected: DataFrame, actual: DataFrame, keys: list[str], trees: str, levels: int = 2) -> DataFrame:
    """Every difference between two tables with unique ``keys``, in both directions, as rows of
    ``(keys, field, status, expected, actual)``.

    ``actual`` needs the columns of ``expected`` and takes their types.  Each table is read once for its
    tree, written under ``trees``, and once for the rows of differing ranges; only those rows are joined.
    """
    actual = actual.select(*[F.col(f.name).cast(f.dataType) for f in expected.schema])
    sides = {"expected": expected, "actual": actual}
    for name, df in sides.items():
        write_hash_tree(df, keys, f"{trees}/{name}", levels)
    ranges = differing_ranges(expected.sparkSession, f"{trees}/expected", f"{trees}/actual", levels)
    e, a = (df.join(ranges, _range_of(keys, levels) == F.col("node"), "left_semi") for df in sides.values())
    fields = [c for c in expected.columns if c not in keys]
    extra = diff_exact(a, e, keys, fields).filter("status = 'missing_in_actual'").withColumn("status", F.lit("missing_in_expected"))
    return diff_exact(e, a, keys, fields).unionByName(extra)
