"""Audiences chosen by what customers did lately: a tree of conditions over their behaviour."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, day_between
from ..tables import read_table
from .common import sales_of

CONDITIONS = ["carted", "wished", "viewed", "paid", "returned"]
# Left something in the cart, or wished for something and looked at books or sent something back.
DEFAULT_TREE = ("or", ("and", "carted", ("not", "paid")), ("and", "wished", ("or", "viewed", "returned")))


def accepts(tree) -> Column:
    """A tree of conditions as one boolean column: a condition's name, ``("not", tree)``, or
    ``("and", tree, ...)`` and ``("or", tree, ...)`` to any depth."""
    if isinstance(tree, str):
        return F.col(tree)
    kind, *parts = tree
    tests = [accepts(part) for part in parts]
    if kind == "not" and len(tests) == 1:
        return ~tests[0]
    if kind not in ("and", "or") or not tests:
        raise ValueError(f"not a group of conditions: {tree!r}")
    return reduce(lambda a, b: a & b if kind == "and" else a | b, tests)


def behaviour_flags(carts: DataFrame, wishes: DataFrame, visits: DataFrame, lines: DataFrame, day="2025-12-31",
                    window_days: int = 90, category_prefix: str = "01.", least_viewed: int = 2) -> DataFrame:
    """Which conditions each customer meets in the days up to ``day``; customers without any row
    in that time are absent.

    Put something in the cart, wished for a product, viewed ``least_viewed`` products of a
    category, paid, sent something back.  Each table gives one row per customer before
    they meet.
    """
    d = as_date(day)
    recent = day_between("day", d - dt.timedelta(days=window_days - 1), d) & F.col("customer_id").isNotNull()
    seen = F.when(F.col("category_path").startswith(category_prefix), F.col("product_id"))
    found = {
        "carted": (carts, F.count("*") >= 1),
        "wished": (wishes, F.count("product_id") >= 1),
        "viewed": (visits, F.countDistinct(seen) >= least_viewed),
    }
    parts = [table.filter(recent).groupBy("customer_id").agg(test.alias(name)) for name, (table, test) in found.items()]
    parts.append(lines.filter(recent).groupBy("customer_id").agg(F.max(sales_of("paid")).alias("paid"),
                                                                 F.max("is_return").alias("returned")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("customer_id").agg(*[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in CONDITIONS])


def audience_nested(flags: DataFrame, tree=DEFAULT_TREE) -> DataFrame:
    """The customers that ``tree`` accepts, with their conditions."""
    return flags.filter(accepts(tree))


def audience_nested_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience_nested(behaviour_flags(*[read_table(spark, data_dir, t) for t in ("carts", "wishes", "visits", "order_lines")]))


AUDIENCE_NESTED_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM carts WHERE day BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'),
     w AS (SELECT DISTINCT customer_id FROM wishes WHERE day BETWEEN DATE '2025-10-03' AND DATE '2025-12-31' AND product_id IS NOT NULL),
     v AS (SELECT customer_id FROM visits WHERE day BETWEEN DATE '2025-10-03' AND DATE '2025-12-31' AND starts_with(category_path, '01.')
           GROUP BY 1 HAVING count(DISTINCT product_id) >= 2),
     o AS (SELECT * FROM order_lines WHERE day BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'),
     a AS (SELECT customer_id FROM c UNION SELECT customer_id FROM w),
     f AS (SELECT customer_id, customer_id IN (FROM c) AS carted, customer_id IN (FROM w) AS wished,
                  customer_id IN (SELECT customer_id FROM v WHERE customer_id IS NOT NULL) AS viewed,
                  customer_id IN (SELECT customer_id FROM o WHERE stage = 'paid' AND NOT is_return) AS paid,
                  customer_id IN (SELECT customer_id FROM o WHERE is_return) AS returned FROM a)
SELECT * FROM f WHERE (carted AND NOT paid) OR (wished AND (viewed OR returned))"""
