"""Retail metrics and data reconciliation on Spark.

Reports (sales, users, suppliers, customers, search, merchandising, channel
attribution, audiences) are computed from order, traffic and search tables as
DataFrame plans; reconciliation jobs compare published tables with recomputed
ones row by row.  Every public function takes and returns DataFrames, so the
whole job stays a lazy plan that Catalyst optimises and Spark distributes.
"""

__all__ = ["session", "tables"]
