"""Reading the warehouse tables.

Each table is one Parquet dataset named after it under a data folder.  Readers
return lazy DataFrames; filters and column selections applied later reach the
Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Column metadata key marking a table whose exact duplicate rows were removed
# when it was loaded (the clean order-line table); it survives filters and
# projections that keep the column.
DEDUPLICATED = "retailrecon.deduplicated"


def mark_deduplicated(df: DataFrame, column: str = "line_id") -> DataFrame:
    """Tag ``df`` as free of exact duplicate rows."""
    return df.withMetadata(column, {**df.schema[column].metadata, DEDUPLICATED: True})


def is_deduplicated(df: DataFrame) -> bool:
    return any(f.metadata.get(DEDUPLICATED) for f in df.schema.fields)


def row_digests(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, ``_digest0`` and ``_digest1``, that stand for a whole row."""
    # A hash skips nulls, so where they are is hashed too.
    cells = [*columns, *[F.isnull(c) for c in columns]]
    return [F.xxhash64(F.lit(i), *cells).alias(f"_digest{i}") for i in range(2)]


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop exact duplicate rows (replayed loads) so that sums count each row once.

    With ``columns``, only those are returned and shuffled: two 64-bit hashes stand for
    the rest of a row when rows are compared.

    Apply it after row filters on the partition columns, so that only the slice
    a report reads is shuffled.  Reports made only of distinct counts, minima
    and maxima do not need it, and rows of the clean line table (already
    deduplicated when loaded) pass through without a shuffle.
    """
    if is_deduplicated(df):
        return df if columns is None else df.select(*columns)
    if columns is None:
        return df.dropDuplicates()
    return df.select(*columns, *row_digests(df.columns)).dropDuplicates().select(*columns)


# Fixed schemas of tables read as file streams (no inference on arriving files).
SEARCH_EVENTS_SCHEMA = (
    "day date, ts timestamp_ntz, event_kind int, word string, app_id int, search_type int, "
    "device_id string, request_id string, root_request_id string, result_count int, position int, "
    "product_id bigint, order_id bigint, customer_id bigint, quantity bigint, unit_price decimal(18,2), "
    "paid_amount decimal(18,2), cash_paid decimal(18,2)")
VISITS_SCHEMA = (
    "day date, hour int, ts timestamp_ntz, device_id string, customer_id bigint, source int, "
    "traffic_platform int, division_id int, shop_type int, category_path string, supplier_id string, "
    "product_id bigint, page_type string, is_new boolean")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
