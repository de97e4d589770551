"""Page views enriched with the viewed product's supplier and shop as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .files import read_file_stream


def enrich_views(views: DataFrame, products: DataFrame) -> DataFrame:
    """Stream-static left join: every view keeps one row; unknown products keep nulls."""
    dims = products.select("product_id", "supplier_id", "shop_id").dropDuplicates(["product_id"])
    return (views.select("day", "ts", "device_id", "product_id")
            .join(dims, "product_id", "left")
            .select("day", "ts", "device_id", "product_id", "supplier_id", "shop_id"))


def stream_enrich_views(spark: SparkSession, source: str, schema, products: DataFrame, target: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append enriched views of the files present to ``target`` (exactly-once file sink)."""
    views = read_file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    out = enrich_views(views, products)
    q = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(target))
    q.awaitTermination()
    return spark.read.schema(out.schema).parquet(target)


def stream_enrich_visits_job(spark, data_dir):
    from ..session import work_path
    from ..tables import VISITS_SCHEMA, read_table, table_path
    base = work_path(spark, "enriched_views")
    return stream_enrich_views(spark, table_path(data_dir, "visits"), VISITS_SCHEMA,
                               read_table(spark, data_dir, "products"), f"{base}/views", f"{base}/checkpoint")
