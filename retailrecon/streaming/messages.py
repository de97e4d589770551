"""Audience request messages: decode JSON requests from a stream and write JSON replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import read_file_stream

REQUEST_SCHEMA = ("request_id string, customer_id long, category_prefix string, window_days int, "
                  "min_orders int, day date")


def decode_requests(messages: DataFrame, col: str = "value") -> DataFrame:
    """Parse request text; malformed or incomplete requests are kept with status 'malformed'."""
    parsed = messages.select(F.col(col).alias("raw"), F.from_json(col, REQUEST_SCHEMA).alias("r"))
    complete = (F.col("r.request_id").isNotNull() & F.col("r.customer_id").isNotNull()
                & F.col("r.day").isNotNull() & (F.coalesce("r.window_days", F.lit(0)) > 0)
                & (F.coalesce("r.min_orders", F.lit(0)) > 0))
    return parsed.select("raw", "r.*", F.when(complete, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"))


def encode_replies(requests: DataFrame) -> DataFrame:
    """One JSON reply per request: its id, status and the normalised request."""
    body = F.struct("request_id", "status", "customer_id", F.lower(F.trim("category_prefix")).alias("category_prefix"),
                    "window_days", "min_orders", F.date_format("day", "yyyy-MM-dd").alias("day"))
    return requests.select("request_id", "status", F.to_json(body).alias("reply"))


def stream_json_messages(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Decode the request files present, append encoded replies to ``target`` as JSON."""
    messages = read_file_stream(spark, source, "value string", fmt="text")
    replies = encode_replies(decode_requests(messages))
    q = (replies.writeStream.format("json").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(target))
    q.awaitTermination()
    return spark.read.schema(replies.schema).json(target)
