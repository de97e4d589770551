"""File-stream helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file-stream source accepts: folders as they are, a single file as a
    one-file glob (the source lists globs, but insists that a plain path is a folder)."""
    if _is_dir(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream with a fixed schema (no inference on arriving files)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(spark, path))
