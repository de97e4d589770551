"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, written as Parquet
and read again, and the folder of the tables it needs besides them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from retailrecon.llm.common import saved
from retailrecon.llm.decontamination import drop_contaminated
from retailrecon.llm.language_id import drop_unknown_language
from retailrecon.llm.near_duplicates import drop_near_duplicates
from retailrecon.llm.packing import pack_corpus
from retailrecon.llm.quality import drop_low_quality
from retailrecon.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Texts reach Python 4 MB at a time.

    Buffers for the usual ten thousand rows stay with every executor and worker once
    they have been needed, and texts may be long.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
        return stage(spark, docs, sf_dir)

    return run


@in_small_batches
def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers reject."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


@in_small_batches
def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    return drop_unknown_language(docs)


@in_small_batches
def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@in_small_batches
def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return pack_corpus(docs)


STAGES = [("quality classifier", keep_quality), ("language identification", keep_languages),
          ("near-duplicate removal", keep_distinct), ("benchmark decontamination", keep_clean),
          ("sequence packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that every stage keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
