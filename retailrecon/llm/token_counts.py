"""Token counts of whole texts, by a tokenizer compiled to a finite-state transducer."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import free_worker_memory, kept_by_worker
from .token_automaton import TokenAutomaton


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) of every row of ``docs``.

    Counts equal those of the tokenizer without added special tokens; special
    strings inside a text count as it reads them.  A null text counts as empty:
    0 bytes and 0 tokens.  Repeated rows each return a row, and columns besides
    ``doc_id`` and ``text`` are not read.  ``tokenizer_file`` must exist on
    every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept_by_worker(TokenAutomaton, tokenizer_file)
        for batch in batches:
            for at in range(0, max(len(batch), 1), 1024):
                part = batch.slice(at, 1024)
                counts = automaton.counts([t or "" for t in part.column(2).to_pylist()])
                yield pa.record_batch([part.column(0), part.column(1), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])
        free_worker_memory(everything=False)

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select("doc_id", size, "text")
    schema = rows.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema
    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document under the word tokenizer in ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
