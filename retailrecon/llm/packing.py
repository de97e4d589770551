"""Packing tokenised documents into training sequences of fixed capacity.

Only the histogram of piece lengths decides which lengths share a sequence, so
the plan is made from at most ``capacity`` counts: patterns of few lengths that
fill a sequence exactly are enumerated, non-negative least squares fits how
often each is used, and the rounded fit is taken.  Pieces it leaves over are
packed longest first, each into the fullest sequence with room.  Pieces are then
numbered in order of length over the whole table, and a piece's number alone
tells its place.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .common import free_worker_memory, kept_by_worker, saved
from .token_automaton import TokenAutomaton

END_ID = 1
BROADCAST_ROWS = 1_000_000


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``piece`` (from 0), ``start``, ``length``
    and ``tokens`` (little-endian unsigned 32-bit ids).

    A document's ids are those of its whole text, then ``end_id``; a null or empty
    text has only that.  Documents of more than ``capacity`` ids are cut into
    pieces of that length, of which the last may be shorter.  Repeated rows each
    give their pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, end = kept_by_worker(TokenAutomaton, tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):  # bounded output batches
                rows, pieces, starts, tokens = [], [], [], []
                texts = [t or "" for t in batch.column(1).slice(at, 256).to_pylist()]
                for i, found in enumerate(automaton.ids(texts), at):
                    ids = found.tobytes() + end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        rows.append(i)
                        pieces.append(k)
                        starts.append(start // 4)
                        tokens.append(ids[start:start + 4 * capacity])
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in tokens], pa.int64()), pa.array(tokens, pa.binary())],
                    ["doc_id", "piece", "start", "length", "tokens"])
        free_worker_memory(everything=False)

    schema = docs.select("doc_id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                         F.lit(0).cast("long").alias("length"), F.lit(b"").alias("tokens")).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def exact_patterns(counts: np.ndarray, spread: int = 24) -> np.ndarray:
    """Patterns of one to four present lengths whose sum is the capacity, one per row, padded with 0.

    ``counts[n]`` is the number of pieces of length ``n``; the capacity is its last index.
    Up to two of the lengths are taken from ``spread`` evenly spaced present ones.
    """
    capacity, present = len(counts) - 1, np.flatnonzero(counts)
    some = present[np.unique(np.linspace(0, len(present) - 1, spread).astype(int))]
    grids = [np.stack([x.ravel() for x in np.meshgrid(present, *more, indexing="ij")], 1)
             for more in ([[0], [0]], [some, [0]], [some, some])]
    first = np.concatenate(grids)
    rest = capacity - first.sum(1)
    first, rest = first[rest >= 0], rest[rest >= 0]
    fits = (rest == 0) | (counts[rest] > 0)
    return np.unique(np.sort(np.column_stack([first[fits], rest[fits]]), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative repeat counts of ``patterns`` whose use of lengths is nearest to ``counts``
    in least squares, by multiplicative updates."""
    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts))
        total[0] = 0
        return total

    goal = counts.astype(float)
    goal[0] = 0
    x = np.ones(len(patterns))
    for _ in range(steps):
        x *= goal[patterns].sum(1) / np.maximum(used(x)[patterns].sum(1), 1e-12)
    return x


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, given the number of pieces of each length.

    Returns rows (first, sequence, offset): the pieces from number ``first`` on, in order
    of length, lie at ``offset`` of the sequences ``sequence``, ``sequence`` + 1 and so on.
    """
    capacity, left = len(counts) - 1, counts.copy()
    next_piece = np.concatenate([[0], np.cumsum(counts)[:-1]])
    plan, sequences = [], 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((next_piece[length], sequence, offset))
        next_piece[length] += n
        left[length] -= n

    patterns = exact_patterns(counts) if counts.any() else np.zeros((0, 4), int)
    repeats = np.rint(fit_repeats(patterns, counts)).astype(int)
    for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        lengths = patterns[i][patterns[i] > 0].tolist()
        if n := min(repeats[i], *(left[x] // lengths.count(x) for x in lengths), left.sum()):
            offset = 0
            for x in lengths:
                place(x, n, sequences, offset)
                offset += x
            sequences += n

    room: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), sorted
    for x in np.flatnonzero(left)[::-1].tolist():
        while left[x]:
            if (at := bisect_left(room, (x, 0, 0))) == len(room):
                n = -(-left[x] // (capacity // x))
                room.append((capacity, sequences, n))
                sequences += n
            free, first, n = room.pop(at)
            if (k := min(n, left[x])) < n:
                insort(room, (free, first + k, n - k))
            place(x, k, first, capacity - free)
            if free > x:
                insort(room, (free - x, first, k))
    return np.array(sorted(plan), np.int64).reshape(-1, 3)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of at most
    ``capacity`` tokens, without gaps.

    Needs ``length`` (1 to ``capacity``); other columns are kept.  Which of the pieces of
    equal length takes which place follows the order of the rows.  The driver holds one
    count per length.
    """
    # Rows are written once, in order of length within each task, and numbered from the counts
    # of these runs, so that the tokens are never shuffled.
    schema = pieces.schema
    pieces = saved(pieces.sortWithinPartitions("length").withColumn("_at", F.monotonically_increasing_id())
                   .withColumn("_task", F.shiftright("_at", 33)), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = packing_plan(counts)
    smaller = np.concatenate([[0], np.cumsum(counts)[:-1]])
    runs = saved(pieces.groupBy("_task", "length").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
                 .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_task")) - F.col("_n"))
                 .drop("_n"), "runs")
    runs = F.broadcast(runs) if runs.count() <= BROADCAST_ROWS else runs
    numbered = (pieces.join(runs, ["_task", "length"]).withColumn("_number", F.col("_before") + F.col("_at") - F.col("_first"))
                .select(*schema.names, "_number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_number"))
            number = number + smaller[length]
            first, sequence, offset = plan[np.searchsorted(plan[:, 0], number, "right") - 1].T
            yield (batch.drop_columns(["_number"]).append_column("sequence_id", pa.array(sequence + number - first))
                   .append_column("offset", pa.array(offset)))

    long = F.lit(0).cast("long")
    return numbered.mapInArrow(run, numbered.drop("_number").withColumns({"sequence_id": long, "offset": long}).schema)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4,096 tokens, with a checksum of its ids."""
    packed = pack_corpus(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` under the word tokenizer in ``TOKENIZER_DIR``, with their ``tokens``, packed."""
    return pack_pieces(tokenize_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
