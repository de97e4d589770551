"""Hard negatives: vectors of other labels that score almost as high as a positive.

Anchors, the vectors that examples are mined for, form a spanning tree of short edges.
A candidate's score with an anchor differs from its score with the parent anchor by no
more than the edge's length times the candidate's norm.  Walking down the tree thus
bounds every score from the one before, and only candidates whose bounds overlap the
window that is looked for are scored again.

Anchors and candidates meet in blocks: first for the positives of each anchor, then for
the negatives within the windows that the positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

TREE_ANCHORS, SLICE_ROWS = 512, 4096


def spanning_tree(x: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, edge length) of a minimum spanning tree, parents first; the root's parent is -1."""
    near, parent = np.full(len(x), np.inf), np.full(len(x), -1)
    left, tree, at = np.ones(len(x), bool), [], 0
    for _ in range(len(x)):
        left[at] = False
        tree.append((at, int(parent[at]), float(near[at])))
        far = np.sqrt(np.square(x - x[at]).sum(1))
        closer = left & (far < near)
        near[closer], parent[closer] = far[closer], at
        at = int(np.where(left, near, np.inf).argmin())
        if not left[at]:
            at = int(left.argmax())
    return tree


def exact_scores(x: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles, without rounding."""
    if np.abs(x).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor) < 2**53:
        return (x @ anchor).astype(np.int64)
    return x.astype(np.int64) @ anchor.astype(np.int64)


def walk(tree: list[tuple[int, int, float]], anchors: np.ndarray, x: np.ndarray,
         wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor of the tree, the candidates (rows of ``x``) that ``wanted`` picks by their bounds, and their scores.

    ``wanted`` gets the anchor and the least and greatest score that every candidate can have.
    """
    norms, bounds = np.linalg.norm(x, axis=1), {}
    last = {parent: at for at, parent, _ in tree}
    for at, parent, edge in tree:
        if parent < 0:
            low = high = exact_scores(x, anchors[at]).astype(np.float64)
        else:
            # A little wider than in theory, for rounding.
            low, high = bounds.pop(parent) if last[parent] == at else bounds[parent]
            reach = (edge * norms) * (1 + 1e-9) + np.maximum(np.abs(low), np.abs(high)) * 1e-9
            low, high = low - reach, high + reach
        rows = np.flatnonzero(wanted(at, low, high))
        scores = exact_scores(x[rows], anchors[at])
        if at in last:
            low, high = low.copy(), high.copy()
            low[rows] = high[rows] = scores
            bounds[at] = low, high
        yield at, rows, scores


def best_bound(low: np.ndarray, k: int) -> float:
    """A score that ``k`` candidates are sure to reach."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy().reshape(len(column), -1)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100, scale: int = 256, block_rows: int = 65_536) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows whose vec_id is divisible by ``every``; their positives are the ``positives``
    best rows of the same label.  For each of these, the ``negatives`` best rows of other labels follow that
    score from ``low_percent`` to ``high_percent`` of the positive's score.  Scores are inner products of
    the vectors' components times ``scale``, rounded down to whole numbers, so they are the
    same wherever they are computed; ties go to the smaller vec_id.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no part, nor do vectors so
    long that a score might not fit in 64 bits.  Vectors of different length are not compared.  Of rows with
    equal vec_id the smallest vector counts.  Fewer candidates give fewer rows.  A task
    holds ``block_rows`` anchors and candidates at most.
    """
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    small = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v) < 2.0**62
    rows = saved(vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                 .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                 .agg(F.min(F.struct("embedding", F.col("label").cast("string").alias("label"))).alias("row"))
                 .select("vec_id", "row.label", "row.embedding").select("vec_id", "label", whole.alias("vector"))
                 .filter(small).withColumn("size", F.size("vector")), "scored-vectors")
    anchors = rows.filter(F.col("vec_id") % every == 0)
    n, asked = rows.count(), anchors.count()
    # Enough blocks to keep every core busy, more if they would grow too large.
    held_parts = max(-(-n // block_rows), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asked_parts = max(1, -(-asked // block_rows))
    keys = ["size", "held_part", "asked_part"]

    def part(parts: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every_part(parts: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    held = rows.withColumn("held_part", part(held_parts)).withColumn("asked_part", every_part(asked_parts)).groupBy(*keys)

    def meet(asking: DataFrame, choose: Callable, schema: str) -> DataFrame:
        """``choose`` applied to every block of candidates and tree of anchors."""
        names = [field.split()[0] for field in schema.split(", ")]

        def run(held: pa.Table, asking: pa.Table) -> pa.Table:
            found = [[] for _ in names]
            if len(held) and len(asking):
                asking = asking.sort_by([("label", "ascending"), ("vec_id", "ascending")])
                ids, labels, x = held["vec_id"].to_numpy(), np.array(held["label"].to_pylist(), object), matrix(held["vector"])
                for i in range(0, len(asking), TREE_ANCHORS):
                    group = asking.slice(i, TREE_ANCHORS)
                    anchors = matrix(group["vector"])
                    tree = spanning_tree(anchors)
                    for j in range(0, len(ids), SLICE_ROWS):
                        part = slice(j, j + SLICE_ROWS)
                        for columns in choose(group, partial(walk, tree, anchors, x[part]), ids[part], labels[part]):
                            for out, column in zip(found, columns):
                                out.append(column)
            return pa.table({name: pa.array(np.concatenate([np.empty(0, np.int64), *column])) for name, column in zip(names, found)})

        asking = asking.withColumn("asked_part", part(asked_parts)).withColumn("held_part", every_part(held_parts))
        return held.cogroup(asking.groupBy(*keys)).applyInArrow(run, schema)

    def choose_positives(group: pa.Table, scored: Callable, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        own, own_labels = group["vec_id"].to_numpy(), group["label"].to_pylist()

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (labels == own_labels[at]) & (ids != own[at])
            return same & (high >= best_bound(low[same], positives))

        for at, near, scores in scored(wanted):
            best = first(ids[near], scores, positives)
            yield np.full(len(best), own[at]), ids[near[best]], scores[best]

    def choose_negatives(group: pa.Table, scored: Callable, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        own, own_labels, windows = group["vec_id"].to_numpy(), group["label"].to_pylist(), group["positives"].to_pylist()

        def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            other, found = labels != own_labels[at], np.zeros(len(ids), bool)
            for window in windows[at]:
                least, most = low_percent * window["score"] / 100, high_percent * window["score"] / 100
                sure = other & (low >= least + 1) & (high <= most - 1)
                found |= other & (high >= max(least - 1, best_bound(low[sure], negatives))) & (low <= most + 1)
            return found

        for at, near, scores in scored(wanted):
            for window in windows[at]:
                # In whole numbers, which Python does not limit to 64 bits.
                least, most = -(-low_percent * window["score"] // 100), high_percent * window["score"] // 100
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best = inside[first(ids[near[inside]], scores[inside], negatives)]
                yield (np.full(len(best), own[at]), np.full(len(best), window["id"]), ids[near[best]],
                       np.full(len(best), window["score"]), scores[best])

    def best_of(found: DataFrame, by: list[str], score: str, ties: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), ties))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    found = best_of(meet(anchors, choose_positives, "anchor_id long, id long, score long"), ["anchor_id"], "score", "id", positives)
    asking = anchors.join(found.groupBy(F.col("anchor_id").alias("vec_id"))
                          .agg(F.collect_list(F.struct("id", "score")).alias("positives")), "vec_id")
    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    return (best_of(meet(saved(asking, "anchors"), choose_negatives, columns), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
