"""Approximate nearest neighbours by a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then placed in the leaf it
falls into.  A query walks the tree best bin first: a priority queue holds the
branches not taken, and the nearest is opened next, leaf after leaf.  How many
leaves it visits is calibrated on sample vectors, widening until the wanted
recall is reached.  Vectors and queries meet per leaf; a leaf with many of either
is dealt out in parts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .common import saved, spread_sample


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """Up to ``k`` distinct centres of unit vectors."""
    centres = np.unique(x[rng.choice(len(x), min(k, len(x)), replace=False)], axis=0)
    for _ in range(steps):
        nearest = (x @ centres.T).argmax(1)
        sums = np.stack([x[nearest == i].sum(0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1)
        centres = sums[norms > 1e-9] / norms[norms > 1e-9, None]
    return centres


class ClusterTree:
    """Inner nodes hold their children's centres; leaves are numbered."""

    def __init__(self, sample: np.ndarray, branches: int = 8, leaf_sample: int = 48, seed: int = 3):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's number, or -1 - leaf
        self.leaves = 0
        rng, waiting = np.random.default_rng(seed), [(sample, -1, 0)]
        while waiting:
            x, parent, place = waiting.pop()
            centres = k_means(x, branches, rng) if len(x) > leaf_sample else x[:0]
            nearest = (x @ centres.T).argmax(1) if len(centres) > 1 else np.zeros(len(x), int)
            if len(np.unique(nearest)) < 2 and parent >= 0:
                self.children[parent][place] = -1 - self.leaves
                self.leaves += 1
                continue
            if len(np.unique(nearest)) < 2:
                centres = x.mean(0, keepdims=True)
            node = len(self.centres)
            self.centres.append(centres)
            self.children.append([0] * len(centres))
            if parent >= 0:
                self.children[parent][place] = node
            if len(centres) == 1:
                self.children[node][0], self.leaves = -1, 1
            else:
                waiting += [(x[nearest == i], node, i) for i in range(len(centres))]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf each unit vector falls into."""
        leaf, waiting = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                nearest = (x[rows] @ self.centres[node].T).argmax(1)
                waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return leaf

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(-1.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                for score, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                    heapq.heappush(queue, (-score, child))

    def calibrated_visits(self, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
        """Leaves to visit so that sample vectors find ``recall`` of their ``k`` nearest."""
        leaf, needed = self.leaf_of(sample), []
        for i in range(0, len(sample), max(1, len(sample) // queries)):
            scores = sample @ sample[i]
            scores[i] = -2
            nearest = np.argpartition(-scores, min(k, len(sample)) - 1)[:k]
            order = {x: n for n, x in enumerate(self.nearest_leaves(sample[i]), 1)}
            needed += [order[x] for x in leaf[nearest].tolist()]
        return int(np.quantile(needed, recall, method="higher")) if needed else 1


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def best_matches(ids: np.ndarray, x: np.ndarray, norms: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, float]]:
    """The ``k`` rows of largest cosine, ties by smaller id."""
    rough = np.where(ids == own, -2, (x @ query) / (norms * np.linalg.norm(query)))
    least = np.partition(rough, -k)[-k] if len(rough) > k else -1.5
    near = np.flatnonzero((rough >= least - 1e-9) & (rough > -1.5))
    # Row by row, so that equal vectors get equal scores.
    scores = (x[near] * query).sum(1) / np.sqrt((x[near] * x[near]).sum(1) * (query * query).sum())
    order = np.lexsort((ids[near], -scores))[:k]
    return list(zip(ids[near][order].tolist(), scores[order].tolist()))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5, sample: int = 10_000, recall: float = 0.95,
                    part_rows: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the ``k`` nearest
    vectors found for every vector whose vec_id is divisible by ``every``.

    Vectors that are null, zero, or hold a null or non-finite number take no part.  Those of
    different length are not compared: each length has its own tree.  Of rows with equal vec_id the
    smallest vector counts; rows without vec_id are left out.  A query with fewer than ``k``
    others gets all of them.  ``sample`` bounds the vectors that a tree is fitted on; leaves grow once
    there are more.
    """
    usable = (F.exists("embedding", lambda v: v != 0)
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = saved(vectors.filter(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                 .agg(F.min("embedding").alias("embedding")), "vectors")
    found = rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    for size in sorted(r[0] for r in rows.select(F.size("embedding")).distinct().collect()):
        alike = rows.filter(F.size("embedding") == size)
        found = found.unionByName(nearest_alike(alike, every, k, sample, recall, part_rows))
    return found


def nearest_alike(rows: DataFrame, every: int, k: int, sample: int, recall: float, part_rows: int) -> DataFrame:
    """``nearest_vectors`` among usable vectors of one length."""
    fitted = spread_sample(rows, "vec_id", sample).toArrow().sort_by("vec_id")
    points = unit(matrix(fitted["embedding"]))
    tree = ClusterTree(points)
    visits = tree.calibrated_visits(points, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("leaf", pa.array(tree.leaf_of(unit(matrix(batch.column(1))))))

    placed = saved(rows.mapInArrow(place, rows.withColumn("leaf", F.lit(0).cast("long")).schema), "placed-vectors")
    counts = dict(placed.groupBy("leaf").count().collect())  # one number per leaf

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves = [], []
            for i, query in enumerate(unit(matrix(batch.column(1))) if len(batch) else []):
                held = 0
                for n, leaf in enumerate(tree.nearest_leaves(query)):
                    if n >= visits and held > k:
                        break
                    held += counts.get(leaf, 0)
                    if leaf in counts:
                        rows.append(i)
                        leaves.append(leaf)
            yield batch.take(pa.array(rows, pa.int64())).append_column("leaf", pa.array(leaves, pa.int64()))

    queries = saved(rows.filter(F.col("vec_id") % every == 0).mapInArrow(route, placed.schema), "routed-queries")
    asked = dict(queries.groupBy("leaf").count().collect())

    def parts(held: dict[int, int]) -> F.Column:
        """Parts that a leaf's rows are dealt into: one, but for large leaves."""
        large = {leaf: -(-n // part_rows) for leaf, n in held.items() if n > part_rows}
        if not large:
            return F.lit(1)
        return F.coalesce(F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("leaf")], F.lit(1))

    def dealt(df: DataFrame, mine: dict[int, int], other: dict[int, int], names: tuple[str, str]) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return (df.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), parts(mine)).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), parts(other).cast("int") - 1))))

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(held) and len(asking):
            ids, x = held["vec_id"].to_numpy(), matrix(held["embedding"])
            norms = np.linalg.norm(x, axis=1)
            for own, query in zip(asking["vec_id"].to_pylist(), matrix(asking["embedding"])):
                found += [(own, i, score) for i, score in best_matches(ids, x, norms, query, own, k)]
        own, ids, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(own, pa.int64()), "vec_id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    keys = ["leaf", "held_part", "asked_part"]
    found = (dealt(placed, counts, asked, ("held_part", "asked_part")).groupBy(*keys)
             .cogroup(dealt(queries, asked, counts, ("asked_part", "held_part")).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))
