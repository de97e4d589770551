"""Document quality by co-training two classifiers.

One classifier sees a document's words, the other its page data: language, source,
length and layout.  Both start from the same labelled documents.  In every round
each scores a pool of unlabelled documents and hands the other those it is surest
of, so what one view makes obvious teaches the other, unless that one disagrees.
Labelled documents kept out of the rounds then calibrate the two and weigh them
against each other.

Models are fitted on bounded samples; every document is scored on its whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import free_worker_memory, spread_sample, unused_name

BUCKETS = 1 << 20  # of hashed words
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "¿¡«»…"
KEPT_WORDS = 100_000
LEAST_SCORE = 0.3  # below it a document is rejected; low, so that few good ones are

# Kinds of characters whose shares describe a page's layout.
KINDS = ["other", "lower", "upper", "digit", "blank", "line", "comma or full stop", "symbol"]


def character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    for i in range(0x3000):
        c = chr(i)
        kinds[i] = (5 if c == "\n" else 4 if c.isspace() else 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit()
                    else 6 if c in ".,;:?'" else 0 if c.isalpha() else 7)
    return kinds


class WordFeatures(dict):
    """Hashes of a word and of its first five letters, kept for words met again.

    With ``wanted``, only those hashes."""

    def __init__(self, wanted: set[int] | None = None):
        super().__init__()
        self.wanted = wanted

    def __missing__(self, word: str) -> tuple[int, ...]:
        bare = word.lower().strip(EDGES)
        found = {zlib.crc32(x.encode()) % BUCKETS for x in (bare, "^" + bare[:5])} if bare else set()
        found = tuple(found if self.wanted is None else found & self.wanted)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found
        return found


class Views:
    """The two views of a document: hashes of its distinct words, and numbers about its page."""

    def __init__(self, wanted: set[int] | None = None):
        self.features, self.kinds = WordFeatures(wanted), character_kinds()

    def __call__(self, text: str | None, lang: str | None, source: str | None) -> tuple[list[int], list[float]]:
        text = text or ""
        words = text.split()
        distinct = {*words}
        hashes = set()
        for found in map(self.features.__getitem__, distinct):
            if found:
                hashes.update(found)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        shares = np.bincount(self.kinds[points], minlength=len(KINDS)) / max(len(text), 1)
        page = [*shares.tolist(), np.log1p(len(text)), len(distinct) / max(len(words), 1) ** 0.8, len(text) / (len(words) + 1),
                zlib.crc32((lang or "").encode()) % 16, zlib.crc32((source or "").encode()) % 16]
        return list(hashes), page


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 10) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-6)
        w += np.clip(np.linalg.solve(curve, x.T @ (y - p) - ridge * w), -4, 4)
    return w


@dataclass
class TextView:
    """Logistic regression on the words that tell the classes apart best."""

    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: list[np.ndarray], y: np.ndarray, size: int = 256) -> TextView:
        seen = [np.bincount(np.concatenate([d for d, v in zip(docs, y) if v == k] or [np.zeros(0, int)]), minlength=BUCKETS)
                for k in (0, 1)]
        n = [max((y == k).sum(), 1) for k in (0, 1)]
        share = (seen[0] + seen[1] + 1) / (sum(n) + 2)
        z = np.abs(seen[1] / n[1] - seen[0] / n[0]) / np.sqrt(share * (1 - share).clip(1e-9) * (1 / n[0] + 1 / n[1]))
        words = np.sort(np.argsort(-z, kind="stable")[:size])
        words = words[z[words] > 4]
        return cls(words, fit_logistic(cls.matrix(words, docs), y))

    @staticmethod
    def matrix(words: np.ndarray, docs: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(docs), len(words)))
        for row, d in zip(x, docs):
            row[np.searchsorted(words, np.intersect1d(d, words))] = 1
        return x

    def logit(self, docs: list[np.ndarray]) -> np.ndarray:
        return self.matrix(self.words, docs) @ self.weights[:-1] + self.weights[-1]


@dataclass
class PageView:
    """Logistic regression on page data, each number cut into bins at its quantiles."""

    cuts: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def fit(cls, pages: np.ndarray, y: np.ndarray, bins: int = 12) -> PageView:
        cuts = [np.unique(np.concatenate([np.quantile(c, np.linspace(0, 1, bins)[1:-1]), np.quantile(c, [0.01, 0.03, 0.97, 0.99])]))
                for c in pages.T]
        return cls(cuts, fit_logistic(cls.matrix(cuts, pages), y))

    @staticmethod
    def matrix(cuts: list[np.ndarray], pages: np.ndarray) -> np.ndarray:
        return np.column_stack([np.arange(len(c) + 1) == np.searchsorted(c, x, "right")[:, None] for c, x in zip(cuts, pages.T)])

    def logit(self, pages: np.ndarray) -> np.ndarray:
        return self.matrix(self.cuts, pages) @ self.weights[:-1] + self.weights[-1]


@dataclass
class QualityModel:
    text: TextView
    page: PageView
    blend: np.ndarray

    def scores(self, docs: list[np.ndarray], pages: np.ndarray) -> np.ndarray:
        both = np.column_stack([self.text.logit(docs), self.page.logit(pages)])
        return 1 / (1 + np.exp(-np.clip(both @ self.blend[:-1] + self.blend[-1], -30, 30)))


def co_train(docs: list[np.ndarray], pages: np.ndarray, y: np.ndarray, rounds: int = 3, share: float = 0.1) -> QualityModel:
    """Fit both views; ``y`` is 1 (good), 0 (bad) or -1 (unlabelled).

    In each round either view labels the ``share`` of the pool it is surest of, in the
    classes' proportions, for the other, which takes those it does not hold for the opposite:
    an abusive text on a tidy page stays bad.  A fifth of the labelled documents only calibrates.
    """
    labelled, pool = np.flatnonzero(y >= 0), np.flatnonzero(y < 0)
    fold = labelled[::5]
    start = np.setdiff1d(labelled, fold)
    good = y[start].mean()
    taught = {"text": np.full(len(y), -1), "page": np.full(len(y), -1)}
    for known in taught.values():
        known[start] = y[start]
    for step in range(rounds + 1):
        rows = {k: np.flatnonzero(v >= 0) for k, v in taught.items()}
        text = TextView.fit([docs[i] for i in rows["text"]], taught["text"][rows["text"]])
        page = PageView.fit(pages[rows["page"]], taught["page"][rows["page"]])
        if step == rounds or not len(pool):
            break
        logits, n = {"text": text.logit([docs[i] for i in pool]), "page": page.logit(pages[pool])}, share * len(pool)
        for view, other in (("text", "page"), ("page", "text")):
            order = np.argsort(logits[view], kind="stable")
            best, worst = order[len(order) - int(n * good):], order[:int(n * (1 - good))]
            taught[other][pool[best[logits[other][best] > 0]]] = 1
            taught[other][pool[worst[logits[other][worst] < 0]]] = 0
    both = np.column_stack([text.logit([docs[i] for i in fold]), page.logit(pages[fold])])
    return QualityModel(text, page, fit_logistic(both, y[fold], 0.01))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = 8000, pool: int = 4000) -> QualityModel | None:
    """A model fitted on at most ``labelled`` labelled and ``pool`` other documents, chosen by a
    hash of doc_id.

    A document is good if every label it has says quality 1 and none says toxic.
    None if the labels hold only one class.
    """
    marks = (labels.filter("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good")))
    marks = spread_sample(marks, "_id", labelled)
    docs = docs.select("doc_id", "text", "lang", "source")
    # Both samples are bounded, so they can be broadcast.
    known = docs.join(F.broadcast(marks), F.col("doc_id") == F.col("_id")).drop("_id").dropDuplicates(["doc_id"])
    rest = spread_sample(docs, "doc_id", pool).join(F.broadcast(marks), F.col("doc_id") == F.col("_id"), "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views = Views()
        for batch in batches:
            found = [views(r["text"], r["lang"], r["source"]) for r in batch.to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(4), pa.array([w for w, _ in found], pa.list_(pa.int32())),
                                   pa.array([p for _, p in found], pa.list_(pa.float64()))], ["doc_id", "good", "words", "page"])

    rows = (known.unionByName(rest.withColumn("good", F.lit(-1)))
            .mapInArrow(run, "doc_id string, good int, words array<int>, page array<double>"
                        if dict(docs.dtypes)["doc_id"] == "string" else "doc_id long, good int, words array<int>, page array<double>")
            .toArrow().sort_by("doc_id"))
    y = rows["good"].to_numpy()
    if len({*y.tolist()} - {-1}) < 2:
        return None
    words = rows["words"].combine_chunks()
    flat, cuts = words.flatten().to_numpy(), np.concatenate([[0], np.cumsum([len(x) for x in words])])
    return co_train(np.split(flat, cuts[1:-1]), np.array(rows["page"].to_pylist()), y)


def score_quality(docs: DataFrame, model: QualityModel | None, name: str = "quality_score") -> DataFrame:
    """Every row of ``docs`` with a column ``name``: the probability (0 to 1) that it is good.

    A null or blank text scores 0.  Without a model all others score 1.  A column
    of that name in ``docs`` is replaced.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        views = Views({*model.text.words.tolist()} if model else set())
        for batch in batches:
            text, lang, source = (batch.column(batch.schema.get_field_index(c)) for c in ("text", "lang", "source"))
            blank = np.array([not (t.as_py() or "").strip() for t in text], bool)
            score = np.ones(len(batch))
            if model and len(batch):
                found = [views(t.as_py(), a.as_py(), b.as_py()) for t, a, b in zip(text, lang, source)]
                score = model.scores([np.array(w, int) for w, _ in found], np.array([p for _, p in found]))
            yield batch.append_column(name, pa.array(np.where(blank, 0.0, score)))
        del views
        free_worker_memory()

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` whose score is at least ``least``."""
    name = unused_name(docs, "quality_score")
    return score_quality(docs, fit_quality(docs, labels), name).filter(F.col(name) >= least).drop(name)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return (score_quality(docs.select("doc_id", "text", "lang", "source"), model)
            .select("doc_id", "quality_score", (F.col("quality_score") >= LEAST_SCORE).alias("keep")))
