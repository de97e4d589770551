"""Phrases whose words occur together more often than apart.

Phrases are counted in truncated suffix trees.  A suffix is the words from one
place to the end of its piece of text, ``max_words`` at most; every phrase
occurs as often as there are suffixes below it.  Suffixes are divided by their
first word among groups that fit in memory, and each group grows its own trees:
level by level, a node's count is the sum over the leaves below it.

A prefix that ends in a word too frequent for one group is extended by the next word, so
such suffixes go to several groups.  Only phrases made of frequent words alone are then
counted in parts, and the parts added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .common import saved

# White space and punctuation that ends a piece become spaces and line feeds; A-Z becomes lower case.
PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")
SLICE_BYTES = 8 << 20


def slices(texts: Iterable[bytes], overlap: int, size: int = SLICE_BYTES) -> Iterator[tuple[bytes, bool]]:
    """The normalised texts, one piece per line, in slices of about ``size`` bytes.

    A slice ends where a text or piece ends.  Only a longer piece is cut, between words: its slice is
    marked, and the next one begins with its last ``overlap`` words again.
    """
    waiting, held = [], 0
    for text in texts:
        text, reach = text.translate(PLAIN), size
        while len(text) > reach:
            end = text.rfind(b"\n", 0, reach)
            if end >= 0:
                yield text[:end], False
                text, reach = text[end + 1:], size
                continue
            end = text.rfind(b" ", 0, reach)
            words = text[:max(end, 0)].split()
            if len(words) > overlap:
                yield text[:end], True
                text, reach = b" ".join(words[len(words) - overlap:]) + text[end:], size
            else:
                reach *= 2
        waiting.append(text)
        held += len(text)
        if held > size:
            yield b"\n".join(waiting), False
            waiting, held = [], 0
    yield b"\n".join(waiting), False


def word_numbers(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a normalised text, and the number of each word in order; -1 ends a piece."""
    tokens = pa.array(text.replace(b"\n", b" \n ").split(b" "), pa.binary()).dictionary_encode()
    words, numbers = tokens.dictionary, tokens.indices.to_numpy()
    gap, end = pc.index_in(pa.array([b"", b"\n"]), words).to_pylist()
    if end is not None:
        numbers = np.where(numbers == end, -1, numbers)
    return words, numbers[numbers != gap] if gap is not None else numbers


def counted_rows(rows: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a matrix, sorted, and the sum of their counts."""
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(1)][:len(rows)])
    counts = np.ones(len(rows), np.int64) if counts is None else counts[order]
    return rows[first], np.add.reduceat(counts, first) if len(first) else counts


def suffix_rows(numbers: np.ndarray, depth: int, cut: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes of ``depth`` words at most, padded with -1, and how often each occurs."""
    padded = np.r_[numbers, np.full(depth, -1, numbers.dtype)]
    rows = np.stack([padded[i:i + len(numbers)] for i in range(depth)], axis=1)
    if cut:
        rows = rows[:len(rows) - depth + 1]
    for i in range(1, depth):
        rows[rows[:, i - 1] < 0, i] = -1
    return counted_rows(rows[rows[:, 0] >= 0])


def hashes(words: pa.Array, lang: str) -> np.ndarray:
    """A hash of each word of a language, and zero for none at the end."""
    start = lang.encode() + b" "
    return np.array([*(xxhash.xxh64_intdigest(start + w) for w in words.to_pylist()), 0], np.uint64)


def tree_counts(rows: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The phrases and counts of all nodes below the first words, level by level, from the leaves (suffixes)."""
    node, alive, width = rows[:, 0].astype(np.int64), np.ones(len(rows), bool), int(rows.max(initial=0)) + 1
    for level in range(1, rows.shape[1]):
        alive = alive & (rows[:, level] >= 0)
        leaves = np.flatnonzero(alive)
        if not len(leaves):
            return
        _, first, inverse = np.unique(node[leaves] * width + rows[leaves, level], return_index=True, return_inverse=True)
        total = np.zeros(len(first), np.int64)
        np.add.at(total, inverse, counts[leaves])
        node[leaves] = inverse
        yield rows[leaves[first], :level + 1], total


def phrase_counts(docs: DataFrame, max_words: int, least: int, group_suffixes: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``word`` and ``n`` of every word, and ``lang``, ``phrase``, ``size`` and ``n`` of all phrases
    of two words or more that occur ``least`` times."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def parts(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, pa.Array, np.ndarray, bool]]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table["lang"].unique().to_pylist():
                own = table["text"].filter(pc.equal(table["lang"], lang))
                for text, cut in slices((t.as_py().encode() for t in own), overlap):
                    yield lang, *word_numbers(text), cut

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers, _ in parts(batches, 0):
            n = np.bincount(numbers[numbers >= 0], minlength=len(words))
            used = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), words.take(pa.array(used)).cast(pa.string()), pa.array(n[used])],
                                  ["lang", "word", "n"])

    words = saved(texts.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = max(1, -(-2 * total // group_suffixes))  # half full on average
    # There are at most a few such words per group.
    frequent = words.filter(F.col("n") > group_suffixes // 4).select("lang", "word").collect()
    frequent = np.array([xxhash.xxh64_intdigest(f"{r.lang} {r.word}") for r in frequent], np.uint64)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers, cut in parts(batches, max_words - 1):
            rows, counts = suffix_rows(numbers, max_words, cut)
            rows, counts = rows[rows[:, 1] >= 0], counts[rows[:, 1] >= 0]
            own = hashes(words, lang)
            key, length = own[rows[:, 0]], np.ones(len(rows), np.int64)
            for level in range(1, max_words):
                longer = (length == level) & np.isin(own[rows[:, level - 1]], frequent)
                key = np.where(longer, key * np.uint64(0x9E3779B97F4A7C15) + own[rows[:, level]], key)
                length += longer
            # The group also tells the length of its prefixes.
            group = ((key >> np.uint64(11)) % np.uint64(groups)).astype(np.int64) * max_words + length - 1
            order = np.argsort(group, kind="stable")
            rows, counts, group = rows[order], counts[order], group[order]
            cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
            needed, suffixes, sums = [np.empty(0, np.int32)], [], []
            for a, b in zip(cuts, [*cuts[1:], len(group)]):
                # Each group gets the words it needs, numbered anew.
                used, mine = np.unique(rows[a:b], return_inverse=True)
                needed.append(used[used >= 0])
                suffixes.append((mine.reshape(-1, max_words) - (used[0] < 0)).astype(np.int32).T.tobytes())
                sums.append(counts[a:b].astype(np.int32).tobytes())
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([len(x) for x in needed]), pa.int32()),
                                             words.take(pa.array(np.concatenate(needed))).cast(pa.string()))
            yield pa.record_batch([pa.array(group[cuts]), pa.array([lang] * len(cuts), pa.string()), lists,
                                   pa.array(suffixes, pa.binary()), pa.array(sums, pa.binary())],
                                  ["group", "lang", "words", "suffixes", "counts"])

    def grow(table: pa.Table) -> pa.Table:
        prefix, found = table["group"][0].as_py() % max_words + 1, []
        for lang in table["lang"].unique().to_pylist():
            own = table.filter(pc.equal(table["lang"], lang))
            lists = pa.concat_arrays(own["words"].chunks)
            words = lists.flatten().dictionary_encode()
            starts = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]
            rows, numbers = [], words.indices.to_numpy()
            for start, suffixes in zip(starts, own["suffixes"].to_pylist()):
                mine = np.frombuffer(suffixes, np.int32).reshape(max_words, -1).T
                rows.append(np.where(mine < 0, -1, numbers[start + np.maximum(mine, 0)]))
            counts = np.concatenate([np.frombuffer(c, np.int32) for c in own["counts"].to_pylist()]).astype(np.int64)
            for phrases, n in tree_counts(np.concatenate(rows), counts):
                size = phrases.shape[1]
                kept = np.flatnonzero((n >= least) | (size < prefix))  # shorter ones are counted in part
                text = pc.binary_join_element_wise(*[words.dictionary.take(pa.array(phrases[kept, i])) for i in range(size)], " ")
                found.append(pa.table({"lang": pa.array([lang] * len(kept), pa.string()), "phrase": text.cast(pa.string()),
                                       "size": pa.array(np.full(len(kept), size, np.int32)), "n": pa.array(n[kept])}))
        return pa.concat_tables(found) if found else PHRASES.empty_table()

    rows = texts.mapInArrow(divide, "group long, lang string, words array<string>, suffixes binary, counts binary")
    phrases = (rows.groupBy("group").applyInArrow(grow, "lang string, phrase string, size int, n long")
               .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    return words, saved(phrases, "phrases")


PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, longer_percent: int = 50, top: int = 2000,
                 group_suffixes: int = 2_000_000) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's ``top`` phrases.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks
    and tabs; A-Z counts as a-z.  A phrase of 2 to ``max_words`` words that occurs ``a``
    times, ``least`` or more, is cut in two where its parts, occurring ``l`` and ``r``
    times, explain it best; ``score`` is a * a / (l * r) in millionths, rounded down.
    ``n`` counts the language's words.  A phrase is left out if a longer one that
    holds it occurs at least ``longer_percent`` per cent as often.

    A null language counts as ``und``, a null text as empty; repeated rows count each
    time.  Only ``lang`` and ``text`` are read.  A task that grows trees holds about
    ``group_suffixes`` suffixes at most; one that reads texts holds 8 MB of them at a time.
    """
    words, phrases = phrase_counts(docs, max_words, least, group_suffixes)
    parts = words.select("lang", F.col("word").alias("phrase"), "n").filter(F.col("n") >= least).unionByName(phrases.drop("size"))
    split = F.split("phrase", " ")
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), split.alias("w"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = "cast({0} as decimal(16,0))".format
    cuts = cuts.withColumn("score", F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})"))
    best = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    inner = f"""flatten(transform(sequence(2, size - 1), m ->
        transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"""
    longer = (phrases.filter("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    left = (best.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < longer_percent * F.col("a"))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    left = left.withColumn("rank", rank).filter(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return left.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
