"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; texts that share most of their word
shingles differ in few of them.  Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits, and linked documents form
components.

Links are found among distinct fingerprints.  Cut into ``m`` blocks, two linked
fingerprints agree in at least ``m - max_bits`` of them, so fingerprints meet in
one bucket per choice of that many blocks.  Within a bucket every fingerprint
has a row of a pivot table, its distances to a fixed set of reference
fingerprints.  By the triangle inequality no such distance of two linked
fingerprints differs by more than ``max_bits``; pairs whose largest difference
is greater are discarded, and the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import connected_components, free_worker_memory, saved, unused_name

PIVOTS = np.random.default_rng(7).integers(0, 2**64, size=24, dtype=np.uint64)
BROADCAST_ROWS = 1_000_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of the bits of every shingle's hash, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(spaces[:len(words) - shingle_words] + 1).tolist()]
        ends = [*spaces[shingle_words - 1:].tolist(), len(joined)]
        shingles = [joined[a:b] for a, b in zip(starts, ends, strict=True)]
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(42)))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 16):  # bounded memory for very long texts
        part = np.frombuffer(hashes[at:at + (8 << 16)], np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint`` in place of ``text``, its last column; words are split at ASCII white space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            prints = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("fingerprint", pa.array(prints, pa.int64()))
        free_worker_memory()

    return docs.mapInArrow(run, docs.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def block_choices(n: int, max_bits: int) -> tuple[list[tuple[int, int]], list[tuple[int, ...]]]:
    """Blocks (shift, width) and the choices of blocks that make a bucket key, for ``n``
    fingerprints: just enough key bits for one unrelated fingerprint per bucket."""
    m = max_bits + 1
    while m < min(63, 2 * max_bits + 2) and n > 2 ** (64 * (m - max_bits) // m):
        m += 1
    cuts = [64 * i // m for i in range(m + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])], list(combinations(range(m), m - max_bits))


def bucket_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (positions) that connect all fingerprints of one bucket that are connected in it.

    Searches from one fingerprint to all not yet reached, so a dense group of
    copies gives one link per member rather than all pairs.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, links = np.arange(len(prints)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            maybe = np.abs(table[left] - table[x]).max(1) <= max_bits
            maybe[maybe] = np.bitwise_count(prints[left[maybe]] ^ prints[x]) <= max_bits
            near, left = left[maybe], left[~maybe]
            links += [(x, y) for y in near]
            reached += near.tolist()
    return links


def fingerprint_links(groups: DataFrame, max_bits: int = 4, bucket_rows: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between the ``rep`` ids of distinct fingerprints that connect all
    those within ``max_bits`` of each other.

    A bucket of more than ``bucket_rows`` fingerprints is dealt into parts, and
    every pair of parts is searched on its own, so no task holds a whole hot bucket.
    """
    blocks, choices = block_choices(groups.count(), max_bits)
    part = [F.shiftrightunsigned("fingerprint", s).bitwiseAND(F.lit((1 << w) - 1)) for s, w in blocks]
    keys = F.array(*[F.xxhash64(F.lit(i), *[part[b] for b in choice]) for i, choice in enumerate(choices)])
    rows = groups.select("rep", "fingerprint", F.explode(keys).alias("key"))
    sizes = (rows.groupBy("key").count().filter(F.col("count") > 1)
             .select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda j: F.least(mine, j) * F.col("parts") + F.greatest(mine, j))
    rows = (rows.join(sizes, "key").select("rep", "fingerprint", "key", F.explode(pairs).alias("pair"))
            .repartition("key", "pair").sortWithinPartitions("key", "pair"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cols: list[np.ndarray]) -> pa.RecordBatch:
            rep, prints, key, pair = cols
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1
            found = [(rep[s + x], rep[s + y]) for s, e in zip([0, *cuts], [*cuts, len(key)])
                     for x, y in bucket_links(prints[s:e], max_bits)]
            a, b = np.array(found, rep.dtype).reshape(-1, 2).T
            return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

        kept = None
        for batch in batches:
            cols = [batch.column(i).to_numpy() for i in range(4)]
            cols[1] = cols[1].view(np.uint64)
            if kept:
                cols = [np.concatenate(x) for x in zip(kept, cols)]
            if not len(cols[0]):
                continue
            # The last bucket may go on in the next batch.
            last = int(np.flatnonzero((cols[2] != cols[2][-1]) | (cols[3] != cols[3][-1]))[-1:].sum()) + 1
            last = 0 if cols[2][0] == cols[2][-1] and cols[3][0] == cols[3][-1] else last
            if last:
                yield links([c[:last] for c in cols])
            kept = [c[last:] for c in cols]
        if kept:
            yield links(kept)

    return rows.select("rep", "fingerprint", "key", "pair").mapInArrow(run, "a long, b long")


def row_key() -> Column:
    """A number that rows with the same doc_id (or none) and text share."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def fingerprint_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``_print`` and ``component``, a number that all fingerprints linked to one another share."""
    groups = saved(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    links = fingerprint_links(groups.select(F.col("fingerprint").alias("rep"), "fingerprint"), max_bits)
    return (groups.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
            .select(F.col("fingerprint").alias("_print"), F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id (a whole number) reachable over links, the
    document's own included.  A null text or one without words has fingerprint
    zero and is linked like any other.  Repeated rows each return a row.  A row
    without doc_id links others all the same; its component is null if no
    document in it has an id.  Columns besides ``doc_id`` and ``text`` are not read.
    """
    prints = saved(fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words), "fingerprints")
    components = saved(fingerprint_components(prints, max_bits), "components")
    least = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(components, F.col("fingerprint") == F.col("_print"))
             .groupBy("component").agg(F.min("least").alias("component_id")))
    return (prints.join(components.join(least, "component").drop("component"), F.col("fingerprint") == F.col("_print"))
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest doc_id.

    A row without doc_id stays only if its component has no other.  Rows that share a doc_id but
    not their text are told apart; of rows equal in both one stays.
    """
    name = unused_name(docs, "_row")
    keyed = docs.select(row_key().alias("_key"), F.col("doc_id").alias("_id"), "text")
    prints = saved(fingerprints(keyed, shingle_words), "fingerprints")
    members = saved(prints.groupBy("_key", "_id", "fingerprint").agg(F.count("*").alias("n"))
                    .join(fingerprint_components(prints, max_bits), F.col("fingerprint") == F.col("_print"))
                    .select("component", "_key", "_id", "n"), "members")
    first = members.groupBy("component").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("first"))
    judged = members.join(first, "component").withColumn("stays", F.col("_key") == F.col("first._key"))
    judged = saved(judged.select(F.col("_key").alias(name), "n", "stays").filter("n > 1 or not stays"), "repeated-rows")
    extra, repeated = judged.filter("not stays").select(name), judged.filter("stays").select(name)
    # Row numbers only: a broadcast of known size, so that texts are not shuffled.
    extra = F.broadcast(extra) if extra.count() <= BROADCAST_ROWS else extra
    kept = docs.withColumn(name, row_key()).join(extra, name, "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, name, "left_anti").unionByName(kept.join(repeated, name, "left_semi").dropDuplicates([name]))
    return kept.select(*docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
