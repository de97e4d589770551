"""Documents that hold passages of benchmark items.

A document is searched in windows of the length of an item.  A window like the
item shares most word shingles with it, in whatever order, so only windows that
hold enough shingles of items of that length are looked at.  They meet the items that
share one of a few shingles, and their SimHash fingerprints are compared through blocks of bits:
two fingerprints within ``max_bits`` agree in at least one of ``max_bits + 1`` blocks.
Windows found near an item pass if their shingles, weighted by how often they
occur, are similar enough.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import saved, unused_name

BROADCAST_ROWS = 1_000_000


def words_of(text: Column | str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column | str, length: int = 5) -> Column:
    """A hash of every ``length`` words in a row, repeats included."""
    words = F.col(words) if isinstance(words, str) else words
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, length)]))


def fingerprint_of(words: str) -> Column:
    """64 bits, each set if most words' hashes have it; a repeated word counts each time."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (print, bit) -> print | shiftleft(
            cast(2 * aggregate(transform({words}, w -> xxhash64(w)), 0, (n, h) -> n + getbit(h, bit)) > size({words}) as bigint), bit))""")


def blocks_of(fingerprint: Column | str, max_bits: int) -> Column:
    """The fingerprint cut into ``max_bits + 1`` numbered blocks."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(cuts, cuts[1:])])


def shingle_similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles: shared occurrences over all."""
    shared = F.expr(f"""aggregate(array_distinct({a}), 0, (n, s) -> n + least(
        size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))""")
    return shared / (F.size(a) + F.size(b) - shared)


def contaminated(docs: DataFrame, benchmark: DataFrame, max_bits: int = 15, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``first_word`` (from 0) of every benchmark item
    that a document holds, at the place where it is most similar.

    Words are runs of letters and digits in any case; shingles have five.  Items of fewer
    than five words are too short to tell a leak and are found nowhere, as are null
    texts and rows without an id.  Of windows of 50 words or more that only just reach ``least``, one to three
    in a hundred differ in more than ``max_bits`` bits and are missed.  A document shorter than an item is compared whole.  Repeated
    rows give one result.  Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    items = saved(benchmark.filter("item_id is not null").select("item_id", words_of("text").alias("item"))
                  .filter(F.size("item") >= 5).dropDuplicates()
                  .select("item_id", "item", F.size("item").alias("length"), shingles_of("item").alias("item_shingles"),
                          fingerprint_of("item").alias("item_print")), "items")
    marks = saved(items.select("length", F.explode("item_shingles").alias("shingle")).distinct(), "shingles")
    marks = F.broadcast(marks) if marks.count() <= BROADCAST_ROWS else marks

    texts = docs.filter("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    hits = (texts.select("text_key", words_of("text").alias("words"))
            .select("text_key", F.size("words").alias("n_words"), F.posexplode(shingles_of("words")).alias("at", "shingle"))
            .join(marks, "shingle").groupBy("text_key", "n_words", "length").agg(F.sort_array(F.collect_set("at")).alias("at"))
            .withColumn("span", F.least("n_words", "length") - 4))  # shingles of a window
    # Of a and b shingles, a similarity of s needs s / (1 + s) * (a + b) shared ones. Windows hold that
    # many if they begin at or before one hit and end at or behind the one that completes the number.
    needed = F.ceil((F.col("length") - 4 + F.col("span")) * (least / (1 + least)) - 1e-9).cast("int")
    places = saved(hits.withColumn("needed", F.greatest(needed, F.lit(1))).filter("size(at) >= needed")
                   .select("text_key", "length", F.expr("""array_distinct(flatten(transform(
                       filter(sequence(0, size(at) - needed), i -> at[i + needed - 1] - at[i] < span),
                       i -> sequence(greatest(0, at[i + needed - 1] - span + 1), least(at[i], n_words - span - 4)))))""").alias("starts"))
                   .filter("size(starts) > 0"), "places")
    places = F.broadcast(places) if places.count() <= BROADCAST_ROWS else places
    windows = saved(texts.join(places, "text_key").select("doc_id", "length", "starts", words_of("text").alias("words"))
                    .select("doc_id", "length", "words", F.explode("starts").alias("first_word"))
                    .select("doc_id", "length", "first_word", F.slice("words", F.col("first_word") + 1, F.col("length")).alias("window"))
                    .dropDuplicates(["doc_id", "length", "first_word", "window"]), "windows")

    # A passage that many documents share is compared once.  Of two lists of m and n shingles in order, which
    # share s / (1 + s) * (m + n), the first ones (one more than may be missing) share one already.
    def first_shingles(shingles: str, least_shared: Column) -> Column:
        size = F.greatest(F.size(shingles) - F.greatest(least_shared, F.lit(1)) + 1, F.lit(0))
        return F.explode(F.array_distinct(F.slice(F.sort_array(shingles), F.lit(1), size.cast("int"))))

    passages = saved(windows.select("length", "window").distinct().withColumn("print", fingerprint_of("window"))
                     .withColumn("shingles", shingles_of("window")), "passages")
    shared = F.ceil((F.col("length") - 4 + F.size("shingles")) * (least / (1 + least)) - 1e-9)
    passages = passages.select("*", blocks_of("print", max_bits).alias("blocks"), first_shingles("shingles", shared).alias("shingle"))
    blocks = items.select("*", blocks_of("item_print", max_bits).alias("item_blocks"),
                          first_shingles("item_shingles", F.ceil(F.size("item_shingles") * least - 1e-9)).alias("shingle"))
    found = (passages.join(blocks, ["length", "shingle"])
             .filter(F.exists(F.arrays_zip("blocks", "item_blocks"), lambda x: x["blocks"] == x["item_blocks"]))
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= max_bits)
             .dropDuplicates(["length", "window", "item_id", "item_shingles"])
             .withColumn("similarity", shingle_similarity("shingles", "item_shingles"))
             .filter(F.col("similarity") >= least).select("length", "window", "item_id", "similarity"))
    return (windows.join(found, ["length", "window"]).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("at"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.at")).alias("first_word")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whether they have a doc_id or not."""
    name, key = unused_name(docs, "_row"), F.xxhash64("text")
    found = contaminated(docs.select(key.alias("doc_id"), "text").filter("text is not null"), benchmark)
    found = saved(found.select(F.col("doc_id").alias(name)).distinct(), "contaminated")
    return docs.withColumn(name, key).join(found, name, "left_anti").select(*docs.columns)


def contaminated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by each document."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
