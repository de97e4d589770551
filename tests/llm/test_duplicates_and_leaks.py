"""Near-duplicate components and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from retailrecon.llm import common, decontamination, near_duplicates

from .rows import documents, with_clashes, words


def plain_fingerprint(text: str | None) -> int:
    parts = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        parts = parts.replace(blank, " ")
    parts = [w for w in parts.split(" ") if w]
    shingles = [" ".join(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list[int], prints: list[int], bits: int) -> dict[int, int]:
    found = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if (a ^ b).bit_count() <= bits and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    long = words(rng, 3000)
    texts = [None, "", " \n\t", "one", "One", "a b c d", "a b c d", long, long.upper(), "İ ß É\x1cx \xa0 y z w"]
    for _ in range(12):
        base = words(rng, 400).split()
        for _ in range(4):
            copy = base.copy()
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    got = near_duplicates.near_duplicates(with_clashes(docs)).toPandas().sort_values("doc_id")
    want = [plain_fingerprint(t) for t in texts]
    assert [x % 2**64 for x in got.fingerprint] == want
    assert dict(zip(got.doc_id, got.component_id)) == plain_components(list(range(len(texts))), want, 4)
    docs = with_clashes(docs)
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.component_id))
    assert kept.columns == docs.columns


def test_links_of_hot_buckets_dealt_in_parts(spark):
    """Chains of fingerprints that share most bits stay connected however small the parts are."""
    rng = np.random.default_rng(2)
    prints = {0}
    while len(prints) < 300:
        prints.add(int(rng.choice(list(prints))) ^ 1 << int(rng.integers(64)) ^ 1 << int(rng.integers(64)))
    values = sorted(prints)
    groups = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(values)], "rep long, fingerprint long")
    for rows in (4096, 20):
        links = near_duplicates.fingerprint_links(groups, 4, rows)
        found = {r.node: r.component for r in common.connected_components(links).collect()}
        want = plain_components(list(range(len(values))), values, 4)
        assert {i: found.get(i, i) for i in want} == want


@pytest.mark.parametrize("n", [10, 10**6, 10**10])
def test_blocks_cover_all_bits_and_pairs(n):
    blocks, choices = near_duplicates.block_choices(n, 4)
    assert sum(w for _, w in blocks) == 64
    rng = random.Random(n)
    for _ in range(200):
        bits = rng.sample(range(64), 4)
        free = {i for i, (s, w) in enumerate(blocks) if not any(s <= b < s + w for b in bits)}
        assert any(set(c) <= free for c in choices)


def test_components_of_chains_and_rows_without_id(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in common.connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {90: 80}
    docs = documents(spark, ["same words here now"] * 2).selectExpr("nullif(doc_id, 0) as doc_id", "text")
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()} == {(None, 1), (1, 1)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in (12, 30, 30, 55)] + ["four words only here", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    clean = [words(rng, 200) for _ in range(20)]
    edge = items[3].split()
    texts = clean + [
        f"{clean[0]} {items[0].upper()}! {clean[1]}", items[1], f"{items[2]}, {clean[2]}", f"{clean[3]} {items[3]} {items[3]}",
        " ".join([clean[4], *edge[:20], *edge[21:], clean[5]]),  # one word missing: 46 of 55 shingles stay
        " ".join(["first", *edge[1:], clean[6]]),                # another first word
        items[1][:len(items[1]) // 2], items[4], None, "", words(rng, 20_000) + " " + items[1]]
    docs = with_clashes(documents(spark, texts).unionByName(documents(spark, texts[20:21], 20)))
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(docs, benchmark).collect()}
    exact = {(20, 0), (21, 1), (22, 2), (23, 3), (30, 1)}
    assert {k for k, v in found.items() if v == 1} == exact
    assert set(found) - exact <= {(24, 3), (25, 3)} and (25, 3) in found
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in found}
    assert decontamination.contaminated(docs.limit(0), benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_with_swapped_halves(spark):
    rng = random.Random(10)
    item = [f"{w}{i}" for i, w in enumerate(words(rng, 40).split())]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    swapped = " ".join(item[20:] + item[:20])
    docs = documents(spark, [f"{words(rng, 50)} {swapped} {words(rng, 50)}", swapped, " ".join(item[20:])])
    found = decontamination.contaminated(docs, benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, 7, 0.8, 50), (1, 7, 0.8, 0)]


def test_rows_that_share_an_id_but_not_their_text(spark):
    rng = random.Random(12)
    copied, unique = words(rng, 60), words(rng, 60)
    rows = [(3, copied), (5, copied), (5, unique), (None, unique), (None, copied), (None, "alone"), (None, "alone"), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and {(3, copied), (5, unique), (None, "alone")} < {*kept}
    assert [i for i, text in kept if not text] == [9]


def test_links_through_documents_without_id(spark):
    """Fingerprints 0, 4 and 8 bits away from the first: only the middle one, without an id, links the others."""
    groups = spark.createDataFrame([(7, 0), (None, 15), (4, 255), (None, 1 << 40 | 0xFFFF0000)], "doc_id long, fingerprint long")
    found = {r._print: r.component for r in near_duplicates.fingerprint_components(groups, 4).collect()}
    assert found[0] == found[15] == found[255] != found[1 << 40 | 0xFFFF0000]


def test_leaks_in_documents_without_id_are_dropped(spark):
    rng = random.Random(13)
    item = words(rng, 30)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(None, f"before {item} after"), (None, "clean text"), (2, item), (3, None)], "doc_id long, text string")
    assert {tuple(r) for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {(None, "clean text"), (3, None)}


def test_passages_equal_a_search_of_every_window(spark):
    """Items of the same length, altered in some words, against the similarity of every window."""
    rng = random.Random(14)
    items = [words(rng, n).split() for n in (20, 20, 45, 45)]
    texts = []
    for i in range(40):
        copy = list(items[i % 4])
        for _ in range(i // 4 % 4):
            copy[rng.randrange(len(copy))] = "x"
        texts.append([*words(rng, 10).split(), *copy, *words(rng, rng.randint(0, 10)).split()])

    def similarity(a: list[str], b: list[str]) -> float:
        a, b = ([tuple(x[i:i + 5]) for i in range(len(x) - 4)] for x in (a, b))
        shared = sum(min(a.count(s), b.count(s)) for s in {*a})
        return shared / (len(a) + len(b) - shared)

    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            best = max(similarity(text[a:a + len(item)], item) for a in range(max(1, len(text) - len(item) + 1)))
            if best >= 0.8:
                want[d, i] = best
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, [" ".join(t) for t in texts]), benchmark, max_bits=30).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == {k: round(v, 9) for k, v in want.items()}
