"""Phrase counts and scores against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from retailrecon.llm import phrases

from .rows import DOCS, with_clashes


def plain(rows: list[tuple[str | None, str | None]], max_words: int, least: int, top: int) -> set[tuple]:
    counts, total, result = Counter(), Counter(), set()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for lang in total:
        kept = []
        for (of, *words), a in found.items():
            held = any(q[0] == of and len(q) > len(words) + 1 and 2 * b >= a
                       and any(q[i:i + len(words)] == tuple(words) for i in range(1, len(q))) for q, b in found.items())
            if of == lang and not held:
                score, k = min((1_000_000 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words)))
                kept.append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
        result |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)}
    return result


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(4)
    vocabulary = ["new", "York", "city", "the", "of", "É", "é", "\x1c", "a-b", "state", "\xa0", "𝒳", "z"]
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, [9, 5, 4, 12, 9, 1, 1, 1, 2, 3, 1, 1, 1], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n", ","]) for w in words)
        rows.append((rng.choice(["en", "en", "de", None]), text.replace("new York", "new York city")))
    return [*rows, ("en", None), ("en", ""), ("fr", " . "), ("de", "the state of " * 3000), ("en", "x" * 500)]


@pytest.mark.parametrize("group", [2_000_000, 300])
@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_equal_plain_version(spark, max_words, group):
    """However small the groups are; frequent first words are then spread over them."""
    rows = made_up_rows()
    docs = with_clashes(spark.createDataFrame([(i, t, lang, "s", 0) for i, (lang, t) in enumerate(rows)], DOCS))
    found = phrases.collocations(docs, max_words, top=40, group_suffixes=group)
    assert {tuple(r) for r in found.collect()} == plain(rows, max_words, 10, 40)


def test_slices_lose_no_suffix():
    rng = random.Random(6)
    for size in (7, 20, 64, 1000):
        texts = ["".join(rng.choices(["ab", "c", " ", " ", " ", ",", "\t", "defghijklm"], k=rng.randint(0, 90))).encode() for _ in range(30)]
        found, want = Counter(), Counter()
        for text, cut in phrases.slices(texts, 2, size):
            words, numbers = phrases.word_numbers(text)
            rows, counts = phrases.suffix_rows(numbers, 3, cut)
            for row, n in zip(rows.tolist(), counts.tolist()):
                found[tuple(words[i].as_py() for i in row if i >= 0)] += n
        for piece in b"\n".join(texts).replace(b",", b"\n").split(b"\n"):
            words = piece.split()
            want.update(tuple(words[i:i + 3]) for i in range(len(words)))
        assert found == want


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
