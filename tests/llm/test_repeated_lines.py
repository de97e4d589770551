"""Removal of repeated lines against a plain Python version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from retailrecon.llm import repeated_lines

from .rows import documents, with_clashes, words

BLANKS = " \t\n\x0b\x0c\r"


def plain(texts: dict[int, str | None], least_documents: int, least_chars: int) -> dict[int, tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    found = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            found[key(line)].add(doc_id)
    result = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(found[key(x)]) < least_documents]
        result[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    shared = ["All rights reserved.", "  ALL rights Reserved.\r", "Über uns", "über uns", "x", "", " \t", "\xa0x", " "]
    texts = ["\n".join(rng.choice(shared) if rng.random() < 0.5 else words(rng, 4) for _ in range(rng.randint(1, 30)))
             for _ in range(60)]
    return [*texts, None, "", "\n", "\n\n\n", "x", "x\n", "only once", "only once\nonly once", "x\n" * 20_000 + "end"]


def test_lines_equal_plain_version(spark):
    texts = dict(enumerate(odd_texts()))
    docs = with_clashes(documents(spark, list(texts.values())))
    for least_documents, least_chars in ((10, 1), (3, 0), (2, 9)):
        found = repeated_lines.drop_repeated_lines(docs, least_documents, least_chars).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == plain(texts, least_documents, least_chars)


def test_repeated_rows_count_once(spark):
    docs = documents(spark, ["same\nline", "same\nother"])
    many = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars"))
    assert {r.n_dropped for r in repeated_lines.drop_repeated_lines(many, 5).collect()} == {0}
    found = repeated_lines.drop_repeated_lines(many, 4).collect()
    assert len(found) == 6 and {(r.text, r.n_dropped) for r in found} == {("line", 1), ("other", 1)}
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_digests_of_a_table(spark, tmp_path):
    texts = dict(enumerate(odd_texts()))
    documents(spark, list(texts.values())).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in repeated_lines.repeated_lines_job(spark, str(tmp_path)).collect()}
    assert found == {k: (n, d, hashlib.sha256(t.encode()).hexdigest()) for k, (t, n, d) in plain(texts, 10, 1).items()}
