"""Token automaton and packing against the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np

from retailrecon.llm import common, packing, token_automaton, token_counts

from .rows import documents, with_clashes, words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LETTERS = "abc'sted lvrm  \n\t\x1c\x85\xa0éÉßΣσİıǺñ漢字12٣½…!?.,’　😀👍🏽ǅ<|>ﬁ\x00\x7f가"


def test_automaton_equals_tokenizer():
    rng = random.Random(1)
    texts = ["", "  ", "it's we'll they'RE o'clock ''s !'s 's's", "a<|endoftext|>b", "ΟΔΟΣ İstanbul", "x" * 1000, "longword" * 99]
    texts += ["".join(rng.choices(LETTERS, k=rng.randint(0, 300))) for _ in range(800)]
    automaton = common.kept_by_worker(token_automaton.TokenAutomaton, FILE)
    want = [x.ids for x in automaton.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert automaton.counts(texts).tolist() == [len(x) for x in want]
    assert [x.tolist() for x in automaton.ids(texts)] == want
    automaton._clear()
    assert automaton.counts(texts[::-1]).tolist() == [len(x) for x in want[::-1]]


def test_texts_that_need_more_transitions_than_fit(monkeypatch):
    monkeypatch.setattr(token_automaton, "SLOTS", 1 << 12)
    rng = random.Random(2)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000))
    texts = ["short", letters, " ".join(letters[i:i + 30] for i in range(0, 30_000, 30)), "end " + letters[:999]]
    automaton = token_automaton.TokenAutomaton(FILE)
    want = [automaton._encode(t) for t in texts]
    assert automaton.counts(texts).tolist() == [len(x) for x in want]
    assert [x.tolist() for x in automaton.ids(texts)] == want


def test_counts_per_document(spark):
    texts = [None, "", "héllo wörld", words(random.Random(3), 4000)]
    rows = token_counts.token_counts(with_clashes(documents(spark, texts)), FILE).orderBy("doc_id").collect()
    sizes = [len(common.kept_by_worker(token_automaton.TokenAutomaton, FILE)._encode(t or "")) for t in texts]
    assert [tuple(r) for r in rows] == [(i, len((t or "").encode()), n, n > 2048) for i, (t, n) in enumerate(zip(texts, sizes))]
    assert token_counts.token_counts(documents(spark, []), FILE).count() == 0


def test_packing_keeps_every_token(spark):
    rng = random.Random(4)
    texts = [None, "", "word"] + [words(rng, rng.choice([5, 50, 300, 2500])) for _ in range(120)]
    docs = documents(spark, texts).unionByName(documents(spark, texts[:4]))
    pieces = packing.tokenize_pieces(with_clashes(docs), FILE, 512)
    packed = packing.pack_pieces(pieces, 512).toPandas()
    assert len(packed) == pieces.count()
    ids = packed.sort_values(["doc_id", "piece"]).groupby("doc_id").tokens.apply(list)
    automaton = common.kept_by_worker(token_automaton.TokenAutomaton, FILE)
    for i, text in enumerate(texts):
        whole = np.array([*automaton._encode(text or ""), 1], "<u4").tobytes()
        assert b"".join(ids[i]) == whole * (2 if i < 3 else 1) or i == 3
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 512
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 512) + 2
    assert packing.pack_pieces(pieces.limit(0), 512).count() == 0


def test_packed_corpus_holds_the_tokens(spark):
    texts = ["some words", None, words(random.Random(5), 4000)]
    automaton = common.kept_by_worker(token_automaton.TokenAutomaton, FILE)
    found = {}
    for r in packing.pack_corpus(documents(spark, texts)).orderBy("doc_id", "piece").collect():
        assert len(r.tokens) == 4 * r.length
        found[r.doc_id] = found.get(r.doc_id, b"") + r.tokens
    assert found == {i: np.array([*automaton._encode(t or ""), 1], "<u4").tobytes() for i, t in enumerate(texts)}


def test_plan_is_near_the_lower_bound():
    for seed in range(5):
        rng = np.random.default_rng(seed)
        counts = np.bincount(np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 4096), minlength=4097)
        plan = packing.packing_plan(counts)
        lengths, ends = np.repeat(np.arange(4097), counts), np.append(plan[1:, 0], counts.sum())
        used = np.zeros(plan[:, 1].max() + len(lengths), int)
        for (first, sequence, _), end in zip(plan.tolist(), ends.tolist()):
            used[sequence:sequence + end - first] += lengths[first:end]
        assert used.max() <= 4096 and np.count_nonzero(used) <= lengths.sum() / 4096 * 1.002 + 1
