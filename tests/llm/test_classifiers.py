"""Language and quality on small made-up documents, by held-out accuracy."""

from __future__ import annotations

import random

import numpy as np

from retailrecon.llm import language_id, quality

from .rows import documents, with_clashes, words


def test_longest_matches_of_the_automaton():
    rng = random.Random(0)
    text = [rng.randrange(3) for _ in range(60)]
    steps = language_id.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    for _ in range(500):
        word, state = [rng.randrange(3) for _ in range(rng.randint(1, 7))], 0
        for c in word:
            state = steps[state].get(c) if state is not None else None
        assert (state is not None) == (tuple(word) in inside)


def test_phrases_equal_greedy_search():
    rng = random.Random(1)
    references = (("de", words(rng, 60, "de")), ("en", words(rng, 60)))
    parser = language_id.PhraseParser(references)
    for text in (words(rng, 30), words(rng, 30, "de"), "Zz 9 " + words(rng, 9)):
        bits, _ = parser([text])
        symbols = parser.symbols([text])[0].tolist()
        for k, (_, reference) in enumerate(references):
            known, phrases, at = parser.symbols([reference])[0].tolist(), 0, 0
            while at < len(symbols):
                n = 1
                while at + n < len(symbols) and any(known[i:i + n + 1] == symbols[at:at + n + 1] for i in range(len(known))):
                    n += 1
                phrases, at = phrases + 1, at + n
            assert abs(bits[k][0] * len(symbols) / parser.bits[k] - phrases) < 1e-6


def test_language_of_held_out_documents(spark):
    rng = random.Random(2)
    docs = documents(spark, [words(rng, 80) for _ in range(60)]).unionByName(
        documents(spark, [words(rng, 80, "de") for _ in range(60)], 100, "de")).unionByName(
        documents(spark, [None, "", "123 !?", words(rng, 30_000)], 300, None))
    references = language_id.reference_texts(docs.filter(~language_id.held_out()))
    assert [k for k, _ in references] == ["de", "en"]
    found = {r.doc_id: r for r in language_id.predict_language(with_clashes(docs), references).collect()}
    assert all(found[i].lang_pred == ("en" if i < 100 else "de") for i in found if i < 300)
    assert [found[i].lang_pred for i in range(300, 304)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language_id.drop_unknown_language(docs)
    assert kept.columns == docs.columns and kept.count() == 121
    assert language_id.drop_unknown_language(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in language_id.predict_language(docs, ()).collect()} == {"und"}


def test_scripts_of_many_letters_keep_tables_small():
    """Made-up text in two scripts of thousands of letters that share half of them."""
    rng = random.Random(7)
    letters = {"zh": range(0x4E00, 0x5E00), "ja": [*range(0x5600, 0x6600), *range(0x3041, 0x3090)] * 2}
    common = {k: rng.choices(v, k=60) for k, v in letters.items()}

    def text(lang: str, n: int) -> str:
        return "".join(chr(rng.choice(common[lang] if rng.random() < 0.6 else letters[lang])) for _ in range(n))

    parser = language_id.PhraseParser((("en", words(rng, 5000)), ("ja", text("ja", 50_000)), ("zh", text("zh", 50_000))))
    assert sum(t.nbytes for t in parser.tables) < 120e6
    bits, has_letter = parser([text("ja", 200), text("zh", 200), words(rng, 50), "、 。"])
    assert bits[:, :3].argmin(0).tolist() == [1, 2, 0] and has_letter.tolist() == [True, True, True, False]


def test_languages_of_long_documents_only(spark):
    rng = random.Random(6)
    docs = documents(spark, [words(rng, 900) for _ in range(12)]).unionByName(
        documents(spark, ["7 " * 3000 + words(rng, 2000, "de") for _ in range(12)], 100, "de"))
    references = language_id.reference_texts(docs)
    assert [k for k, _ in references] == ["de", "en"] and max(len(v) for _, v in references) <= 12 * 3001
    found = language_id.predict_language(docs, references).collect()
    assert len(found) == 24 and all(r.lang_pred == r.lang for r in found)


def test_documents_without_labels_are_kept(spark):
    docs = documents(spark, ["some words", "слова", None, "", "12 !?"], lang=None)
    assert sorted(r.doc_id for r in language_id.drop_unknown_language(docs).collect()) == [0, 1]


def test_quality_of_held_out_documents(spark):
    rng = random.Random(3)

    def text(kind: int) -> str:
        plain = words(rng, rng.randint(20, 200)).capitalize() + "."
        return (plain, "!! ".join(plain.upper().split()), plain + " " + rng.choice(["scumbag", "moronic"]) + " " + plain)[kind]

    kinds = [rng.choice([0, 0, 0, 1, 2]) for _ in range(900)]
    docs = documents(spark, [text(k) for k in kinds] + [None, "  "])
    labels = spark.createDataFrame([(i, int(k != 1), int(k == 2)) for i, k in enumerate(kinds[:600])] + [(None, 1, 0), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    kept = {r.doc_id for r in quality.score_quality(with_clashes(docs), model).collect() if r.quality_score >= quality.LEAST_SCORE}
    rest = range(600, 900)
    assert sum((i in kept) == (kinds[i] == 0) for i in rest) / 300 > 0.95
    assert not kept & {900, 901}
    assert quality.drop_low_quality(docs, labels).columns == docs.columns
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == 900
    assert quality.drop_low_quality(docs.limit(0), labels).count() == 0


def test_tidy_pages_do_not_excuse_abusive_words():
    # Made-up classes: good, junk that page data shows, abuse that only words 0 to 3 show.
    rng = np.random.default_rng(4)
    kind = rng.choice(3, 6000, p=[0.75, 0.15, 0.1])
    docs = [np.unique(np.append(rng.integers(20, 60, 12), rng.integers(0, 4, int(k == 2)))) for k in kind]
    pages = rng.normal(size=(6000, 4)) + 5 * (kind == 1)[:, None]
    model = quality.co_train(docs, pages, np.where(np.arange(6000) < 1500, kind == 0, -1), share=0.3)
    kept = model.scores(docs, pages) >= quality.LEAST_SCORE
    assert kept[kind == 0].mean() > 0.99 and kept[kind > 0].mean() < 0.01
