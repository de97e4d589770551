"""Language of whole texts by cross-parsing against labelled text.

A text is cut greedily into the longest phrases that occur in a language's
reference text.  Text of the same language needs few long phrases, other text
many short ones.  The phrase count times the logarithm of the reference length,
per character, estimates the cross entropy, and the language with the least wins.

Longest matches come from a suffix automaton of the reference text.  Its
transitions are laid out as a table in which a missing one leads where the same
letter leads from the start, marked as the start of a phrase, so many texts are
parsed side by side with one table look-up per letter and language.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import free_worker_memory, kept_by_worker, spread_sample, unused_name

UNKNOWN = "und"
LETTERS, DIGITS = 64, 16  # letters with a symbol of their own, and symbols that write the others
PIECE = 512  # letters parsed in a row; every piece begins a phrase
BATCH_CHARS = 1_000_000
REFERENCE_SYMBOLS = 60_000  # a table takes 40 MB at most


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``."""
    steps, link, longest, last = [{}], [-1], [0], 0
    for c in symbols:
        new, p = len(steps), last
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if longest[p] + 1 != longest[q]:
                # The substrings that end at q are no longer all alike: split off the shorter ones.
                copy = len(steps)
                steps.append(dict(steps[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    return steps


class PhraseParser:
    """Phrases that texts need in each language's reference text."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in references]
        letters = Counter(c for _, text in references for c in text.lower() if c.isalpha())
        # 0 stands for anything between words.  The most frequent letters have a symbol each, and so have
        # all letters of no reference text together.  Where there are more letters, the others are
        # written in digits instead, so that the tables stay narrow whatever the script.
        self.own, self.digits = min(len(letters), LETTERS), DIGITS * (len(letters) > LETTERS)
        self.symbol = np.array([self.own + self.digits + 1 if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint8)
        for i, c in enumerate(sorted(letters, key=lambda c: (-letters[c], c))[:LETTERS], 1):
            self.symbol[ord(c)] = i
        self.width, self.tables, self.begin, self.bits = self.own + self.digits + 2, [], [], []
        for _, text in references:
            steps = suffix_automaton(self.symbols([text])[0][:REFERENCE_SYMBOLS].tolist())
            # An entry is twice the offset of the next state's row, and 1 more where a phrase begins.
            # A letter that the reference lacks is a phrase by itself and leads to the last row.
            start = np.full(self.width, len(steps) * self.width * 2 + 1, np.int32)
            for c, to in steps[0].items():
                start[c] = to * self.width * 2 + 1
            table = np.tile(start, (len(steps) + 1, 1))
            for row, step in zip(table, steps):
                for c, to in step.items():
                    row[c] = to * self.width * 2
            self.tables.append(table.ravel())
            self.begin.append(len(steps) * self.width)
            self.bits.append(math.log2(len(steps) + 2))

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' symbols one after another, one 0 between words, and where each text ends."""
        lower = [t.lower() for t in texts]
        points = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le"), np.uint32)
        found, ends = self.symbol[points], np.cumsum([len(t) + 1 for t in lower])
        coded = found > self.own + self.digits
        if self.digits and coded.any():
            size = np.where(coded, 4, 1)
            last = np.cumsum(size) - 1
            found, points, ends = np.repeat(found, size), points[coded], last[ends - 1] + 1
            for i in range(4):  # a letter's number modulo 16 ** 4
                found[last[coded] - i] = self.own + 1 + (points >> 4 * i & 15)
        keep = np.ones(len(found), bool)
        keep[1:] = (found[1:] > 0) | (found[:-1] > 0)
        return found[keep].astype(np.int32), np.cumsum(keep)[ends - 1]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text in each language, and whether it has a letter."""
        symbols, ends = self.symbols(texts)
        starts = np.concatenate([[0], ends[:-1]])
        letters = np.concatenate([[0], np.cumsum(symbols > 0)])
        has_letter = letters[ends] > letters[starts]
        pieces = -(-(ends - starts) // PIECE)
        text = np.repeat(np.arange(len(texts)), pieces)
        first = starts[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(ends[text] - first, PIECE)
        order = np.argsort(-length, kind="stable")
        text, first, length = text[order], first[order], length[order]
        running = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
        state = np.repeat(np.array(self.begin, np.int32)[:, None], len(text), axis=1)
        phrases = np.zeros_like(state)
        for t, n in enumerate(running.tolist()):
            read = symbols[first[:n] + t]
            for k, table in enumerate(self.tables):
                to = table[state[k, :n] + read]
                phrases[k, :n] += to & 1
                state[k, :n] = to >> 1
        total = np.stack([np.bincount(text, p, len(texts)) * b for p, b in zip(phrases, self.bits)])
        return total / np.maximum(ends - starts, 1), has_letter


def reference_texts(labelled: DataFrame, documents: int = 64, max_chars: int = 3000,
                    chars: int = 50_000) -> tuple[tuple[str, str], ...]:
    """Reference text of every non-null ``lang`` of ``labelled``: up to ``chars`` characters
    from at most ``documents`` documents, chosen by a hash of doc_id.  A text of more than
    ``max_chars`` gives that many from its middle, as books begin and end with other matter."""
    start = F.greatest(F.lit(1), F.floor((F.length("text") - max_chars) / 2).cast("int") + 1)
    usable = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("doc_id", "lang", F.substring("text", start, F.lit(max_chars)).alias("text")))
    found: dict[str, str] = {}
    chosen = spread_sample(usable, "doc_id", documents, ["lang"]).select("lang", F.xxhash64("text").alias("order"), "text")
    for lang, _, text in sorted(chosen.collect()):
        if len(found.setdefault(lang, "")) < chars:
            found[lang] += text + "\n"
    return tuple(sorted((k, v) for k, v in found.items() if any(c.isalpha() for c in v)))


def predict_language(docs: DataFrame, references: tuple[tuple[str, str], ...],
                     names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score`` (or other ``names``), from ``text`` alone.

    ``lang_pred`` is a language of the references, or ``und`` for a text that is null
    or has no letter and where there are no references.  ``score`` (0 to 1) is how much
    fewer bits the text takes than in the second-best language, 1 if there is no
    other, 0 for ``und``.  Of equal languages the first by name wins.  Columns of
    these names in ``docs`` are replaced.
    """
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = kept_by_worker(PhraseParser, references) if references else None
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            lang, score, at = [], [], 0
            while at < len(batch):
                part, size = [], 0
                while at < len(batch) and size < BATCH_CHARS:
                    part.append(texts[at].as_py() or "")
                    size += len(part[-1]) + 1
                    at += 1
                if not parser:
                    lang += [UNKNOWN] * len(part)
                    score += [0.0] * len(part)
                    continue
                bits, has_letter = parser(part)
                best = bits.argmin(0)
                two = np.sort(bits, axis=0)[:2]
                margin = 1 - two[0] / np.maximum(two[1], 1e-9) if len(two) > 1 else np.ones(len(part))
                lang += [parser.languages[i] if ok else UNKNOWN for i, ok in zip(best, has_letter)]
                score += np.where(has_letter, np.clip(margin, 0, 1), 0.0).tolist()
            yield (batch.append_column(names[0], pa.array(lang, pa.string()))
                   .append_column(names[1], pa.array(score, pa.float64())))
        free_worker_memory(everything=False)

    return docs.mapInArrow(run, docs.withColumns({names[0]: F.lit(""), names[1]: F.lit(0.0)}).schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is in the quarter that references never come from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_unknown_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is in no language: null or without a letter.

    Without labelled text to learn from, languages stay unknown and only those rows are dropped.
    """
    references = reference_texts(docs.filter(~held_out()))
    if not references:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    names = unused_name(docs, "lang_pred"), unused_name(docs, "score")
    return predict_language(docs, references, names).filter(F.col(names[0]) != UNKNOWN).drop(*names)


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_language(docs.select("doc_id", "text"), reference_texts(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
