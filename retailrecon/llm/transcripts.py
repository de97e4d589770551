"""Chat transcripts parsed into turns and rendered in one format.

Transcripts mark speakers in many ways, and some turns carry no mark at all.  A
hidden Markov model recovers the speakers: its states are the role that speaks and
whether a line opens a turn, its observations are the word a line begins with as a
speaker mark, if any, and the form of the line.  Probabilities are counts over
labelled transcripts; the Viterbi path gives every line's state.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import spread_sample

# A short word at the start of a line, set off by a colon, brackets or a heading sign.
MARK = re.compile(r"\s*(?:[#*<\[(|]+\s*([^\W\d_]{1,12})\s*[\])*>|:]*|([^\W\d_]{1,12})\s*[:>])(?:\s+|$)")


def observe(lines: list[str]) -> list[tuple[str, str]]:
    """Speaker mark (lower case, or empty) and form of every line."""
    found, before = [], None
    for line in lines:
        mark = MARK.match(line)
        rest = line[mark.end():].strip() if mark else line.strip()
        form = ("first" if before is None else "after blank" if not before.strip() else "next",
                "blank" if not line.strip() else "mark only" if not rest else
                "question" if rest.endswith("?") else "short" if len(rest) < 60 else "long")
        found.append(((mark[1] or mark[2]).lower() if mark else "", " ".join(form)))
        before = line
    return found


@dataclass
class SpeakerModel:
    """Log probabilities; states are (role, opens a turn)."""

    states: list[tuple[str, bool]]
    start: np.ndarray
    move: np.ndarray
    marks: dict[str, np.ndarray]
    forms: dict[str, np.ndarray]
    unseen: tuple[np.ndarray, np.ndarray] = field(default=None)

    def roles(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The likeliest state of every line (Viterbi)."""
        seen = [self.marks.get(m, self.unseen[0]) + self.forms.get(f, self.unseen[1]) for m, f in observe(lines)]
        score, back = self.start + seen[0], []
        for now in seen[1:]:
            ways = score[:, None] + self.move
            back.append(ways.argmax(0))
            score = ways.max(0) + now
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return [self.states[i] for i in reversed(path)]

    def is_mark(self, word: str) -> bool:
        """Whether lines that begin with ``word`` open a turn more often than not."""
        opens = np.array([o for _, o in self.states])
        p = np.exp(self.marks[word]) if word in self.marks else None
        return p is not None and bool(p[opens].max() > p[~opens].max(initial=0))


def fit_speakers(labelled: DataFrame, sample: int = 2000) -> SpeakerModel | None:
    """A model from at most ``sample`` labelled transcripts, chosen by a hash of conv_id.

    ``labelled`` has ``conv_id`` and ``lines``, an array of structs (text, role, opens).
    None if there is no labelled line.
    """
    rows = spread_sample(labelled.filter(F.size("lines") > 0), "conv_id", sample).select("lines").collect()
    first, moves, marks, forms, total = Counter(), Counter(), Counter(), Counter(), Counter()
    for (lines,) in rows:
        states = [(x["role"] or "", bool(x["opens"])) for x in lines]
        first[states[0]] += 1
        moves.update(zip(states, states[1:]))
        total.update(states)
        for state, (mark, form) in zip(states, observe([x["text"] or "" for x in lines])):
            marks[mark, state] += 1
            forms[form, state] += 1
    if not total:
        return None
    states = sorted(total)

    def table(counts: Counter) -> tuple[dict[str, np.ndarray], np.ndarray]:
        names = {x for x, _ in counts}
        whole = np.array([total[s] + 0.1 * (len(names) + 1) for s in states])
        return ({x: np.log((np.array([counts[x, s] for s in states]) + 0.1) / whole) for x in names}, np.log(0.1 / whole))

    # A turn goes on only in the role that opened it.
    allowed = np.array([[b[1] or a[0] == b[0] for b in states] for a in states])
    steps = np.array([[moves[a, b] + 0.1 for b in states] for a in states]) * allowed
    begins = np.array([(first[s] + 0.1) * s[1] for s in states])
    (mark_table, no_mark), (form_table, no_form) = table(marks), table(forms)
    with np.errstate(divide="ignore"):
        return SpeakerModel(states, np.log(begins / begins.sum()), np.log(steps / steps.sum(1, keepdims=True)),
                            mark_table, form_table, (no_mark, no_form))


def parse_turns(text: str, model: SpeakerModel) -> list[tuple[str, str]]:
    """Roles and texts of a transcript's turns, speaker marks and outer blank lines removed."""
    turns: list[tuple[str, list[str]]] = []
    lines = text.split("\n")
    for line, (role, opens) in zip(lines, model.roles(lines)):
        if opens or not turns:
            mark = MARK.match(line)
            if mark and model.is_mark((mark[1] or mark[2]).lower()):
                line = line[mark.end():]
            turns.append((role, []))
        turns[-1][1].append(line)
    return [(role, "\n".join(lines).strip()) for role, lines in turns]


def format_chats(transcripts: DataFrame, model: SpeakerModel | None) -> DataFrame:
    """``conv_id``, ``roles`` (one per turn) and ``chat`` of every row of ``transcripts``
    (``conv_id``, ``transcript``).

    ``chat`` renders each turn as ``<|role|>``, a line feed, its text and ``<|end|>``; a text's own
    ``<|`` becomes ``< |``, so that it cannot open or end a turn.  A
    null or blank transcript has no turns and an empty chat, and so has every one
    without a model.  Repeated rows each return a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse_turns(t, model) if model and (t or "").strip() else [] for t in batch.column(1).to_pylist()]
            chats = ["".join(f"<|{role}|>\n{text.replace('<|', '< |')}<|end|>\n" for role, text in found) for found in turns]
            yield pa.record_batch([batch.column(0), pa.array([[r for r, _ in found] for found in turns], pa.list_(pa.string())),
                                   pa.array(chats, pa.string())], ["conv_id", "roles", "chat"])

    rows = transcripts.select("conv_id", "transcript")
    schema = rows.select("conv_id", F.array(F.lit("")).alias("roles"), F.lit("").alias("chat")).schema
    return rows.mapInArrow(run, schema)
