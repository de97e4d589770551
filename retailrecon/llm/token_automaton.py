"""A byte-pair tokenizer compiled to a finite-state transducer.

The tokenizers in question lower-case the text, drop white space, cut it into
words and merge the bytes of each word, the last byte marked as a word end.
A word's encoding has this property: the encoding of each of its prefixes is the
encoding of a shorter prefix followed by one token.  So it is enough to know, at
every position from which a token could still run on, which token ended there
and how many tokens the prefix has.  That is a state; each transition reads a
byte, names the token that now ends the prefix, and is annotated with the change
in the number of tokens.  A word end leads back to the first state.

States are made when a text first needs them.  Texts are read in chunks side by
side: a chunk that holds a word end maps every entry state to one exit state, so
all chunks start at once behind their first word end, and the parts before it
follow when the maps to their left are composed.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np

CHUNK = 128
BATCH_CHARS = 1_000_000
STATE_BITS = 21
SLOTS = 1 << STATE_BITS  # of the transition table; a power of two, and more than there are ever states
LETTER, SPACE, OTHER, NUMBER, ODD = 1, 2, 3, 4, 5


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: the byte's own
    Latin-1 character if it is visible, else the next free one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Counts and ids of the tokens of whole texts, equal to those of the tokenizer file."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer, models

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], byte_letters()
        self.word_end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.word_end or self._encode(" a\n b ") != self._encode("a") + self._encode("b"):
            raise ValueError("needs a byte-pair tokenizer that marks word ends and drops white space")

        def symbols(token: str) -> str:
            ended = token.endswith(self.word_end) and token != self.word_end
            codes = [letters[c] for c in (token.removesuffix(self.word_end) if ended else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + 256 * ended)

        self.vocab = {symbols(k): v for k, v in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merger = models.BPE(self.vocab, [(symbols(a), symbols(b)) for a, b in pairs])
        self.token_symbols = np.zeros(max(self.vocab.values()) + 1, np.int64)
        for token, i in self.vocab.items():
            self.token_symbols[i] = len(token)
        self.beginnings = {t[:i] for t in self.vocab for i in range(1, len(t))}
        self.specials = re.compile("|".join(re.escape(x["content"]) for x in spec["added_tokens"]) or r"(?!)")
        self.kind = np.zeros(0x110000, np.uint8)
        self.folded = np.zeros(0x110000, np.uint32)
        self._clear()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self, keep: int = 0) -> int:
        """Drop all states but the first and ``keep``, whose new number is returned; those that
        texts need are made again."""
        first = (("", "", 0),)
        kept = self.states[keep] if keep else first
        self.states, self.follows = list(dict.fromkeys([first, kept])), {}
        self.number = {state: i for i, state in enumerate(self.states)}
        # Transitions in an open hash table. An entry holds, from its upper bits down, the key
        # (state * 512 + symbol), the next state (21 bits) and 16 more than the change in tokens (5 bits).
        self.table = np.full(SLOTS, -1, np.int64)
        self.token, self.used = np.zeros(SLOTS, np.int32), 0
        return self.number[kept]

    def _joined(self, a: str, b: str) -> bool:
        """Whether ``a`` followed by ``b`` stays these two tokens."""
        if (found := self.follows.get((a, b))) is None:
            found = self.follows[a, b] = [x.value for x in self.merger.tokenize(a + b)] == ([a, b] if a else [b])
        return found

    def _add(self, key: int) -> None:
        """Make the transition from state ``key // 512`` on symbol ``key % 512``."""
        symbol, live = chr(key % 512), self.states[key // 512]
        token, before = next((text + symbol, n) for text, last, n in live
                             if text + symbol in self.vocab and self._joined(last, text + symbol))
        if key % 512 >= 256:
            to = 0
        else:
            state = (*((text + symbol, last, n - before - 1) for text, last, n in live if text + symbol in self.beginnings),
                     ("", token, 0))
            if (to := self.number.setdefault(state, len(self.states))) == len(self.states):
                self.states.append(state)
        slot = self._slot(key)
        while self.table[slot] >= 0:
            slot = (slot + 1) % SLOTS
        self.table[slot], self.token[slot] = key << STATE_BITS + 5 | to << 5 | before + 17, self.vocab[token]
        self.used += 1

    @staticmethod
    def _slot(key):
        """Where the search for a transition (or an array of them) begins."""
        return (key * 0x9E3779B1 >> 12) & SLOTS - 1

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots and entries of transitions; missing ones are made."""
        slots = self._slot(keys)
        entries = self.table[slots]
        wrong = np.flatnonzero(entries >> STATE_BITS + 5 != keys)
        while len(wrong):
            free = entries[wrong] < 0
            for key in np.unique(keys[wrong[free]]).tolist():
                self._add(key)
            slots[wrong[free]] = self._slot(keys[wrong[free]])
            slots[wrong[~free]] = slots[wrong[~free]] + 1 & SLOTS - 1
            entries[wrong] = self.table[slots[wrong]]
            wrong = wrong[entries[wrong] >> STATE_BITS + 5 != keys[wrong]]
        return slots, entries

    def _read(self, symbols: np.ndarray, first: np.ndarray, length: np.ndarray, state: np.ndarray,
              tokens: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Exit states and numbers of tokens of parts of the text read side by side;
        ``tokens`` gets the token that ends each prefix."""
        order = np.argsort(-length, kind="stable")
        at, now, count = first[order], state[order].astype(np.int64), np.zeros(len(first), np.int64)
        running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
        for n in running.tolist():
            slots, entries = self._find((now[:n] << 9) + symbols[at[:n]])
            now[:n] = entries >> 5 & (1 << STATE_BITS) - 1
            count[:n] += (entries & 31) - 16
            if tokens is not None:
                tokens[at[:n]] = self.token[slots]
            at[:n] += 1
        exits, counts = np.empty_like(now), np.empty_like(count)
        exits[order], counts[order] = now, count
        return exits, counts

    def _learn(self, points: np.ndarray) -> None:
        """Find the normal form and the kind of characters not met before."""
        for c in map(chr, points.tolist()):
            plain = self.tokenizer.normalizer.normalize_str(c)
            parts = len(self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{plain}{plain}a"))
            self.kind[ord(c)] = parts if len(plain) == 1 else ODD
            self.folded[ord(c)] = ord(plain[:1] or " ")

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """The texts' bytes without white space, word ends marked by 256; where each text
        starts and ends among them; and texts that only the tokenizer itself can encode."""
        texts = [t if t.isascii() else unicodedata.normalize("NFC", t) for t in texts]
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts])
        if len(new := points[self.kind[points] == 0]):
            self._learn(np.unique(new))
        kind, points = self.kind[points], self.folded[points]
        odd = np.unique(np.searchsorted(ends, np.flatnonzero(kind == ODD), "right")).tolist()
        odd += [i for i, t in enumerate(texts) if "<" in t and self.specials.search(t)] if "<" in self.specials.pattern else []

        starts = np.ones(len(kind), bool)
        starts[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
        quotes = np.flatnonzero((points == ord("'")) & starts)
        if len(quotes):  # 's 't 'm 'd and 're 've 'll are words of their own
            after = np.concatenate([points, [0, 0, 0]])
            one = np.isin(after[quotes + 1], [ord(c) for c in "stmd"])
            pairs = after[quotes + 1].astype(np.int64) << 32 | after[quotes + 2]
            two = np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
            starts[quotes[one | two] + 1] = False
            starts[quotes[one] + 2] = True
            starts[quotes[two] + 3] = True

        ended = np.append(starts[1:], True)
        keep = kind != SPACE
        points, ended = points[keep], ended[keep]
        last = np.arange(len(points))
        wide = np.flatnonzero(points > 0x7F)
        high = points[wide]
        more = 1 + (high > 0x7FF) + (high > 0xFFFF)  # bytes besides the first
        if len(wide):
            shift = np.zeros(len(points), np.int64)
            shift[wide] = more
            last += np.cumsum(shift)
            points[wide] = 0x80 | high & 0x3F
        symbols = np.empty(int(last[-1]) + 1 if len(last) else 0, np.int16)
        symbols[last] = points + np.where(ended, 256, 0)
        for k in (1, 2, 3):
            for back in range(1, k + 1):
                lead = (0xF00 >> k + 1) & 0xFF if back == k else 0x80
                symbols[last[wide[more == k]] - back] = lead | high[more == k] >> 6 * back & 0x3F
        kept = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
        bounds = np.concatenate([[0], last + 1])[kept]
        return symbols, bounds, odd

    def _count(self, symbols: np.ndarray, bounds: np.ndarray, tokens: np.ndarray | None) -> np.ndarray:
        """Number of tokens of each text."""
        chunks = -(-np.diff(bounds) // CHUNK)
        text = np.repeat(np.arange(len(chunks)), chunks)
        index = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        first = bounds[text] + index * CHUNK
        length = np.minimum(bounds[text + 1] - first, CHUNK)
        word_ends = np.flatnonzero(symbols >= 256)
        head = word_ends[np.searchsorted(word_ends, first)] + 1 - first if len(first) else first
        constant = head <= length
        head = np.minimum(head, length)
        # A symbol makes at most one transition, so this many chunks fill at most a quarter of the table.
        counts, state, step = np.zeros(len(first), np.int64), 0, max(1, SLOTS // 4 // CHUNK)
        for a in range(0, len(first), step):
            if self.used > SLOTS // 2:
                state = self._clear(state)
            part = slice(a, a + step)
            counts[part], state = self._count_chunks(symbols, first[part], length[part], head[part], constant[part],
                                                     index[part] == 0, state, tokens)
        return np.bincount(text, counts, len(chunks)).astype(np.int64)

    def _count_chunks(self, symbols: np.ndarray, first: np.ndarray, length: np.ndarray, head: np.ndarray, constant: np.ndarray,
                      opens: np.ndarray, state: int, tokens: np.ndarray | None) -> tuple[np.ndarray, int]:
        """Number of tokens of each of the chunks in a row, and the exit state of the last.

        ``head`` is the part up to the first word end, ``constant`` whether there is one, ``opens``
        whether a text begins; ``state`` is the exit state of the chunk before the first.
        """
        exits, counts = self._read(symbols, first + head, length - head, np.zeros(len(first), int), tokens)
        # Compose the maps: an entry state is known once the chunk to the left has its exit state.
        known, waiting = constant.copy(), np.ones(len(first), bool)
        while waiting.any():
            ready = np.flatnonzero(waiting & (opens | np.append(True, known[:-1])))
            entry = np.where(opens[ready], 0, np.where(ready == 0, state, exits[ready - 1]))
            out, more = self._read(symbols, first[ready], head[ready], entry, tokens)
            counts[ready] += more
            exits[ready] = np.where(constant[ready], exits[ready], out)
            known[ready], waiting[ready] = True, False
        return counts, int(exits[-1])

    def _batches(self, texts: list[str]) -> list[tuple[int, int]]:
        """Ranges of texts of about ``BATCH_CHARS`` characters."""
        batch = np.cumsum([len(t) + 1 for t in texts]) // BATCH_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(texts)]
        return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of every text."""
        out = np.zeros(len(texts), np.int64)
        for a, b in self._batches(texts):
            symbols, bounds, odd = self._symbols(texts[a:b])
            out[a:b] = self._count(symbols, bounds, None)
            for i in odd:
                out[a + i] = len(self._encode(texts[a + i]))
        return out

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        out = []
        for a, b in self._batches(texts):
            symbols, bounds, odd = self._symbols(texts[a:b])
            tokens = np.zeros(len(symbols), np.int32)
            self._count(symbols, bounds, tokens)
            # From each word end back: the last token, the one that ends before it, and so on.
            final, at = np.zeros(len(symbols), bool), np.flatnonzero(symbols >= 256)
            while len(at):
                final[at] = True
                at = at - self.token_symbols[tokens[at]]
                at = at[at >= 0]
                at = at[symbols[at] < 256]
            cuts = np.concatenate([[0], np.cumsum(final)])[bounds]
            found = np.split(tokens[final].astype("<u4"), cuts[1:-1])
            for i in odd:
                found[i] = np.array(self._encode(texts[a + i]), "<u4")
            out += found
        return out
