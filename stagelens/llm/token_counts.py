"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

The tokens of a text are fixed from left to right: the last token of a text is the one
suffix whose token may follow the last token of what stands before it.  So a state
needs to hold only the tokens that may still be growing and what stands before each.
A transition on a character carries the change in the number of tokens.  States are
made when first met and forgotten when they become too many, as in lazy automata.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 256
BLOCK_CHARS = 4 << 20
MOST_STATES = 1 << 20

_SPACE = "▁"


class TokenCounter:
    """Counts the tokens that a byte-pair model in a sentencepiece file gives.

    ``pieces`` maps each piece to its score; the pair whose joined piece scores highest
    merges first, the left one on ties.  A character without a piece counts as its
    UTF-8 bytes.
    """

    START = 0

    def __init__(self, pieces: dict[str, float]):
        self.scores = pieces
        self.prefixes = {p[:n] for p in pieces for n in range(1, len(p))}
        self.neighbours = {p[n : n + 2] for p in pieces for n in range(len(p) - 1)}
        self.follows = {}
        self._forget()

    def _forget(self) -> None:
        self.states = [((("", "", 0),), "")]  # what may grow, and the last character
        self.numbers = {self.states[0]: self.START}
        self.slots = 1 << 16
        self.keys = np.full(self.slots, -1, np.int64)
        self.values = np.zeros(self.slots, np.int64)
        self.used = 0

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by repeated merging of the best pair."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays a token of its own right behind the token ``before``."""
        key = (before, piece)
        if key not in self.follows:
            if len(self.follows) > 4 * MOST_STATES:
                self.follows.clear()
            self.follows[key] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return self.follows[key]

    def _step(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the tokens gained by one more character."""
        growing, last = self.states[state]
        if char not in self.scores:
            return self.START, len(char.encode("utf-8", "surrogatepass"))
        if last + char not in self.neighbours:  # no piece spans this place
            growing = (("", "", 0),)
        for begun, before, behind in growing:
            piece = begun + char
            if piece in self.scores and self.may_follow(before, piece):
                gain = behind + 1
                break
        grown = [(b + char, before, n - gain) for b, before, n in growing if b + char in self.prefixes]
        new = (tuple(grown) + (("", piece, 0),), char)
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        return self.numbers[new], gain

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in the transition table, or the free slot for it."""
        slot = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).astype(np.int64) & (self.slots - 1)
        found = self.keys[slot]
        lost = np.flatnonzero((found != keys) & (found != -1))
        while len(lost):
            slot[lost] = (slot[lost] + 1) & (self.slots - 1)
            found = self.keys[slot[lost]]
            lost = lost[(found != keys[lost]) & (found != -1)]
        return slot

    def _learn(self, keys: np.ndarray) -> None:
        if self.used + len(keys) > self.slots // 3:
            known = self.keys >= 0
            old = self.keys[known], self.values[known]
            while self.used + len(keys) > self.slots // 3:
                self.slots *= 2
            self.keys, self.values = np.full(self.slots, -1, np.int64), np.zeros(self.slots, np.int64)
            self._store(*old)
        steps = [self._step(int(k) >> 21, chr(int(k) & 0x1FFFFF)) for k in keys]
        self._store(keys, np.array([(state << 16) + gain + (1 << 15) for state, gain in steps], np.int64))
        self.used += len(keys)

    def _store(self, keys: np.ndarray, values: np.ndarray) -> None:
        while len(keys):
            slot = self._slot(keys)
            _, first = np.unique(slot, return_index=True)  # two new keys may want one slot
            self.keys[slot[first]], self.values[slot[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]

    def _run(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All chunks side by side, one character a step: their end states and token counts."""
        order = np.argsort(starts - ends, kind="stable")
        at, state, total = starts[order], states[order].copy(), np.zeros(len(order), np.int64)
        lengths = (ends - starts)[order]
        for step in range(lengths[0] if len(lengths) else 0):
            live = np.searchsorted(-lengths, -step, side="left")
            keys = (state[:live] << 21) | chars[at[:live] + step]
            slot = self._slot(keys)
            new = self.keys[slot] == -1
            if new.any():
                self._learn(np.unique(keys[new]))
                slot = self._slot(keys)
            value = self.values[slot]
            state[:live] = value >> 16
            total[:live] += (value & 0xFFFF) - (1 << 15)
        back = np.argsort(order)
        return state[back], total[back]

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Tokens of each text; none for a missing one."""
        result, first, size = np.zeros(len(texts), np.int64), 0, 0
        for i, text in enumerate(texts):
            size += len(text) if isinstance(text, str) else 0
            if size > BLOCK_CHARS or i == len(texts) - 1:
                result[first : i + 1] = self._count_block(texts[first : i + 1])
                first, size = i + 1, 0
        return result

    def _count_block(self, texts: Sequence[str | None]) -> np.ndarray:
        """Texts are cut into chunks that run side by side.

        A chunk maps the state before it to a state behind it and a count.  Chunks begin
        where the state before them is most likely the start state; a scan over the chunks
        then runs those again whose true state differs, until all maps fit together.
        """
        if len(self.states) > MOST_STATES:
            self._forget()
        texts = [_SPACE + t.replace(" ", _SPACE) if isinstance(t, str) and t else "" for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        if not len(chars):
            return np.zeros(len(texts), np.int64)
        space = chars == ord(_SPACE)
        breaks = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        grid = np.arange(0, len(chars), CHUNK_CHARS)
        near = np.append(breaks, len(chars))[np.searchsorted(breaks, grid)]
        cuts = np.unique(np.concatenate([np.where(near < grid + CHUNK_CHARS, near, grid), bounds[:-1]]))
        cuts = cuts[cuts < len(chars)]
        ends = np.append(cuts[1:], len(chars))
        fresh = np.isin(cuts, bounds) | np.isin(cuts, breaks)
        before = np.full(len(cuts), self.START)
        after, total = self._run(chars, cuts, ends, before)
        while True:
            true = np.where(fresh, self.START, np.append(self.START, after[:-1]))
            wrong = np.flatnonzero(true != before)
            if not len(wrong):
                break
            before[wrong] = true[wrong]
            after[wrong], total[wrong] = self._run(chars, cuts[wrong], ends[wrong], before[wrong])
        sums = np.concatenate([[0], np.cumsum(total)])
        edges = np.searchsorted(cuts, bounds)
        return sums[edges[1:]] - sums[edges[:-1]]


@functools.cache
def compiled(model: bytes) -> TokenCounter:
    """The counter for a serialised sentencepiece byte-pair model; one a process."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    spec = proto.normalizer_spec
    plain = spec.add_dummy_prefix and spec.escape_whitespaces and not spec.remove_extra_whitespaces
    if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or not plain or spec.precompiled_charsmap:
        raise ValueError("only byte-pair models with byte fallback and without text normalisation can be compiled")
    counter = TokenCounter({p.piece: p.score for p in proto.pieces if p.type == 1})
    if any(pair[1] == _SPACE and pair[0] != _SPACE for pair in counter.neighbours):
        raise ValueError("a piece goes on across a word's end")
    return counter


def _counting(model: bytes) -> Callable[[pd.Series], pd.Series]:
    return lambda texts: pd.Series(compiled(model).count(texts.tolist()), index=texts.index)


def count_tokens(docs: DataFrame, model_file: str, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``name``.

    ``model_file`` is a sentencepiece byte-pair model that the driver can read; it travels
    with the job (under 1 MB).  No begin, end or special tokens are counted, and strings that
    look like them are plain text.  A missing or empty text has no tokens.
    """
    with open(model_file, "rb") as f:
        count = F.pandas_udf(_counting(f.read()), "long")
    return docs.withColumn(name, count("text"))
