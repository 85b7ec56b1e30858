"""Hashes of words and of word windows, vectorised over a batch of texts.

Words are runs of characters other than ASCII white space.  Every text is hashed
whole; a batch is cut into blocks of whole texts to bound the memory in use.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 16

_ELEMENT_BITS = np.uint64(48)

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair, equal for equal contents at any place."""
    up, down = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of ``(index of the first text, hash of each word, word offsets of the texts)``.

    A missing text has no words.
    """
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        words = b" ".join(text.encode("utf-8", "surrogatepass").split()) if isinstance(text, str) else b""
        if block and (size + len(words) > BLOCK_BYTES or len(block) == BLOCK_TEXTS):
            yield first, *_hash_block(block)
            first, block, size = i, [], 0
        block.append(words)
        size += len(words) + 1
    if block:
        yield first, *_hash_block(block)


def _hash_block(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    counts = [b.count(b" ") + 1 if b else 0 for b in block]
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    data = np.frombuffer(b" ".join(b for b in block if b) + b" ", np.uint8)
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return _range_hashes(_BYTE_VALUES[data], starts, ends), offsets


def window_hashes(words: np.ndarray, offsets: np.ndarray, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words inside one text, and each window's first word.

    With ``short``, a text with fewer words has one window that holds all of them.
    """
    counts = np.diff(offsets)
    windows = np.maximum(counts - length + 1, (counts > 0).astype(np.int64) if short else 0)
    shift = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows)
    starts = np.arange(windows.sum()) + shift
    ends = np.minimum(starts + length, np.repeat(offsets[1:], windows)) if short else starts + length
    return _range_hashes(words, starts, ends), starts


def shingle_sets(texts: Sequence[str | None], length: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of ``(index of the first text, shingles, shingle offsets of the texts)``.

    A text's shingles are its windows of ``length`` words (all its words if it has
    fewer).  The n-th repeat of a shingle in a text counts as another element, so
    set similarity of these elements is the weighted similarity of shingle counts.
    """
    for first, words, offsets in word_hashes(texts):
        hashes, starts = window_hashes(words, offsets, length, short=True)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        keys = np.sort((owner.astype(np.uint64) << _ELEMENT_BITS) | (hashes >> (np.uint64(64) - _ELEMENT_BITS)))
        elements = keys & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1))
        again = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        if len(again):
            run = np.concatenate([[True], np.diff(again) > 1])  # first repeat of a shingle
            repeat = np.arange(len(again)) - np.maximum.accumulate(np.where(run, np.arange(len(again)), 0)) + 1
            elements[again] = mix(elements[again] + repeat.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        owner = (keys >> _ELEMENT_BITS).astype(np.int64)
        yield first, elements, np.searchsorted(owner, np.arange(len(offsets)), side="left")
