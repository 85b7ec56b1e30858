"""Stretches of a text in which a sequence of words repeats again and again."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.llm.shingles import mix, window_hashes, word_hashes

LEAST_WORDS = 12

_RESULTS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"


def _earlier_matches(keys: np.ndarray, places: np.ndarray, before: np.ndarray, least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, lag)`` where an earlier window of equal key lies ``least`` to ``most`` words back and follows another word.

    ``before`` tells the word before each window.  Where it is the same at both places, the
    diagonal has begun earlier; all such places are stepped over at once.
    """
    order = np.lexsort((places, keys))
    keys, places, before = keys[order], places[order], before[order]
    at = np.arange(len(keys))
    group = np.concatenate([[True], keys[1:] != keys[:-1]])
    fresh = group | np.concatenate([[True], before[1:] != before[:-1]])
    first, last = np.maximum.accumulate(np.where(group, at, 0)), np.maximum.accumulate(np.where(fresh, at, 0)) - 1
    one, other = at, last  # the nearest earlier place with another word before it
    while len(one):
        near = other >= first[one]
        near[near] = places[one[near]] - places[other[near]] <= most
        one, other = one[near], other[near]
        lag = places[one] - places[other]
        yield places[one[lag >= least]], lag[lag >= least]
        other = other - 1
        same = (other >= 0) & (before[other] == before[one])
        other = np.where(same, last[other], other)


def _grown(words: np.ndarray, offsets: np.ndarray, at: np.ndarray, lag: np.ndarray, matched: int) -> np.ndarray:
    """How many words from ``at`` on equal those ``lag`` earlier, ``matched`` of which are known to.

    All diagonals grow together, by twice as many words each time as long as these match, then
    by half as many down to single words.
    """
    ends = offsets[np.searchsorted(offsets, at, side="right")]
    length, step = np.full(len(at), matched), np.full(len(at), matched)
    rising, todo = np.ones(len(at), bool), np.arange(len(at))
    # Sums of hashes times powers of an odd base, so a stretch's sum is that of an equal earlier one times a power.
    powers = np.full(len(words) + 1, 0xD1342543DE82EF95, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1])])
    while len(todo):
        here, width = at[todo] + length[todo], step[todo]
        fits = here + width <= ends[todo]
        here, there, end = here[fits], here[fits] - lag[todo[fits]], width[fits]
        fits[fits] = (sums[there + end] - sums[there]) * powers[here - there] == sums[here + end] - sums[here]
        length[todo[fits]] += width[fits]
        rising[todo[~fits]] = False
        step[todo] = np.where(rising[todo], 2 * width, (width + 1) // 2)
        todo = todo[rising[todo] | (width > 1)]
    return length


def periodic_runs(words: np.ndarray, offsets: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """``(text, start, length, period)`` of all runs in texts given as word hashes, by text, start and period.

    A run is a stretch with smallest period q, at least ``least`` and 2 q words long, that no
    neighbouring word extends.  On the diagonal of lag q, where words are held against those
    q earlier, a run is a match of at least ``max(least - q, q)`` words.  A diagonal becomes active
    where a window of words equals an earlier one and the words before differ, and reports
    its run when it ends.  Windows grow with the lag, so that even a text of one
    repeated word has few diagonals that become active.
    """
    longest = int(np.diff(offsets).max(initial=0))
    found, width, near = [np.zeros((3, 0), np.int64)], (least + 1) // 2, 1
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    before = np.concatenate([[np.uint64(0)], words[:-1]]) if len(words) else words
    before[offsets[:-1][np.diff(offsets) > 0]] = 0  # nothing stands before a text
    keep = np.ones(len(words), bool)
    while near + max(least - near, near) <= longest:
        keys, places = window_hashes(words, offsets, width)
        keys = mix(keys + texts[places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # equal only in one text
        use = keep[places]
        keys, places = keys[use], places[use]
        ordered = np.sort(keys)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            break
        again = repeated[np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)] == keys
        keys, places = keys[again], places[again]
        keep[:] = False
        keep[places] = True  # a longer window is repeated only where this one is
        for at, lag in _earlier_matches(keys, places, before[places], near, 2 * width - 1):
            length = _grown(words, offsets, at, lag, width)
            enough = length >= np.maximum(least - lag, lag)
            found.append(np.stack([at - lag, length + lag, lag])[:, enough])
        near, width = 2 * width, 2 * width
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # The same stretch on a diagonal of several periods is the same run.
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    text = texts[start[order]]
    return text, start[order] - offsets[text], length[order], period[order]


def collapse(words: Sequence[bytes], runs: np.ndarray) -> bytes:
    """The words outside ``runs(start, length, period)`` and in the first period of each, joined by spaces."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)])


def _finder(least: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values, rows = texts.tolist(), []
            for first, hashes, offsets in word_hashes(values):
                text, *runs = periodic_runs(hashes, offsets, least)
                runs, bounds = np.stack(runs, axis=1), np.searchsorted(text, np.arange(len(offsets)))
                for i, n in enumerate(np.diff(offsets)):
                    own = runs[bounds[i] : bounds[i + 1]]
                    words = values[first + i].encode("utf-8", "surrogatepass").split() if n else []
                    kept = collapse(words, own) if len(own) else b" ".join(words)
                    rows.append((n, [dict(zip(("start", "length", "period"), r)) for r in own.tolist()], kept.decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed_text"], index=texts.index)

    return find


def find_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed_text`` in place of columns of these names.

    Words are runs of characters other than ASCII white space, numbered from 0.  ``runs`` lists
    every stretch of at least ``least`` words in which a sequence of words stands twice or more
    in a row, as start, length and smallest period, by start and period; a stretch may end within a
    repeat.  ``collapsed_text`` keeps the first period of each run and all words outside
    runs, joined by single spaces.

    Each text is worked on whole, by itself and without a shuffle, so copies and repeated ids do not
    matter.  A missing or empty text has no words and no runs, and gives an empty text.
    """
    own = [c for c in docs.columns if c not in ("n_words", "runs", "collapsed_text")]
    found = docs.select(F.struct(*own).alias("row"), F.pandas_udf(_finder(least), _RESULTS)("text").alias("found"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in own], "found.n_words", "found.runs", "found.collapsed_text")
