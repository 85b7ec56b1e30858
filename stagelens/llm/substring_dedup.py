"""Removal of long word passages that occur more than once, across and within documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagelens.llm.shingles import mix, window_hashes, word_hashes

PASSAGE_WORDS = 35
SEED_WORDS = 8

_FOUND = "id long, key long, start int, length int, seen int"


def anchors(seeds: np.ndarray, firsts: np.ndarray, texts: np.ndarray, span: int) -> np.ndarray:
    """Positions of the winnowed seeds: the least hash, the last on ties, of every ``span`` seeds in a row.

    ``firsts`` holds the first word and ``texts`` the text of each seed.  Two texts that
    share ``span`` seeds in a row keep the same one of them.
    """
    if len(seeds) < span:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 24) - 1)
    order = (seeds & ~low) | (low - (np.arange(len(seeds)).astype(np.uint64) & low))
    least, width = order, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: len(seeds) - span + 1], least[span - width :])
    at = np.arange(len(least))
    inside = texts[at] == texts[at + span - 1]
    chosen = at + (((low - (least & low)).astype(np.int64) - at) & int(low))
    return np.unique(chosen[inside])


def _report(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Rows to look for ``keys`` in other blocks of texts.

    A key met once in this block is a row that waits for a partner.  One met several
    times is settled here: its places are reported as runs under keys of their own,
    and a single row without an id tells other blocks of it.  So a passage that
    very many texts share sends one row a block, not one a text.
    """
    order = np.argsort(keys)
    fresh = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    groups = np.flatnonzero(fresh)
    counts = np.diff(np.append(groups, len(keys)))
    several = np.zeros(len(keys), bool)
    several[order] = np.repeat(counts > 1, counts)
    once, known = np.flatnonzero(~several), np.flatnonzero(several)
    shared = keys[order][groups[counts > 1]]
    head = np.flatnonzero(np.concatenate([[True], (np.diff(starts[known]) != 1) | (np.diff(ids[known]) != 0)])) if len(known) else known
    runs = np.diff(np.append(head, len(known)))
    run_ids, run_starts = ids[known[head]], starts[known[head]]
    own = mix(run_ids.view(np.uint64) + run_starts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return pd.DataFrame(
        {
            "id": pd.array(np.concatenate([ids[once], run_ids, np.zeros(len(shared), np.int64)]), "Int64"),
            "key": np.concatenate([keys[once], own, shared]).view(np.int64),
            "start": np.concatenate([starts[once], run_starts, np.full(len(shared), -1)]).astype(np.int32),
            "length": np.concatenate([np.ones(len(once)), runs, np.zeros(len(shared))]).astype(np.int32),
            "seen": np.concatenate([np.ones(len(once)), np.full(len(runs), 2), np.ones(len(shared))]).astype(np.int32),
        }
    )


def _seed_finder(passage: int, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Reports the anchors of texts."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for first, words, offsets in word_hashes(batch["text"].tolist()):
                seeds, firsts = window_hashes(words, offsets, seed)
                texts = np.searchsorted(offsets, firsts, side="right") - 1
                at = anchors(seeds, firsts, texts, passage - seed + 1)
                yield _report(ids[first + texts[at]], seeds[at], firsts[at] - offsets[texts[at]])

    return find


def _extender(passage: int, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Reports every window of ``passage`` words that holds a shared anchor."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, anchored = batch["id"].to_numpy(), batch["anchors"].tolist()
            for first, words, offsets in word_hashes(batch["text"].tolist()):
                windows, firsts = window_hashes(words, offsets, passage)
                own = anchored[first : first + len(offsets) - 1]
                texts = np.repeat(np.arange(len(own)), [len(a) for a in own])
                at = np.concatenate(own).astype(np.int64) + offsets[texts]
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, np.maximum(at + seed - passage, offsets[texts]), 1)
                np.add.at(edges, at + 1, -1)
                wanted = np.flatnonzero(np.cumsum(edges)[firsts] > 0)
                texts = np.searchsorted(offsets, firsts[wanted], side="right") - 1
                yield _report(ids[first + texts], windows[wanted], firsts[wanted] - offsets[texts])

    return extend


def _met_again(found: DataFrame) -> DataFrame:
    """The reported places whose key was reported by another place too."""
    seen = F.sum("seen").over(Window.partitionBy("key"))
    return found.withColumn("seen", seen).filter((F.col("seen") > 1) & (F.col("start") >= 0))


def _remover(passage: int) -> Callable[[pd.Series, pd.Series, pd.Series, pd.Series], pd.DataFrame]:
    def remove(texts: pd.Series, copies: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        rows = []
        for text, n, begin, length in zip(texts, copies, starts, lengths):
            words = text.encode("utf-8", "surrogatepass").split() if isinstance(text, str) else []
            total = len(words)
            if n > 1 and total >= passage:
                words = []
            elif begin is not None and len(begin):
                edges = np.zeros(total + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, np.asarray(begin) + np.asarray(length) + passage - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            rows.append((b" ".join(words).decode("utf-8", "surrogatepass"), total, total - len(words)))
        return pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])

    return remove


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed`` in place of columns of these names.

    A word goes when a window of ``passage`` words that covers it also starts anywhere
    else in ``docs``, in the same text or another.  All copies go.  Kept words are
    joined by single spaces.  Windows are judged on the texts as given, not on what
    other removals leave.

    Texts are joined on winnowed anchors of ``seed`` words, of which every repeated
    window holds one.  Matches are extended to all windows around a shared anchor, and
    those met again merge into maximal passages.  Equal texts are handled once.
    A missing or empty text gives an empty text; rows with equal or missing ids are
    rows like any other.
    """
    key = F.xxhash64("text")
    texts = docs.filter(F.col("text").isNotNull()).groupBy(key.alias("id"))
    texts = texts.agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    found = texts.mapInPandas(_seed_finder(passage, seed), _FOUND)
    shared = _met_again(found).withColumn("start", F.explode(F.expr("sequence(start, start + length - 1)")))
    shared = shared.groupBy("id").agg(F.collect_list("start").alias("anchors"))
    found = texts.join(shared, "id").mapInPandas(_extender(passage, seed), _FOUND)
    runs = _met_again(found).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    remove = F.pandas_udf(_remover(passage), "kept_text string, n_words long, n_removed long")
    done = texts.join(runs, "id", "left").select("id", remove("text", "copies", "starts", "lengths").alias("_passages"))
    rest = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    rows = docs.select(F.struct(*rest).alias("_row"), key.alias("id")).join(done, "id", "left")
    return rows.select(
        *[F.col("_row").getField(c).alias(c) for c in rest],
        F.coalesce("_passages.kept_text", F.lit("")).alias("kept_text"),
        *[F.coalesce(f"_passages.{c}", F.lit(0).cast("long")).alias(c) for c in ("n_words", "n_removed")],
    )
