"""Near-duplicate documents: weighted minhash signatures, banded candidates, exact check."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.llm.components import connected_components
from stagelens.llm.shingles import SHINGLE_WORDS, mix, shingle_sets
from stagelens.session import ensure_checkpoint_dir

SIMILARITY = 0.8
BANDS = 30
ROWS = 5
BLOCK_SHINGLES = 2_000_000

_UNIT = 2.0**-53


def dart_signatures(elements: np.ndarray, offsets: np.ndarray, size: int, batch: int = 1024) -> np.ndarray:
    """Weighted minhash signatures of ``size`` coordinates for each set, as a matrix.

    Darts fall on the plane of (weight, rank) of each element at unit density, by a
    hash of the element alone; an element's region has its weight as width.  A dart
    belongs to one coordinate, and the coordinate keeps the dart of the lowest
    rank.  Only ranks below a limit that yields about ``size * (ln(size) + 2)`` darts
    are looked at; sets for which a coordinate stayed empty try a higher limit.
    Rows of empty sets hold only the largest value.  ``batch`` sets are worked on at
    a time.
    """
    if len(offsets) - 1 > batch:
        cuts = range(0, len(offsets) - 1, batch)
        return np.concatenate([dart_signatures(elements, offsets[i : i + batch + 1], size, batch) for i in cuts])
    counts = np.diff(offsets)
    result = np.full((len(counts), size), np.iinfo(np.uint64).max, np.uint64)
    todo = np.flatnonzero(counts)
    darts = size * (np.log(size) + 2)
    while len(todo):
        n = counts[todo]
        limit = darts / n
        own = np.repeat(np.arange(len(todo)), n)
        at = np.arange(n.sum()) + np.repeat(offsets[todo] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        cells = np.ceil(limit).astype(np.int64)[own]  # strips of one unit of rank
        cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        own, seed = np.repeat(own, cells), mix(np.repeat(elements[at], cells) + cell.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
        rank, kept = np.zeros(len(seed)), np.full(len(todo) * size, np.iinfo(np.uint64).max, np.uint64)
        while len(seed):  # the next dart of each strip
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * _UNIT)
            inside = (rank < 1) & (rank + cell < limit[own])
            seed, rank, cell, own = seed[inside], rank[inside], cell[inside], own[inside]
            draw = mix(seed ^ np.uint64(0xE7037ED1A0B428DB))
            place = own * size + (draw % np.uint64(size)).astype(np.int64)
            height = np.float32(rank + cell).view(np.uint32).astype(np.uint64)
            np.minimum.at(kept, place, (height << np.uint64(32)) | (draw >> np.uint64(32)))
        kept = kept.reshape(len(todo), size)
        full = (kept != np.iinfo(np.uint64).max).all(axis=1)
        result[todo[full]] = kept[full]
        todo, darts = todo[~full], darts * 2
    return result


def _sketcher(bands: int, rows: int) -> Callable[[pd.Series], pd.Series]:
    """A function that gives the band keys of each text; none for a text without words."""

    def sketch(texts: pd.Series) -> pd.Series:
        result = []
        for _, elements, offsets in shingle_sets(texts.tolist()):
            signatures = dart_signatures(elements, offsets, bands * rows).reshape(-1, bands, rows)
            key = np.zeros(signatures.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
            for row in range(rows):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signatures[:, :, row])
            result += [k if n else k[:0] for k, n in zip(key.view(np.int64), np.diff(offsets))]
        return pd.Series(result, index=texts.index, dtype=object)

    return sketch


def _shingle_arrays(texts: pd.Series) -> pd.Series:
    result = []
    for _, elements, offsets in shingle_sets(texts.tolist()):
        result += np.split(elements.view(np.int64), offsets[1:-1])
    return pd.Series(result, index=texts.index, dtype=object)


def _linker(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def link(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        pairs = np.array(similar_links(group["shingles"].tolist(), threshold), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    return link


def similar_links(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs of at least this Jaccard similarity do.

    Each set in turn is held against those not reached yet, sets of common elements
    first; a set once reached needs no second link.  Of n sets at most n - 1 links
    come back.
    """
    sizes = np.array([len(s) for s in sets])
    _, elements, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    elements = elements.astype(np.int32)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    central = np.bincount(owner, frequency[elements], len(sets)) / np.maximum(sizes, 1)
    links, waiting, left = [], np.ones(len(sets), bool), len(sets)
    indexed = 2 * len(sets) + 2
    for seed in np.argsort(-central, kind="stable"):
        if not waiting[seed]:
            continue
        waiting[seed], left, reached = False, left - 1, [seed]
        while reached and left:
            one = reached.pop()
            if left < indexed / 2:  # index the sets still waiting by element
                keep = np.flatnonzero(waiting[owner])
                order = keep[np.argsort(elements[keep], kind="stable")]
                holders, bounds = owner[order], np.searchsorted(elements[order], np.arange(len(frequency) + 1))
                indexed = left
            own = elements[starts[one] : starts[one + 1]]
            lengths = bounds[own + 1] - bounds[own]
            at = np.arange(lengths.sum()) + np.repeat(bounds[own] - (np.cumsum(lengths) - lengths), lengths)
            shared = np.bincount(holders[at], minlength=len(sets))
            near = np.flatnonzero(waiting & (shared >= threshold * (sizes + sizes[one] - shared)) & (shared > 0))
            waiting[near], left = False, left - len(near)
            links += [(int(one), int(x)) for x in near]
            reached += near.tolist()
    return links


def _text_number(text: Column) -> Column:
    """A number that stands for a text none of whose documents has an id."""
    return F.xxhash64(F.md5(text))


def near_duplicate_classes(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, class_id)``: documents linked by similar texts share a class, named by its least id.

    Similarity is the weighted Jaccard similarity of five-word shingles, and a chain
    of similar pairs is one class.  Equal texts always share a class.  Signatures of
    ``bands * rows`` coordinates propose candidates (a pair at 0.8 is missed with a
    chance below 1e-5); texts tied by shared bands are then compared exactly, in
    blocks of about ``block_shingles`` shingles when they are many.

    Rows with the same id count as one document.  A missing text, or one without
    words, is like no other text, but equal texts without words share a class.  Each row
    without an id is a document of its own; its class is null if nothing in it has an id.
    """
    return _document_classes(*_text_classes(docs, **options))


def _document_classes(documents: DataFrame, texts: DataFrame) -> DataFrame:
    classes = documents.join(texts, "digest").groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("row")).alias("row"))
    return classes.agg(F.min("class_id").alias("class_id")).drop("row")


def _text_classes(
    docs: DataFrame, threshold: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS, block_shingles: int = BLOCK_SHINGLES
) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, row, digest)`` of each row, and ``(digest, node, component, class_id)`` of each different text.

    A text is a node, named by its least id or else by its number; so is a component of linked
    texts.  ``class_id`` is the least id in the component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id"), F.col("text"))
    sketch = F.pandas_udf(_sketcher(bands, rows), "array<long>")
    alone = F.concat(F.lit("no text "), F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("in row "), F.col("row"))))
    digest = F.coalesce(F.unhex(F.md5("text")), F.encode(alone, "utf-8"))
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    sketched = numbered.select("doc_id", "row", digest.alias("digest"), sketch("text").alias("keys")).checkpoint()
    # The digest holds the bytes of the checksum that a text's number is made of.
    node = F.coalesce("doc_id", F.xxhash64(F.lower(F.hex("digest")))).alias("node")
    distinct = sketched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.min("keys").alias("keys")).select(node, "keys")

    members = distinct.select("node", F.explode("keys").alias("key"))
    heads = members.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last"))
    heads = heads.filter(F.col("head") < F.col("last")).select("key", "head")
    loose = connected_components(members.join(heads, "key").select(F.col("node").alias("a"), F.col("head").alias("b")))

    shingles = F.pandas_udf(_shingle_arrays, "array<long>")
    unnamed = docs.filter("doc_id IS NULL AND text IS NOT NULL").select("text").distinct()
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").alias("node"), "text")
    texts = texts.unionByName(unnamed.select(_text_number(F.col("text")).alias("node"), "text"))
    texts = texts.join(loose, "node").select("node", "component", shingles("text").alias("shingles"))
    texts = texts.checkpoint()
    parts = texts.groupBy("component").agg(F.ceil(F.sum(F.size("shingles")) / block_shingles).cast("int").alias("parts"))
    # Two blocks of a large group meet in one task each, so every pair of texts meets.
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = texts.join(parts, "component").withColumn("own", own).withColumn("other", other)
    blocks = blocks.select("node", "shingles", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    links = blocks.groupBy("component", "i", "j").applyInPandas(_linker(threshold), "a long, b long")
    classes = connected_components(links)

    named = sketched.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("digest", "doc_id", node)
    linked = named.join(classes, "node", "left")
    linked = linked.withColumn("component", F.coalesce("component", "node"))
    names = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return sketched.drop("keys"), linked.drop("doc_id").join(names, "component")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose document gives its class its name, so one document of each class.

    Of a class without any id one row stays, and so do all rows with neither id nor text.  All
    columns are kept.
    """
    documents, texts = _text_classes(docs, **options)
    dropped = _document_classes(documents, texts).filter(F.col("class_id") != F.col("doc_id")).select("doc_id")
    stay = docs.filter("doc_id IS NOT NULL OR text IS NULL").join(dropped, "doc_id", "left_anti").select(*docs.columns)
    unnamed = docs.filter("doc_id IS NULL AND text IS NOT NULL")
    unnamed = unnamed.select(F.struct(*docs.columns).alias("row"), _text_number(F.col("text")).alias("node")).dropDuplicates(["node"])
    leading = texts.filter("class_id IS NULL AND node = component").select("node")
    return stay.union(unnamed.join(leading, "node", "left_semi").select("row.*"))
