"""Ranked search for terms in documents, over quadtrees of term weights.

A grid has a row for each term that is searched for and a column for each document; a cell
holds how much the term counts in the document.  The grid is kept as a k2-treap: a
quadtree without its empty quarters whose nodes know the largest value below them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagelens.llm.shingles import word_hashes
from stagelens.session import ensure_checkpoint_dir

TOP = 20
BLOCK_TERMS = 100_000  # terms of the items that are searched for in one pass over the documents
GRID_DOCUMENTS = 8192
STEP_TERMS = 512  # terms of the items that descend a tree together

# Weights in thousandths: saturation 1.2, of which a quarter depends on a document's length.
_SATURATION, _LENGTH_PERCENT = 12, 25

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

_INDEX = "ids array<long>, named array<boolean>, sizes array<int>, documents array<int>, terms array<int>, counts array<int>, n_documents long, n_terms long"
_FOUND = "item int, doc_id long, named boolean, score long"


def term_hashes(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of ``(index of the first text, hash of each term, term offsets of the texts)``."""
    plain = [t.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).decode("utf-8", "surrogatepass") if isinstance(t, str) else None for t in texts]
    return word_hashes(plain)


class K2Treap:
    """The largest value in every non-empty quarter of a grid, of its quarters, and so on down to single cells.

    Nodes are numbered from the root, level by level.  Bit ``4 * node + quarter`` tells whether a
    quarter holds a value, and the number of bits set up to there is the number of its node.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        codes = np.zeros(len(rows), np.int64)
        for bit in range(self.depth):
            codes |= ((rows >> bit & 1) << (2 * bit + 1)) | ((columns >> bit & 1) << (2 * bit))
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        bits, largest = [], [values]
        for _ in range(self.depth):
            parents = codes >> 2
            first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
            held = np.zeros(4 * len(first), bool)
            held[4 * np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes)))) + (codes & 3)] = True
            codes, values = parents[first], np.maximum.reduceat(values, first)
            bits.append(held)
            largest.append(values)
        held = np.concatenate(bits[::-1])
        self.child = np.where(held, np.cumsum(held), -1).astype(np.int32)
        self.largest = np.concatenate(largest[::-1])


def _best(items: np.ndarray, scores: np.ndarray, ties: Sequence[np.ndarray], most: int | np.ndarray) -> np.ndarray:
    """The places of the ``most`` best scores of each item, equal scores by ``ties``, items in order."""
    order = np.lexsort((*ties[::-1], -scores, items))
    sorted_items = items[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items) < most]


def best_columns(tree: K2Treap, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, least: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """``(item, column, score)`` of all columns that can be among the ``top`` best of an item.

    Item i asks for ``terms[offsets[i]:offsets[i + 1]]`` with their weights; a column's score
    is the sum of weight times value.  The paths of an item's rows go down the tree
    together.  What is best by the sum of its largest values is opened first, in
    growing steps; what cannot reach the item's ``least`` score, or the ``top`` best found, is left out.
    """
    least = least.copy()
    n = len(offsets) - 1
    item, level, column = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    bound = np.full(n, np.iinfo(np.int64).max)
    owner, slot, node = np.repeat(item, np.diff(offsets)), np.arange(len(terms)), np.zeros(len(terms), np.int64)
    found, step = [np.zeros((3, 0), np.int64)], top
    while len(item):
        taken = np.zeros(len(item), bool)
        taken[_best(item, bound, [column], step)] = True
        step *= 2
        place = np.cumsum(taken) - 1
        own = taken[owner]
        parent, asked, at = place[owner[own]], slot[own], node[own]
        opened, below, left = item[taken], level[taken] + 1, column[taken]
        quarter = 2 * (terms[asked] >> (tree.depth - below[parent]) & 1)
        child = tree.child[(4 * at + quarter)[:, None] + np.arange(2)]  # left and right half of the columns
        side, held = np.tile([0, 1], len(at)), child.ravel() >= 0
        into, asked, at = (2 * np.repeat(parent, 2) + side)[held], np.repeat(asked, 2)[held], child.ravel()[held].astype(np.int64)
        sums = np.zeros(2 * len(opened), np.int64)
        np.add.at(sums, into, weights[asked] * tree.largest[at])
        new = np.repeat(opened, 2), np.repeat(below, 2), (2 * left[:, None] + np.arange(2)).ravel()

        done = (new[1] == tree.depth) & (sums > 0) & (sums >= least[new[0]])
        if done.any():
            found.append(np.stack([new[0][done], new[2][done], sums[done]]))
            all_found = np.concatenate(found, axis=1)
            kept = all_found[:, _best(all_found[0], all_found[2], [all_found[1]], top)]
            items, counts = np.unique(kept[0], return_counts=True)
            last = np.cumsum(counts) - 1
            full = counts == top
            least[items[full]] = np.maximum(least[items[full]], kept[2][last[full]])
            found = [kept]
        # The rest of the pool and the new halves, without what is hopeless by now.
        keep_old, keep_new = ~taken & (bound >= least[item]), (new[1] < tree.depth) & (sums > 0) & (sums >= least[new[0]])
        old_place, new_place = np.cumsum(keep_old) - 1, keep_old.sum() + np.cumsum(keep_new) - 1
        old, fresh = keep_old[owner], keep_new[into]
        owner = np.concatenate([old_place[owner[old]], new_place[into[fresh]]])
        slot, node = np.concatenate([slot[old], asked[fresh]]), np.concatenate([node[old], at[fresh]])
        item, level, column = (np.concatenate([a[keep_old], b[keep_new]]) for a, b in zip((item, level, column), new))
        bound = np.concatenate([bound[keep_old], sums[keep_new]])
    return tuple(found[0] if len(found) == 1 else np.concatenate(found, axis=1))


def _indexer(vocabulary: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Lists the searched terms in blocks of documents; documents without one only count for the averages."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = vocabulary.value
        for batch in batches:
            ids, named = batch["id"].to_numpy(), batch["named"].to_numpy()
            for first, hashes, offsets in term_hashes(batch["text"].tolist()):
                sizes = np.diff(offsets)
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = keys[at] == hashes
                cells, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit] * len(keys) + at[hit], return_counts=True)
                held, documents = np.unique(cells // len(keys), return_inverse=True)
                yield pd.DataFrame(
                    {
                        "ids": [ids[first + held]],
                        "named": [named[first + held]],
                        "sizes": [sizes[held].astype(np.int32)],
                        "documents": [documents.astype(np.int32)],
                        "terms": [(cells % len(keys)).astype(np.int32)],
                        "counts": [counts.astype(np.int32)],
                        "n_documents": [int((sizes > 0).sum())],
                        "n_terms": [int(sizes.sum())],
                    }
                )

    return index


def _grid(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Blocks of the index as one, with the documents in the order that decides between equal scores."""
    ids, named, sizes, columns, rows, counts = map(np.concatenate, zip(*parts))
    order = np.lexsort((ids, ~named))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return ids[order], named[order], sizes[order], place[columns], rows, counts


def _grids(batches: Iterator[pd.DataFrame], documents: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of the index put together until they hold ``documents`` documents or more."""
    parts, held = [], 0
    for batch in batches:
        for b in batch.itertuples(index=False):
            if not len(b.ids):
                continue
            parts.append((b.ids, b.named.astype(bool), b.sizes.astype(np.int64), b.documents + np.int64(held), b.terms.astype(np.int64), b.counts.astype(np.int64)))
            held += len(b.ids)
            if held >= documents:
                yield _grid(parts)
                parts, held = [], 0
    if parts:
        yield _grid(parts)


def _searcher(asked: Broadcast, n_documents: int, n_terms: int, top: int, grid: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Finds the best documents of each item among those that a task reads."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        offsets, terms, weights = asked.value
        least = np.ones(len(offsets) - 1, np.int64)
        best = None
        for ids, named, sizes, columns, rows, counts in _grids(batches, grid):
            length = 100 - _LENGTH_PERCENT + _LENGTH_PERCENT * sizes * n_documents // n_terms
            tree = K2Treap(rows, columns, 1_000_000_000 * counts // (1000 * counts + _SATURATION * length[columns]))
            results, start = [] if best is None else [best], 0
            while start < len(least):
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + STEP_TERMS, side="right")) - 1)
                part = slice(offsets[start], offsets[end])
                item, column, score = best_columns(tree, offsets[start : end + 1] - offsets[start], terms[part], weights[part], least[start:end], top)
                results.append((start + item, ids[column], named[column], score))
                start = end
            item, doc, known, score = map(np.concatenate, zip(*results))
            kept = _best(item, score, [~known, doc], top)
            best = item[kept], doc[kept], known[kept], score[kept]
            items, last = np.unique(best[0][::-1], return_index=True)
            full = np.bincount(best[0], minlength=len(least))[items] == top
            least[items[full]] = best[3][::-1][last[full]]
        if best is not None:
            yield pd.DataFrame(dict(zip(("item", "doc_id", "named", "score"), best)))

    return search


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, term offsets and term hashes of the items, in blocks of about ``BLOCK_TERMS`` terms."""
    ids, hashes, held = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        hashes += [h for _, h, _ in term_hashes([row["text"]])]
        held += len(hashes[-1])
        if held >= BLOCK_TERMS:
            yield ids, np.cumsum([0, *map(len, hashes)]), np.concatenate(hashes)
            ids, hashes, held = [], [], 0
    if ids:
        yield ids, np.cumsum([0, *map(len, hashes)]), np.concatenate(hashes)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, grid: int = GRID_DOCUMENTS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best rows of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``.

    Terms are runs of letters and digits, with only A-Z in lower case.  A document scores for
    each term of the item, repeats included: rare terms count more, and further occurrences
    in a document count less and less, the sooner the longer the document is.  Scores are whole
    numbers, so they do not depend on how the work is divided.  Only scores above 0 are
    listed; equal ones go by ``doc_id``.

    The first pass lists where the items' terms occur and counts documents and terms over
    the whole table; the second searches a tree of each ``grid`` documents for all items, and each
    task hands on only its best.  Items are taken in blocks of about ``BLOCK_TERMS`` terms, with
    two passes a block, so neither tables nor tasks hold more of them.

    A missing or empty text has no terms: such documents are never found and such items find
    nothing.  Rows with equal ids are rows like any other; documents without an id come after
    others of equal score.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.col("doc_id").isNotNull().alias("named"), "text")
    kind = items.schema["item_id"].dataType
    names = T.StructType().add("item", "integer").add("item_id", kind)
    result = spark.createDataFrame([], T.StructType().add("item_id", kind).add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for ids, offsets, hashes in _item_blocks(items):
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        if not len(vocabulary):
            continue
        index = texts.mapInPandas(_indexer(spark.sparkContext.broadcast(vocabulary)), _INDEX).checkpoint()
        n_documents, n_terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        weight = np.array([math.floor(1000 * math.log((2 * (n_documents or 0) + 2) / (2 * int(h) + 1))) for h in holders])
        # A term that an item repeats is asked for once, with as many times its weight.
        cells, repeats = np.unique(np.repeat(np.arange(len(ids)), np.diff(offsets)) * len(vocabulary) + terms, return_counts=True)
        asked = np.searchsorted(cells // len(vocabulary), np.arange(len(ids) + 1)), cells % len(vocabulary), weight[cells % len(vocabulary)] * repeats
        found = index.mapInPandas(_searcher(spark.sparkContext.broadcast(asked), n_documents, n_terms, top, grid), _FOUND)
        best = F.col("score").desc(), F.col("named").desc(), F.col("doc_id")
        # Two steps, so that no task gets the candidates of an item from all tasks.
        some = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*best)
        found = found.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*best))).filter(F.col("rank") <= top)
        found = found.join(spark.createDataFrame(list(enumerate(ids)), names), "item")
        result = result.union(found.select("item_id", "rank", F.when(F.col("named"), F.col("doc_id")).alias("doc_id"), "score"))
    return result
