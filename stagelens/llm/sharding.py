"""Shards of nearly equal size by histogram sort."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.session import ensure_checkpoint_dir

SHARDS = 16
TOLERANCE = 0.005
GROUP_TOLERANCE = 0.05
PROBES = 8

_ROW_BITS = 24


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; a missing text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def sort_key(text: Column, row: Column) -> Column:
    """A key that holds equal texts together: high bits from the text, low bits from the row."""
    low = (1 << _ROW_BITS) - 1
    text_part = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(~low))
    return text_part.bitwiseOR(F.xxhash64(row).bitwiseAND(F.lit(low)))


def _cell_of(cuts: np.ndarray):
    return F.pandas_udf(lambda keys: pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right")), "int")


def _nearest(known: dict[int, tuple[int, int]], aim: float) -> tuple[int, float, set[int]]:
    """The known key with bytes below it nearest to ``aim``, how far off they are, and keys to try for a nearer one."""
    points = sorted(known)
    below = np.array([known[p][0] for p in points], float)
    near = int(np.abs(below - aim).argmin())
    at = min(max(int(np.searchsorted(below, aim, side="right")) - 1, 0), len(points) - 2)
    low, high = points[at], points[at + 1]
    share = (aim - below[at]) / max(below[at + 1] - below[at], 1)
    steps = {low + (high - low) * i // PROBES for i in range(1, PROBES)} | {low + int((high - low) * share)}
    return points[near], abs(below[near] - aim), {s for s in steps if low < s < high}


def find_splitters(keys: DataFrame, shards: int, cells: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries that cut ``keys(key, size)`` into ``shards`` of ``cells`` each, and the rows below each boundary.

    Every round counts the exact bytes and rows below a few probes for each boundary and
    narrows the range it lies in, until the bytes below differ from the aim by at most
    ``tolerance`` of a shard, or of a cell inside one.  A boundary of shards falls between
    two groups of equal texts unless that puts it off by more than ``GROUP_TOLERANCE`` of a
    shard.  Only the counts, a few for each boundary, come to the driver.
    """
    rows, total = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ends = {-(2**63): (0, 0), 2**63 - 1: (total, rows)}
    known = dict(ends)  # key: bytes and rows below it
    best = [0] * (shards * cells - 1)
    while True:
        probes = set()
        between = ends | {k: v for k, v in known.items() if not k & ((1 << _ROW_BITS) - 1)}
        for number in range(1, shards * cells):
            aim, unit = total * number / (shards * cells), total / shards
            if number % cells == 0:
                best[number - 1], off, steps = _nearest(between, aim)
                steps = {s >> _ROW_BITS << _ROW_BITS for s in steps} - set(between)
                if off > tolerance * unit and steps:
                    probes |= steps
                    continue
                if off <= GROUP_TOLERANCE * unit:
                    continue
            else:
                unit /= cells
            best[number - 1], off, steps = _nearest(known, aim)
            if off > tolerance * unit:
                probes |= steps
        if not probes:
            break
        cuts = np.array(sorted(probes), np.int64)
        counted = keys.groupBy(_cell_of(cuts)("key").alias("cell")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
        sizes = np.zeros((len(cuts) + 1, 2), np.int64)
        for cell, size, n in counted.collect():
            sizes[cell] = size, n
        known |= {int(c): (int(s), int(n)) for c, (s, n) in zip(cuts, np.cumsum(sizes, axis=0))}
    borders = [-(2**63), *best[cells - 1 :: cells], 2**63 - 1]
    for at in range(len(best)):  # boundaries of cells stay inside their shard
        best[at] = min(max(best[at], borders[(at + 1) // cells]), borders[-(-(at + 1) // cells)])
    return np.array(best, np.int64), np.array([known[s][1] for s in best], np.int64)


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE, cells: int | None = None) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard).

    A document's size is the UTF-8 bytes of its text plus one.  Shards differ by about
    ``tolerance`` of their size, or by one document or group of equal texts.  Equal texts
    stand next to each other, and in one shard unless they take over a tenth of it.  A shard is sorted in
    ``cells`` ranges, so that no task holds a whole shard.  Missing texts count as empty;
    rows with equal or missing ids are rows like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    cells = cells or max(1, -(-2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards))
    key, size = sort_key(F.col("text"), F.col("doc_id")), text_bytes(F.col("text"))
    keys = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    splitters, below = find_splitters(keys, shards, cells, tolerance)
    starts = np.concatenate([[0], below])

    rows = docs.select(F.struct(*own).alias("_row"), key.alias("_key"), size.alias("size"))
    rows = rows.withColumn("_cell", _cell_of(splitters)("_key"))
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_key", "_row.doc_id"))
    base = F.array(*[F.lit(int(starts[c] - starts[c - c % cells])) for c in range(shards * cells)])
    shard = F.floor(F.col("_cell") / cells).cast("int")
    return rows.select(
        *[F.col("_row").getField(c).alias(c) for c in own],
        "size",
        shard.alias("shard"),
        (F.get(base, F.col("_cell")) + rank - 1).cast("long").alias("slot"),
    )
