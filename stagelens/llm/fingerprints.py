"""Compact document fingerprints by one-permutation minhash, and their likeness."""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType

from stagelens.llm.shingles import mix, shingle_sets

BINS = 512
BITS = 4

_EMPTY = np.uint64(2**64 - 1)


def bin_minima(elements: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """The least hash of each set in each bin; empty bins borrow by optimal densification.

    An empty bin looks up further bins in an order of its own, the same for all sets,
    and takes the value of the first filled one.
    """
    hashes, texts = mix(elements + np.uint64(0x632BE59BD9B4E019)), len(offsets) - 1
    table = np.full(texts * bins, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    np.minimum.at(table, owner * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes // np.uint64(bins))
    row, column = np.nonzero((table.reshape(texts, bins) == _EMPTY) & (np.diff(offsets) > 0)[:, None])
    filled, attempt = table.copy(), 0
    while len(row):
        attempt += 1
        other = (mix(column.astype(np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)).astype(np.int64)
        value = table[row * bins + other]
        found = value != _EMPTY
        filled[(row * bins + column)[found]] = value[found]
        row, column = row[~found], column[~found]
    return filled.reshape(texts, bins)


def fingerprint(texts: pd.Series) -> pd.Series:
    """Hexadecimal fingerprints: the lowest bits of every bin; empty for a text without words."""
    result = []
    for _, elements, offsets in shingle_sets(texts.tolist()):
        for i in range(0, len(offsets) - 1, 2048):
            part = offsets[i : i + 2049]
            minima = bin_minima(elements[part[0] : part[-1]], part - part[0], BINS)
            # With the bin's number mixed in, bins that share a borrowed value still agree by chance one by one.
            low = (mix(minima + np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
            packed = (low[:, 0::2] << BITS) | low[:, 1::2]
            result += [p.tobytes().hex() if n else "" for p, n in zip(packed, np.diff(part))]
    return pd.Series(result, index=texts.index, dtype=object)


def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated similarity of two fingerprints, from 0 to 1.

    Bins of unlike texts agree in their few bits by chance once in ``2**BITS``; the share
    of equal bins is corrected for that.  Two empty fingerprints are alike.
    """
    result = np.zeros(len(left))
    a, b = left.fillna("").to_numpy(), right.fillna("").to_numpy()
    both = np.flatnonzero((a != "") & (b != ""))
    if len(both):
        digits = [np.frombuffer("".join(x[both]).encode(), np.uint8).reshape(len(both), -1) for x in (a, b)]
        chance = 1 / (1 << BITS)
        result[both] = np.clip(((digits[0] == digits[1]).mean(axis=1) - chance) / (1 - chance), 0, 1)
    result[a == b] = 1.0
    return pd.Series(result, index=left.index)


def pack_text(texts: pd.Series) -> pd.Series:
    """Compressed texts, about half the size in a shuffle; a missing text is empty."""
    packer = zstandard.ZstdCompressor(level=3)
    packed = [packer.compress(t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"") for t in texts]
    return pd.Series(packed, index=texts.index, dtype=object)


def edit_packed(texts: pd.Series, following: pd.Series) -> pd.Series:
    """Each packed text with its last quarter replaced by as many first characters of the following one."""
    unpacker, result = zstandard.ZstdDecompressor(), []
    for pair in zip(texts, following):
        text, after = (unpacker.decompress(p).decode("utf-8", "surrogatepass") if p else "" for p in pair)
        cut = len(text) // 4
        result.append(text[: len(text) - cut] + after[:cut])
    return pd.Series(result, index=texts.index, dtype=object)


pack_column = F.pandas_udf(pack_text, BinaryType())
edited_column = F.pandas_udf(edit_packed, StringType())
fingerprint_column = F.pandas_udf(fingerprint, StringType())
likeness_column = F.pandas_udf(likeness, DoubleType())


def with_next_document(docs: DataFrame, columns: list[str], parts: int | None = None) -> DataFrame:
    """``docs`` with ``next_<column>`` for each of ``columns``, from the next row by ``doc_id``.

    The last row is followed by the first.  Rows are dealt into ranges of ``doc_id`` of
    about equal size, and the first row of each range is also lent to the range before
    it, so no task sees more than one range.  Missing ids come first; rows of one id
    follow each other by the first of ``columns``.
    """
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    cuts = docs.select(F.percentile_approx(place, shares, 10 * parts).alias("cuts")).first()["cuts"] or []
    cuts = np.unique(np.array(cuts, np.int64))
    part = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right")), "int")
    heads = docs.groupBy(part(place).alias("part")).agg(F.min(place).alias("head")).orderBy("part").collect()
    lent = {row["head"]: heads[i - 1]["part"] for i, row in enumerate(heads)}  # one entry a range
    firsts, to = np.array(sorted(lent), np.int64), np.array([lent[h] for h in sorted(lent)], np.int32)

    def parts_of(ids: pd.Series) -> pd.Series:
        ids = ids.to_numpy()
        at = np.minimum(np.searchsorted(firsts, ids), max(len(firsts) - 1, 0))
        own = np.searchsorted(cuts, ids, side="right")
        return pd.Series([[int(p)] if firsts[a] != i else [int(p), int(to[a])] for i, a, p in zip(ids, at, own)], dtype=object)

    names = [c for c in docs.columns if c not in {f"next_{c}" for c in columns}]
    dealt = docs.select(F.struct(*names).alias("_row"), F.posexplode(F.pandas_udf(parts_of, "array<int>")(place)).alias("_lent", "_part"))
    order = Window.partitionBy("_part").orderBy("_lent", "_row.doc_id", F.col("_row")[columns[0]])
    following = [F.lead(F.col("_row")[c]).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select("_lent", "_row", *following).filter("_lent = 0").select(*[F.col("_row")[c].alias(c) for c in names], *[f"next_{c}" for c in columns])
