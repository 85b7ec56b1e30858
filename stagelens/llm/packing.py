"""Packing of token pieces into full training sequences by a grouping genetic algorithm."""

from __future__ import annotations

import functools
import json
import re
import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagelens.session import ensure_checkpoint_dir

CAPACITY = 1024
END_TOKEN = 2
GROUP_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
CACHED_WORDS = 250_000



# How the tokenizer splits text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ChunkedTokenizer:
    """Token ids of texts by a byte-level tokenizer file, with the ids of recent words kept.

    Byte pairs never merge across a single space or line end between two other characters,
    so most texts are cut there and only words not seen lately are tokenized.
    Strings of special tokens inside a text give the special token.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec, letters = json.loads(tokenizer_json), _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("packing", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known, self.signs = {}, {sign: self.coder.encode_ordinary(sign) for sign in ["", *".,;:!?"]}

    def _ids(self, text: str) -> bytes:
        coded = self.coder.encode(text, allowed_special="all") if self.special.search(text) else self.coder.encode_ordinary(text)
        return array("I", coded).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """The ids of a word with a space before it; letters with at most one sign behind need no splitting."""
        letters, sign = (word, "") if word.isalpha() else (word[:-1], word[-1:])
        if letters.isalpha() and sign in self.signs:
            coded = self.coder._core_bpe.encode_single_piece((" " + letters).encode())
            return array("I", coded + self.signs[sign]).tobytes()
        return self._ids(" " + word)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        known, line_end = self.known, self._ids("\n")
        for text in texts:
            if not text or " ".join(text.split()) != text.replace("\n", " "):  # cut between words only where that is safe
                yield self._ids(text) if text else b""
                continue
            if len(known) > CACHED_WORDS:
                known.clear()
            lines = []
            for line in text.split("\n"):
                first, *words = line.split(" ")
                for word in {*words}.difference(known):
                    known[word] = self._word_ids(word)
                lines.append(b"".join([self._ids(first), *map(known.__getitem__, words)]))
            yield line_end.join(lines)


@functools.cache
def shared_tokenizer(tokenizer_json: str) -> ChunkedTokenizer:
    """The tokenizer of this process; its known words serve all tasks that run here."""
    return ChunkedTokenizer(tokenizer_json)


def _cutter(tokenizer_json: str, capacity: int, end_token: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = shared_tokenizer(tokenizer_json)
        for texts in batches:
            rows = []
            for ids in tokenizer.encode(texts.tolist()):
                ids += array("I", [end_token]).tobytes()
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                pieces = zip(starts, [*starts[1:], n])
                rows.append([{"start": a, "length": b - a, "ids": ids[4 * a : 4 * b]} for a, b in pieces])
            yield pd.Series(rows, index=texts.index, dtype=object)

    return cut


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """The token pieces of each row: its columns without ``text``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds the token ids of the piece as little-endian 32-bit integers, which
    ``numpy.frombuffer(ids, "<u4")`` reads.  A document's ids are those of the byte-level tokenizer file and an end token.  One of
    more than ``capacity`` ids is cut into pieces of that length, after a first one with what is
    over.  A missing text is empty: it has the end token alone.  The tokenizer file, below 2 MB,
    is read by the driver and travels with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        cut = F.pandas_udf(_cutter(f.read(), capacity, end_token), "array<struct<start:long,length:long,ids:binary>>")
    own = [c for c in docs.columns if c not in ("text", "piece", "start", "length", "ids")]
    pieces = docs.select(F.struct(*own).alias("_row"), cut("text").alias("_pieces"))
    pieces = pieces.select("_row", F.posexplode_outer("_pieces").alias("piece", "_piece"))  # without "outer", a filter on the array tokenizes every text twice
    return pieces.select(*[F.col("_row").getField(c).alias(c) for c in own], "piece", "_piece.start", "_piece.length", "_piece.ids")


class _Bins:
    """Bins of piece numbers; the fullest bin with room for a piece is found by one bit scan."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.members, self.room = [], []
        self.by_room, self.rooms = [[] for _ in range(capacity + 1)], 0

    def open(self, pieces: list[int], room: int) -> None:
        self.members.append(pieces)
        self.room.append(room)
        self.by_room[room].append(len(self.room) - 1)
        self.rooms |= 1 << room

    def best_fit(self, pieces: list[int]) -> None:
        for piece in pieces:
            size = self.sizes[piece]
            fitting = self.rooms >> size
            if not fitting:
                self.open([piece], self.capacity - size)
                continue
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
            self.members[bin_].append(piece)
            self.room[bin_] = room - size
            self.by_room[room - size].append(bin_)
            self.rooms |= 1 << (room - size)


def _cost(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, int]:
    """Fewer bins are better; of equally many, those with full and nearly empty bins."""
    return len(bins), -sum(sum(sizes[p] for p in b) ** 2 for b in bins)


def _crossed(one: list[list[int]], other: list[list[int]], sizes: list[int], capacity: int, random: np.random.Generator) -> list[list[int]]:
    """A child of two packings: well-filled bins of ``other`` go into ``one`` whole.

    Bins of ``one`` that repeat an injected piece are dissolved, and so are a few of its
    emptiest; their displaced pieces are fitted again, the longest first.
    """
    filled = sorted(other, key=lambda b: -sum(sizes[p] for p in b))[: max(1, len(other) // 2)]
    injected = [filled[i] for i in random.choice(len(filled), max(1, len(filled) // 3), replace=False)]
    taken = {p for b in injected for p in b}
    child, displaced = _Bins(sizes, capacity), []
    for b in injected:
        child.open(list(b), capacity - sum(sizes[p] for p in b))
    rest = sorted((b for b in one if taken.isdisjoint(b)), key=lambda b: sum(sizes[p] for p in b))
    loose = len(rest) // 20 + 1
    displaced = [p for b in [*rest[:loose], *(b for b in one if not taken.isdisjoint(b))] for p in b if p not in taken]
    for b in rest[loose:]:
        child.open(list(b), capacity - sum(sizes[p] for p in b))
    child.best_fit(sorted(displaced, key=lambda p: -sizes[p]))
    return child.members


def evolve(sizes: list[int], capacity: int, seed: int, guests: list[list[list[int]]] = (), generations: int = GENERATIONS) -> list[list[int]]:
    """The best packing of ``sizes`` after some generations on one island.

    The first packings are best fits of the pieces, by falling size and in slightly shuffled
    orders, and the ``guests`` of other islands.  It ends early at the least number of bins
    that the total allows.
    """
    random, least = np.random.default_rng(seed), -(-sum(sizes) // capacity)
    population = list(guests)
    for i in range(POPULATION if not guests else 1):
        noise = random.uniform(1 - 0.1 * bool(i), 1, len(sizes))
        start = _Bins(sizes, capacity)
        start.best_fit(np.argsort(-np.array(sizes) * noise, kind="stable").tolist())
        population.append(start.members)
        if len(start.members) == least:
            return start.members
    population.sort(key=lambda b: _cost(b, sizes, capacity))
    for _ in range(generations):
        if len(population[0]) == least:
            break
        one, other = random.choice(len(population), 2, replace=False) if len(population) > 1 else (0, 0)
        population.append(_crossed(population[one], population[other], sizes, capacity, random))
        population = sorted(population, key=lambda b: _cost(b, sizes, capacity))[:POPULATION]
    return population[0]


def _bin_numbers(bins: list[list[int]], n: int) -> np.ndarray:
    numbers = np.zeros(n, np.int32)
    for i, pieces in enumerate(bins):
        numbers[pieces] = i
    return numbers


def _island(capacity: int, epoch: int) -> Callable[[pd.Series, pd.Series, pd.Series, pd.Series], pd.Series]:
    """A function that evolves each island's packing, given as each piece's bin number."""

    def unpack(numbers: np.ndarray) -> list[list[int]]:
        order = np.argsort(numbers, kind="stable")
        return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]

    def run(sizes: pd.Series, island: pd.Series, own: pd.Series, guest: pd.Series) -> pd.Series:
        result = []
        for s, i, *packings in zip(sizes, island, own, guest):
            guests = [unpack(np.asarray(p)) for p in packings if p is not None]
            result.append(_bin_numbers(evolve(s.tolist(), capacity, 1000 * epoch + i, guests), len(s)))
        return pd.Series(result, index=sizes.index, dtype=object)

    return run


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` from compressed files in the checkpoint folder, where sizes are read without the token ids."""
    target = f"{ensure_checkpoint_dir(rows.sparkSession)}/pieces-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def _in_order(rows: DataFrame, order: str, group_pieces: int) -> DataFrame:
    """``id`` and ``size`` of ``rows``, their place ``at`` by the column ``order`` of ``_row``, and the ``group`` of consecutive ones."""
    sorted_ = rows.select("id", "size", F.col("_row").getField(order).alias("order")).orderBy("order", "id").select("id", "size").checkpoint()
    sorted_ = sorted_.withColumn("at", F.monotonically_increasing_id())  # the number of the part, then 33 bits for the row in it
    sorted_ = sorted_.withColumn("part", F.shiftright("at", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    at = F.col("before") + F.col("at") - F.shiftleft("part", 33)
    return sorted_.join(parts, "part").select("id", "size", at.alias("at")).withColumn("group", F.floor(F.col("at") / group_pieces))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_pieces: int = GROUP_PIECES,
    islands: int = ISLANDS,
    epochs: int = EPOCHS,
    order: str | None = None,
) -> DataFrame:
    """``pieces`` with the ``sequence_id`` they are packed into and their ``offset`` there.

    Pieces are dealt at random into groups of about ``group_pieces``, which costs at most
    one sequence a group.  If ``order`` names a column, groups are consecutive pieces by
    that column instead, and sequences are numbered by their first piece: read by rising
    ``sequence_id``, they keep the order of the pieces to within a group.  In each group several islands evolve packings of their own;
    between epochs the best packing of each island moves on to the next one, and the
    best of all is taken in the end.  A piece of full length has a sequence of its own.
    Offsets in a sequence are gapless from 0.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = _stored(pieces.select(F.struct(*own).alias("_row"), F.col("length").cast("int").alias("size"), F.monotonically_increasing_id().alias("id")))
    if order is None:
        groups = max(1, -(-rows.filter(F.col("size") < capacity).count() // group_pieces))
        places = rows.select("id", "size", F.col("id").alias("at"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
    else:
        places = _in_order(rows, order, group_pieces)
    single = F.coalesce(F.col("size") >= capacity, F.lit(True))
    short = places.filter(~single)
    state = short.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("size", "at", "id"))).alias("pieces"))
    state = state.select("group", "pieces", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    state = state.withColumn("own", F.lit(None).cast("array<int>")).withColumn("guest", F.lit(None).cast("array<int>"))
    ring = Window.partitionBy("group").orderBy("island")
    for epoch in range(epochs):
        step = F.pandas_udf(_island(capacity, epoch), "array<int>")
        state = state.repartition("group", "island").withColumn("own", step("pieces.size", "island", "own", "guest"))
        first = F.first("own").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        state = state.withColumn("guest", F.coalesce(F.lead("own").over(ring), first))
    best = state.groupBy("group").agg(F.min_by(F.struct("pieces", "own"), F.struct(F.array_max("own"), "island")).alias("best"))
    placed = best.select("group", F.explode(F.arrays_zip(F.col("best.pieces").alias("piece"), F.col("best.own").alias("bin"))).alias("at"))
    together = Window.partitionBy("group", "at.bin")
    earlier = together.orderBy("at.piece.at").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        F.col("at.piece.id").alias("id"),
        F.min("at.piece.at").over(together).alias("sequence_id"),
        F.coalesce(F.sum("at.piece.size").over(earlier), F.lit(0)).cast("long").alias("offset"),
    )
    placed = placed.union(places.filter(single).select("id", "at", F.lit(0).cast("long")))
    return rows.join(placed, "id").select(*[F.col("_row").getField(c).alias(c) for c in own], "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, order: str | None = None) -> DataFrame:
    """The token pieces of ``docs`` with their ids, each with its place in a training sequence of ``capacity`` tokens.

    ``order`` may name a column of ``docs`` that sorts them by their time in training; the sequences then follow it.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity), capacity, order=order)
