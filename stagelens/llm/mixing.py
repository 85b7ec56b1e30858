"""Mixture of sources to target weights, with a schedule of weights over training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weight of a source, and how it changes over training: from (1 - tilt) to (1 + tilt) times the weight.
SCHEDULE = ((3, -0.5), (1, 0.5), (2, 0.0))
SHARE = 1.5
MOST_REPEATS = 2
BUCKETS = 4096
LARGE = 200  # a document is large with more than one part in so many of its source's words

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]], share: float, most: float) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target`` and ``tilt``.

    Sources in code-point order, a missing one last, take the entries of ``schedule`` in
    turn.  They divide ``share`` times all words by weight.  No target exceeds ``most``
    times its source; what is over goes to the others by weight.  The sources that reach
    their limit are those of the least limit for their weight, so one ordered pass finds
    them.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule)
    weights, tilts = (F.array(*[F.lit(float(s[i])) for s in schedule]) for i in (0, 1))
    limited = sizes.select("source", "source_size", F.get(weights, place).alias("weight"), F.get(tilts, place).alias("tilt"))
    limited = limited.withColumn("limit", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)  # words for each unit of weight if no source from here on is limited
    limited = limited.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    common = F.min(F.when(~F.col("full"), F.struct("limit_rank", "level"))).over(whole)["level"]
    limited = limited.withColumn("limit_rank", F.col("limit") / F.col("weight")).withColumn("common", common)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("common") * F.col("weight"))
    return limited.select("source", "source_size", "tilt", target.alias("target"))


def plan_mixture(
    docs: DataFrame,
    schedule: Sequence[tuple[float, float]] = SCHEDULE,
    share: float = SHARE,
    most: int = MOST_REPEATS,
    buckets: int = BUCKETS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``docs``, or its ``columns``, with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``size`` is the number of words.  Each source is a stream of its documents in a
    random order that reruns repeat; the stream is read again, up to ``most`` times, until
    the source's target is met to within half a document; documents that are large for
    their source come first, so the last one is small.  ``taken`` counts the words that the
    mixture takes from a document, repeats included, and ``positions`` holds a time in
    training, from 0 to 1, for each time it is read: the time at which the integral of
    the source's weight schedule reaches the words before it.

    Running totals go over ``buckets`` parts of a source, so a source with most of the
    rows is spread over many tasks.  A missing text has no words, and a source without any
    word has a target of 0 and is not read; missing sources are one
    source; rows with equal or missing ids are rows like any other.  Leave out the text
    where only the plan is wanted: it would be shuffled with each row.
    """
    own = [c for c in columns or docs.columns if c not in ("size", "source_size", "target", "taken", "positions")]
    rows = docs.select(
        F.struct(*own).alias("_row"),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("order"),
    )
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(buckets))).withColumn("scale", F.floor(F.log2(F.col("size") + 1)))
    parts = rows.groupBy("source", "bucket", "scale").agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(sources, schedule, share, most)
    parts = parts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    outsized = F.when(F.pow(F.lit(2.0), "scale") * LARGE > F.col("source_size"), F.col("scale"))
    order = Window.partitionBy("source").orderBy(outsized.desc_nulls_last(), "bucket", "scale")
    earlier = F.sum("part_size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("start", F.coalesce(earlier, F.lit(0)))
    parts = parts.select(F.struct("source_size", "target", "tilt", "start").alias("plan"), F.col("source").alias("of"), F.struct("bucket", "scale").alias("part"))

    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.struct("bucket", "scale") == F.col("part")))
    inside = Window.partitionBy("of", "part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("plan.start") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    rows = rows.withColumn("middle", middle)
    reads = F.floor(F.try_divide(F.col("plan.target") - F.col("middle"), F.col("plan.source_size"))) + 1
    rows = rows.withColumn("reads", F.greatest(F.least(F.coalesce(reads, F.lit(0)), F.lit(most)), F.lit(0)).cast("int"))

    def time(n):
        """When the integral t + tilt * (t * t - t) of the schedule reaches the words read."""
        read, tilt = F.try_divide(F.col("middle") + n * F.col("plan.source_size"), F.col("plan.target")), F.col("plan.tilt")
        root = F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * read)
        return F.coalesce(F.try_divide(2 * read, 1 - tilt + root), F.lit(0.0))

    times = F.when(F.col("reads") > 0, F.transform(F.sequence(F.lit(0), F.col("reads") - 1), time))
    return rows.select(
        *[F.col("_row").getField(c).alias(c) for c in own],
        "size",
        F.col("plan.source_size").cast("long").alias("source_size"),
        F.col("plan.target").alias("target"),
        (F.col("reads") * F.col("size")).cast("long").alias("taken"),
        F.coalesce(times, F.array().cast("array<double>")).alias("positions"),
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: a row of ``docs`` for each time it is read, in training order."""
    planned = plan_mixture(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text"), **options)
    return planned.select("row", F.explode("positions").alias("at")).orderBy("at").select("row.*")
