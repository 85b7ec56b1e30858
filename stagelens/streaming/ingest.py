"""Streaming ingest of the raw feed into the station-day fact.

The feed is read with Structured Streaming; every micro-batch is merged into a
:class:`~stagelens.plans.incremental.FeedStore` by ``foreachBatch``.  Progress
lives in the stream's checkpoint folder, so a stopped query resumes where it
left off.  The merge keeps only versions strictly newer than the stored ones, so a
batch replayed after a failure changes nothing, and several streams may feed one store.  There is no lateness cut-off: a line arriving months late, or a
correction, is applied like any other, and the stored fact always equals a full
rebuild over the lines consumed so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stagelens.plans.incremental import FeedStore


def table_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder and the name pattern of the files of a stored table, which is one file or a folder of part files."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return path, "*"
    return os.path.split(path)


def start_feed_ingest(
    spark: SparkSession,
    feed_dir: str,
    file_glob: str,
    stations: DataFrame,
    store: FeedStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start a streaming query that merges feed files landing in ``feed_dir`` into ``store``.

    Only files whose names match ``file_glob`` are read, in any sub-folder.  With ``available_now``
    the query consumes what is there and stops; otherwise it keeps running and
    picks up new files as they land.
    """
    opts = {"pathGlobFilter": file_glob, "recursiveFileLookup": "true"}
    schema = spark.read.options(**opts).parquet(feed_dir).schema
    reader = spark.readStream.schema(schema).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, stations)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_feed(
    spark: SparkSession,
    feed_dir: str,
    file_glob: str,
    stations: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> FeedStore:
    """Consume every matching file in ``feed_dir`` into the store under ``root`` and stop.

    Calling it again with the same ``root`` resumes from the saved progress.
    """
    store = FeedStore(spark, os.path.join(root, "store"))
    query = start_feed_ingest(
        spark, feed_dir, file_glob, stations, store, os.path.join(root, "checkpoint"), max_files_per_trigger
    )
    query.awaitTermination()
    return store
