"""Incremental merge and streaming ingest equal a full rebuild."""

import os
import tempfile

from pyspark.sql import functions as F

from stagelens import jobs
from stagelens.inputs import Inputs
from stagelens.plans.incremental import FeedStore, midpoint_cut
from stagelens.sources.feed import FACT_COLUMNS
from stagelens.streaming.ingest import ingest_feed


def rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_merge_equals_rebuild_and_is_idempotent(spark, odd):
    i = Inputs(spark, odd)
    store = FeedStore(spark, tempfile.mkdtemp(prefix="stagelens-upsert-"))
    cut = midpoint_cut(i.feed_lines)
    early = i.feed_lines.filter(F.col("received_at") <= F.lit(cut))
    late = i.feed_lines.filter(F.col("received_at") > F.lit(cut))
    store.initialize(early, i.stations_raw)
    store.merge(late, i.stations_raw)
    expected = rows(i.fact)
    assert rows(store.fact()) == expected
    again = store.merge(late, i.stations_raw)
    assert rows(store.fact()) == expected and again.version == 3
    q_store = sorted(tuple(r) for r in store.quarantine().select("source_file", "line_no", "set_aside_reason").collect())
    q_full = sorted(
        tuple(r) for r in i.station_daily.quarantine.select("source_file", "line_no", "set_aside_reason").collect()
    )
    assert q_store == q_full


def test_a_station_that_joins_the_registry_later_gets_its_stored_lines(spark, odd):
    i = Inputs(spark, odd)
    late_station = i.fact.agg(F.max("station_id")).first()[0]
    store = FeedStore(spark, tempfile.mkdtemp(prefix="stagelens-upsert-"))
    store.initialize(i.feed_lines, i.stations_raw.filter(F.col("station_id") != late_station))
    assert store.fact().filter(F.col("station_id") == late_station).isEmpty()
    store.merge(i.feed_lines.limit(1), i.stations_raw)
    assert rows(store.fact()) == rows(i.fact)
    assert store.quarantine().count() == i.station_daily.quarantine.count()


def test_merge_in_three_slices(spark, sf001):
    i = Inputs(spark, sf001)
    lo, hi = i.feed_lines.agg(F.min("received_at"), F.max("received_at")).collect()[0]
    a = lo + (hi - lo) / 3
    b = lo + 2 * (hi - lo) / 3
    store = FeedStore(spark, tempfile.mkdtemp(prefix="stagelens-upsert-"))
    store.merge(i.feed_lines.filter(F.col("received_at") <= F.lit(a)), i.stations_raw)
    store.merge(i.feed_lines.filter((F.col("received_at") > F.lit(a)) & (F.col("received_at") <= F.lit(b))), i.stations_raw)
    store.merge(i.feed_lines.filter(F.col("received_at") > F.lit(b)), i.stations_raw)
    assert rows(store.fact()) == rows(i.fact)
    assert store.snapshot().high_water == str(hi)


def test_stream_resumes_after_a_stop(spark, odd):
    i = Inputs(spark, odd)
    feed_dir = tempfile.mkdtemp(prefix="stagelens-feed-")
    lo, hi = i.feed_lines.agg(F.min("received_at"), F.max("received_at")).collect()[0]
    cut = lo + (hi - lo) / 2
    i.feed_lines.filter(F.col("received_at") <= F.lit(cut)).write.parquet(os.path.join(feed_dir, "part-a"))
    root = tempfile.mkdtemp(prefix="stagelens-stream-")
    store = ingest_feed(spark, feed_dir, "*.parquet", i.stations_raw, root)
    first = store.snapshot().version
    # More files land while the query is stopped; the restart consumes only them.
    i.feed_lines.filter(F.col("received_at") > F.lit(cut)).write.parquet(os.path.join(feed_dir, "part-b"))
    store = ingest_feed(spark, feed_dir, "*.parquet", i.stations_raw, root)
    assert store.snapshot().version > first
    assert rows(store.fact()) == rows(i.fact)


def test_stream_reads_a_table_stored_as_part_files(spark, odd, scratch):
    i = Inputs(spark, odd)
    i.feed_lines.repartition(3).write.parquet(os.path.join(scratch, "aq_daily_feed.parquet"))
    i.stations_raw.write.parquet(os.path.join(scratch, "monitor_stations.parquet"))
    assert rows(jobs.feed_stream_ingest(spark, scratch)) == rows(i.fact)
