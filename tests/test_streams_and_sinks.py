"""Streams equal their batch counterparts; sinks round-trip; writers are idempotent."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import records as R
from footfall.plans import batch
from footfall.plans.workspace import new_run_dir
from footfall.sources import tables as T
from footfall.streaming import jobs


def _multiset(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _last_event_ms(spark, folder):
    ev = T.read_table(spark, folder, T.DOOR_EVENTS)
    return ev.agg(F.max(F.unix_millis("event_time"))).collect()[0][0]


def test_stream_door_counts_equal_closed_batch_panes(spark, small):
    wm = _last_event_ms(spark, small)
    streamed = jobs.stream_door_counts(spark, small)
    closed = batch.door_counts(spark, small).where(F.unix_millis("window.end") <= wm)
    assert _multiset(streamed) == _multiset(closed)


def test_stream_window_totals_and_stats_equal_batch(spark, small):
    wm = _last_event_ms(spark, small)
    totals = batch.window_totals(spark, small).where(F.col("period_end_ms") <= wm)
    assert _multiset(jobs.stream_window_totals(spark, small)) == _multiset(totals)
    stats = batch.all_stats(spark, small).where(F.col("window_end_ms") <= wm)
    doors = stats.where(F.col("stat").isin(*S.DOOR_STATS))
    periods = stats.where(F.col("stat").isin(*S.PERIOD_STATS))
    assert _multiset(jobs.stream_door_stats(spark, small), S.STAT_COLUMNS) == _multiset(doors, S.STAT_COLUMNS)
    assert _multiset(jobs.stream_period_stats(spark, small), S.STAT_COLUMNS) == _multiset(periods, S.STAT_COLUMNS)


def test_stream_ingest_and_landing_equal_valid_events(spark, odd):
    valid = _multiset(batch.valid_events(spark, odd))
    assert _multiset(jobs.stream_ingest(spark, odd)) == valid
    landed = jobs.events_landing(spark, odd)
    assert _multiset(landed, R.VALID_COLUMNS) == valid
    assert landed.count() == landed.select(*S.RECORD_ID).distinct().count()


def test_streams_read_part_files_and_no_neighbour(spark, small, scratch):
    events = T.read_table(spark, small, T.DOOR_EVENTS)
    events.repartition(5).write.parquet(f"{scratch}/{T.DOOR_EVENTS}.parquet")
    T.read_table(spark, small, T.PARTIAL_COUNTS).repartition(3).write.parquet(f"{scratch}/{T.PARTIAL_COUNTS}.parquet")
    events.limit(50).write.parquet(f"{scratch}/{T.DOOR_EVENTS}_old.parquet")
    T.read_table(spark, small, T.DOOR_RECORDS).repartition(4).write.parquet(f"{scratch}/{T.DOOR_RECORDS}.parquet")
    assert _multiset(jobs.door_counts_upsert_stream(spark, scratch)) == _multiset(batch.door_counts_update(spark, small))
    assert _multiset(jobs.stream_ingest(spark, scratch)) == _multiset(batch.valid_events(spark, small))


def test_landing_without_valid_records_is_empty(spark, small, scratch):
    records = T.read_table(spark, small, T.DOOR_RECORDS)
    records.withColumn("value", F.lit(b"no json")).write.parquet(f"{scratch}/{T.DOOR_RECORDS}.parquet")
    assert jobs.events_landing(spark, scratch).count() == 0


def test_landing_is_idempotent_under_replayed_batches(spark, small):
    run = new_run_dir(spark, "landing-test")
    records = T.read_table(spark, small, T.DOOR_RECORDS)
    parsed = R.parse_values(records, "key", "value", "timestamp")
    good = parsed.where(F.col("error").isNull()).select(*R.VALID_COLUMNS, F.col("timestamp").alias("published_at"))
    jobs.append_new_records(good, f"{run}/events", first_batch=True)
    jobs.append_new_records(good.limit(50), f"{run}/events", first_batch=False)
    jobs.append_new_records(good, f"{run}/events", first_batch=False)
    assert _multiset(spark.read.parquet(f"{run}/events"), R.VALID_COLUMNS) == _multiset(batch.valid_events(spark, small))


def test_counts_upsert_stream_equals_batch_update(spark, small):
    assert _multiset(jobs.door_counts_upsert_stream(spark, small)) == _multiset(batch.door_counts_update(spark, small))


def test_event_sink_roundtrip_returns_truncated_events(spark, odd):
    ev = T.read_table(spark, odd, T.DOOR_EVENTS).select(
        "door_id", "event_type", F.timestamp_millis(F.unix_millis("event_time")).alias("event_time")
    )
    assert _multiset(batch.event_sink_roundtrip(spark, odd)) == _multiset(ev)


def test_stats_sink_roundtrip_returns_the_statistics(spark, small):
    stats = batch.all_stats(spark, small)
    is_door = F.col("stat").isin(*S.DOOR_STATS)
    expected = stats.select(
        "stat", "door_id", "count", "in_count", "out_count", "period_start_ms", "period_end_ms", "period_count"
    )
    got = batch.stats_sink_roundtrip(spark, small)
    assert _multiset(got) == _multiset(expected)
    assert got.where(~is_door & F.col("count").isNotNull()).count() == 0


def test_published_events_keep_each_doors_order(spark, small):
    import json
    import os

    import pyarrow.parquet as pq

    published = batch.door_events_publish(spark, small)
    archive = pq.read_table(os.path.join(small, "door_events.parquet")).to_pylist()
    assert published.count() == len(archive)
    folder = published.inputFiles()[0].rsplit("/", 1)[0]
    records = spark.read.parquet(folder).select("key", "value", "partition", "offset").collect()
    per_partition = Counter((r.partition, r.offset) for r in records)
    assert max(per_partition.values()) == 1
    by_door = {}
    for r in sorted(records, key=lambda r: r.offset):
        by_door.setdefault(bytes(r.key).decode(), []).append(r)
    for key, rows in by_door.items():
        assert len({r.partition for r in rows}) == 1
        got = [(v["eventType"], v["timestamp"]) for v in (json.loads(bytes(r.value)) for r in rows)]
        want = [(e["event_type"], _epoch_ms(e["event_time"])) for e in archive if str(e["door_id"]) == key]
        assert got == want


def _epoch_ms(ts) -> int:
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return ((ts - epoch) // dt.timedelta(microseconds=1)) // 1000


def test_stream_state_grows_with_panes_not_records(spark, scratch):
    """Many records of one pane, each stored twice, share a row of state and count once."""
    start, rows = 1_709_510_400_000, 3000
    value = F.format_string('{"doorId":%d,"eventType":"%s","timestamp":%d}', F.col("id") % 7 - 3, F.when(F.col("id") % 3 == 0, "in").otherwise("out"), start + F.col("id"))
    later = F.lit(f'{{"doorId":1,"eventType":"in","timestamp":{start + 600_000}}}')
    records = spark.range(rows + 1).select(
        F.lit(None).cast("binary").alias("key"), F.when(F.col("id") == rows, later).otherwise(value).cast("binary").alias("value"),
        F.lit("doors").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_millis(F.lit(start)).alias("timestamp"), F.lit(0).alias("timestamp_type"),
    )
    records.union(records).write.parquet(f"{scratch}/in")
    q = jobs.start_door_stats_to_folder(spark.readStream.schema(S.RECORD_SCHEMA).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    q.awaitTermination()
    assert max(state["numRowsTotal"] for p in q.recentProgress for state in p["stateOperators"]) < 50
    got = spark.read.parquet(f"{scratch}/out").where(F.col("stat") == S.DOOR_MOST_USED).select("door_id", "count", "in_count", "out_count").collect()
    assert [tuple(r) for r in got] == [(-3, 429, 143, 286)]
