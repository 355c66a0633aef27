"""Start positions, input order over several files, and times before 1970; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.plans import batch
from footfall.sources import tables as T
from footfall.sources import topic
from footfall.streaming import job, jobs, late


def _multiset(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_takeover_from_the_first_offset_is_the_whole_job(spark, small):
    records = T.read_table(spark, small, T.DOOR_RECORDS)
    committed = dict.fromkeys(topic.end_offsets(records), 0)
    assert _multiset(jobs.door_stats_takeover(spark, small, committed)) == _multiset(jobs.door_stats_stream(spark, small))
    assert jobs.door_stats_takeover(spark, small, {}).count() == 0


def test_takeover_counts_the_records_from_the_committed_offsets_on(spark, small, scratch):
    records = T.read_table(spark, small, T.DOOR_RECORDS)
    found = topic.offsets_at_time(records, "2024-03-05T00:00:00Z")
    rows = records.select("partition", "offset", F.unix_micros("timestamp").alias("at")).collect()
    since = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc).timestamp() * 1e6
    assert found == {p: min(r["offset"] for r in rows if r["partition"] == p and r["at"] >= since) for p in {r["partition"] for r in rows if r["at"] >= since}}
    committed = {p: o for p, o in found.items() if p % 2}
    assert committed and len(committed) < len(found)
    kept = records.where(" or ".join(f"partition = {p} and offset >= {o}" for p, o in committed.items()))
    kept.write.parquet(f"{scratch}/{T.DOOR_RECORDS}.parquet")
    assert _multiset(jobs.door_stats_takeover(spark, small, committed)) == _multiset(jobs.door_stats_stream(spark, scratch))


def test_a_restart_keeps_its_first_start_position(spark, small, scratch):
    records, inp = T.read_table(spark, small, T.DOOR_RECORDS), f"{scratch}/in"
    records.where("partition = 0 and offset < 10").write.parquet(inp)
    assert jobs.start_positions(spark, inp, {}, f"{scratch}/start") == {0: 10}
    records.where("offset >= 10").write.mode("append").parquet(inp)
    start = jobs.start_positions(spark, inp, {0: 3}, f"{scratch}/start")
    assert start == {0: 10}
    assert _multiset(topic.from_offsets(spark.read.parquet(inp), start)) == _multiset(records.where("offset >= 10"))


def test_committed_offsets_on_the_command_line():
    args = job.parse_args(["--checkpoint", "c", "--committed-offsets", '{"1": 7}', "--topic-partitions", "3"])
    assert json.loads(topic.kafka_starting_offsets("doors", args.committed_offsets, args.topic_partitions)) == {"doors": {"0": -1, "1": 7, "2": -1}}
    with pytest.raises(SystemExit):
        job.parse_args(["--checkpoint", "c", "--committed-offsets", '{"1": 7}'])


@pytest.fixture()
def split_archive(spark, small, scratch):
    """The events archive as files of very unequal size, in the order of their names."""
    rows = T.read_in_order(spark, small, T.DOOR_EVENTS).orderBy("row_no").collect()
    for i, (a, b) in enumerate([(0, 3), (3, 900), (900, 901), (901, len(rows))]):
        part = spark.createDataFrame([tuple(r)[:3] for r in rows[a:b]], S.EVENT_SCHEMA).coalesce(1)
        part.write.parquet(f"{scratch}/{T.DOOR_EVENTS}.parquet/part={i}")
    return scratch, rows


def test_rows_are_numbered_over_all_files(spark, small, split_archive):
    folder, rows = split_archive
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert [r["row_no"] for r in rows] == list(range(len(rows)))
        assert _multiset(T.read_in_order(spark, folder, T.DOOR_EVENTS), ["door_id", "event_type", "event_time", "row_no"]) == Counter(map(tuple, rows))
        assert _multiset(late.stream_late_events(spark, folder)) == _multiset(late.stream_late_events(spark, small))
        published = batch.door_events_publish(spark, folder)
        records = spark.read.parquet(published.inputFiles()[0].rsplit("/", 1)[0]).orderBy("offset").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(bytes(r["key"]).decode(), json.loads(bytes(r["value"]))["eventType"], r["offset"]) for r in records] == [(str(r["door_id"]), r["event_type"], i) for i, r in enumerate(rows)]


def test_events_that_arrive_together_see_one_watermark(spark):
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    arrivals = [(n // 3, (n * 37) % 50) for n in range(60)]
    rows = [(1, "in", start + dt.timedelta(seconds=s), a) for a, s in arrivals]
    got = late.late_events(spark.createDataFrame(rows, "door_id int, event_type string, event_time timestamp, batch long"), "batch", (4, 16))
    expected = []
    for a, s in arrivals:
        before = max((x for b, x in arrivals if b < a), default=-math.inf)
        if s // 10 * 10 + 10 <= before:
            expected.append((s // 10 * 10, before, before - s))
    base = int(start.timestamp())
    assert sorted((r["pane_start_ms"] // 1000 - base, r["watermark_ms"] // 1000 - base, r["late_by_ms"] // 1000) for r in got.collect()) == sorted(expected)


def test_events_before_1970_are_counted_as_in_batch(spark, scratch):
    times = [dt.datetime(y, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc) for y, s in [(2, 1), (1969, 5), (1969, 7), (1970, 0), (2024, 0)]]
    events = spark.createDataFrame([(i % 2, "in", t) for i, t in enumerate(times)], S.EVENT_SCHEMA)
    events.coalesce(1).write.parquet(f"{scratch}/{T.DOOR_EVENTS}.parquet")
    last = int(times[-1].timestamp() * 1000)
    assert _multiset(jobs.stream_door_counts(spark, scratch)) == _multiset(batch.door_counts(spark, scratch).where(F.unix_millis("window.end") <= last))
    assert _multiset(jobs.stream_window_totals(spark, scratch)) == _multiset(batch.window_totals(spark, scratch).where(F.col("period_end_ms") <= last))
    value = F.to_json(F.struct(F.col("door_id").alias("doorId"), F.col("event_type").alias("eventType"), F.unix_millis("event_time").alias("timestamp")))
    records = events.select(F.lit(b"").alias("key"), value.cast("binary").alias("value"), F.lit("doors").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestamp_type"))
    records.write.parquet(f"{scratch}/{T.DOOR_RECORDS}.parquet")
    closed = batch.stats_from_records(spark, scratch).where(F.col("window_end_ms") <= last)
    assert closed.count() >= 16 and _multiset(jobs.door_stats_stream(spark, scratch)) == _multiset(closed)
