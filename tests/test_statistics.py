"""Counting, winners and the statistics chain, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import counts as C
from footfall.operators import winners as W
from footfall.streaming import jobs as J

BASE_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z

# The ten-event stream: pane edges, door ties, period ties and an empty pane.
GOLDEN = [
    (1, "in", 0),
    (1, "in", 1000),
    (2, "out", 2000),
    (1, "out", 3000),
    (2, "out", 4000),
    (3, "in", 9999),
    (5, "in", 10000),
    (4, "in", 15000),
    (2, "out", 30000),
    (2, "out", 31000),
]

GOLDEN_DOORS = {
    0: {"door_most_used": (1, 3, 2, 1), "door_less_used": (3, 1, 1, 0), "door_max_ins": (1, 3, 2, 1), "door_max_outs": (2, 2, 0, 2)},
    10: {s: (4, 1, 1, 0) for s in S.DOOR_STATS},
    30: {s: (2, 2, 0, 2) for s in S.DOOR_STATS},
}
GOLDEN_PERIODS = {
    10: ((0, 10, 6), (0, 10, 6)),
    20: ((10, 20, 2), (0, 10, 6)),
    30: ((10, 20, 2), (0, 10, 6)),
    40: ((10, 20, 2), (0, 10, 6)),
    50: ((10, 20, 2), (0, 10, 6)),
    60: ((10, 20, 2), (0, 10, 6)),
    70: ((10, 20, 2), (10, 20, 2)),
    80: ((30, 40, 2), (30, 40, 2)),
    90: ((30, 40, 2), (30, 40, 2)),
}


def _ts(offset_ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp((BASE_MS + offset_ms) / 1000, dt.timezone.utc)


def events_df(spark, events):
    rows = [(d, t, _ts(o)) for d, t, o in events]
    return spark.createDataFrame(rows, S.EVENT_SCHEMA)


def _check_golden(rows):
    doors = [r for r in rows if r.stat in S.DOOR_STATS]
    periods = [r for r in rows if r.stat in S.PERIOD_STATS]
    assert len(doors) == 12 and len(periods) == 18
    for r in doors:
        start = (r.window_start_ms - BASE_MS) // 1000
        assert r.window_end_ms - r.window_start_ms == 10_000
        assert (r.door_id, r["count"], r.in_count, r.out_count) == GOLDEN_DOORS[start][r.stat]
        assert r.period_start_ms is None and r.period_count is None
    for r in periods:
        end = (r.window_end_ms - BASE_MS) // 1000
        less, busiest = GOLDEN_PERIODS[end]
        want = less if r.stat == S.LESS_BUSY_WINDOW else busiest
        got = ((r.period_start_ms - BASE_MS) // 1000, (r.period_end_ms - BASE_MS) // 1000, r.period_count)
        assert got == want, r
        assert r.window_end_ms - r.window_start_ms == 60_000 and r.door_id is None


def test_golden_stream_batch(spark):
    _check_golden(W.stats_feed(C.door_counts(events_df(spark, GOLDEN))).collect())


def _write_events(spark, folder, events, name):
    events_df(spark, events).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def _event_files_stream(spark, folder):
    return spark.readStream.schema(S.EVENT_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_golden_stream_streaming(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_events(spark, src, GOLDEN, "b0")
    # A late far event closes every window of the golden stream.
    _write_events(spark, src, [(1, "in", 200_000)], "b1")
    os.utime(os.path.join(src, "b1"), None)
    stats = J.door_stats_rows(_event_files_stream(spark, src).withWatermark("event_time", "0 seconds"))
    out = os.path.join(scratch, "out")
    q = (
        stats.writeStream.format("parquet").option("path", out).option("checkpointLocation", os.path.join(scratch, "chk"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    _check_golden(spark.read.parquet(out).collect())


def test_counting_from_empty_and_adding(spark):
    # The stored row (door 1: count 2, in 1, out 1) plus one event of each kind.
    stored = spark.createDataFrame(
        [((_ts(0), _ts(10_000)), 1, 2, 1, 1)], S.COUNTS_SCHEMA
    )
    new = events_df(spark, [(1, "in", 5), (2, "out", 6)])
    got = {(r.door_id, r["count"], r.in_count, r.out_count) for r in C.update_counts(stored, new).collect()}
    assert got == {(1, 3, 2, 1), (2, 1, 0, 1)}
    fresh = {(r.door_id, r["count"], r.in_count, r.out_count) for r in C.door_counts(events_df(spark, [(1, "in", 5)])).collect()}
    assert fresh == {(1, 1, 1, 0)}


def test_merge_keeps_other_doors_and_nulls(spark):
    w = (_ts(0), _ts(10_000))
    a = spark.createDataFrame([(w, 1, 2, 1, 1), (w, 3, 1, None, None)], S.COUNTS_SCHEMA)
    b = spark.createDataFrame([(w, 1, 1, 0, 1), (w, 2, 1, 0, 1), (w, 3, 2, 1, 1)], S.COUNTS_SCHEMA)
    got = {(r.door_id, r["count"], r.in_count, r.out_count) for r in C.merge_counts(a, b).collect()}
    assert got == {(1, 3, 1, 2), (2, 1, 0, 1), (3, 3, None, None)}


def test_null_entries_rank_below_numbers(spark):
    w = (_ts(0), _ts(10_000))
    counts = spark.createDataFrame([(w, 1, 5, None, None), (w, 2, 1, 0, 1)], S.COUNTS_SCHEMA)
    row = W.pane_stats(counts).collect()[0]
    assert row[S.DOOR_MAX_INS].door_id == 2 and row[S.DOOR_MAX_OUTS].door_id == 2
    assert row[S.DOOR_MOST_USED].door_id == 1 and row.total == 6


def test_late_events_in_micro_batches(spark, scratch):
    """One file per micro-batch; late rows are filtered with the previous batch's watermark."""
    src = os.path.join(scratch, "in")
    batches = [[(1, "in", 1000), (1, "in", 15000)], [(2, "in", 2000)], [(3, "in", 3000), (4, "in", 12000)], [(1, "in", 200_000)]]
    for i, b in enumerate(batches):
        _write_events(spark, src, b, f"b{i}")
        t = 1_700_000_000 + i * 10
        os.utime(os.path.join(src, f"b{i}"), (t, t))
        for f in os.listdir(os.path.join(src, f"b{i}")):
            os.utime(os.path.join(src, f"b{i}", f), (t, t))
    counts = C.door_counts(_event_files_stream(spark, src).withWatermark("event_time", "0 seconds"))
    out = os.path.join(scratch, "out")
    q = (
        counts.writeStream.format("parquet").option("path", out).option("checkpointLocation", os.path.join(scratch, "chk"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = {((r.window.start.timestamp() * 1000 - BASE_MS) // 1000, r.door_id, r["count"]) for r in spark.read.parquet(out).collect()}
    assert got == {(0, 1, 1), (0, 2, 1), (10, 1, 1), (10, 4, 1)}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["in", "out"]), st.integers(0, 45_000)), min_size=1, max_size=40),
    st.integers(0, 40),
)
def test_counting_any_split_equals_counting_all(spark, events, cut):
    cut = min(cut, len(events))
    whole = C.door_counts(events_df(spark, events))
    first, second = events[:cut], events[cut:]
    parts = [C.door_counts(events_df(spark, p)) for p in (first, second) if p]
    merged = C.merge_counts(*parts)
    def key(r):
        return (r.window.start, r.door_id, r["count"], r.in_count, r.out_count)

    assert sorted(map(key, whole.collect())) == sorted(map(key, merged.collect()))
    assert whole.agg(F.sum("count")).collect()[0][0] == len(events)
