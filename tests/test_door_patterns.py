"""Orders and balances over time against plain loops, on events made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import counts as C
from footfall.operators import runs
from footfall.operators.running import fold_before
from footfall.plans import batch
from tests.test_brute_force import parse

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def events():
    """Two doors with bursts, pauses over many ranges, equal times and repeated events, from before 1970 on."""
    rng = random.Random(12)
    out = [(1, "in", dt.datetime(1969, 12, 31, 23, 59, 59, 500, dt.timezone.utc)), (9, "out", dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc))]
    for door in (1, 2):
        now, kind = START, "in"
        for _ in range(3000):
            now += dt.timedelta(microseconds=rng.choice([0, 1, 10**5, 4 * 10**6, 10**7, 10**7 * 70]))
            kind = rng.choice(["in", "out"]) if rng.random() < 0.15 else kind
            out += [(door, kind, now)] * rng.choice([1, 1, 1, 3])
    return out


def _frame(spark, rows):
    shuffled = random.Random(1).sample(rows, len(rows))
    return spark.createDataFrame(shuffled, S.EVENT_SCHEMA).repartition(5)


@pytest.mark.parametrize("least, range_ms", [(1, 600_000), (5, 600_000), (1, 1_000), (5, 10**9)])
def test_runs_equal_a_plain_loop(spark, events, least, range_ms):
    expected = []
    for door, kind, at in sorted(events, key=lambda e: (e[0], e[2], e[1])):
        if expected and expected[-1][:2] == [door, kind]:
            expected[-1][3:] = [at, expected[-1][4] + 1]
        else:
            expected.append([door, kind, at, at, 1])
    got = runs.one_way_runs(_frame(spark, events), least, range_ms).select("door_id", "event_type", F.unix_micros("start_time"), F.unix_micros("end_time"), "events")
    micros = lambda t: (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    assert sorted(tuple(r) for r in got.collect()) == sorted((d, k, micros(a), micros(b), n) for d, k, a, b, n in expected if n >= least)


def test_a_run_over_three_ranges_is_one(spark):
    rows = [(1, "in", START + dt.timedelta(minutes=4 * i)) for i in range(8)]
    rows += [(1, "out", START + dt.timedelta(minutes=33)), (1, "in", START + dt.timedelta(minutes=34))]
    assert sorted(r["events"] for r in runs.one_way_runs(_frame(spark, rows), 1).collect()) == [1, 1, 8]


@pytest.mark.parametrize("span_ms, range_ms", [(60_000, 600_000), (60_000, 60_000), (1, 1_000), (600_000, 1_000)])
def test_peak_spans_equal_a_plain_loop(spark, events, span_ms, range_ms):
    expected = {}
    for door in {e[0] for e in events}:
        own = sorted((at, kind) for d, kind, at in events if d == door)
        end = 0
        for i, (at, _) in enumerate(own):
            if i and own[i - 1][0] == at:
                continue
            while end < len(own) and own[end][0] < at + dt.timedelta(milliseconds=span_ms):
                end += 1
            if end - i > expected.get(door, (None, 0))[1]:
                expected[door] = (at, end - i, sum(k == "in" for _, k in own[i:end]))
    got = {r["door_id"]: r for r in runs.peak_spans(_frame(spark, events), span_ms, range_ms).withColumn("start_time", F.unix_micros("start_time")).collect()}
    assert {d: (r["start_time"], r["count"], r["in_count"]) for d, r in got.items()} == {d: ((a - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1), n, i) for d, (a, n, i) in expected.items()}
    assert all(r["count"] == r["in_count"] + r["out_count"] for r in got.values())


def test_occupancy_equals_a_plain_loop(spark, events):
    inside, expected = 0, {}
    for _, kind, at in sorted(events, key=lambda e: e[2]):
        ms = (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        inside += 1 if kind == "in" else -1
        expected[ms // 10_000 * 10_000] = inside
    got = C.occupancy(_frame(spark, events))
    assert {r["window_start_ms"]: r["occupancy"] for r in got.collect()} == expected
    windows = got._jdf.queryExecution().optimizedPlan().toString().count("windowspecdefinition")
    assert windows >= 3
    assert C.occupancy(spark.createDataFrame([], S.EVENT_SCHEMA)).count() == 0


def test_folds_over_ranges(spark):
    rng = random.Random(2)
    rows = [(at, rng.randrange(-50, 50)) for at in rng.sample(range(-5000, 5000), 700)]
    df = spark.createDataFrame(rows, "at long, x long")
    rows.sort()
    for ranges in ((), (100,), (10, 100, 1000)):
        sums = {r["at"]: r["y"] for r in fold_before(df, "at", "x", "y", ranges).collect()}
        highs = {r["at"]: r["y"] for r in fold_before(df, "at", "x", "y", ranges, "max").collect()}
        for i, (at, _) in enumerate(rows):
            assert sums[at] == sum(x for _, x in rows[:i]) and highs[at] == max((x for _, x in rows[:i]), default=None)


def test_audit_counts_the_panes_of_the_raw_topic(spark, small, odd, scratch):
    def message(name, start, end):
        return json.dumps({"key": name, "value": {"period": {"start": start, "end": end}, "count": 5}}).encode()

    for tables in (small, odd):
        records = pq.read_table(os.path.join(tables, "door_records.parquet"), columns=["topic", "partition", "offset", "value"]).to_pylist()
        once = {(r["topic"], r["partition"], r["offset"]): parse(r["value"]) for r in records}
        totals = {}
        for error, event in once.values():
            if error is None:
                totals[event[2] // 1000 // 10_000] = totals.get(event[2] // 1000 // 10_000, 0) + 1
        rows = batch.published_stats_audit(spark, tables).collect()
        assert rows and len({(r["partition"], r["offset"]) for r in rows}) == len(rows)
        for r in rows:
            is_pane = r["period_start_ms"] % 10_000 == 0 and r["period_end_ms"] - r["period_start_ms"] == 10_000
            assert r["stat"] in S.PERIOD_STATS and r["actual_count"] == (totals.get(r["period_start_ms"] // 10_000, 0) if is_pane else None)
    # Periods made up for the test: empty, unaligned, too long, reversed, and at the ends of a long.
    periods = [(0, 10_000), (5_000, 15_000), (0, 20_000), (10_000, 0), (-(2**63), 2**63 - 1), (2**63 - 1, -(2**63))]
    sent = [(b"", message(S.BUSIEST_WINDOW, a, b), "doors-stats", 0, i, START, 1) for i, (a, b) in enumerate(periods)]
    spark.createDataFrame(sent, S.RECORD_SCHEMA).write.parquet(f"{scratch}/stat_records.parquet")
    spark.read.parquet(os.path.join(small, "door_records.parquet")).where("timestamp > '2024-03-04'").write.parquet(f"{scratch}/door_records.parquet")
    got = {r["offset"]: r["actual_count"] for r in batch.published_stats_audit(spark, scratch).collect()}
    assert got[0] is not None and all(got[i] is None for i in range(1, 6))
