"""Corrections after late events, and records recovered from the quarantine, against plain versions."""

from __future__ import annotations

import json
import math
import os
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import counts as C
from footfall.operators import records as R
from footfall.operators import winners as W
from footfall.plans import batch, corrections
from footfall.sources import tables as T
from footfall.streaming import jobs
from tests.test_brute_force import parse


def _multiset(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def _stats(spark, events):
    rows = [(e["door_id"], e["event_type"], e["event_time"]) for e in events]
    return _multiset(W.stats_feed(C.door_counts(spark.createDataFrame(rows, S.EVENT_SCHEMA))))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_corrections_turn_the_published_into_the_true_statistics(spark, request, folder):
    tables = request.getfixturevalue(folder)
    events = pq.read_table(os.path.join(tables, "door_arrivals.parquet")).to_pylist()
    timely, seen, together = [], -math.inf, {}
    for e in events:
        together.setdefault(e["arrived_at"], []).append(e)
    for _, group in sorted(together.items()):
        timely += [e for e in group if e["event_time"].timestamp() // 10 * 10 + 10 > seen]
        seen = max(seen, *(e["event_time"].timestamp() for e in group))
    closed = lambda rows: {r for r in rows if r[2] <= math.floor(seen * 1000)}
    true, published = closed(_stats(spark, events)), closed(_stats(spark, timely))
    changes = corrections.door_stats_corrections(spark, tables)
    assert len(timely) < len(events) and _multiset(changes, S.STAT_COLUMNS) == Counter(true - published)
    run = os.path.dirname(os.path.dirname(changes.inputFiles()[0].removeprefix("file://")))
    read = lambda name: spark.read.parquet(f"{run}/{name}")
    assert _multiset(read("published"), S.STAT_COLUMNS) == Counter(published)
    after = read("corrected")
    assert _multiset(after, S.STAT_COLUMNS) == Counter(true)
    again = corrections.corrected(after, read("corrections"))
    assert _multiset(again) == _multiset(after) and corrections.corrections(after, again).count() == 0


def _record(n, kind, door=7, time=1_709_600_000_000):
    value = json.dumps({"doorId": door, "eventType": kind, "timestamp": time}).encode()
    return (b"7", value, "doors", 0, n, None, 1)


def test_misspelt_directions_are_recovered_once(spark, small, scratch):
    # Directions made up for the test: case, width and white space are mended, all else stays rejected.
    good = ["IN", " in", "Out\n", "　ｏｕｔ ", "ＩＮ", "㏌", "𝐨𝐮𝐭"]
    bad = ["enter", "i n", "", None, 1, True, ["in"], "in.", "İn", "ın"]
    rows = [_record(i, k) for i, k in enumerate(["in", *good, *bad])] + [_record(90, "IN", 2**40), _record(91, "IN", time=2**60), _record(1, "IN")]
    spark.createDataFrame(rows, S.RECORD_SCHEMA).withColumn("timestamp", F.lit("2024-03-05").cast("timestamp")).write.parquet(f"{scratch}/in/{T.DOOR_RECORDS}.parquet")
    got = jobs.quarantine_replay(spark, f"{scratch}/in")
    assert got.columns == [*R.VALID_COLUMNS, "published_at"]
    expected = {i + 1: unicodedata.normalize("NFKC", k).strip().lower() for i, k in enumerate(good)}
    assert {r["offset"]: r["event_type"] for r in got.collect()} == expected and got.count() == len(good)
    run = got.inputFiles()[0].removeprefix("file://").split("/replay/")[0]
    for replay in ("replay", "again"):
        if replay == "again":
            jobs.replay_quarantine(spark, f"{run}/events", f"{run}/quarantine", f"{run}/again")
        events, kept = spark.read.parquet(f"{run}/events"), spark.read.parquet(f"{run}/{replay}/quarantine")
        assert sorted(r["offset"] for r in events.collect()) == list(range(len(good) + 1))
        assert {r["offset"]: r["error"] for r in kept.collect()} == dict.fromkeys([*range(len(good) + 1, len(good) + 1 + len(bad)), 90, 91], R.BAD_EVENT_TYPE)


def test_replay_over_a_whole_topic(spark, odd):
    records = pq.read_table(os.path.join(odd, "door_records.parquet")).to_pylist()
    expected = set()
    for r in records:
        if parse(r["value"])[0] == "bad_event_type":
            doc = json.loads(r["value"])
            if isinstance(doc["eventType"], str):
                doc["eventType"] = unicodedata.normalize("NFKC", doc["eventType"]).strip().lower()
                if parse(json.dumps(doc).encode())[0] is None:
                    expected.add((r["partition"], r["offset"], doc["eventType"]))
    got = jobs.quarantine_replay(spark, odd)
    assert expected and _multiset(got, ["partition", "offset", "event_type"]) == Counter(expected)
    assert got.join(batch.valid_events(spark, odd), S.RECORD_ID, "left_semi").count() == 0
    assert got.join(batch.invalid_records(spark, odd), S.RECORD_ID, "left_anti").count() == 0
