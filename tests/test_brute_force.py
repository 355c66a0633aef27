"""Record parsing and reports checked against plain-Python versions of the rules."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from footfall import schemas as S
from footfall.plans import batch
from footfall.streaming import late

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


class Duplicate(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def _refuse_constant(name):
    raise ValueError(name)


def _load(raw: bytes | None, allow_duplicates: bool = False):
    if raw is None:
        raise ValueError("null")
    text = raw.decode("utf-8")
    hook = None if allow_duplicates else _no_duplicates
    return json.loads(text, object_pairs_hook=hook, parse_float=Decimal, parse_constant=_refuse_constant)


def _whole(v) -> int | None:
    """Lenient whole number; None when the value is numeric but not finite."""
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, Decimal):
        return int(v) if v.is_finite() else None
    if isinstance(v, str) and NUMBER.fullmatch(v):
        d = Decimal(v)
        return int(d) if d.is_finite() else None
    return 0


def parse(raw: bytes | None):
    try:
        doc = _load(raw)
    except (ValueError, UnicodeDecodeError, Duplicate, RecursionError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    if not all(k in doc for k in ("doorId", "eventType", "timestamp")):
        return "missing_field", None
    kind = doc["eventType"]
    if not (isinstance(kind, str) and kind in S.EVENT_TYPES):
        return "bad_event_type", None
    door, ts = _whole(doc["doorId"]), _whole(doc["timestamp"])
    if door is None or ts is None or not (S.INT32_MIN <= door <= S.INT32_MAX) or not (S.MIN_EVENT_MS <= ts <= S.MAX_EVENT_MS):
        return "out_of_range", None
    return None, (door, kind, ts * 1000)


def _micros(ts) -> int:
    return round(ts.timestamp() * 1_000_000)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _records(folder):
    return pq.read_table(os.path.join(folder, "door_records.parquet")).to_pylist()


def test_parse_events_matches_python_rules(spark, folder):
    expected = {}
    for r in _records(folder):
        error, event = parse(r["value"])
        expected[(r["topic"], r["partition"], r["offset"])] = (error, event)
    got = {}
    for r in batch.parse_events(spark, folder).collect():
        event = None if r.error else (r.door_id, r.event_type, _micros(r.event_time))
        got[(r.topic, r.partition, r.offset)] = (r.error, event)
    assert len(got) == len(expected)
    diffs = [(k, expected[k], got[k]) for k in expected if expected[k] != got[k]]
    assert not diffs, diffs[:5]


def test_record_reports_match_python_rules(spark, folder):
    records = {(r["topic"], r["partition"], r["offset"]): r for r in _records(folder)}
    errors = {k: parse(r["value"])[0] for k, r in records.items()}
    reasons = Counter(e for e in errors.values() if e)
    assert {r.error: r.records for r in batch.reject_reasons(spark, folder).collect()} == dict(reasons)
    invalid = {(r.topic, r.partition, r.offset): (bytes(r.value) if r.value is not None else None, r.error) for r in batch.invalid_records(spark, folder).collect()}
    assert invalid == {k: (records[k]["value"], e) for k, e in errors.items() if e}
    stored = Counter((r["topic"], r["partition"]) for r in _records(folder))
    for row in batch.ingest_quality_report(spark, folder).collect():
        keys = [k for k in records if k[:2] == (row.topic, row.partition)]
        assert row.rows == stored[(row.topic, row.partition)]
        assert row.records == len(keys)
        assert row.invalid == sum(1 for k in keys if errors[k])
        assert row.valid == row.records - row.invalid
        assert (row.min_offset, row.max_offset) == (min(k[2] for k in keys), max(k[2] for k in keys))


def _is_json(raw: bytes | None) -> bool:
    try:
        _load(raw, allow_duplicates=True)
        return True
    except (ValueError, UnicodeDecodeError, RecursionError):
        return False


def test_decode_records_matches_python_rules(spark, folder):
    expected = {}
    for r in _records(folder):
        expected[(r["topic"], r["partition"], r["offset"])] = _is_json(r["value"])
    got = {(r.topic, r.partition, r.offset): r.is_json for r in batch.decode_records(spark, folder).collect()}
    diffs = [(k, expected[k], got[k]) for k in expected if expected[k] != got[k]]
    assert not diffs, diffs[:5]


def _stat_parse(raw):
    try:
        doc = _load(raw)
    except (ValueError, UnicodeDecodeError, Duplicate, RecursionError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    stat = doc.get("key")
    if not (isinstance(stat, str) and stat in S.ALL_STATS):
        return "unknown_stat", None
    value = doc.get("value")

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

    if not isinstance(value, dict):
        return "bad_value", None
    count = integer(value.get("count"))
    if stat in S.DOOR_STATS:
        door = value.get("doorId")
        if isinstance(door, str) and re.fullmatch(r"-?[0-9]+", door):
            door = int(door)
        door = integer(door)
        ins, outs = integer(value.get("inCount")), integer(value.get("outCount"))
        if door is None or not (S.INT32_MIN <= door <= S.INT32_MAX) or None in (count, ins, outs):
            return "bad_value", None
        return None, (stat, door, count, ins, outs, None, None)
    period = value.get("period")
    start = integer(period.get("start")) if isinstance(period, dict) else None
    end = integer(period.get("end")) if isinstance(period, dict) else None
    if None in (start, end, count):
        return "bad_value", None
    return None, (stat, None, count, None, None, start, end)


def test_stat_records_match_python_rules(spark, folder):
    rows = pq.read_table(os.path.join(folder, "stat_records.parquet")).to_pylist()
    expected = {(r["topic"], r["partition"], r["offset"]): _stat_parse(r["value"])[0] for r in rows}
    got = {(r.topic, r.partition, r.offset): r.error for r in batch.invalid_stat_records(spark, folder).collect()}
    assert got == {k: e for k, e in expected.items() if e}


def test_late_events_match_arrival_replay(spark, small):
    """The late report equals a sequential replay of the archive in stored order."""
    rows = pq.read_table(os.path.join(small, "door_events.parquet")).to_pylist()
    pane_us = S.PANE_MS * 1000
    seen = -math.inf
    expected = []
    for r in rows:
        t = _micros(r["event_time"])
        pane_end = t - t % pane_us + pane_us
        if pane_end <= seen:
            expected.append((r["door_id"], r["event_type"], t))
        seen = max(seen, t)
    got = [(r.door_id, r.event_type, _micros(r.event_time)) for r in late.stream_late_events(spark, small).collect()]
    assert sorted(got) == sorted(expected)
    assert expected, "the archive holds late events"
