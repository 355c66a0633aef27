"""Parsing of door-topic and stats-topic records, case by case.

Payloads below are made up for the tests: typed, loose, broken and
pretty-printed variants of the event and statistic messages.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import records as R

# (payload, expected (door_id, event_type, epoch ms) or the rejection reason)
EVENT_CASES = [
    (b'{"doorId":1,"eventType":"in","timestamp":1234567}', (1, "in", 1234567)),
    (b'{"doorId":1,"timestamp":1234567}', "missing_field"),
    (b'{"eventType":"in","timestamp":12}', "missing_field"),
    (b'{"doorId":1,"eventType":"in"}', "missing_field"),
    (b'{"doorId":1,"eventType":"IN","timestamp":12}', "bad_event_type"),
    (b'{"doorId":1,"eventType":" in","timestamp":12}', "bad_event_type"),
    (b'{"doorId":1,"eventType":"in\xc2\xa0","timestamp":12}', "bad_event_type"),
    (b'{"doorId":1,"eventType":"\xef\xbd\x89\xef\xbd\x8e","timestamp":12}', "bad_event_type"),
    (b'{"doorId":1,"eventType":"enter","timestamp":12}', "bad_event_type"),
    (b'{"doorId":1,"eventType":null,"timestamp":12}', "bad_event_type"),
    (b'{"doorId":1,"eventType":1,"timestamp":12}', "bad_event_type"),
    (b'[{"doorId":1,"eventType":"in","timestamp":12}]', "not_json"),
    (b'{"doorId":999,"eventType":"out","timestamp":12,"x":1}', (999, "out", 12)),
    (b'{"doorId":"7","eventType":"out","timestamp":"12"}', (7, "out", 12)),
    (b'{"doorId":7.9,"eventType":"in","timestamp":12}', (7, "in", 12)),
    (b'{"doorId":-7.9,"eventType":"in","timestamp":12}', (-7, "in", 12)),
    (b'{"doorId":"7.9","eventType":"in","timestamp":12}', (7, "in", 12)),
    (b'{"doorId":"7\\n","eventType":"in","timestamp":12}', (0, "in", 12)),
    (b'{"doorId":"1e1","eventType":"in","timestamp":12}', (10, "in", 12)),
    (b'{"doorId":true,"eventType":"in","timestamp":12}', (1, "in", 12)),
    (b'{"doorId":false,"eventType":"in","timestamp":12}', (0, "in", 12)),
    (b'{"doorId":null,"eventType":"in","timestamp":12}', (0, "in", 12)),
    (b'{"doorId":"abc","eventType":"in","timestamp":12}', (0, "in", 12)),
    (b'{"doorId":"d-7","eventType":"in","timestamp":12}', (0, "in", 12)),
    (b'{"doorId":" 7","eventType":"in","timestamp":12}', (0, "in", 12)),
    (b'{"doorId":[7],"eventType":"in","timestamp":12}', (0, "in", 12)),
    (b'{"doorId":{"a":7},"eventType":"in","timestamp":12}', (0, "in", 12)),
    (b'{"doorId":1,"eventType":"in","timestamp":1709534331428.0}', (1, "in", 1709534331428)),
    (b'{"doorId":4294967297,"eventType":"in","timestamp":12}', "out_of_range"),
    (b'{"doorId":"4294967297","eventType":"in","timestamp":12}', "out_of_range"),
    (b'{"doorId":99999999999999999999,"eventType":"in","timestamp":12}', "out_of_range"),
    (b'{"doorId":2147483647,"eventType":"in","timestamp":12}', (2147483647, "in", 12)),
    (b'{"doorId":-2147483648,"eventType":"in","timestamp":12}', (-2147483648, "in", 12)),
    (b'{"doorId":1,"eventType":"in","timestamp":9223372036854775807}', "out_of_range"),
    (b'{"doorId":1,"eventType":"in","timestamp":253402300800000}', "out_of_range"),
    (b'{"doorId":1,"eventType":"in","timestamp":253402300799999}', (1, "in", 253402300799999)),
    (b'{"doorId":1,"doorId":2,"eventType":"in","timestamp":12}', "not_json"),
    (b'{"doorId":1,"doorId":1,"timestamp":12}', "not_json"),
    (b'{"eventType":"in","timestamp":12,"eventType":"in"}', "not_json"),
    (b'{"doorId":01,"eventType":"in","timestamp":12}', "not_json"),
    (b'{"doorId":-0,"eventType":"in","timestamp":-12}', (0, "in", -12)),
    (b'{"doorId":1,"eventType":"in","timestamp":12,"x":{"y":1,"y":2}}', "not_json"),
    (b'{"doorId":1,"doorID":2,"eventType":"in","timestamp":12}', (1, "in", 12)),
    (b'{"doorId":1,"eventType":"in","timestamp":12', "not_json"),
    (b'{"doorId":1,"eventType":"in","timestamp":12} x', "not_json"),
    (b'{"doorId":1,"eventType":"in","timestamp":12}{"a":1}', "not_json"),
    (b'{"doorId":1,"eventType":"in","timestamp":12}] x}', "not_json"),
    (b"{'doorId':1,'eventType':'in','timestamp':12}", "not_json"),
    (b"door=100 type=out ts=1709536254353", "not_json"),
    (b"", "not_json"),
    (b"\xff\xfe", "not_json"),
    (b'{"doorId":1,"eventType":"\xff","timestamp":12}', "not_json"),
    (None, "not_json"),
    (b'{\n  "doorId" : 16,\n  "eventType" : "in",\n  "timestamp" : 1709511427934\n}\n', (16, "in", 1709511427934)),
    (b' { "timestamp": 5, "eventType": "out", "doorId": 14 } ', (14, "out", 5)),
    (b'{"doorId":1,"eventType":"in","timestamp":12}\xe2\x80\xa8', "not_json"),
    (b'{"doorId":1,"eventType":"in","timestamp":12}\r\n', (1, "in", 12)),
    (b'{"doorId":1,"eventType":"in","timestamp":12,"note":"}"} x', "not_json"),
]


def _records(spark, payloads):
    rows = [(b"1", p, "doors", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, S.RECORD_SCHEMA)


def test_event_payloads(spark):
    parsed = R.parse_events(_records(spark, [p for p, _ in EVENT_CASES])).orderBy("offset").collect()
    for (payload, expected), row in zip(EVENT_CASES, parsed):
        if isinstance(expected, str):
            assert (row.error, row.door_id, row.event_type, row.event_time) == (expected, None, None, None), payload
        else:
            got = (row.door_id, row.event_type, None if row.event_time is None else round(row.event_time.timestamp() * 1000))
            assert row.error is None and got == expected, (payload, row)


def test_replays_count_once_and_retries_twice(spark):
    good = b'{"doorId":3,"eventType":"in","timestamp":100}'
    rows = [
        (b"3", good, "doors", 0, 0, None, 0),
        (b"3", good, "doors", 0, 1, None, 0),  # producer retry: new offset
        (b"3", good, "doors", 0, 0, None, 0),  # replayed fetch: same offset
        (b"3", b"{", "doors", 0, 2, None, 0),
        (b"3", b"{", "doors", 0, 2, None, 0),
    ]
    records = spark.createDataFrame(rows, S.RECORD_SCHEMA)
    assert R.valid_events(records).count() == 2
    assert R.invalid_records(records).count() == 1
    assert R.parse_events(records).count() == 3
    assert {tuple(r) for r in R.reject_reasons(records).collect()} == {("not_json", 1)}
    report = R.ingest_quality_report(records).collect()[0]
    assert (report.rows, report.records, report.valid, report.invalid, report.min_offset, report.max_offset) == (5, 3, 2, 1, 0, 2)


def test_decode_records_flags_json_documents(spark):
    cases = [
        (b'{"a":1}', True),
        (b'  [1, 2] \n', True),
        (b'"text"', True),
        (b"12", True),
        (b"null", True),
        (b'{"a":1,"a":2}', True),  # repeated names are still one document
        (b'{"a":1} x', False),
        (b'{"a":1', False),
        (b"", False),
        (b"\xff", False),
        (None, False),
        (b"door=1", False),
        (b"{'a':1}", False),
        (b'{"a":"x\ty"}', False),  # a raw tab inside a string
        (b'{"a":NaN}', False),
        (b'{"a":1}] x}', False),
        (b'{"a":{"b":1,"b":2}} ', True),
    ]
    decoded = R.decode_records(_records(spark, [c for c, _ in cases])).orderBy("offset").collect()
    for (payload, expected), row in zip(cases, decoded):
        assert row.is_json is expected, payload
        if payload is not None and payload != b"\xff":
            assert row.value_text == payload.decode()
    assert decoded[8].value_text == "" and decoded[9].value_text is None and decoded[10].value_text is None


STAT_CASES = [
    (b'{"key":"door_most_used","value":{"doorId":"17","count":3,"inCount":2,"outCount":1}}', ("door_most_used", 17, 3, 2, 1, None, None)),
    (b'{"key":"door_max_ins","value":{"doorId":17,"count":3,"inCount":2,"outCount":1}}', ("door_max_ins", 17, 3, 2, 1, None, None)),
    (b'{"key":"busiest_window","value":{"period":{"start":0,"end":10000},"count":6}}', ("busiest_window", None, 6, None, None, 0, 10000)),
    (b'{\n "key":"less_busy_window",\n "value":{"period":{"start":10,"end":20},"count":2}}', ("less_busy_window", None, 2, None, None, 10, 20)),
    (b'{"key":"door_least_used","value":{"doorId":"6","count":4,"inCount":1,"outCount":3}}', "unknown_stat"),
    (b'{"value":{"doorId":"6","count":4,"inCount":1,"outCount":3}}', "unknown_stat"),
    (b'{"key":"door_less_used","value":{"doorId":"70","total":5,"inCount":3,"outCount":2}}', "bad_value"),
    (b'{"key":"busiest_window","value":{"period":{"start":0,"end":10000},"total":6}}', "bad_value"),
    (b'{"key":"door_less_used","value":{"period":{"start":0,"end":10000},"count":6}}', "bad_value"),
    (b'{"key":"door_less_used","value":{"doorId":"d-1","count":5,"inCount":3,"outCount":2}}', "bad_value"),
    (b'{"key":"door_less_used","value":{"doorId":"4294967297","count":5,"inCount":3,"outCount":2}}', "bad_value"),
    (b'{"key":"door_less_used","value":{"doorId":"1","count":5.5,"inCount":3,"outCount":2}}', "bad_value"),
    (b'{"key":"door_less_used","value":"x"}', "bad_value"),
    (b'{"key":"door_les', "not_json"),
    (None, "not_json"),
]


def test_parse_keeps_one_generator_barrier(spark):
    """Filters on the error stop above the parse instead of inlining it."""
    valid = R.parse_values(_records(spark, [EVENT_CASES[0][0]])).where(F.col("error").isNull())
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan
    assert plan.index("Filter") < plan.index("Generate")
