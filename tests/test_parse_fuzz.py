"""Seeded random payloads: the Spark parser agrees with the plain-Python rules.

The payloads are made up for the test: mixtures of valid events, loose types,
missing and repeated names, nesting, white space, truncation and bad bytes.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import records as R
from tests.test_brute_force import _is_json, parse

VALUES = [
    0, 1, 7, -7, 200, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, 2**64, 10**25,
    7.9, -7.9, 0.5, 1e3, 1.5e2, 2.5e300, True, False, None, "7", "7.5", "-3", "1e2", "d-7", " 7", "", "abc",
    [7], {"v": 7}, 1709510400000, 1709510400000.0, "1709510400000", 253402300799999, 253402300800000,
    -62135596800000, -62135596800001,
]
TYPES = ["in", "out", "IN", " in", "in ", "", None, 1, "enter", "ｉｎ", ["in"]]
NAMES = ["doorId", "eventType", "timestamp", "doorID", "x", "note"]


def _payload(rng: random.Random) -> bytes | None:
    roll = rng.random()
    if roll < 0.03:
        return None
    if roll < 0.06:
        return bytes(rng.randrange(256) for _ in range(rng.randrange(1, 8)))
    pairs = []
    if rng.random() < 0.9:
        pairs.append(("doorId", rng.choice(VALUES)))
    if rng.random() < 0.9:
        pairs.append(("eventType", rng.choice(["in", "out"]) if rng.random() < 0.6 else rng.choice(TYPES)))
    if rng.random() < 0.9:
        pairs.append(("timestamp", rng.choice(VALUES)))
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        pairs.append((rng.choice(NAMES), rng.choice(VALUES)))
    rng.shuffle(pairs)
    sep = rng.choice(["", " ", "\n  "])
    body = "{" + sep + ("," + sep).join(f"{json.dumps(k)}:{sep}{json.dumps(v)}" for k, v in pairs) + sep + "}"
    if rng.random() < 0.1:
        body = "[" + body + "]"
    roll = rng.random()
    if roll < 0.05:
        body = body[: rng.randrange(len(body))]
    elif roll < 0.08:
        body = body + rng.choice([" x", "{}", "]", "}", "\n", " \t", " "])
    return body.encode("utf-8")


def test_random_payloads_match_python_rules(spark):
    rng = random.Random(20240304)
    payloads = [_payload(rng) for _ in range(3000)]
    rows = [(b"k", p, "doors", 0, i, None, 0) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, S.RECORD_SCHEMA)
    parsed = R.parse_events(records).withColumn("t_us", F.unix_micros("event_time")).drop("event_time")
    got = {r.offset: r for r in parsed.collect()}
    decoded = {r.offset: r.is_json for r in R.decode_records(records).collect()}
    mismatches = []
    for i, p in enumerate(payloads):
        error, event = parse(p)
        r = got[i]
        mine = (r.error, None if r.error else (r.door_id, r.event_type, r.t_us))
        if mine != (error, event) or decoded[i] != _is_json(p):
            mismatches.append((p, (error, event), mine, decoded[i]))
    assert not mismatches, mismatches[:5]
    assert sum(1 for i in range(len(payloads)) if got[i].error is None) > 300
