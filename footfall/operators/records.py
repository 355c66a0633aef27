"""Decode, validate and deduplicate raw records of the door topic.

A record is identified by (topic, partition, offset). A consumer that fetches
the same offsets twice stores identical copies; a producer that retries stores
the same payload again under a new offset, which is a new record. So
deduplication keys on the record id and never compares payloads.

Parsing is strict about presence and loose about types, as lenient JSON
readers are: a missing field or an unknown direction rejects the record,
while ``"7"``, ``7.9`` and ``true`` read as door 7, 7 and 1. Numbers that do not fit and duplicate names are rejected instead
of wrapped or overwritten.

Every step is a built-in column expression. Records are parsed before they are
deduplicated, so the shuffle that removes replayed copies moves a few typed
columns instead of the raw payload.
"""

from __future__ import annotations

from collections.abc import Callable
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.functions import json_text as J

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_EVENT_TYPE = "bad_event_type"
OUT_OF_RANGE = "out_of_range"
REJECT_REASONS = (NOT_JSON, MISSING_FIELD, BAD_EVENT_TYPE, OUT_OF_RANGE)

_GAP = r"[ \t\r\n]*+"
_MEMBER = rf'"(?:(?:doorId|timestamp)"{_GAP}:{_GAP}-?(?:0|[1-9][0-9]{{0,17}}+)|eventType"{_GAP}:{_GAP}"[A-Za-z]*+")'
#: An object of three members with names of an event, whole numbers and a direction in plain letters.
PLAIN_EVENT = rf"^{_GAP}\{{{_GAP}{_MEMBER}(?:{_GAP},{_GAP}{_MEMBER}){{2}}{_GAP}\}}{_GAP}\z"

PARSED_COLUMNS = ["topic", "partition", "offset", "door_id", "event_type", "event_time", "error"]
VALID_COLUMNS = ["topic", "partition", "offset", "door_id", "event_type", "event_time"]


def dedupe_records(records: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record are identical.

    Spark sorts whole records for this, within each input split and again after the
    shuffle. With ``parts`` they are first shuffled into so many parts and sorted
    only there, so the memory of a task doesn't depend on the size of a split.
    """
    return (records.repartition(parts, *S.RECORD_ID) if parts else records).dropDuplicates(S.RECORD_ID)


def decode_records(records: DataFrame, parts: int | None = None) -> DataFrame:
    """Key and value as UTF-8 text, and whether the value is one JSON document; ``parts`` as in ``dedupe_records``."""
    decoded = dedupe_records(records.select(*S.RECORD_ID, "key", "value"), parts).select(
        *S.RECORD_ID,
        J.utf8_text(F.col("key")).alias("key_text"),
        J.utf8_text(F.col("value")).alias("value_text"),
    )
    return J.with_json_flag(decoded, "value_text", "is_json")


def tidied(text: Column) -> Column:
    """Text without differences of case, character width (Unicode form NFKC) and outer white space.

    Spark has no function for Unicode forms, so this one runs in Python; it is meant for
    the few records that were rejected.
    """

    @F.arrow_udf("string")
    def tidy(batch: pa.Array) -> pa.Array:
        return pa.array([None if x is None else unicodedata.normalize("NFKC", x).strip().lower() for x in batch.to_pylist()], pa.string())

    return tidy(text)


def _with_plain_event(df: DataFrame, raw: str, name: str) -> DataFrame:
    """Add the ``door``, ``kind`` and ``ts`` texts of a ``PLAIN_EVENT`` that has each field once, else null; bytes read so become null."""
    text = F.col("_plain_text")
    shaped = df.withColumn("_plain_text", F.col(raw).cast("string")).withColumn("_plain_text", F.when(text.rlike(PLAIN_EVENT), text))
    value = lambda field, pattern: F.regexp_extract(text, f'"{field}"{_GAP}:{_GAP}{pattern}', 1)
    # Three members that include every field have each once.
    found = shaped.withColumn(name, F.struct(value("doorId", "(-?[0-9]++)").alias("door"), value("eventType", '"([A-Za-z]++)"').alias("kind"), value("timestamp", "(-?[0-9]++)").alias("ts")))
    whole = (F.col(f"{name}.door") != "") & (F.col(f"{name}.kind") != "") & (F.col(f"{name}.ts") != "")
    plain = found.drop("_plain_text").withColumn(name, F.when(whole, F.col(name)))
    return plain.withColumn(raw, F.when(F.col(name).isNull(), F.col(raw)))


def parse_values(records: DataFrame, *keep: str, mend_direction: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Parse every stored row (copies included) into event columns and an error.

    ``mend_direction`` is applied to a direction that is text before it is checked.

    ``error`` is the first rule that fails: ``not_json``, ``missing_field``,
    ``bad_event_type`` or ``out_of_range``; the event columns are null then.
    The JSON document and its fields are projected in steps, so each is
    computed once per row and shared by the rules that read it. Plain events, the
    common case, are read by pattern instead, at a fraction of the cost. The result
    leaves through a one-row generator: filters on ``error`` stop there
    instead of being pushed down with every step inlined into them.
    """
    ids = [*S.RECORD_ID, *keep]
    plain = _with_plain_event(records.select(*ids, F.col("value").alias("_raw")), "_raw", "_plain")
    docs = J.with_strict_object(plain, "_raw", "_doc")
    doc, is_plain = F.col("_doc"), F.col("_plain").isNotNull()
    fields = docs.select(
        *ids,
        "_plain",
        (doc.isNull() & ~is_plain).alias("_bad_doc"),
        J.field(doc, "$.doorId").alias("_door"),
        J.field(doc, "$.eventType").alias("_kind"),
        J.field(doc, "$.timestamp").alias("_ts"),
    )
    kinds = fields.select(
        *ids,
        "_plain",
        "_bad_doc",
        "_door",
        "_kind",
        "_ts",
        (~is_plain & (F.col("_door").isNull() | F.col("_kind").isNull() | F.col("_ts").isNull())).alias("_missing"),
        J.value_kind(F.col("_door")).alias("_door_kind"),
        J.value_kind(F.col("_kind")).alias("_kind_kind"),
        J.value_kind(F.col("_ts")).alias("_ts_kind"),
    )
    # Text is needed only for string values; numbers are read directly.
    texts = kinds.select(
        *ids,
        "_plain",
        "_bad_doc",
        "_missing",
        "_door",
        "_ts",
        "_door_kind",
        "_ts_kind",
        F.when(F.col("_door_kind") == "STRING", J.value_text(F.col("_door"))).alias("_door_text"),
        F.when(F.col("_ts_kind") == "STRING", J.value_text(F.col("_ts"))).alias("_ts_text"),
        F.when(is_plain, F.col("_plain.kind")).when(F.col("_kind_kind") == "STRING", J.value_text(F.col("_kind"))).alias("_direction"),
    ).withColumn("_direction", mend_direction(F.col("_direction")))
    typed = texts.select(
        *ids,
        "_bad_doc",
        "_missing",
        F.when(is_plain, F.col("_plain.door").cast("bigint")).otherwise(J.loose_long(F.col("_door"), F.col("_door_kind"), F.col("_door_text"))).alias("_door_n"),
        F.when(is_plain, F.col("_plain.ts").cast("bigint")).otherwise(J.loose_long(F.col("_ts"), F.col("_ts_kind"), F.col("_ts_text"))).alias("_ts_n"),
        "_direction",
    )
    door_n, ts_n, direction = F.col("_door_n"), F.col("_ts_n"), F.col("_direction")
    in_range = door_n.between(S.INT32_MIN, S.INT32_MAX) & ts_n.between(S.MIN_EVENT_MS, S.MAX_EVENT_MS)
    error = (
        F.when(F.col("_bad_doc"), F.lit(NOT_JSON))
        .when(F.col("_missing"), F.lit(MISSING_FIELD))
        .when(~F.coalesce(direction.isin(*S.EVENT_TYPES), F.lit(False)), F.lit(BAD_EVENT_TYPE))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit(OUT_OF_RANGE))
    )
    checked = typed.select(*ids, "_door_n", "_ts_n", "_direction", error.alias("error"))
    ok = F.col("error").isNull()
    parsed = F.struct(
        F.when(ok, door_n.cast("int")).alias("door_id"),
        F.when(ok, direction).alias("event_type"),
        F.when(ok, F.timestamp_millis(ts_n)).alias("event_time"),
        F.col("error").alias("error"),
    )
    return checked.select(*ids, F.inline(F.array(parsed)))


def _code(col: Column, values: tuple[str, ...]) -> Column:
    out = F.lit(None).cast("tinyint")
    for i, v in reversed(list(enumerate(values, start=1))):
        out = F.when(col == v, F.lit(i).cast("tinyint")).otherwise(out)
    return out


def _decode(col: Column, values: tuple[str, ...]) -> Column:
    out = F.lit(None).cast("string")
    for i, v in reversed(list(enumerate(values, start=1))):
        out = F.when(col == i, F.lit(v)).otherwise(out)
    return out


def dedupe_parsed(parsed: DataFrame) -> DataFrame:
    """One parsed row per record id, grouped on fixed-width columns only.

    Copies of a record parse identically, so any copy serves; taking ``max``
    of the direction and reason as small codes keeps every aggregation buffer
    fixed-width, which Spark runs as a hash aggregation with map-side
    combining instead of a sort.
    """
    coded = parsed.select(
        *S.RECORD_ID,
        "door_id",
        _code(F.col("event_type"), S.EVENT_TYPES).alias("_type"),
        F.unix_micros("event_time").alias("_t"),
        _code(F.col("error"), REJECT_REASONS).alias("_error"),
    )
    one = coded.groupBy(*S.RECORD_ID).agg(
        F.max("door_id").alias("door_id"), F.max("_type").alias("_type"), F.max("_t").alias("_t"), F.max("_error").alias("_error")
    )
    return one.select(
        *S.RECORD_ID,
        "door_id",
        _decode(F.col("_type"), S.EVENT_TYPES).alias("event_type"),
        F.timestamp_micros(F.col("_t")).alias("event_time"),
        _decode(F.col("_error"), REJECT_REASONS).alias("error"),
    )


def parse_events(records: DataFrame) -> DataFrame:
    """One row per record: the typed event, or null event columns and the reason."""
    return dedupe_parsed(parse_values(records)).select(*PARSED_COLUMNS)


def valid_events(records: DataFrame, *keep: str) -> DataFrame:
    """Typed events of the records that parse, one per record id."""
    parsed = parse_values(records, *keep).where(F.col("error").isNull())
    if keep:
        return dedupe_records(parsed).select(*VALID_COLUMNS, *keep)
    return dedupe_parsed(parsed).select(*VALID_COLUMNS)


def invalid_records(records: DataFrame) -> DataFrame:
    """Rejected records with their raw key, value and timestamp, and the reason."""
    parsed = parse_values(records, "key", "value", "timestamp").where(F.col("error").isNotNull())
    return dedupe_records(parsed).select(*S.RECORD_ID, "key", "value", "timestamp", "error")


def reject_reasons(records: DataFrame) -> DataFrame:
    """Number of distinct rejected records per reason."""
    rejected = parse_values(records).where(F.col("error").isNotNull())
    coded = rejected.select(*S.RECORD_ID, _code(F.col("error"), REJECT_REASONS).alias("_error"))
    # One row per record id on a fixed-width code (a hash aggregation), then per reason.
    once = coded.groupBy(*S.RECORD_ID).agg(F.max("_error").alias("_error"))
    per_reason = once.groupBy("_error").agg(F.count(F.lit(1)).alias("records"))
    return per_reason.select(_decode(F.col("_error"), REJECT_REASONS).alias("error"), "records")


def ingest_quality_report(records: DataFrame) -> DataFrame:
    """Per topic partition: stored rows, distinct records, valid, invalid, offset range.

    Rows are first folded per record id (map-side combined, so replays cost
    nothing extra), then per partition, so no group ever holds a whole topic
    partition's rows.
    """
    per_record = (
        parse_values(records)
        .groupBy(*S.RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("error").isNull().cast("int")).alias("ok"))
    )
    return per_record.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("ok").cast("bigint").alias("valid"),
        F.sum(1 - F.col("ok")).cast("bigint").alias("invalid"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
