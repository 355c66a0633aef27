"""Per-door counts per pane, pane totals, and maintenance of stored counts.

A pane is an epoch-aligned, half-open event-time interval ``[start, end)``.
Only doors with events get a row and only panes with events exist; nothing is
zero-filled. Counting works the same on batch and streaming DataFrames.

At scale the grouping keys are (pane, door): partial aggregation on the map
side sends at most one row per key and task through the shuffle, so a door
carrying a large share of the traffic costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators.running import fold_before

#: Lengths of the time ranges over which a balance is added up: a day, and 1,000 days.
BALANCE_RANGES_MS = (86_400_000, 86_400_000_000)

COUNT_COLUMNS = ["window", "door_id", "count", "in_count", "out_count"]


def pane_of(time_col: str, pane_ms: int = S.PANE_MS) -> Column:
    """The pane ``struct<start, end>`` that holds each event time."""
    return F.window(time_col, S.duration(pane_ms)).alias("window")


def pane_start_us(time_col: Column, pane_ms: int) -> Column:
    """Start of the epoch-aligned pane holding a time, in epoch microseconds."""
    t = F.unix_micros(time_col)
    return t - F.pmod(t, F.lit(int(pane_ms) * 1000))


def window_from_start(start_us: Column, length_ms: int) -> Column:
    """The ``struct<start, end>`` of a window given its start in microseconds."""
    return F.struct(
        F.timestamp_micros(start_us).alias("start"),
        F.timestamp_micros(start_us + F.lit(int(length_ms) * 1000)).alias("end"),
    ).alias("window")


def _count_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("event_type") == S.IN).alias("in_count"),
        F.count_if(F.col("event_type") == S.OUT).alias("out_count"),
    ]


def door_counts(events: DataFrame, pane_ms: int = S.PANE_MS, time_col: str = "event_time") -> DataFrame:
    """Events per (pane, door): all passages, entries and exits.

    Every input row counts, repeated rows included. ``count`` is the number
    of rows, so ``count = in_count + out_count`` when every direction is valid.

    A stream groups by Spark's time window, which the watermark tracks. A
    batch groups by the pane start as a plain long (cheaper to hash and sort
    than a struct) and builds the window struct once per output row.
    """
    if events.isStreaming:
        return events.groupBy(pane_of(time_col, pane_ms), F.col("door_id")).agg(*_count_aggs())
    timed = events.where(F.col(time_col).isNotNull())
    counts = timed.groupBy(pane_start_us(F.col(time_col), pane_ms).alias("_ps"), F.col("door_id")).agg(*_count_aggs())
    return counts.select(window_from_start(F.col("_ps"), pane_ms), "door_id", "count", "in_count", "out_count")


def window_totals(events: DataFrame, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Total passages over all doors per pane, bounds in epoch milliseconds."""
    if events.isStreaming:
        totals = events.groupBy(pane_of("event_time", pane_ms)).agg(F.count(F.lit(1)).alias("count"))
        return totals.select(
            F.unix_millis(F.col("window.start")).alias("period_start_ms"),
            F.unix_millis(F.col("window.end")).alias("period_end_ms"),
            "count",
        )
    timed = events.where(F.col("event_time").isNotNull())
    totals = timed.groupBy(pane_start_us(F.col("event_time"), pane_ms).alias("_ps")).agg(F.count(F.lit(1)).alias("count"))
    start_ms = F.floor(F.col("_ps") / 1000).cast("bigint")
    return totals.select(
        start_ms.alias("period_start_ms"), (start_ms + F.lit(int(pane_ms))).alias("period_end_ms"), "count"
    )


def occupancy(events: DataFrame, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per pane with events: entries, exits, and entries less exits among all events before its end.

    The balance starts at 0 before the earliest event and may be negative.
    """
    ms = F.unix_millis("event_time")
    panes = events.where(F.col("event_time").isNotNull()).groupBy((ms - F.pmod(ms, F.lit(int(pane_ms)))).alias("window_start_ms"))
    panes = panes.agg(*_count_aggs()[1:]).withColumn("_change", F.col("in_count") - F.col("out_count"))
    balance = fold_before(panes, "window_start_ms", "_change", "_before", BALANCE_RANGES_MS)
    return balance.select("window_start_ms", (F.col("window_start_ms") + int(pane_ms)).alias("window_end_ms"), "in_count", "out_count", (F.col("_before") + F.col("_change")).alias("occupancy"))


def _sum_keeping_nulls(name: str) -> Column:
    """Sum of a counter that stays null when any part is null (legacy rows)."""
    return F.when(~F.max(F.col(name).isNull()), F.sum(name)).alias(name)


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Merge count tables: rows of one (window, door_id) add up field by field.

    ``in_count`` and ``out_count`` become null when any part has them null.
    Rows of other doors or panes never combine.
    """
    parts = tables[0].select(*COUNT_COLUMNS)
    for t in tables[1:]:
        parts = parts.unionByName(t.select(*COUNT_COLUMNS))
    return parts.groupBy("window", "door_id").agg(
        F.sum("count").alias("count"), _sum_keeping_nulls("in_count"), _sum_keeping_nulls("out_count")
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Fold stored partial counts into one row per (window, door_id).

    Rows identical in every column are one partial written twice and count
    once. Both steps combine on the map side before they shuffle, so neither
    a partial written many times nor a pane and door with many partials
    concentrates its rows in one task.
    """
    return merge_counts(partials.dropDuplicates())


def update_counts(stored: DataFrame, new_events: DataFrame, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Add new events to a stored counts table (one row per window and door)."""
    return merge_counts(stored, door_counts(new_events, pane_ms))
