"""Late-event report: which events a watermarked count drops.

The counts follow an ascending watermark: when an event arrives, the
watermark is the largest event time that arrived before it, minus a delay.
An event whose pane ends at or before that watermark arrives after its pane
was closed and published, so the count drops it.

Events that arrive together, such as the rows of one micro-batch, see the same
watermark: that of all arrivals before them. The largest event time so far is
worked out range by range, so no task holds more than one range of arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators.running import fold_before, range_start
from footfall.sources import tables as T

#: Lengths of the ranges of arrivals within which maxima are folded, in rows.
ROW_RANGES = (1 << 18, 1 << 36)

LATE_COLUMNS = [
    "door_id",
    "event_type",
    "event_time",
    "pane_start_ms",
    "pane_end_ms",
    "watermark_ms",
    "late_by_ms",
]


def with_watermark(events: DataFrame, arrival: str, ranges: tuple[int, ...], delay_ms: int = 0) -> DataFrame:
    """``events`` with ``watermark_us``: the largest event time among earlier arrivals less the delay, null for the first.

    ``arrival`` is a long that rises with time; ``ranges`` are lengths in its unit.
    """
    seen = fold_before(events.withColumn("_at", F.unix_micros("event_time")), arrival, "_at", "_seen", ranges, "max")
    return seen.withColumn("watermark_us", F.col("_seen") - F.lit(delay_ms * 1000)).drop("_at", "_seen")


def late_events(events: DataFrame, arrival: str, ranges: tuple[int, ...] = ROW_RANGES, pane_ms: int = S.PANE_MS, delay_ms: int = 0) -> DataFrame:
    """Events whose pane had closed when they arrived, with the watermark then."""
    at, watermark = F.unix_micros("event_time"), F.col("watermark_us")
    seen = with_watermark(events, arrival, ranges, delay_ms).withColumn("_pane", range_start(at, pane_ms * 1000))
    late = seen.where(F.col("_pane") + pane_ms * 1000 <= watermark)
    return late.select(
        "door_id",
        "event_type",
        "event_time",
        F.unix_millis(F.timestamp_micros("_pane")).alias("pane_start_ms"),
        (F.unix_millis(F.timestamp_micros("_pane")) + pane_ms).alias("pane_end_ms"),
        F.unix_millis(F.timestamp_micros(watermark)).alias("watermark_ms"),
        ((watermark - at) / 1000).cast("bigint").alias("late_by_ms"),
    )


def stream_late_events(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, delay_ms: int = 0) -> DataFrame:
    """Late events of the door events archive, which holds them in the order of their arrival."""
    events = T.read_in_order(spark, tables_dir, T.DOOR_EVENTS, "_arrival")
    return late_events(events, "_arrival", pane_ms=pane_ms, delay_ms=delay_ms)
