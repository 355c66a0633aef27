"""Patterns in the order of a door's events.

A door can hold a large share of all events, so its events aren't put in order in
one task. They are ordered within time ranges, and only what touches a range's
border is put together per door: two rows for each range at most, however many
events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.running import range_start

#: Length of the time ranges within which events are put in order.
RANGE_MS = 600_000
#: Passages in one direction that make a run worth reporting.
LEAST_EVENTS = 10


def one_way_runs(events: DataFrame, least: int = LEAST_EVENTS, range_ms: int = RANGE_MS) -> DataFrame:
    """Longest series of a door's consecutive events in one direction, of ``least`` events or more.

    Events are ordered by their exact time, entries before exits at equal times.
    Only an event in the other direction ends a run, however long the pause.
    """
    rows = events.select("door_id", "event_type", "event_time", range_start(F.unix_micros("event_time"), range_ms * 1000).alias("_range"))
    within = Window.partitionBy("door_id", "_range")
    in_order = within.orderBy("event_time", "event_type")
    turned = F.coalesce(F.lag("event_type").over(in_order) != F.col("event_type"), F.lit(False))
    numbered = rows.withColumn("_turned", turned.cast("int")).withColumn("_piece", F.sum("_turned").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = numbered.groupBy("door_id", "_range", "_piece").agg(
        F.min("event_type").alias("event_type"), F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("events")
    )
    pieces = pieces.withColumn("_last", F.max("_piece").over(within))
    at_border = (F.col("_piece") == 0) | (F.col("_piece") == F.col("_last"))
    # The first piece of a range goes on with the last one before it if they have the same direction.
    by_door = Window.partitionBy("door_id").orderBy("_range", "_piece")
    begins = (F.col("_piece") > 0) | F.coalesce(F.lag("event_type").over(by_door) != F.col("event_type"), F.lit(True))
    border = pieces.where(at_border).withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(by_door.rowsBetween(Window.unboundedPreceding, 0)))
    joined = border.groupBy("door_id", "_run").agg(
        F.min("event_type").alias("event_type"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("events").alias("events")
    )
    columns = ["door_id", "event_type", "start_time", "end_time", "events"]
    return pieces.where(~at_border).select(*columns).union(joined.select(*columns)).where(F.col("events") >= least)


def peak_spans(events: DataFrame, span_ms: int, range_ms: int = RANGE_MS, parts: int | None = None) -> DataFrame:
    """Per door the most events within any span of ``span_ms``, wherever it begins.

    Spans begin at the exact time of an event and exclude their end; the earliest of
    equally busy ones counts. A span's events are those before its end less
    those before its start, so each event is counted once for each range and not
    once for every span that holds it. Events at the start of a range also go to the
    ranges before it whose spans can reach them. With ``parts`` the ranges are dealt
    over so many tasks, which bounds what one of them holds.
    """
    span, length = span_ms * 1000, max(range_ms, span_ms) * 1000
    at = F.unix_micros("event_time")
    rows = events.select("door_id", at.alias("_at"), (F.col("event_type") == "in").cast("int").alias("_in"), (F.col("event_type") == "out").cast("int").alias("_out"), range_start(at, length).alias("_own"))
    reaches_back = F.col("_at") - F.col("_own") < span
    rows = rows.withColumn("_range", F.explode(F.when(reaches_back, F.array("_own", F.col("_own") - length)).otherwise(F.array("_own"))))
    if parts:
        rows = rows.repartition(parts, "door_id", "_range")
    # Equal times make one row, so a moment with many events weighs no more than any other.
    moments = rows.groupBy("door_id", "_range", "_own", "_at").agg(F.count(F.lit(1)).alias("_n"), F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
    earlier = Window.partitionBy("door_id", "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    before = F.struct(*[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_n", "_in", "_out")])
    counted = moments.withColumn("_before", before)
    event = F.struct("_at", "_n", "_in", "_out", F.lit(None).cast("long").alias("_start"), F.col("_before"))
    end = F.struct((F.col("_at") + span).alias("_at"), *[F.lit(0).cast("long").alias(c) for c in ("_n", "_in", "_out")], F.col("_at").alias("_start"), F.col("_before"))
    own = F.col("_own") == F.col("_range")
    points = counted.select("door_id", "_range", F.inline(F.when(own, F.array(event, end)).otherwise(F.array(event))))
    held = [(F.coalesce(F.sum(c).over(earlier), F.lit(0)) - F.col(f"_before.{c}")).alias(name) for c, name in (("_n", "count"), ("_in", "in_count"), ("_out", "out_count"))]
    spans = points.select("door_id", "_start", *held).where(F.col("_start").isNotNull())
    best = spans.groupBy("door_id").agg(F.max(F.struct("count", (-F.col("_start")).alias("_first"), "in_count", "out_count")).alias("best"))
    return best.select("door_id", F.timestamp_micros(-F.col("best._first")).alias("start_time"), "best.count", "best.in_count", "best.out_count")
