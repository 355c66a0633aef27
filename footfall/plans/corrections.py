"""Corrections of published statistics after late events.

A stream publishes each window once and drops events that arrive after their pane
was closed. Here the windows it has published are computed again from all events.
Both sides start from one table of counts per pane and door, which says how many
events the stream had and how many there are, so events are read and shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import counts as C
from footfall.operators import winners as W
from footfall.plans.workspace import new_run_dir
from footfall.sources import tables as T
from footfall.streaming import late

#: Lengths of the ranges of arrival times within which the watermark is followed, in ms.
ARRIVAL_RANGES_MS = (60_000, 86_400_000)

_KEY = ["stat", "window_start_ms", "window_end_ms"]
_COUNTS = ("count", "in_count", "out_count")


def _counts_on_both_sides(events: DataFrame, pane_ms: int, delay_ms: int) -> DataFrame:
    """Counts per pane and door of all events, and of those in time with the prefix ``timely_``."""
    seen = late.with_watermark(events.withColumn("_arrived", F.unix_millis("arrived_at")), "_arrived", ARRIVAL_RANGES_MS, delay_ms)
    start = C.pane_start_us(F.col("event_time"), pane_ms)
    timely = F.coalesce(start + pane_ms * 1000 > F.col("watermark_us"), F.lit(True))
    directions = {"count": F.lit(True), "in_count": F.col("event_type") == S.IN, "out_count": F.col("event_type") == S.OUT}
    rows = seen.select(start.alias("_ps"), "door_id", *[x.alias(c) for c, x in directions.items()], *[(x & timely).alias(f"timely_{c}") for c, x in directions.items()])
    counts = rows.groupBy("_ps", "door_id").agg(*[F.count_if(F.col(c)).alias(c) for c in rows.columns[2:]])
    return counts.select(C.window_from_start(F.col("_ps"), pane_ms), *counts.columns[1:])


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def corrections(published: DataFrame, true: DataFrame) -> DataFrame:
    """Rows of ``true`` that ``published`` lacks or has with other values."""
    return true.join(published, _same(true, published, S.STAT_COLUMNS), "left_anti")


def corrected(published: DataFrame, changes: DataFrame) -> DataFrame:
    """``published`` with ``changes`` in place of its rows of equal statistic and window, and with all new ones."""
    return published.join(changes, _same(published, changes, _KEY), "left_anti").unionByName(changes)


def door_stats_corrections(
    spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS, delay_ms: int = 0
) -> DataFrame:
    """Write what a stream published of the arriving events, and the table as corrected; return the corrections."""
    run = new_run_dir(spark, "door_stats_corrections")
    events = T.read_table(spark, tables_dir, T.DOOR_ARRIVALS)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    counts = stored(_counts_on_both_sides(events, pane_ms, delay_ms), "counts")
    last_ms = events.agg(F.max(F.unix_millis("event_time"))).first()[0]
    closed = F.col("window_end_ms") <= F.lit(last_ms) - delay_ms
    timely = counts.where("timely_count > 0").select("window", "door_id", *[F.col(f"timely_{c}").alias(c) for c in _COUNTS])
    published = stored(W.stats_feed(timely, pane_ms, horizon_ms).where(closed), "published")
    changes = stored(corrections(published, W.stats_feed(counts, pane_ms, horizon_ms).where(closed)), "corrections")
    stored(corrected(published, changes), "corrected")
    return changes
