"""Seeded synthetic door events, for load tests of the jobs.

Every field is a hash of (seed, field name, row id), so the data does not
depend on how Spark partitions the rows: the same seed always gives the same
events. Doors are uniform in ``1..doors``, directions are in or out with equal
odds, and event ``i`` happens at ``start_ms + i * interval_ms`` plus a jitter
of 0 to 99 ms: by default one event per second, like a single sensor feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas as S

# Door count and time jitter of the generated feed.
DOORS = 200
JITTER_MS = 100


def _draw(seed: int, name: str, row_id: Column, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(name), row_id), F.lit(int(modulus)))


def events_from_ids(
    ids: DataFrame, seed: int, start_ms: int, interval_ms: int = 1000, doors: int = DOORS, id_col: str = "id"
) -> DataFrame:
    """Door events for a column of row ids (``spark.range`` or a rate stream)."""
    i = F.col(id_col)
    jitter = _draw(seed, "jitter", i, JITTER_MS)
    return ids.select(
        (_draw(seed, "door", i, doors) + 1).cast("int").alias("door_id"),
        F.when(_draw(seed, "type", i, 2) == 0, F.lit(S.IN)).otherwise(F.lit(S.OUT)).alias("event_type"),
        F.timestamp_millis(F.lit(int(start_ms)) + i * F.lit(int(interval_ms)) + jitter).alias("event_time"),
    )


def synthetic_events(
    spark: SparkSession, rows: int, seed: int = 42, start_ms: int = 1_709_510_400_000, interval_ms: int = 1000
) -> DataFrame:
    """``rows`` synthetic events as a batch table, generated in parallel."""
    return events_from_ids(spark.range(int(rows)), seed, start_ms, interval_ms)


def synthetic_event_stream(
    spark: SparkSession, rows_per_batch: int, seed: int = 42, start_ms: int = 1_709_510_400_000, interval_ms: int = 1000
) -> DataFrame:
    """An endless stream of synthetic events, ``rows_per_batch`` per micro-batch."""
    ids = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch)).load()
    return events_from_ids(ids, seed, start_ms, interval_ms, id_col="value")
