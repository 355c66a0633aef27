"""Batch jobs over the stored tables, one function per report.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs whose purpose is to write a table (statistics, quarantine,
updated counts, published messages) write it under a fresh run folder in the
shared checkpoint root and return what was written, read back.

Window lengths are parameters with the job's defaults: a 10 s pane and a 60 s
horizon sliding by one pane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.functions import wire
from footfall.operators import counts as C
from footfall.operators import records as R
from footfall.operators import runs
from footfall.operators import stat_records as SR
from footfall.operators import winners as W
from footfall.plans.workspace import new_run_dir
from footfall.sources import tables as T
from footfall.sources import topic

# Partitions of a topic folder written by the publishing jobs.
TOPIC_PARTITIONS = 8


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.DOOR_EVENTS).select("door_id", "event_type", "event_time")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.spread(T.read_table(spark, tables_dir, T.DOOR_RECORDS))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- door events archive -------------------------------------------------


def door_counts(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Events per door and pane: all passages, entries and exits."""
    return C.door_counts(_events(spark, tables_dir), pane_ms)


def window_totals(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Total passages per pane over all doors."""
    return C.window_totals(_events(spark, tables_dir), pane_ms)


def _panes(spark: SparkSession, tables_dir: str, pane_ms: int) -> DataFrame:
    return W.pane_stats(C.door_counts(_events(spark, tables_dir), pane_ms), pane_ms)


def door_most_used(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per pane, the door with the most passages."""
    return W.door_stat(_panes(spark, tables_dir, pane_ms), S.DOOR_MOST_USED)


def door_less_used(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per pane, the active door with the fewest passages."""
    return W.door_stat(_panes(spark, tables_dir, pane_ms), S.DOOR_LESS_USED)


def door_max_ins(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per pane, the door with the most entries."""
    return W.door_stat(_panes(spark, tables_dir, pane_ms), S.DOOR_MAX_INS)


def door_max_outs(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per pane, the door with the most exits."""
    return W.door_stat(_panes(spark, tables_dir, pane_ms), S.DOOR_MAX_OUTS)


def _horizons(spark: SparkSession, tables_dir: str, pane_ms: int, horizon_ms: int) -> DataFrame:
    return W.horizon_stats(_panes(spark, tables_dir, pane_ms), pane_ms, horizon_ms)


def less_busy_window(
    spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS
) -> DataFrame:
    """Per sliding horizon, the quietest non-empty pane and its total."""
    return W.period_stat(_horizons(spark, tables_dir, pane_ms, horizon_ms), S.LESS_BUSY_WINDOW)


def busiest_window(
    spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS
) -> DataFrame:
    """Per sliding horizon, the busiest pane and its total."""
    return W.period_stat(_horizons(spark, tables_dir, pane_ms, horizon_ms), S.BUSIEST_WINDOW)


def all_stats(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS) -> DataFrame:
    """The six statistics of the events archive, labelled, in one table."""
    return W.stats_feed(C.door_counts(_events(spark, tables_dir), pane_ms), pane_ms, horizon_ms)


def pane_summary(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per pane, the total and the four winning doors side by side."""
    return W.pane_summary(_panes(spark, tables_dir, pane_ms))


def horizon_summary(
    spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS
) -> DataFrame:
    """Per horizon, the quietest and the busiest pane with their totals."""
    return W.horizon_summary(_horizons(spark, tables_dir, pane_ms, horizon_ms))


def occupancy_over_time(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per pane with events its entries and exits, and how many people are inside at its end."""
    return C.occupancy(_events(spark, tables_dir), pane_ms)


def door_one_way_runs(spark: SparkSession, tables_dir: str, least: int = runs.LEAST_EVENTS) -> DataFrame:
    """Unbroken runs of at least ``least`` passages of a door in one direction."""
    return runs.one_way_runs(_events(spark, tables_dir), least)


def door_peak_minute(spark: SparkSession, tables_dir: str, span_ms: int = S.HORIZON_MS) -> DataFrame:
    """Per door the most passages within any minute, wherever that minute begins."""
    events = _events(spark, tables_dir)
    return runs.peak_spans(events, span_ms, parts=T.parts_of(events))


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Door events as message key and compact JSON value."""
    ev = _events(spark, tables_dir)
    return ev.select(
        wire.event_key(F.col("door_id")).alias("key"),
        wire.event_value(F.col("door_id"), F.col("event_type"), F.col("event_time")).alias("value"),
    )


def _encoded_stats(stats: DataFrame) -> DataFrame:
    return stats.select("stat", "window_start_ms", "window_end_ms", F.col("stat").alias("key"), wire.stat_value().alias("value"))


def encode_door_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four door statistics as keyed JSON messages."""
    stats = all_stats(spark, tables_dir).where(F.col("stat").isin(*S.DOOR_STATS))
    return _encoded_stats(stats)


def encode_period_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two period statistics as keyed JSON messages."""
    stats = all_stats(spark, tables_dir).where(F.col("stat").isin(*S.PERIOD_STATS))
    return _encoded_stats(stats)


def door_events_publish(spark: SparkSession, tables_dir: str, topic_name: str = S.DEFAULT_EVENTS_TOPIC) -> DataFrame:
    """Publish the events archive to a door-topic folder; return key and value.

    Each door's events keep their input order: a row's number in the archive,
    over all its files, becomes the offset.
    """
    ev = T.read_in_order(spark, tables_dir, T.DOOR_EVENTS, "_order")
    messages = topic.as_messages(
        ev,
        wire.event_key(F.col("door_id")),
        wire.event_value(F.col("door_id"), F.col("event_type"), F.col("event_time")),
        topic_name,
        "_order",
    )
    path = f"{new_run_dir(spark, 'door_events_publish')}/{topic_name}"
    topic.write_topic_folder(messages, path, TOPIC_PARTITIONS, order_col="_order")
    return topic.read_topic_folder(spark, path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def event_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write events to the event sink, read the records back and parse them."""
    ev = _events(spark, tables_dir)
    messages = topic.as_messages(
        ev,
        wire.event_key(F.col("door_id")),
        wire.event_value(F.col("door_id"), F.col("event_type"), F.col("event_time")),
        S.DEFAULT_EVENTS_TOPIC,
    )
    path = f"{new_run_dir(spark, 'event_sink_roundtrip')}/{S.DEFAULT_EVENTS_TOPIC}"
    topic.write_topic_folder(messages, path, TOPIC_PARTITIONS)
    return R.valid_events(topic.read_topic_folder(spark, path)).select("door_id", "event_type", "event_time")


def stats_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statistics to the stats sink, read them back and decode them."""
    stats = all_stats(spark, tables_dir)
    messages = topic.as_messages(stats, F.col("stat"), wire.stat_value(), S.DEFAULT_STATS_TOPIC)
    path = f"{new_run_dir(spark, 'stats_sink_roundtrip')}/{S.DEFAULT_STATS_TOPIC}"
    topic.write_topic_folder(messages, path, TOPIC_PARTITIONS)
    feed = SR.stat_feed(topic.read_topic_folder(spark, path))
    is_door = F.col("stat").isin(*S.DOOR_STATS)
    return feed.select(
        "stat",
        "door_id",
        F.when(is_door, F.col("count")).alias("count"),
        "in_count",
        "out_count",
        "period_start_ms",
        "period_end_ms",
        F.when(~is_door, F.col("count")).alias("period_count"),
    )


# --- raw door topic ------------------------------------------------------


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the door topic as a typed event or a rejection reason."""
    return R.parse_events(_records(spark, tables_dir))


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of the door topic's valid records."""
    return R.valid_events(_records(spark, tables_dir))


def invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected door records with the reason to a quarantine table."""
    path = f"{new_run_dir(spark, 'invalid_records')}/quarantine"
    return _write_and_read(R.invalid_records(_records(spark, tables_dir)), path)


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record bytes as text, and whether each value is well-formed JSON."""
    # Deduplication shuffles the records before they are decoded, which already
    # spreads the decoding over all tasks.
    records = T.read_table(spark, tables_dir, T.DOOR_RECORDS)
    return R.decode_records(records, T.parts_of(records))


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record id; replayed fetches removed, producer retries kept."""
    records = T.read_table(spark, tables_dir, T.DOOR_RECORDS)
    return R.dedupe_records(records, T.parts_of(records))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation figures per topic partition."""
    return R.ingest_quality_report(_records(spark, tables_dir))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rejected records per reason."""
    return R.reject_reasons(_records(spark, tables_dir))


def door_counts_from_records(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per-door pane counts straight from the raw door topic."""
    return C.door_counts(R.valid_events(_records(spark, tables_dir)), pane_ms)


def stats_from_records(
    spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS
) -> DataFrame:
    """The six statistics over every valid event of the raw door topic."""
    return W.stats_feed(C.door_counts(R.valid_events(_records(spark, tables_dir)), pane_ms), pane_ms, horizon_ms)


def door_stats_batch(
    spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS
) -> DataFrame:
    """Backfill: write the six statistics of the whole door topic to a table."""
    path = f"{new_run_dir(spark, 'door_stats_batch')}/stats"
    return _write_and_read(stats_from_records(spark, tables_dir, pane_ms, horizon_ms), path)


def door_stats_publish(spark: SparkSession, tables_dir: str, topic_name: str = S.DEFAULT_STATS_TOPIC) -> DataFrame:
    """Publish the door topic's statistics as keyed JSON to a stats-topic folder."""
    stats = stats_from_records(spark, tables_dir)
    messages = topic.as_messages(stats, F.col("stat"), wire.stat_value(), topic_name, "stat", "window_start_ms", "window_end_ms")
    path = f"{new_run_dir(spark, 'door_stats_publish')}/{topic_name}"
    topic.write_topic_folder(messages, path, TOPIC_PARTITIONS)
    return spark.read.parquet(path).select(
        "stat", "window_start_ms", "window_end_ms", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# --- stored partial counts -------------------------------------------------


def _partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.PARTIAL_COUNTS)


def door_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partial counts folded into one row per pane and door."""
    return C.merge_partials(_partials(spark, tables_dir))


def door_counts_update(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Add the events archive to the stored counts and write the updated table."""
    updated = C.update_counts(C.merge_partials(_partials(spark, tables_dir)), _events(spark, tables_dir), pane_ms)
    path = f"{new_run_dir(spark, 'door_counts_update')}/door_counts"
    return _write_and_read(updated, path)


def stats_from_stored_counts(
    spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS
) -> DataFrame:
    """The six statistics recomputed from the stored per-door counts."""
    return W.stats_feed(C.merge_partials(_partials(spark, tables_dir)), pane_ms, horizon_ms)


# --- statistics topic --------------------------------------------------------


def invalid_stat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected statistics-topic records with the reason to a quarantine table."""
    path = f"{new_run_dir(spark, 'invalid_stat_records')}/quarantine"
    return _write_and_read(SR.invalid_stat_records(T.spread(T.read_table(spark, tables_dir, T.STAT_RECORDS))), path)


def published_stats_audit(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Each published period statistic beside the pane's true total, counted from the raw door topic.

    The topics meet on pane totals: one row for each pane, never one for each event.
    ``actual_count`` is 0 for a pane without events and null for a period that isn't a pane.
    """
    messages = SR.stat_feed(T.spread(T.read_table(spark, tables_dir, T.STAT_RECORDS)), "topic").where(F.col("stat").isin(*S.PERIOD_STATS))
    totals = C.window_totals(R.valid_events(_records(spark, tables_dir)), pane_ms).select("period_start_ms", F.col("count").alias("total"))
    start, end = F.col("period_start_ms"), F.col("period_end_ms")
    # Bounds are compared apart, as their difference can pass the range of a long.
    is_pane = (F.pmod(start, F.lit(pane_ms)) == 0) & start.between(S.MIN_EVENT_MS - pane_ms, S.MAX_EVENT_MS) & end.between(S.MIN_EVENT_MS, S.MAX_EVENT_MS + pane_ms)
    is_pane = F.when(is_pane, end - start == pane_ms).otherwise(False)
    return messages.join(totals, "period_start_ms", "left").select(
        "topic", "partition", "offset", "stat", "period_start_ms", "period_end_ms",
        F.col("count").alias("published_count"),
        F.when(is_pane, F.coalesce("total", F.lit(0))).cast("bigint").alias("actual_count"),
    )
