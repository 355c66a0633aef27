"""Structured Streaming jobs.

The continuous job reads the raw door topic, parses records, assigns event
time from the payload with a watermark, and runs chained aggregations in
append mode: the distinct records of each pane, counts per (pane, door), then
the pane and horizon levels of ``operators.winners``. Each pane and horizon is
published once, when the watermark closes it, and never revised.

The watermark is the latest valid event time seen minus a delay (default
0 s: a pane closes once an event at or after its end arrives). Spark filters
late rows with the previous micro-batch's watermark, so an event that arrives
in the batch right after its pane closed may still count.

Spark's watermark begins at 1970 and would drop what is older, so streams run on a
clock that is ahead by a whole number of horizons and turn results back at the end.

Exactly-once output comes from the checkpoint plus an idempotent sink: the
Parquet folder sink commits each batch once, and ``foreachBatch`` writers
below skip record ids that are already stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas as S
from footfall.functions import wire
from footfall.operators import counts as C
from footfall.operators import records as R
from footfall.operators import stat_records as SR
from footfall.operators import winners as W
from footfall.operators.running import range_start
from footfall.plans.workspace import new_run_dir
from footfall.sources import tables as T
from footfall.sources import topic
from footfall.streaming.counts_table import add_counts, read_counts

#: Offsets of a topic partition whose events share a row of state while their pane is open.
OFFSET_RANGE = 1 << 20


@dataclass(frozen=True)
class Windows:
    """Window settings of the statistics job."""

    pane_ms: int = S.PANE_MS
    horizon_ms: int = S.HORIZON_MS
    delay: str = "0 seconds"

    def check(self) -> None:
        S.check_windows(self.pane_ms, self.horizon_ms)

    @property
    def ahead_ms(self) -> int:
        """How far the clock of a stream is ahead: whole horizons, so that no valid time lies before 1970."""
        return -(S.MIN_EVENT_MS // self.horizon_ms) * self.horizon_ms


def _moved(time: F.Column, ms: int) -> F.Column:
    return F.timestamp_micros(F.unix_micros(time) + F.lit(ms * 1000))


def with_event_time(events: DataFrame, windows: Windows) -> DataFrame:
    """A stream whose ``event_time`` is ahead by ``windows.ahead_ms``, with its watermark."""
    return events.withColumn("event_time", _moved(F.col("event_time"), windows.ahead_ms)).withWatermark("event_time", windows.delay)


def turned_back(results: DataFrame, windows: Windows) -> DataFrame:
    """Results of ``with_event_time`` with their windows and bounds in real time."""

    def real(name: str) -> F.Column:
        if name == "window":
            return F.struct(*[_moved(F.col(f"window.{side}"), -windows.ahead_ms).alias(side) for side in ("start", "end")])
        return F.col(name) - F.lit(windows.ahead_ms) if name.endswith(("_start_ms", "_end_ms")) else F.col(name)

    return results.select(*[real(c).alias(c) for c in results.columns])


def counts_from_record_stream(records: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Per-door pane counts of a raw record stream, each record counted once, on the clock of ``with_event_time``.

    Deduplication is itself a windowed aggregation: copies of a record fall in the
    same pane, Spark drops its state when the pane closes, and a copy that arrives
    after that is late like any other event of a closed pane. So state holds only
    the records of open panes, however long the topic runs, and the late rule is
    the same at both levels.

    State has one row for each pane and range of ``OFFSET_RANGE`` offsets, with the
    set of the range's events as numbers: a row for each record would take some
    twenty times the memory. The range bounds the set, however busy the pane.
    """
    windows.check()
    parsed = with_event_time(R.parse_values(records).where(F.col("error").isNull()), windows)
    within = F.coalesce(F.pmod("offset", F.lit(OFFSET_RANGE)), F.lit(0))
    # Door, place in the range and direction, in 32, 20 and 1 bits.
    event = (F.col("door_id").cast("long") * OFFSET_RANGE + within) * 2 + (F.col("event_type") == S.IN).cast("int")
    once = parsed.groupBy(
        C.pane_of("event_time", windows.pane_ms), "topic", "partition", range_start(F.col("offset"), OFFSET_RANGE).alias("_range")
    ).agg(F.collect_set(event).alias("_events"))
    events = once.select("window", F.explode("_events").alias("_event")).select(
        "window", F.shiftright("_event", 21).cast("int").alias("door_id"), (F.col("_event").bitwiseAND(1) == 1).alias("_in")
    )
    return events.groupBy(F.window("window", S.duration(windows.pane_ms)).alias("window"), "door_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("_in")).alias("in_count"),
        F.count_if(~F.col("_in")).alias("out_count"),
    )


def door_stats_rows(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """All six statistics of an event stream (or table), labelled."""
    windows.check()
    return W.stats_feed(C.door_counts(events, windows.pane_ms), windows.pane_ms, windows.horizon_ms)


def door_stats_of_records(records: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """All six statistics of a raw record stream, labelled."""
    return turned_back(W.stats_feed(counts_from_record_stream(records, windows), windows.pane_ms, windows.horizon_ms), windows)


def door_stat_rows(panes: DataFrame) -> DataFrame:
    """The four door statistics of ``pane_stats`` output as labelled rows."""
    start = F.unix_millis(F.col("window.start"))
    end = F.unix_millis(F.col("window.end"))
    structs = [W.door_stat_struct(s, start, end, F.col(s)) for s in S.DOOR_STATS]
    return panes.select(F.inline(F.array(*structs)))


def period_stat_rows(horizons: DataFrame) -> DataFrame:
    """The two period statistics of ``horizon_stats`` output as labelled rows."""
    start = F.unix_millis(F.col("window.start"))
    end = F.unix_millis(F.col("window.end"))
    structs = [W.period_stat_struct(s, start, end, F.col(s)) for s in S.PERIOD_STATS]
    return horizons.select(F.inline(F.array(*structs)))


def stats_messages(stats: DataFrame, stats_topic: str) -> DataFrame:
    """Statistic rows as keyed JSON messages, typed columns kept alongside."""
    return stats.select(
        F.col("stat").cast("binary").alias("key"),
        wire.stat_value().cast("binary").alias("value"),
        F.lit(stats_topic).alias("topic"),
        *S.STAT_COLUMNS,
    )


def start_door_stats_to_folder(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    windows: Windows = Windows(),
    stats_topic: str = S.DEFAULT_STATS_TOPIC,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the statistics job with a Parquet folder as the stats topic."""
    windows.check()
    return publish_to_folder(stats_messages(door_stats_of_records(records, windows), stats_topic), out_dir, checkpoint_dir, available_now)


def publish_to_folder(messages: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write a stream of messages to a Parquet folder, each micro-batch whole or not at all."""
    writer = (
        messages.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_door_stats_to_kafka(
    spark: SparkSession,
    checkpoint_dir: str,
    brokers: str = S.DEFAULT_BROKERS,
    group: str = S.DEFAULT_GROUP,
    events_topic: str = S.DEFAULT_EVENTS_TOPIC,
    stats_topic: str = S.DEFAULT_STATS_TOPIC,
    windows: Windows = Windows(),
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> StreamingQuery:
    """The continuous job against Kafka: door topic in, stats topic out.

    A restart with the same ``checkpoint_dir`` goes on where the job stopped; a
    new one begins at ``starting_offsets``.
    """
    windows.check()
    records = topic.read_kafka_stream(spark, brokers, events_topic, group, max_offsets_per_trigger, starting_offsets)
    stats = door_stats_of_records(records, windows)
    return (
        stats_messages(stats, stats_topic)
        .select("key", "value")
        .writeStream.format("kafka")
        .options(**topic.kafka_sink_options(brokers, stats_topic))
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .start()
    )


def _finish(query: StreamingQuery) -> None:
    """Wait for a run-to-completion query, then release its checkpoint."""
    query.awaitTermination()
    query.stop()


def _run_to_folder(df: DataFrame, run_dir: str, mode: str = "append") -> DataFrame:
    out = f"{run_dir}/out"
    q = (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    _finish(q)
    return df.sparkSession.read.parquet(out)


# --- jobs over the stored tables, read as streams --------------------------------


def _record_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return T.read_table_stream(spark, tables_dir, name)


def ingest_event_stream(records: DataFrame) -> DataFrame:
    """Typed valid events of a record stream, one per record id across micro-batches.

    Every record id ever seen stays in state, so a replay is recognised however
    late it comes and no event is dropped. Where that grows too large, land the
    events in a table instead (``land_events``), which looks ids up there.
    """
    parsed = R.parse_values(records, "timestamp").where(F.col("error").isNull())
    return parsed.dropDuplicates(S.RECORD_ID).select(*R.VALID_COLUMNS)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw door topic into typed valid events (one per record id)."""
    records = _record_stream(spark, tables_dir, T.DOOR_RECORDS)
    events = ingest_event_stream(records)
    return _run_to_folder(events, new_run_dir(spark, "stream_ingest"))


def door_stats_stream(spark: SparkSession, tables_dir: str, windows: Windows = Windows()) -> DataFrame:
    """Run the continuous job over the door topic folder; return what it published."""
    run = new_run_dir(spark, "door_stats_stream")
    records = _record_stream(spark, tables_dir, T.DOOR_RECORDS)
    q = start_door_stats_to_folder(records, f"{run}/{S.DEFAULT_STATS_TOPIC}", f"{run}/checkpoint", windows)
    _finish(q)
    return spark.read.parquet(f"{run}/{S.DEFAULT_STATS_TOPIC}").select(*S.STAT_COLUMNS)


def start_positions(spark: SparkSession, topic_dir: str, committed: Mapping[int, int], folder: str) -> dict[int, int]:
    """Where a job that takes over a topic folder begins in each topic partition.

    That is a consumer group's ``committed`` offset, else the partition's end at the
    first start. Positions are kept in ``folder`` and found there by a restart,
    which must not move them to the topic's new end. Partitions that are
    added to the topic later have none and are read whole.
    """
    if not _table_exists(spark, folder):
        start = {p: committed.get(p, end) for p, end in topic.end_offsets(spark.read.parquet(topic_dir)).items()}
        spark.createDataFrame(list(start.items()), "partition int, offset long").coalesce(1).write.mode("append").parquet(folder)
    return {r["partition"]: r["offset"] for r in spark.read.parquet(folder).collect()}


def door_stats_takeover(spark: SparkSession, tables_dir: str, committed: Mapping[int, int], windows: Windows = Windows()) -> DataFrame:
    """Take over from another statistics job at its consumer group's committed offsets; return what was published."""
    run = new_run_dir(spark, "door_stats_takeover")
    start = start_positions(spark, T.table_path(tables_dir, T.DOOR_RECORDS), committed, f"{run}/start")
    records = topic.from_offsets(_record_stream(spark, tables_dir, T.DOOR_RECORDS), start)
    _finish(start_door_stats_to_folder(records, f"{run}/{S.DEFAULT_STATS_TOPIC}", f"{run}/checkpoint", windows))
    return spark.read.schema(S.STAT_SCHEMA).parquet(f"{run}/{S.DEFAULT_STATS_TOPIC}")


def _event_stream(spark: SparkSession, tables_dir: str, windows: Windows) -> DataFrame:
    return with_event_time(T.read_table_stream(spark, tables_dir, T.DOOR_EVENTS), windows)


def stream_door_counts(spark: SparkSession, tables_dir: str, windows: Windows = Windows()) -> DataFrame:
    """Per-door pane counts, each pane emitted once when the watermark closes it."""
    counts = C.door_counts(_event_stream(spark, tables_dir, windows), windows.pane_ms)
    return _run_to_folder(turned_back(counts, windows), new_run_dir(spark, "stream_door_counts"))


def stream_window_totals(spark: SparkSession, tables_dir: str, windows: Windows = Windows()) -> DataFrame:
    """Pane totals over all doors, emitted when each pane closes."""
    totals = C.window_totals(_event_stream(spark, tables_dir, windows), windows.pane_ms)
    return _run_to_folder(turned_back(totals, windows), new_run_dir(spark, "stream_window_totals"))


def stream_door_stats(spark: SparkSession, tables_dir: str, windows: Windows = Windows()) -> DataFrame:
    """The four door statistics of each closed pane."""
    panes = W.pane_stats(C.door_counts(_event_stream(spark, tables_dir, windows), windows.pane_ms), windows.pane_ms)
    return _run_to_folder(turned_back(door_stat_rows(panes), windows), new_run_dir(spark, "stream_door_stats"))


def stream_period_stats(spark: SparkSession, tables_dir: str, windows: Windows = Windows()) -> DataFrame:
    """The quietest and busiest pane of each closed horizon."""
    panes = W.pane_stats(C.door_counts(_event_stream(spark, tables_dir, windows), windows.pane_ms), windows.pane_ms)
    horizons = W.horizon_stats(panes, windows.pane_ms, windows.horizon_ms)
    return _run_to_folder(turned_back(period_stat_rows(horizons), windows), new_run_dir(spark, "stream_period_stats"))


# --- idempotent table writers for foreachBatch ---------------------------------------


def append_new_records(batch: DataFrame, table_dir: str, first_batch: bool) -> None:
    """Append rows whose record id is not yet stored in a table partitioned by topic partition.

    Only the stored rows of the batch's topic partitions and offset ranges are
    read back: the ranges (one row per topic partition in the batch, so their
    number is bounded by the topic's partition count) become a literal filter
    that prunes partition folders and skips row groups by their offset
    min/max. The cost follows the batch, not the table, and replaying a batch
    after a failure adds nothing twice.
    """
    rows = batch.dropDuplicates(S.RECORD_ID)
    if not first_batch:
        ranges = rows.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
        if not ranges:
            return
        in_batch = reduce(
            lambda a, b: a | b,
            [
                (F.col("topic") == r.topic) & (F.col("partition") == r.partition) & F.col("offset").between(r.lo, r.hi)
                for r in ranges
            ],
        )
        stored = batch.sparkSession.read.parquet(table_dir).where(in_batch).select(*S.RECORD_ID)
        rows = rows.join(stored, S.RECORD_ID, "left_anti")
    # Each topic partition goes to few tasks, and to more than one if it is large.
    rows.hint("rebalance", "topic", "partition").write.mode("append").partitionBy("topic", "partition").parquet(table_dir)


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``; any other failure to read it is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _read_or_empty(like: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``like``; no rows if none was ever written."""
    spark = like.sparkSession
    return spark.read.parquet(path).select(*like.columns) if _table_exists(spark, path) else spark.createDataFrame([], like.schema)


def _with_payload_of_rejected(parsed: DataFrame) -> DataFrame:
    """Parsed records that carry their raw key and value only where they are needed, in the quarantine."""
    return parsed.withColumns({c: F.when(F.col("error").isNotNull(), F.col(c)) for c in ("key", "value")})


def _landed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select(*R.VALID_COLUMNS, F.col("timestamp").alias("published_at"))


def land_events(records: DataFrame, events_dir: str, quarantine_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Land valid events keyed by record id, and quarantine invalid records."""
    parsed = _with_payload_of_rejected(R.parse_values(records, "key", "value", "timestamp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Both outputs read the parsed batch; keep it for the batch's duration.
        batch.persist()
        good = _landed(batch)
        bad = batch.where(F.col("error").isNotNull()).select(*S.RECORD_ID, "key", "value", "timestamp", "error")
        append_new_records(good, events_dir, not _table_exists(spark, events_dir))
        append_new_records(bad, quarantine_dir, not _table_exists(spark, quarantine_dir))
        batch.unpersist()

    return (
        parsed.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def events_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the door topic into an events table keyed by record id."""
    run = new_run_dir(spark, "events_landing")
    records = _record_stream(spark, tables_dir, T.DOOR_RECORDS)
    _finish(land_events(records, f"{run}/events", f"{run}/quarantine", f"{run}/checkpoint"))
    like = _landed(R.parse_values(spark.createDataFrame([], S.RECORD_SCHEMA), "timestamp"))
    return _read_or_empty(like, f"{run}/events")


def replay_quarantine(spark: SparkSession, events_dir: str, quarantine_dir: str, out_dir: str) -> None:
    """Recover quarantined records whose direction is only misspelt in case, width or outer white space.

    Their events are added to the events table, each once even if the replay is
    repeated. ``out_dir``, a new folder, gets them as ``recovered``, and all other
    records with their reason as ``quarantine``, to be used in place of the old one.
    """
    held = spark.read.parquet(quarantine_dir)
    misspelt = held.where(F.col("error") == R.BAD_EVENT_TYPE)
    parsed = R.parse_values(misspelt, "timestamp", mend_direction=R.tidied).where(F.col("error").isNull())
    _landed(parsed).write.parquet(f"{out_dir}/recovered")
    recovered = spark.read.parquet(f"{out_dir}/recovered")
    append_new_records(recovered, events_dir, not _table_exists(spark, events_dir))
    held.join(recovered.select(*S.RECORD_ID), S.RECORD_ID, "left_anti").write.parquet(f"{out_dir}/quarantine")


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the door topic, replay its quarantine, and return the recovered events."""
    run = new_run_dir(spark, "quarantine_replay")
    events, quarantine = f"{run}/events", f"{run}/quarantine"
    _finish(land_events(_record_stream(spark, tables_dir, T.DOOR_RECORDS), events, quarantine, f"{run}/checkpoint"))
    if _table_exists(spark, quarantine):
        replay_quarantine(spark, events, quarantine, f"{run}/replay")
    return _read_or_empty(_landed(R.parse_values(spark.createDataFrame([], S.RECORD_SCHEMA), "timestamp")), f"{run}/replay/recovered")


def _fed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select(
        *S.RECORD_ID,
        *[F.col("timestamp").alias(c) if c == "published_at" else F.col(c) for c in SR.FEED_COLUMNS if c not in ("partition", "offset")],
    )


def ingest_stat_feed(records: DataFrame, feed_dir: str, quarantine_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Decode a statistics-topic stream into a typed table plus a quarantine."""
    parsed = _with_payload_of_rejected(SR.parse_stat_values(records, "key", "value", "timestamp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        good = _fed(batch)
        bad = batch.where(F.col("error").isNotNull()).select(*S.RECORD_ID, "key", "value", "timestamp", "error")
        append_new_records(good, feed_dir, not _table_exists(spark, feed_dir))
        append_new_records(bad, quarantine_dir, not _table_exists(spark, quarantine_dir))
        batch.unpersist()

    return (
        parsed.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stats_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the statistics topic into a typed statistics table."""
    run = new_run_dir(spark, "stats_feed_ingest")
    records = _record_stream(spark, tables_dir, T.STAT_RECORDS)
    _finish(ingest_stat_feed(records, f"{run}/feed", f"{run}/quarantine", f"{run}/checkpoint"))
    like = _fed(SR.parse_stat_values(spark.createDataFrame([], S.RECORD_SCHEMA), "timestamp"))
    return _read_or_empty(like.select(*SR.FEED_COLUMNS), f"{run}/feed")


# --- counts table kept current by a stream ----------------------------------------------


def upsert_counts(events: DataFrame, table: str, checkpoint_dir: str, pane_ms: int = S.PANE_MS) -> StreamingQuery:
    """Add each micro-batch's counts per pane and door to a stored counts table.

    Batches are known by the query's own id, which lives in its checkpoint: a batch
    that is replayed after a failure isn't added twice, and the first batches of a
    new checkpoint are new, also at a path that an earlier one had.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_counts(C.door_counts(batch, pane_ms), table, query_id, batch_id)

    return (
        events.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def door_counts_upsert_stream(spark: SparkSession, tables_dir: str, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Keep a stored counts table current from a stream of new door events."""
    run = new_run_dir(spark, "door_counts_upsert_stream")
    table = f"{run}/door_counts"
    add_counts(C.merge_partials(T.read_table(spark, tables_dir, T.PARTIAL_COUNTS)), table, "stored", 0)
    events = T.read_table_stream(spark, tables_dir, T.DOOR_EVENTS)
    _finish(upsert_counts(events, table, f"{run}/checkpoint", pane_ms))
    return read_counts(spark, table)
