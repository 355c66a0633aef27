"""Synthetic events, table readers, Kafka options and the command-line job's arguments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.functions import wire
from footfall.operators import records as R
from footfall.plans import batch
from footfall.sources import synthetic, topic
from footfall.sources import tables as T
from footfall.streaming import job


def test_synthetic_events_do_not_depend_on_partitioning(spark):
    a = synthetic.synthetic_events(spark, 2000, seed=7)
    b = synthetic.events_from_ids(spark.range(0, 2000, 1, 13), seed=7, start_ms=1_709_510_400_000)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(
        F.min("door_id"), F.max("door_id"), F.count_if(F.col("event_type") == S.IN), F.count(F.lit(1))
    ).collect()[0]
    assert stats[0] >= 1 and stats[1] <= synthetic.DOORS
    assert 800 < stats[2] < 1200 and stats[3] == 2000
    jitter = a.select((F.unix_millis("event_time") - 1_709_510_400_000) % 1000).distinct().collect()
    assert all(0 <= r[0] < synthetic.JITTER_MS for r in jitter)


def test_synthetic_events_survive_encode_and_parse(spark):
    events = synthetic.synthetic_events(spark, 500, seed=3)
    messages = events.select(
        F.lit("doors").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        wire.event_key(F.col("door_id")).cast("binary").alias("key"),
        wire.event_value(F.col("door_id"), F.col("event_type"), F.col("event_time")).cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    parsed = R.valid_events(messages).select("door_id", "event_type", "event_time")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, events.collect()))


def test_synthetic_stream_matches_the_batch_generator(spark, scratch):
    stream = synthetic.synthetic_event_stream(spark, rows_per_batch=300, seed=5)
    q = (
        stream.writeStream.format("memory").queryName("synthetic_events_test")
        .option("checkpointLocation", scratch).trigger(availableNow=True).start()
    )
    q.awaitTermination(120)
    q.stop()
    got = spark.table("synthetic_events_test")
    expected = synthetic.synthetic_events(spark, 300, seed=5)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_kafka_options():
    src = topic.kafka_source_options("kafka:9092", "doors", "flink")
    assert src["kafka.bootstrap.servers"] == "kafka:9092"
    assert src["subscribe"] == "doors" and src["groupIdPrefix"] == "flink"
    assert src["failOnDataLoss"] == "true" and src["startingOffsets"] == "earliest"
    assert topic.kafka_source_options("k:1", "doors", "flink", starting_offsets="latest")["startingOffsets"] == "latest"
    assert "minPartitions" not in src and "maxOffsetsPerTrigger" not in src
    bounded = topic.kafka_source_options("kafka:9092", "doors", "flink", 64, 1_000_000)
    assert bounded["minPartitions"] == "64" and bounded["maxOffsetsPerTrigger"] == "1000000"
    assert topic.kafka_sink_options("k:1", "doors-stats") == {"kafka.bootstrap.servers": "k:1", "topic": "doors-stats"}


def test_job_arguments():
    args = job.parse_args(["--checkpoint", "/chk"])
    assert (args.brokers, args.group, args.events_topic, args.stats_topic) == (
        S.DEFAULT_BROKERS,
        S.DEFAULT_GROUP,
        S.DEFAULT_EVENTS_TOPIC,
        S.DEFAULT_STATS_TOPIC,
    )
    with pytest.raises(ValueError):
        job.parse_args(["--checkpoint", "/chk", "--pane-ms", "10000", "--horizon-ms", "25000"])
    with pytest.raises(SystemExit):
        job.parse_args(["--checkpoint", "/chk", "--source-folder", "/in"])


def test_busy_minutes_are_found_in_parts_of_the_splits_that_events_come_in(spark, small, scratch, capsys):
    T.read_table(spark, small, T.DOOR_EVENTS).repartition(9).write.parquet(T.table_path(scratch, T.DOOR_EVENTS))
    parts = T.parts_of(T.read_table(spark, scratch, T.DOOR_EVENTS))
    batch.door_peak_minute(spark, scratch).explain()
    assert f", {parts})" in capsys.readouterr().out


def test_records_are_deduplicated_in_parts_of_the_splits_they_come_in(spark, small, scratch):
    T.read_table(spark, small, T.DOOR_RECORDS).repartition(9).write.parquet(T.table_path(scratch, T.DOOR_RECORDS))
    records = T.read_table(spark, scratch, T.DOOR_RECORDS)
    once = batch.dedupe_records(spark, scratch)
    assert once.rdd.getNumPartitions() == T.parts_of(records) == 16 * records.rdd.getNumPartitions()
    assert once.count() == records.select(*S.RECORD_ID).distinct().count()
