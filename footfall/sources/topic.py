"""Message topics: Kafka options, and a folder that stands in for a topic.

In production both topics live in Kafka (``spark-sql-kafka-0-10`` on the
classpath). A folder of Parquet files with the same record columns serves the
same jobs where no broker is available, and is what the tests use.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas as S

LOG_APPEND_TIME = 1


def kafka_source_options(
    brokers: str,
    topic: str,
    group: str,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Options of a Kafka stream reading one topic; offsets live in the checkpoint.

    ``min_partitions`` splits topic partitions into more Spark tasks, so a
    topic with few partitions is still decoded on every core.
    ``max_offsets_per_trigger`` bounds each micro-batch, so a first run over a
    long backlog proceeds in steps instead of one huge batch.
    ``starting_offsets`` is where a new checkpoint begins: ``earliest``,
    ``latest`` or Kafka's JSON of offsets. Offsets that the broker has lost make
    the query fail instead of being skipped.
    """
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "groupIdPrefix": group,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if min_partitions:
        options["minPartitions"] = str(int(min_partitions))
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return options


def kafka_sink_options(brokers: str, topic: str) -> dict[str, str]:
    """Options of a Kafka writer publishing to one topic."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic}


def read_kafka_stream(
    spark: SparkSession, brokers: str, topic: str, group: str, max_offsets_per_trigger: int | None = None, starting_offsets: str = "earliest"
) -> DataFrame:
    """A Kafka topic as a stream of records with the record schema's columns."""
    options = kafka_source_options(
        brokers, topic, group, spark.sparkContext.defaultParallelism, max_offsets_per_trigger, starting_offsets
    )
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        "key", "value", "topic", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type")
    )


def as_messages(df: DataFrame, key: Column, value: Column, topic: str, *extra: str) -> DataFrame:
    """Key and value bytes plus the topic name: what a topic writer takes."""
    return df.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(topic).alias("topic"), *extra
    )


def write_topic_folder(messages: DataFrame, path: str, partitions: int, order_col: str | None = None) -> None:
    """Append messages to a folder as topic records, keyed like a Kafka producer.

    A message's topic partition is the hash of its key modulo ``partitions``,
    so one key always lands in one partition. ``order_col``, a unique number in
    input order, becomes the offset, so each key's messages keep their order.
    Without it offsets are unique but follow no input order. Messages are written
    where they are, by as many tasks as there are, without a shuffle.
    """
    records = messages.select(
        "key",
        "value",
        "topic",
        F.pmod(F.hash("key"), F.lit(int(partitions))).alias("partition"),
        (F.col(order_col) if order_col else F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(LOG_APPEND_TIME).alias("timestamp_type"),
        *[c for c in messages.columns if c not in ("key", "value", "topic")],
    )
    records.write.mode("append").parquet(path)


def write_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish key and value bytes to a Kafka topic (batch write)."""
    messages.select("key", "value").write.format("kafka").options(**kafka_sink_options(brokers, topic)).save()


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Records of a topic folder, with the record schema."""
    return spark.read.schema(S.RECORD_SCHEMA).parquet(path)


# --- start positions --------------------------------------------------------------


def offsets_at_time(records: DataFrame, time: str) -> dict[int, int]:
    """Each topic partition's lowest offset whose record is from ``time`` or later; none if all are older."""
    since = records.where(F.col("timestamp") >= F.lit(time).cast("timestamp"))
    return {r["partition"]: r["offset"] for r in since.groupBy("partition").agg(F.min("offset").alias("offset")).collect()}


def end_offsets(records: DataFrame) -> dict[int, int]:
    """The offset after the last record of each topic partition."""
    return {r["partition"]: r["offset"] + 1 for r in records.groupBy("partition").agg(F.max("offset").alias("offset")).collect()}


def from_offsets(records: DataFrame, start: Mapping[int, int]) -> DataFrame:
    """Records from each topic partition's ``start`` on; a partition without one is read whole."""
    reached = [(F.col("partition") != p) | (F.col("offset") >= o) for p, o in sorted(start.items())]
    return records.where(reduce(Column.__and__, reached)) if reached else records


def kafka_starting_offsets(topic: str, committed: Mapping[int, int], partitions: int) -> str:
    """Kafka's JSON of offsets: the committed ones, and the end of partitions without one."""
    latest = -1
    return json.dumps({topic: {str(p): committed.get(p, latest) for p in range(partitions)}})
