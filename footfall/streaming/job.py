"""Command-line entry point of the continuous door statistics job.

    python -m footfall.streaming.job --brokers kafka:9092 --group flink \\
        --events-topic doors --stats-topic doors-stats --checkpoint DIR

reads the door topic from Kafka and publishes the six statistics to the stats
topic. With ``--source-folder`` and ``--sink-folder`` it reads record files
from a folder and publishes to a Parquet folder instead.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from footfall import schemas as S
from footfall.sources import topic
from footfall.streaming import jobs


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Publish per-pane door statistics from the door topic.")
    p.add_argument("--brokers", default=S.DEFAULT_BROKERS, help="Kafka bootstrap servers")
    p.add_argument("--group", default=S.DEFAULT_GROUP, help="consumer group id prefix")
    p.add_argument("--events-topic", default=S.DEFAULT_EVENTS_TOPIC)
    p.add_argument("--stats-topic", default=S.DEFAULT_STATS_TOPIC)
    p.add_argument("--checkpoint", required=True, help="shared folder for the query checkpoint")
    p.add_argument("--pane-ms", type=int, default=S.PANE_MS)
    p.add_argument("--horizon-ms", type=int, default=S.HORIZON_MS)
    p.add_argument("--delay", default="0 seconds", help="watermark delay, e.g. '30 seconds'")
    p.add_argument("--starting-offsets", default="earliest", help="where a new checkpoint begins: earliest, latest or Kafka's JSON of offsets")
    p.add_argument("--committed-offsets", type=json.loads, help="""take over at these offsets, e.g. '{"0": 512}'; other partitions begin at their end""")
    p.add_argument("--topic-partitions", type=int, help="partitions of the events topic in Kafka, needed with --committed-offsets")
    p.add_argument("--max-offsets-per-trigger", type=int, help="bound on records per micro-batch")
    p.add_argument("--source-folder", help="read record files from this folder instead of Kafka")
    p.add_argument("--sink-folder", help="publish to this Parquet folder instead of Kafka")
    args = p.parse_args(argv)
    if bool(args.source_folder) != bool(args.sink_folder):
        p.error("--source-folder and --sink-folder go together")
    if args.committed_offsets is not None:
        args.committed_offsets = {int(p): int(o) for p, o in args.committed_offsets.items()}
        if not args.source_folder and not args.topic_partitions:
            p.error("--committed-offsets needs --topic-partitions")
    S.check_windows(args.pane_ms, args.horizon_ms)
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("door-stats").getOrCreate()
    windows = jobs.Windows(args.pane_ms, args.horizon_ms, args.delay)
    if args.source_folder:
        records = spark.readStream.schema(S.RECORD_SCHEMA).parquet(args.source_folder)
        if args.committed_offsets is not None:
            start = jobs.start_positions(spark, args.source_folder, args.committed_offsets, f"{args.checkpoint}/start")
            records = topic.from_offsets(records, start)
        query = jobs.start_door_stats_to_folder(
            records, args.sink_folder, args.checkpoint, windows, args.stats_topic, available_now=False
        )
    else:
        starting = args.starting_offsets
        if args.committed_offsets is not None:
            starting = topic.kafka_starting_offsets(args.events_topic, args.committed_offsets, args.topic_partitions)
        query = jobs.start_door_stats_to_kafka(
            spark,
            args.checkpoint,
            args.brokers,
            args.group,
            args.events_topic,
            args.stats_topic,
            windows,
            args.max_offsets_per_trigger,
            starting,
        )
    query.awaitTermination()


if __name__ == "__main__":
    main()
