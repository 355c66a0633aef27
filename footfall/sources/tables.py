"""Batch and streaming readers of the stored tables.

Tables are Parquet, one folder per table root. Readers always pass an explicit
schema for streams, and select only the columns a job needs so that Parquet
scans prune the rest.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import schemas as S

DOOR_RECORDS = "door_records"
DOOR_EVENTS = "door_events"
PARTIAL_COUNTS = "partial_counts"
STAT_RECORDS = "stat_records"
DOOR_ARRIVALS = "door_arrivals"

#: Most files whose row counts are broadcast (some 200 bytes each); beyond it they are joined by a shuffle.
MAX_BROADCAST_FILES = 100_000

#: Parts that the rows of one input split are shuffled into; a split can hold millions of small rows.
PARTS_OF_SPLIT = 16

_STREAM_SCHEMAS = {
    DOOR_RECORDS: S.RECORD_SCHEMA,
    STAT_RECORDS: S.RECORD_SCHEMA,
    DOOR_EVENTS: S.EVENT_SCHEMA,
    PARTIAL_COUNTS: S.PARTIAL_COUNTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_in_order(spark: SparkSession, tables_dir: str, name: str, to: str = "row_no") -> DataFrame:
    """A stored table with each row's number, from 0, in the order of its files' names and their rows.

    Only the rows of each file are counted beforehand. No row moves, and numbers don't
    depend on how Spark splits the files.
    """
    table = read_table(spark, tables_dir, name)
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = table.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    if len(table.inputFiles()) <= MAX_BROADCAST_FILES:
        before = F.broadcast(before)
    return placed.join(before, "_file").select(*table.columns, (F.col("_before") + F.col("_row")).alias(to))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a batch scan over the cluster's cores when it arrives in fewer splits.

    Decoding JSON costs far more per row than reading it. A table stored as
    a few large row groups is read by a few tasks only, so its rows are spread
    evenly over ``partitions`` tasks (default: the cluster's default
    parallelism) before decoding. A large table already has more splits than
    cores and passes through unchanged, with no shuffle.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    # Hash each row's position in the scan: rows spread evenly even when one
    # record is stored many times, and no sort is needed, unlike round-robin.
    return df.repartition(target, F.monotonically_increasing_id())


def parts_of(table: DataFrame) -> int:
    """Into how many parts to shuffle a stored table's rows where tasks sort or hold them.

    There are ``PARTS_OF_SPLIT`` for each split that the table is read in, so a task
    holds a part of a split, however large the table is.
    """
    return PARTS_OF_SPLIT * table.rdd.getNumPartitions()


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored table as a stream of new files, with the table's fixed schema.

    The table is one file or a folder of part files; each file is read once, as
    it appears (the checkpoint records which ones were seen). Rows are decoded
    in the splits they are read in.
    """
    reader = spark.readStream.schema(_STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A stream takes a single file only by a pattern; this one matches nothing but the table.
    return reader.parquet(re.sub("t$", "[t]", table_path(tables_dir, name)))
