"""Reading corpus tables and keeping intermediate results.

Intermediate results are written as Parquet under the cluster's shared
checkpoint folder and read back, so a lost executor costs only the tasks it ran.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.workspace import new_run_dir
from footfall.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"
PAGES = "pages"

__all__ = ["BENCHMARK", "DOCUMENTS", "EMBEDDINGS", "LABELS", "PAGES", "read_table", "shuffles_removed", "stored", "written_order"]


#: Lets shuffle files go as soon as the query that needed them ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that are built and run in here remove their shuffle files at their end."""
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back; the shuffle files behind it are removed."""
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    schema = df.schema
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def written_order() -> list[Column]:
    """Columns that sort rows read from Parquet files as the one job that wrote them had them."""
    name = F.col("_metadata.file_name")
    # Names have the number of the task and that of its file, both filled up with zeros but not bounded.
    return [F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), F.length(name), name, F.col("_metadata.row_index")]
