"""A stored table of door counts that micro-batches update.

The table keeps the counts of each day in a folder of its own. An update writes
the days it touches into a new folder, then commits a new version: one small
file that names the folder of every day and the last batch of every writer. A
reader takes the newest version, so it never sees half an update. An update that
fails before its commit leaves the table as it was, and a repeated one finds
its batch in the version and does nothing.

One writer works at a time. ``superseded`` names the folders that no reader of the
newest version needs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import counts as C

_VERSION = "pane_day date, folder string, applied map<string,bigint>, version bigint"


@dataclass(frozen=True)
class Version:
    """``folders`` by day, and the last batch ``applied`` by writer."""

    number: int
    folders: dict[dt.date, str]
    applied: dict[str, int]


def _pane_day() -> Column:
    """The pane's UTC day, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis("window.start") / 86_400_000).cast("int")).alias("pane_day")


def newest(spark: SparkSession, table: str) -> Version:
    """The table's newest version; an empty one if nothing was ever committed."""
    try:
        log = spark.read.schema(_VERSION).parquet(f"{table}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return Version(0, {}, {})
    number = log.agg(F.max("version")).first()[0]
    # One row for each day, and one without a day so that an empty table has a version too.
    rows = log.where(F.col("version") == number).collect() if number else []
    return Version(number or 0, {r["pane_day"]: r["folder"] for r in rows if r["pane_day"]}, dict(rows[0]["applied"]) if rows else {})


def _commit(spark: SparkSession, table: str, version: Version) -> None:
    """Make ``version`` the newest; its single file appears whole or not at all."""
    rows = [(day, folder, version.applied) for day, folder in [(None, None), *version.folders.items()]]
    spark.createDataFrame(rows, _VERSION.rsplit(",", 1)[0]).coalesce(1).write.mode("append").parquet(f"{table}/versions/version={version.number}")


def _days(spark: SparkSession, table: str, folders: dict[dt.date, str]) -> DataFrame:
    paths = [f"{table}/counts/{folder}/pane_day={day}" for day, folder in folders.items()]
    return spark.read.schema(S.COUNTS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], S.COUNTS_SCHEMA)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts of the table's newest version."""
    return _days(spark, table, newest(spark, table).folders)


def add_counts(new: DataFrame, table: str, writer: str, batch_id: int) -> None:
    """Add counts per pane and door to the table as one update of ``writer``.

    Only the days in ``new`` are read and written again.
    """
    spark, held = new.sparkSession, newest(new.sparkSession, table)
    if held.applied.get(writer, -1) >= batch_id:
        return
    new = new.persist()
    days = [r["pane_day"] for r in new.select(_pane_day()).distinct().collect()]
    touched = _days(spark, table, {day: held.folders[day] for day in days if day in held.folders})
    folder = f"{held.number + 1}-{uuid.uuid4().hex[:12]}"
    if days:
        # Rebalancing gives each day files of even size, also where one day has most rows.
        merged = C.merge_counts(touched, new).select("*", _pane_day()).hint("rebalance", "pane_day")
        merged.write.partitionBy("pane_day").parquet(f"{table}/counts/{folder}")
    new.unpersist()
    _commit(spark, table, Version(held.number + 1, held.folders | dict.fromkeys(days, folder), held.applied | {writer: batch_id}))


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Day folders of earlier versions that the newest one no longer uses."""
    used = newest(spark, table).folders
    every = spark.read.schema(_VERSION).parquet(f"{table}/versions").where("pane_day is not null").select("pane_day", "folder").distinct().collect()
    return sorted(f"{table}/counts/{r['folder']}/pane_day={r['pane_day']}" for r in every if used.get(r["pane_day"]) != r["folder"])
