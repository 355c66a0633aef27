"""First and later occurrences of keys over a whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored

#: A key with more than this share of all repeated rows is spread. There are fewer than ten thousand of them.
HOT = 1e-4


def later_occurrences(rows: DataFrame, *place: str) -> DataFrame:
    """Those ``rows`` whose ``key`` also stands at a smaller place, given by the columns ``place``.

    First places are found by a partial aggregation, so a key that many rows
    share travels once per task. The rows of such keys get their first place from
    a broadcast of bounded size and are dealt evenly over the tasks of the join.
    """
    first = rows.groupBy("key").agg(F.min(F.struct(*place)).alias("_first"), F.count("*").alias("times")).where("times > 1")
    first = stored(first, "first_occurrences")
    repeated = first.agg(F.sum("times")).first()[0] or 0
    hot = first.where(F.col("times") > HOT * repeated).select("key", F.col("_first").alias("_hot"))
    spread = F.when(F.col("_hot").isNull(), F.col("key")).otherwise(F.xxhash64(*place))
    met = rows.join(F.broadcast(hot), "key", "left").withColumn("_met", spread).join(first.select(F.col("key").alias("_met"), "_first"), "_met", "left")
    return met.where(F.struct(*place) > F.coalesce("_hot", "_first")).drop("_met", "_hot", "_first")
