"""Mixing sources to target weights over the course of training.

Each source has a weight at the start and at the end of training that changes
evenly in between. Its mean weight sets its share of all words. A source can be
repeated up to ``MOST_REPEATS`` times; what it cannot fill is shared among the
others by weight. Within its share a source hands out its documents in a fixed
random order, again from the start when it is through. The words it has handed
out by any time follow the integral of its weight, and inverting that integral
gives each copy of a document its position in training, from 0 to 1.

Running totals are taken within small ranges of the random order and added up
over ranges, so a source that holds most documents is spread over many tasks.

Documents with null text or without words have size 0: they are taken once and
cost nothing. Null is a source of its own, after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import DOCUMENTS, read_table

#: A source's words, and so any document, are taken at most this many times.
MOST_REPEATS = 3
#: Ranges of the random order within a source.
RANGES = 1024
#: How much the heaviest sources gain, and the lightest lose, over the course of training.
DRIFT = 0.25

_WORD = r"[^\x20\x09-\x0D]+"


def cycling_weights(sources: DataFrame, drift: float = DRIFT) -> DataFrame:
    """Weights 1, 2, 3 in turn by name; heavy sources grow and light ones fade, around that mean."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = ((place - 1) % 3 + 1).cast("double")
    change = (weight - 2) * drift
    return sources.select("*", (weight * (1 - change)).alias("start_weight"), (weight * (1 + change)).alias("end_weight"))


def _targets(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per source with its size and weights.

    Sources fill up in the order of what they can give per unit of weight. The
    level at which all demand is met is the highest that is reached on the way.
    """
    every = Window.partitionBy()
    before = Window.orderBy("_full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight, most = (F.col("start_weight") + F.col("end_weight")) / 2, F.col("source_size") * float(MOST_REPEATS)
    filled = sources.withColumn("_weight", weight).withColumn("_most", most).withColumn("_full", F.col("_most") / F.col("_weight"))
    open_words = F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = F.max("_level").over(every)
    return filled.withColumn("_level", open_words / open_weight).withColumn("target", F.least("_most", level * F.col("_weight"))).drop("_weight", "_most", "_full", "_level")


def _progress(words: Column) -> Column:
    """When a source has handed out ``words`` of its target: the inverse of its integrated weight."""
    a, b = F.col("start_weight"), F.col("end_weight")
    share = F.least(F.lit(1.0), words / F.greatest("target", F.lit(1.0))) * (a + b) / 2
    return 2 * share / (a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * share)))


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def schedule(documents: DataFrame, size: Column, weights=cycling_weights) -> DataFrame:
    """``documents``, as a struct ``row``, with the words the mix takes of each and when.

    Adds size, source_size, target (the source's), taken (words, repeats
    counted; the copy that reaches the target is cut there) and copies, an
    array of ``position`` and ``words``. ``weights`` gives each source its
    start_weight and end_weight.
    """
    columns = documents.columns
    order = F.xxhash64("row.doc_id")
    rows = documents.select(F.struct(*[documents[c] for c in columns]).alias("row"), size.alias("size"))
    rows = rows.select(
        "row",
        F.coalesce("row.source", F.lit("")).alias("_name"),
        F.col("row.source").isNull().alias("_none"),
        F.pmod(order, F.lit(RANGES)).alias("_range"),
        order.alias("_order"),
        "size",
    )
    ranges = rows.groupBy("_name", "_none", "_range").agg(F.sum("size").alias("_words"))
    sources = ranges.groupBy("_name", "_none").agg(F.sum("_words").alias("source_size"))
    sources = _targets(weights(sources.withColumn("source", F.when(~F.col("_none"), F.col("_name"))))).drop("source")
    earlier = Window.partitionBy("_name", "_none").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words").join(sources, ["_name", "_none"])
    within = Window.partitionBy("_name", "_none", "_range").orderBy("_order", "row.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(ranges, ["_name", "_none", "_range"]).withColumn("_from", F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    budget = F.round("target").cast("long")

    def copy(k: int) -> Column:
        begin = F.col("_from") + k * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), budget - begin)).cast("long")
        return F.struct(_progress(begin).alias("position"), words.alias("words"))

    copies = F.filter(F.array(*[copy(k) for k in range(MOST_REPEATS)]), lambda c: c["words"] > 0)
    copies = F.when(F.col("size") == 0, F.array(copy(0))).otherwise(copies)
    out = placed.withColumn("copies", copies).withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]))
    return out.select("row", "size", "source_size", "target", "taken", "copies")


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes, in training order."""
    documents = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    planned = schedule(documents, F.col("words"))
    planned = planned.select("row.doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("position"))
    return planned.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mix(documents: DataFrame) -> DataFrame:
    """``documents`` repeated, left out and sorted as the mix asks.

    Documents stay whole: the copy that reaches its source's target is taken if
    at least half of it fits.
    """
    planned = schedule(documents, word_count(documents["text"])).select("row", "size", F.explode("copies").alias("copy")).where("2 * copy.words >= size")
    return planned.orderBy("copy.position", "row.doc_id").select("row.*")
