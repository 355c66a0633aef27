"""Scans documents for licenses and other terms of use.

Hundreds of signature rules (``license_rules``) are tried in order. Most texts
hold none of their keywords and are done once their words have been looked up.
At each keyword the first of its rules that matches from there gives one detection.
A detection that lies within another of the same or a higher priority is
dropped, so "gnu general public license version 3" isn't also reported as a
"general public license".

Three plain phrases are always reported on top, wherever their words stand
consecutively, even within other detections.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
only A to Z are folded. All is done by SQL functions in a single pass without a
shuffle: what a task holds is one text and its words. Null text counts as
empty: no words, no labels, score 0.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.license_rules import LONGEST, Rule, license_rules
from footfall.llm.tables import DOCUMENTS, read_table

#: Phrases that are reported at every place, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: What stands between words once A to Z are folded.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FOUND = "struct<start:int,length:int,priority:int,label:string,weight:double>"


def _matched(said: Column, pattern: Column) -> Column:
    """The part of ``said`` that matches, empty if none does; unlike Spark's Python function this takes patterns from a column."""
    return F.call_function("regexp_extract", said, pattern, F.lit(0))


def _by_keyword(rules: Sequence[Rule]) -> Column:
    """A constant map from each keyword to its rules in order."""
    held: dict[str, list[dict]] = {}
    for priority, rule in enumerate(rules):
        held.setdefault(rule.keyword, []).append({"pattern": f"^(?:{rule.pattern})(?= |$)", "priority": priority, "label": rule.label, "weight": rule.weight})
    return F.from_json(F.lit(json.dumps(held)), "map<string,array<struct<pattern:string,priority:int,label:string,weight:double>>>")


def _first_match(place: Column, rules: Column) -> Column:
    """The detection at one place: that of the first rule that matches there, or null."""

    def attempt(found: Column, rule: Column) -> Column:
        said = _matched(place["said"], rule["pattern"])
        words = F.size(F.split(said, " "))
        hit = F.struct(place["start"].alias("start"), words.alias("length"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["weight"].alias("weight"))
        return F.coalesce(found, F.when(said != "", hit))

    return F.aggregate(F.element_at(rules, place["keyword"]), F.lit(None).cast(_FOUND), attempt)


def _uncovered(found: Column) -> Column:
    """Detections, sorted by start, that lie within no other of the same or a higher priority."""

    def stays(one: Column, at: Column) -> Column:
        # There is one detection a word at most, and none is longer than LONGEST.
        near = F.slice(found, F.greatest(at - LONGEST, F.lit(0)) + 1, F.least(at, F.lit(LONGEST)))
        return ~F.exists(near, lambda x: (x["start"] + x["length"] >= one["start"] + one["length"]) & (x["priority"] <= one["priority"]))

    return F.filter(found, stays)


def find_licenses(documents: DataFrame, rules: Sequence[Rule] | None = None, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``documents`` with ``n_words``, ``phrases`` and ``licenses``; columns of these names are replaced.

    ``phrases`` has start (words from 0) and label of each plain phrase;
    ``licenses`` has start, length in words, priority (0 first), label and
    weight of each detection that stays.
    """
    rules = license_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules} | {p.split(" ")[0] for p in phrases})
    added = ("n_words", "phrases", "licenses")
    kept = [documents[c] for c in documents.columns if c.lower() not in added]
    lowered = F.translate(F.coalesce(documents["text"], F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = documents.select(F.struct(*kept).alias("row"), F.array_remove(F.split(lowered, _GAP), "").alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(keywords), i)), lambda i: i.isNotNull())
    context = F.transform(places, lambda i: F.struct(i.alias("start"), F.get("words", i).alias("keyword"), F.array_join(F.slice("words", i + 1, LONGEST), " ").alias("said")))
    rows = rows.select("row", F.size("words").cast("long").alias("n_words"), context.alias("places"))
    phrase = F.lit(f"^(?:{'|'.join(phrases)})(?= |$)")
    labels = F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])
    said = F.filter(F.transform("places", lambda p: F.struct(p["start"].alias("start"), F.element_at(labels, _matched(p["said"], phrase)).alias("label"))), lambda x: x["label"].isNotNull())
    found = F.filter(F.transform("places", lambda p: _first_match(p, _by_keyword(rules))), lambda x: x.isNotNull())
    rows = rows.select("row", "n_words", said.alias("phrases"), found.alias("found"))
    return rows.select("row.*", "n_words", "phrases", _uncovered(F.col("found")).alias("licenses"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its plain phrases and all its labels; score is the weight of the surest detection."""
    found = find_licenses(read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")).drop("text")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("phrases", lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.weight"), F.lit(0.0)).alias("score"),
        F.transform("licenses", lambda x: x.dropFields("priority")).alias("licenses"),
    )
