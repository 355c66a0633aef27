"""The license scan against a plain Python version of its rules."""

from __future__ import annotations

import random
import re

from footfall.llm import licenses
from footfall.llm.license_rules import LONGEST, license_rules

FOLD = str.maketrans({c: c + 32 for c in range(65, 91)})
NOTICES = {
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "GNU General Public License, version 3.": {"gpl-3.0"},
    "the GNU General Public License v2 or (at your option) any later version": {"gpl-2.0-or-later"},
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
    "http://www.apache.org/licenses/LICENSE-2.0": {"apache-2.0"},
    "https://creativecommons.org/licenses/by-sa/3.0/": {"cc-by-sa-3.0"},
    "Creative Commons Attribution-ShareAlike 4.0 International": {"cc-by-sa-4.0"},
    "SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1-or-later"},
    "a BSD-style licence": {"bsd"},
    "Copyright 2019 by no one. All rights reserved.": {"copyright", "reserved"},
    "GPLv3": {"gpl-3.0"},
    "apache helicopters and mit dir": set(),
}


def _detections(words, rules):
    found = []
    for i, word in enumerate(words):
        said = " ".join(words[i : i + LONGEST])
        for priority, rule in enumerate(rules):
            if rule.keyword == word and (m := re.match(f"(?:{rule.pattern})(?= |$)", said)):
                found.append((i, len(m[0].split(" ")), priority, rule.label))
                break
    return [a for a in found if not any(b is not a and b[0] <= a[0] and b[0] + b[1] >= a[0] + a[1] and b[2] <= a[2] for b in found)]


def test_rules_begin_with_their_keyword():
    rules = license_rules()
    assert len(rules) > 300 and all(re.fullmatch("[a-z0-9]+", r.keyword) and re.match(rf"{r.keyword}\b", r.pattern) and 0 < r.weight <= 1 for r in rules)


def test_known_notices(spark):
    rows = list(enumerate(NOTICES))
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["text"]: {x["label"] for x in r["licenses"]} for r in got} == NOTICES


def test_detections_and_phrases(spark):
    rng = random.Random(8)
    rules = license_rules()
    pool = sorted({w for n in NOTICES for w in re.split(r"\W+", n)} | {r.keyword for r in rules if len(r.keyword) < 5}) + ["by", "4", "all", "rights", "CC", "Kelvin\u212a", "é"]
    texts = [None, "", " .. ", "cc by", "CC-BY cc by; all RIGHTS reserved", "\u212a all rights reserved\u0130", "cc by " * 3000]
    texts += [" ".join(rng.choice([rng.choice(pool), rng.choice(list(NOTICES)), rng.choice(list(licenses.PHRASES))]) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, Licenses string, n_words int")
    out = licenses.find_licenses(docs)
    assert out.columns == ["doc_id", "text", "n_words", "phrases", "licenses"]
    got = {r["doc_id"]: r for r in out.collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        said = sorted((k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert got[i]["n_words"] == len(words) and [tuple(x) for x in got[i]["phrases"]] == said
        assert [(x["start"], x["length"], x["priority"], x["label"]) for x in got[i]["licenses"]] == _detections(words, rules)
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_report(spark, small):
    rows = licenses.license_report(spark, small).collect()
    assert len(rows) == 200
    for r in rows:
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert (r["n_base"] == 0) == (r["first_word"] is None) == (r["last_word"] is None) == (r["base_labels"] == "") and 0 <= r["score"] <= 1
