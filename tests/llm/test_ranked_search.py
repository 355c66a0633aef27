"""Ranked search against a plain Python version of the score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import ranked_search as search

FOLD = str.maketrans({c: c + 32 for c in range(65, 91)})
WORDS = ["the", "The", "and", "of", "été", "İx", "K", "k", "7", "a1", *(f"w{i}" for i in range(300))]


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def _plain_version(documents, items, k=20):
    counts = {i: Counter(_terms(t)) for i, t in documents.items()}
    used = {i: c for i, c in counts.items() if c}
    n, total, df = len(used), sum(sum(c.values()) for c in used.values()), Counter(t for c in used.values() for t in c)
    out = {}
    for item, text in items.items():
        scores = {}
        for i, c in used.items():
            m = 75 + 25 * sum(c.values()) * n // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
        out[item] = sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]
    return {item: found for item, found in out.items() if found}


@pytest.mark.parametrize("query_bytes", [10**6, 400])
def test_best_documents(spark, monkeypatch, query_bytes):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(WORDS[: rng.choice([6, 40, 310])]) + rng.choice(["", "", ".", ","]) for _ in range(n))
    texts = [None, "", " .. ", "the", "the", *(text(rng.choice([1, 5, 60, 300])) for _ in range(900)), text(20000)]
    texts += texts[10:60]
    items = {i: text(rng.choice([1, 3, 30])) for i in range(30)} | {30: None, 31: "..", 32: "unheard", 33: texts[20], 34: "the " * 200}
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string").repartition(3)
    rows = search.ranked_search(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), query_bytes=query_bytes).orderBy("item_id", "rank").collect()
    got = {}
    for r in rows:
        got.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(got[r["item_id"]])
    assert got == _plain_version({3 * i: t for i, t in enumerate(texts)}, items)
    assert search.ranked_search(docs.limit(0), docs.select("item_id", "text").limit(3)).count() == 0
    assert search.ranked_search(docs, docs.select("item_id", "text").limit(0)).count() == 0


def test_documents_without_an_id_and_items_with_equal_ids(spark):
    docs = spark.createDataFrame([(None, "red fox"), (1, "red hen"), (2, "blue jay"), (3, "grey owl")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "red"), ("a", "blue owl"), (None, "jay")], "item_id string, text string")
    assert sorted((r["item_id"] or "", r["rank"], r["doc_id"]) for r in search.ranked_search(docs, items).collect()) == [("", 1, 2), ("a", 1, 1), ("a", 1, 2), ("a", 2, 3)]


def test_interval_search_finds_the_best_of_a_large_block():
    rng = np.random.default_rng(3)
    size, best = search.BLOCK_DOCUMENTS, (np.zeros(0, np.int64), np.zeros(0, np.int64))
    keys = np.unique(np.concatenate([t * size + rng.integers(0, size, rng.integers(1, size)) for t in range(40)]))
    impacts = rng.integers(1, 1000, len(keys)) ** rng.integers(1, 4, len(keys))
    block = search.Postings(np.arange(size) * 2, keys, impacts)
    for terms in ([0], [3, 5], range(12), range(0, 40, 3), [99]):
        terms, repeats = np.array(terms), rng.integers(1, 4, len(terms))
        scores = np.zeros(size, np.int64)
        for t, r in zip(terms, repeats):
            own = keys // size == t
            scores[keys[own] % size] += r * impacts[own]
        order = [i for i in np.lexsort((np.arange(size), -scores)) if scores[i] > 0][:20]
        found = block.search(terms, repeats, best, 20)
        assert found[0].tolist() == scores[order].tolist() and found[1].tolist() == [2 * i for i in order]
