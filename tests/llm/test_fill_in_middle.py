"""Fill-in-the-middle examples against a plain Python version."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import fill_in_middle as fim
from footfall.llm.scan import chunks

TEXTS = [None, "", "a", "é", "日本語 текст\x00 end\n\n x", " lead", "two\nlines\n", "holds <M> already", "<", "S><S", "😀" * 9, "word " * 4000]


def _plain_version(doc_id, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_examples_and_their_way_back(spark):
    rng = random.Random(4)
    texts = [*TEXTS, *("".join(rng.choice("ab <>\né日😀") for _ in range(rng.randrange(60))) for _ in range(400))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, N int").repartition(3)
    made = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", "back"]
    got = {r["doc_id"]: r for r in made.collect()}
    assert len(got) == len(texts) and {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        assert tuple(got[i])[2:7] == _plain_version(i, text) and got[i]["back"] == (text or "") and got[i]["text"] == text
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    assert fim.fill_in_middle(spark.createDataFrame([(None, "no id")], "doc_id long, text string")).count() == 1


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", r"(?<!\S)\S"), ("line", r"(?s)(?:\A|(?<=\n)).")])
def test_cuts_fall_between_whole_units(unit, pattern):
    texts = [t or "" for t in TEXTS]
    for a, b, data, offsets in chunks(pa.array(texts)):
        bounds = fim.Boundaries(data, offsets, unit)
        starts = [[len(t[: m.start()].encode()) for m in re.finditer(pattern, t, re.ASCII)] for t in texts[a:b]]
        assert bounds.units.tolist() == [len(s) for s in starts]
        for k in range(8):
            units = np.minimum(k, bounds.units)
            expected = [0 if u == 0 else [*s, len(t.encode())][u] for u, s, t in zip(units, starts, texts[a:b])]
            assert bounds.cut(units).tolist() == expected


def test_ranks_of_a_wavelet_matrix():
    rng = np.random.default_rng(0)
    for size in (0, 1, 63, 64, 65, 1000):
        classes = rng.integers(0, 5, size).astype(np.uint8)
        matrix = fim.WaveletMatrix(classes, 3)
        for value in range(5):
            assert matrix.rank(value, np.arange(size + 1)).tolist() == [0, *np.cumsum(classes == value)]
