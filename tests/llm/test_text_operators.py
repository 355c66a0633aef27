"""Operators on texts against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tempfile
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm import decontaminate, language, mixture, near_duplicates, repeated_bytes, repeated_sentences, taken_places, token_files, top_k, toxicity
from footfall.llm.repeats import later_occurrences
from footfall.plans.workspace import new_run_dir

FOLD = str.maketrans({c: c + 32 for c in range(65, 91)})


def _prose(rng, n, words=400):
    return " ".join(f"{rng.choice('abcdéfgh')}{rng.randrange(words)}{rng.choice(['', '', '', '.', ','])}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, very long and repeated texts, near copies and shared passages."""
    rng = random.Random(3)
    base, passage = [_prose(rng, 120) for _ in range(6)], _prose(rng, 60)
    near = [" ".join("changed" if rng.random() < 0.02 else w for w in base[0].split(" ")) for _ in range(12)]
    shared = [f"{_prose(rng, 40)} {passage} {_prose(rng, 30)}" for _ in range(5)]
    odd = [None, "", " \n\t", "one", "Two words", "one", "a b c d e", "A B C D E", "日本語 текст\x00 end", "x" * 250, "ab" * 200]
    return dict(enumerate([*base, *near, *odd, *shared, base[1], base[1], _prose(rng, 9000)]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 4}", 1.5) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size double").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def _by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_contamination(spark, texts, documents, nothing):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(texts[2].split(" ")[10:40])), (2, "TWO, words!"), (2, "Two words"), (3, None), (4, "..."), (None, "текст end")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").translate(FOLD))
        for k in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        w, hit, found = word.findall((text or "").translate(FOLD)), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        found = sorted(str(x) for x in found if x is not None)
        expected[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    for block_bytes in (10_000_000, 30):
        got = decontaminate.find_spans(documents, benchmark, block_bytes=block_bytes).select("doc_id", decontaminate.summarise(F.col("found")).alias("x"))
        assert _by_id(got.select("doc_id", "x.*"), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, x in expected.items() if not x[4]}
    assert decontaminate.drop_contaminated(nothing, benchmark).count() == 0


def test_near_duplicates(texts, documents, nothing):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert _by_id(near_duplicates.near_duplicates(documents), "n_shingles", "component_id") == {i: (len(sets[i]), component[i]) for i in texts}
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == set(component.values())
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_distant_versions_of_a_text_are_not_compared(spark, monkeypatch):
    """Long texts that each changed another eighth of one original are ruled out before their whole sets are."""
    rng = random.Random(11)
    base = [f"w{rng.randrange(10**6)}" for _ in range(1500)]
    rows = [(i, " ".join(f"own{i}x{k}" if k % 40 == i else w for k, w in enumerate(base))) for i in range(40)]
    compared, verified = [], near_duplicates._verified

    def counted(pairs, documents):
        compared.append(pairs.count())
        return verified(pairs, documents)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    got = _by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), "component_id")
    assert got == {i: (i,) for i, _ in rows}
    assert sum(compared) < 200, compared


def test_full_map_still_tells_frequent_hashes():
    """Where nine hashes share a place on average, a place counts as often taken only if it has twice as many."""
    assert [taken_places.least_for(load, 3) for load in (0, 0.2, 9)] == [3, 3, 18]


def test_repeated_bytes(texts, documents, nothing):
    seen, expected = set(), {}
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = [True] * 100
            seen.add(raw[p : p + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    got = _by_id(repeated_bytes.remove_repeated_bytes(documents), "n_bytes", "n_removed", "n_spans", "kept")
    assert got == expected
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


def test_repeated_sentences(spark, nothing):
    rng = random.Random(5)
    said = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(9)) + "." for _ in range(12)]
    rows = [(1, " ".join(said[:6])), (2, f"Mine alone. {' '.join(said[1:5])} The end."), (3, " ".join(said[:6])), (4, f"{said[0]} Short."), (5, None), (6, ""), (7, "\n".join(said[6:]))]
    got = _by_id(repeated_sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")), "text", "n_removed")
    assert got == {1: (rows[0][1], 0), 2: ("Mine alone. The end.", 4), 3: ("", 6), 4: (rows[3][1], 0), 5: (None, 0), 6: ("", 0), 7: (rows[6][1], 0)}
    assert repeated_sentences.remove_repeated_sentences(nothing).count() == 0


def test_single_sentences_stay(spark):
    rng = random.Random(6)
    shared = [" ".join(f"s{rng.randrange(10**6)}" for _ in range(n)) + "." for n in (24, 39, 24)]
    own = iter(" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) + "." for _ in range(99))
    rows = [(i, " ".join([next(own), shared[0], next(own), shared[1], next(own), shared[2]])) for i in range(4)]
    rows += [(8, shared[0]), (9, f"{next(own)} {shared[1]} {shared[2]} {next(own)}"), (10, f"{next(own)} {shared[1]} {shared[2]} {next(own)}")]
    got = _by_id(repeated_sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")), "n_removed")
    assert got == {i: (2 if i == 10 else 0,) for i, _ in rows}


def test_later_occurrences_of_hot_and_rare_keys(spark):
    rows = [(7 if i % 3 else i // 6, i, i % 5) for i in range(60_000)]
    seen, expected = set(), set()
    for key, i, x in rows:
        if key in seen:
            expected.add((key, i, x))
        seen.add(key)
    found = later_occurrences(spark.createDataFrame(rows, "key long, doc_id long, x long").repartition(5), "doc_id")
    assert found.columns == ["key", "doc_id", "x"] and {tuple(r) for r in found.collect()} == expected


def test_repeated_passages_within_sentences(spark):
    rng = random.Random(11)

    def said(n, longest):
        words = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        at = rng.randrange(longest)
        while at < n:
            words[at] += "."
            at += rng.randint(1, longest)
        return " ".join(words)

    rows = []
    for i in range(0, 1200, 2):
        longest = rng.choice([5, 14, 15, 16, 25, 40, 1000])
        passage = said(rng.randint(49, 60), longest)
        rows += [(i + k, f"{said(rng.randint(1, 40), longest)} {passage} {said(rng.randint(1, 40), longest)}") for k in (0, 1)]
    got = _by_id(repeated_sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")), "text", "words_removed", "n_removed", "n_sentences")
    for i, text in rows:
        kept, gone, touched, sentences = got[i]
        assert sentences == len(re.findall(r"\.(?= |$)", text)) + (not text.endswith(".")) and touched <= sentences
        assert len(kept.split()) == len(text.split()) - gone
        assert gone >= 20 if i % 2 else kept == text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, texts, documents, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, start, expected, folder = Tokenizer.from_file(path), 0, {}, new_run_dir(spark, "token-test")
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(documents, folder, path, shard_ids=2000)
    assert _by_id(token_files.read_digests(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_latin_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, tokenizer = random.Random(5), Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()]
    texts = ["İstanbul", "KİM ve İZ", *(" ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) + rng.choice(["", ".", "!?"]) for _ in range(40)) for _ in range(60)), " ".join(letters)]
    with open(path, encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    kind = np.uint32 if encoder.wide else np.uint16
    assert [np.frombuffer(x, kind).tolist() for x in encoder.encode(texts)] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_remembered_words_stay_few():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    for k in range(0, 350_000, 50_000):
        encoder.encode([" ".join("".join(chr(97 + int(d)) for d in str(n)) for n in range(k, k + 50_000))])
        assert len(encoder.known) < 300_000


def test_mixture_meets_its_targets(documents, nothing):
    rows = mixture.schedule(documents, mixture.word_count(F.col("text"))).select("row.*", F.struct("size", "source_size", "target", "taken").alias("x")).collect()
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r["x"]["taken"] <= 3 * r["x"]["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["x"]["taken"]
        target[r["source"]] = r["x"]["target"], r["x"]["source_size"]
    assert all(abs(taken[s] - t) <= 1 and t <= 3 * size + 1e-6 for s, (t, size) in target.items())
    assert abs(sum(t for t, _ in target.values()) - sum(s for _, s in target.values())) < 1e-3
    mixed = mixture.mix(documents)
    assert mixed.columns == documents.columns and [tuple(r) for r in mixed.collect()] == [tuple(r) for r in mixture.mix(documents).collect()]
    assert mixture.mix(nothing).count() == 0


def test_top_k(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.integers(-3, 4, (400, 8)) / 16)] + [(1000, None), (1020, [None] * 8), (1040, [float("nan")] * 8), (1060, [float("inf")] * 8)]
    vectors = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = np.floor(64 * np.array([v for _, v in rows[:400]])).astype(int)
    got = {}
    for r in top_k.top_k(vectors, vectors.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scores = whole @ whole.T
    assert got == {q: sorted(((i, int(scores[q, i])) for i in range(400) if i != q), key=lambda x: (-x[1], x[0]))[:20] for q in range(0, 400, 20)}
    assert top_k.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
    large = top_k.quantised(spark.createDataFrame([(0, [1e9, 0.5]), (1, [2.0, -1e9]), (2, [1.0, 3.0])], "vec_id long, embedding array<double>"))
    scores = {(r["query_id"], r["vec_id"]): r["score"] for r in top_k.top_k(large, large.where("id = 0")).collect()}
    assert scores == {(0, 1): 64 * 10**9 * 128 - 32 * 64 * 10**9, (0, 2): 64 * 10**9 * 64 + 32 * 192}


def test_top_k_answers_many_queries_at_a_time():
    rng = np.random.default_rng(5)
    vectors, ids = rng.normal(0, 8, (3000, 64)).round().astype(np.int64), np.arange(3000) // 2 * 3
    vectors[100:200] = vectors[100]
    index, asks = top_k.ImpactIndex(ids, vectors), np.arange(0, 3000, 10)
    asking, found, exact = index.search_all(ids[asks], vectors[asks], 20)
    for number, row in enumerate(asks):
        scores = vectors @ vectors[row]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[row]][:20]
        assert found[asking == number].tolist() == ids[best].tolist() and exact[asking == number].tolist() == scores[best].tolist()
    possible, _ = index._possible(ids[asks], vectors[asks], 20)
    assert len(possible) < 0.1 * len(asks) * len(ids)


@pytest.mark.parametrize("width", [64, 255, 256, 384, 768])
def test_top_k_is_exact_at_any_width(width):
    rng = np.random.default_rng(width)
    vectors, ids = rng.integers(-64, 65, (4000, width)), np.arange(4000)
    for scale in (1, 1 << 20):
        index = top_k.ImpactIndex(ids, vectors * scale)
        for query in (0, 7):
            scores = vectors @ vectors[query] * scale**2
            best = [i for i in np.lexsort((ids, -scores)) if i != query][:20]
            found, exact = index.search(query, vectors[query] * scale, 20)
            assert found.tolist() == best and exact.tolist() == scores[best].tolist()


def test_toxicity_learns_marked_words(spark, nothing):
    rng = random.Random(7)
    rows = [(i, _prose(rng, 80) + (" you vile wretch you" if i % 6 == 0 else " good day"), int(i % 6 == 0)) for i in range(300)] + [(900, None, 1), (901, "", 0), (902, "ab", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit(docs, docs.where("doc_id < 200").select("doc_id", "toxic"))
    got = _by_id(docs.select("doc_id", toxicity.scores(spark, index)("text")["score"].alias("score")), "score")
    assert all(0 <= s <= 1 for s, in got.values())
    assert sum((got[i][0] >= 0.3) == bool(y) for i, _, y in rows[200:300]) >= 97
    assert toxicity.drop_toxic(nothing, docs.select("doc_id", "toxic").limit(0)).count() == 0


def test_nearest_examples_are_exact(spark):
    rng = np.random.default_rng(2)
    index = toxicity.Index.__new__(toxicity.Index)
    vectors = np.abs(rng.normal(size=(500, 20)) * (rng.random((500, 20)) < 0.3)).astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    index.blocks = [(a, np.arange(20), vectors[a : a + 64].T) for a in range(0, 500, 64)]
    index.maxima = np.stack([vectors[a : a + 64].max(axis=0) for a in range(0, 500, 64)], axis=1)
    best = index.nearest(vectors[:50], 15)
    assert np.allclose((best >> 20) / 2.0**30, -np.sort(-(vectors[:50] @ vectors.T), axis=1)[:, :15], atol=1e-5)


def test_language(spark, nothing):
    words = {"en": "the and of with that this", "de": "der und die nicht für mit", "fr": "le et des une pour dans", "es": "el y los una para con"}
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(words[lang].split()) for _ in range(30)), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 .. 3", None), (902, "", "de")], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 100"))
    got = _by_id(docs.select("doc_id", language.predictions(spark, model)("text").alias("x")).select("doc_id", "x.*"), "lang_pred", "score")
    assert all(got[i][0] == lang for i, _, lang in rows) and {got[i] for i in (900, 901, 902)} == {("und", 0.0)}
    assert all(0 <= s <= 1 for _, s in got.values())
    assert language.fit(nothing).within == {}
    texts = ["cat", "é", "", "ab", *(r[1] for r in rows[:50])]
    alone = [next(language.vectors(pa.array([x])))[1][0].tobytes() for x in texts]
    for order in (texts, texts[::-1]):
        together = [v.tobytes() for _, many in language.vectors(pa.array(order)) for v in many]
        assert dict(zip(order, together)) == dict(zip(texts, alone))


def test_a_map_of_frequent_hashes_leaves_no_shuffle_files(spark):
    folder = spark.conf.get("spark.local.dir", None) or os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir()
    files = lambda: {f for top in folder.split(",") for f in glob.glob(f"{top}/blockmgr-*/*/shuffle_*")}
    texts = spark.createDataFrame([("one two three four five six",), ("one two three four five",)], "text string")
    kept = texts.groupBy("text").count()
    kept.collect()
    before = files()
    assert before
    taken_places.often_taken(texts, lambda batch: (s for _, s in near_duplicates.shingle_sets(batch)), 2).destroy()
    until = time.monotonic() + 10
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
