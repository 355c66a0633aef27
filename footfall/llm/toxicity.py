"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over character 5-grams: those whose rate differs most
between toxic and clean examples are terms of their own, everything else in the
text is one more term, so that a few marked words weigh less in a long text. A
score is the vote of the examples with the highest cosine similarity, nearer
ones counting more, pulled towards the share of toxic examples.

The examples are a sample of at most ``max_examples`` labelled documents, held
by every task as an inverted index in blocks. A block keeps, per term, its
postings and their maximum; the maxima bound the similarity of any example in
the block, and a block is scored only while its bound reaches the nearest
examples found so far. The neighbours are therefore exact. Document frequencies
are counted over all documents.

Null, empty and very short texts have no terms and get the share of toxic
examples; with no examples every score is 0. Labels other than 0 and 1 and
labels of unknown documents are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import scan
from footfall.llm.tables import DOCUMENTS, LABELS, read_table, stored

GRAM = 5
#: Labelled documents that the index holds at most, taken in the order of a hash of their ids.
MAX_EXAMPLES = 8000
#: Grams that are terms of their own.
TERMS = 256
#: How many standard errors apart a term's rates in toxic and clean examples are, at least.
SIGNAL = 3.0
NEIGHBOURS = 15
#: Scores from here on count as toxic.
THRESHOLD = 0.3

_BLOCK = 64
_REST_WEIGHT = 0.5
_PRIOR_WEIGHT = 2.0
_RATE_CAP = 20.0
_IDS = 20
_SCORED = "struct<score:double,evidence:array<struct<doc_id:bigint,toxic:int,similarity:double>>>"
_STATS = "gram long, docs long, toxic_rate double, clean_rate double, squares double"


def _grams(data: np.ndarray) -> np.ndarray:
    """The 5-gram starting at each byte but the last four, as a number; ASCII letters lower-cased."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    n = max(0, len(low) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for k in range(GRAM):
        out <<= np.uint64(8)
        out |= low[k : k + n]
    return out


class Terms:
    """Counts the chosen grams in texts."""

    def __init__(self, grams: np.ndarray):
        self.grams = np.sort(grams.astype(np.uint64))
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    def counts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, counts by text and term, grams in each text) of runs of texts."""
        width = len(self.grams)
        for i, j, data, offsets in scan.chunks(texts):
            total = np.maximum(0, np.diff(offsets) - GRAM + 1)
            if not width:
                yield i, np.zeros((j - i, 0)), total
                continue
            grams = _grams(data)
            at = np.flatnonzero(self.seen[self._slot(grams)])
            term = np.minimum(np.searchsorted(self.grams, grams[at]), width - 1)
            text = np.searchsorted(offsets, at, "right") - 1
            good = (self.grams[term] == grams[at]) & (at + GRAM <= offsets[text + 1])
            yield i, np.bincount(text[good] * width + term[good], minlength=(j - i) * width).reshape(j - i, width), total


class Index:
    """Examples as an inverted index in blocks, with the maximum of each term's postings per block."""

    def __init__(self, terms: Terms, idf: np.ndarray, ids: np.ndarray, labels: np.ndarray, texts: pa.Array):
        self.terms, self.idf = terms, idf
        vectors = np.concatenate([self.vectors(c, t) for _, c, t in terms.counts(texts)] or [np.zeros((0, len(idf) + 1), np.float32)])
        # Examples that share their heaviest terms stand together, which keeps the maxima tight.
        heavy = np.argsort(-vectors[:, :-1], axis=1, kind="stable")[:, :2] if len(idf) > 1 else np.zeros((len(vectors), 2), int)
        order = np.lexsort((ids, vectors[:, -1], heavy[:, 1], heavy[:, 0]))
        vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.prior = float(labels.mean()) if len(labels) else 0.0
        self.blocks = []
        for a in range(0, len(vectors), _BLOCK):
            part = vectors[a : a + _BLOCK]
            used = np.flatnonzero(part.any(axis=0))
            self.blocks.append((a, used, np.ascontiguousarray(part[:, used].T)))
        self.maxima = np.stack([vectors[a : a + _BLOCK].max(axis=0) for a, _, _ in self.blocks], axis=1) if self.blocks else None

    def vectors(self, counts: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Unit TF-IDF vectors; the last term stands for the whole text."""
        out = np.empty((len(total), len(self.idf) + 1), np.float32)
        out[:, :-1] = np.sqrt(counts) * self.idf
        out[:, -1] = _REST_WEIGHT * np.sqrt(total)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Per query the k nearest examples, as similarity * 2**30 and place in one number; -1 where there are fewer."""
        best = np.full((len(queries), k), -1, np.int64)
        if self.maxima is None:
            return best
        bounds = queries @ self.maxima + 1e-5
        first = bounds.argmax(axis=1)
        for sweep in (True, False):
            for b, (a, used, postings) in enumerate(self.blocks):
                least = (best[:, -1] >> _IDS) / 2.0**30
                rows = np.flatnonzero(first == b if sweep else (first != b) & (bounds[:, b] >= least))
                if len(rows):
                    near = np.maximum(queries[rows][:, used] @ postings, 0)
                    keys = (np.round(near * 2.0**20).astype(np.int64) << (10 + _IDS)) | ((1 << _IDS) - 1 - a - np.arange(postings.shape[1]))
                    both = np.concatenate([best[rows], keys], axis=1)
                    both.partition(both.shape[1] - k, axis=1)
                    best[rows] = np.sort(both[:, -k:], axis=1)[:, ::-1]
        return best

    def score(self, texts: pa.Array, k: int, evidence: int = 3) -> Iterator[dict]:
        for _, counts, total in self.terms.counts(texts):
            best = self.nearest(self.vectors(counts, total), k)
            best[total == 0] = -1
            there = best >= 0
            near = np.where(there, best >> _IDS, 0) / 2.0**30
            place = np.where(there, (1 << _IDS) - 1 - (best & ((1 << _IDS) - 1)), 0)
            vote = there / (1.02 - np.minimum(near, 1))
            toxic = (vote * (self.labels[place] if len(self.labels) else 0)).sum(axis=1)
            score = (toxic + _PRIOR_WEIGHT * self.prior) / (vote.sum(axis=1) + _PRIOR_WEIGHT)
            for s, good, where, sim in zip(score.tolist(), there[:, :evidence].tolist(), place[:, :evidence].tolist(), near[:, :evidence].tolist()):
                yield {"score": s, "evidence": [{"doc_id": int(self.ids[p]), "toxic": int(self.labels[p]), "similarity": x} for g, p, x in zip(good, where, sim) if g]}


def _rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per gram: documents with it, and sums of its rate (per 1000 grams) by label."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic").to_numpy(zero_copy_only=False), np.int64)
        for i, j, data, offsets in scan.chunks(batch.column("text")):
            grams = _grams(data)
            text = np.searchsorted(offsets, np.arange(len(grams)), "right") - 1
            inside = np.arange(len(grams)) + GRAM <= offsets[text + 1]
            pair, count = np.unique((grams[inside] << np.uint64(24)) | text[inside].astype(np.uint64), return_counts=True)
            text = (pair & np.uint64((1 << 24) - 1)).astype(np.int64)
            rate = np.minimum(_RATE_CAP, 1000.0 * count / np.maximum(1, np.diff(offsets) - GRAM + 1)[text])
            gram, first = np.unique(pair >> np.uint64(24), return_index=True)
            if len(gram):
                label = toxic[i:j][text]
                columns = [np.add.reduceat(x, first) for x in (np.ones(len(rate), np.int64), rate * label, rate * (1 - label), rate * rate)]
                yield pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int64)), *map(pa.array, columns)], ["gram", "docs", "toxic_rate", "clean_rate", "squares"])


def _document_counts(held: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held.value.grams) + 1, np.int64)
        for batch in batches:
            for _, counts, length in held.value.counts(batch.column(0)):
                total[:-1] += (counts > 0).sum(axis=0)
                total[-1] += len(length)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "docs"])

    return count


def fit(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, terms: int = TERMS) -> Index:
    """The index of labelled examples; ``labels`` has doc_id and toxic (0 or 1)."""
    spark = documents.sparkSession
    sample = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", "text").where("text is not null")
    examples = stored(texts.join(F.broadcast(sample), "doc_id").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text"), "toxicity_examples")
    by_label = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, clean = max(1, by_label.get(1, 0)), max(1, by_label.get(0, 0))
    sums = examples.mapInArrow(_rates, _STATS).groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("docs", "toxic_rate", "clean_rate", "squares")])
    mean = (F.col("toxic_rate") + F.col("clean_rate")) / (toxic + clean)
    spread = F.sqrt((F.col("squares") / (toxic + clean) - mean * mean) * (1 / toxic + 1 / clean) + 1e-6)
    signal = (F.col("toxic_rate") / toxic - F.col("clean_rate") / clean) / spread
    chosen = sums.where(F.col("docs") >= max(2, (toxic + clean) // 500)).select("gram", F.round(signal, 6).alias("signal")).where(F.col("signal") >= SIGNAL)
    grams = np.array([r[0] for r in chosen.orderBy(F.desc("signal"), "gram").limit(terms).select("gram").collect()], np.int64)
    found = Terms(grams)
    counted = documents.select("text").mapInArrow(_document_counts(spark.sparkContext.broadcast(found)), "term long, docs long").groupBy("term").agg(F.sum("docs"))
    frequency = np.zeros(len(grams) + 1)
    for term, docs in counted.collect():
        frequency[term] = docs
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    rows = examples.orderBy("doc_id").toArrow()
    return Index(found, idf, rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(np.int64), rows["text"])


def scores(spark: SparkSession, index: Index, neighbours: int = NEIGHBOURS):
    """A function of a text column: its ``score`` from 0 to 1, and the nearest examples as ``evidence``."""
    held = spark.sparkContext.broadcast(index)
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())])))])

    @F.arrow_udf(_SCORED)
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(list(held.value.score(texts, neighbours)), kind)

    return score


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score, learned from the three quarters of the ids that are not held out."""
    documents = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    index = fit(documents, read_table(spark, tables_dir, LABELS).where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), scores(spark, index)("text").alias("x"))
    return scored.select("doc_id", "held_out", "x.score", (F.col("x.score") >= THRESHOLD).cast("int").alias("predicted"), "x.evidence")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more."""
    index = fit(documents, labels)
    return documents.where(scores(documents.sparkSession, index)("text")["score"] < threshold)
