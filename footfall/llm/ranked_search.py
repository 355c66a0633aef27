"""Ranked lexical search: the best documents for each item of a query set.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A to Z are folded. A document's score sums, over the item's terms with
repeats, the term's weight times its saturated frequency in the document; both
are whole numbers, so scores are exact and equal on every run.

A first pass over all texts keeps, for blocks of documents, how often each term of
the query set occurs in which document, and counts documents and terms. The
second pass knows each posting's impact from these counts. It puts a sparse table
for range maxima over each posting list of a block and searches intervals of
documents best first: an interval's bound is the sum of its terms' maxima, an
interval with the highest bound is split at the document of greatest impact in
it, and short ones are scored as a whole. The search of a block ends when no
bound reaches the last of the best scores so far, which a task takes along from
block to block.

Items are read in blocks of bounded size; each is searched against all documents.
Null texts have no terms: such documents aren't counted, such items get no
rows. Documents without an id are counted, but never returned. Rows of
the query set that share an id are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.scan import ALPHANUMERIC, Words, chunks
from footfall.llm.tables import BENCHMARK, DOCUMENTS, read_table, stored

BEST = 20
#: Bytes of item texts that are searched at a time.
QUERY_BYTES = 4_000_000
#: A block of documents ends at so many documents or postings.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 13, 1_000_000
#: Documents in an interval that is scored as a whole, and intervals looked at in one step.
SHORT, AT_ONCE = 256, 16

_POSTINGS = "n_documents long, n_words long, terms array<int>, documents array<int>, doc_ids binary, sizes binary, keys binary, times binary"
_FOUND = "item int, doc_id long, score long"


@dataclass
class Items:
    """The terms of a block of items: sorted hashes with lengths, and each item's terms and their repeats."""

    codes: np.ndarray
    lengths: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[str | None]) -> Items:
        found = [Words(data, offsets, ALPHANUMERIC) for _, _, data, offsets in chunks(pa.array(texts, pa.large_string()))]
        codes, first = np.unique(np.concatenate([w.code for w in found]), return_index=True)
        lengths = np.concatenate([w.end - w.start for w in found])[first]
        own = [w.code[a:b] for w in found for a, b in zip(w.first[:-1], w.first[1:])]
        return cls(codes, lengths, [np.unique(np.searchsorted(codes, c), return_counts=True) for c in own])

    def among(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which ``words`` are terms, and which terms."""
        at = np.minimum(np.searchsorted(self.codes, words.code), len(self.codes) - 1)
        hits = np.flatnonzero((self.codes[at] == words.code) & (self.lengths[at] == words.end - words.start))
        return hits, at[hits]


def _postings(held: Broadcast):
    """Blocks of postings. A posting's key is its term times BLOCK_DOCUMENTS plus the document's number in the block."""

    def block(ids: list, sizes: list, keys: list, times: list) -> pa.RecordBatch:
        size, key, tf = np.concatenate(sizes), np.concatenate(keys), np.concatenate(times)
        order = np.argsort(key, kind="stable")
        terms, documents = np.unique(key // BLOCK_DOCUMENTS, return_counts=True)
        row = {
            "n_documents": int((size > 0).sum()), "n_words": int(size.sum()), "terms": terms.astype(np.int32), "documents": documents.astype(np.int32),
            "doc_ids": np.concatenate(ids).tobytes(), "sizes": size.tobytes(), "keys": np.diff(key[order], prepend=0).tobytes(), "times": tf[order].tobytes(),
        }
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], list(row))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, parts, documents, found = held.value, [], 0, 0
        for batch in batches:
            # Documents without an id are marked by the smallest number, which never wins.
            doc_ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            for a, b, data, offsets in chunks(batch.column(1)):
                words = Words(data, offsets, ALPHANUMERIC)
                hits, terms = items.among(words)
                owner, sizes = np.searchsorted(words.first, hits, "right") - 1, words.counts().astype(np.int64)
                for first in range(0, b - a, BLOCK_DOCUMENTS):
                    end = min(first + BLOCK_DOCUMENTS, b - a)
                    if documents + end - first > BLOCK_DOCUMENTS or found > BLOCK_POSTINGS:
                        yield block(*zip(*parts))
                        parts, documents, found = [], 0, 0
                    own = (owner >= first) & (owner < end)
                    keys, times = np.unique(terms[own] * BLOCK_DOCUMENTS + owner[own] - first + documents, return_counts=True)
                    parts.append((doc_ids[a + first : a + end], sizes[first:end], keys, times))
                    documents, found = documents + end - first, found + len(keys)
        if parts:
            yield block(*zip(*parts))

    return postings


class Postings:
    """The posting lists of a block of documents with their impacts and range maxima."""

    def __init__(self, doc_ids: np.ndarray, keys: np.ndarray, impacts: np.ndarray):
        self.doc_ids, self.keys, self.impacts = doc_ids, keys, impacts
        # The document is packed below the impact, so a maximum also tells where it stands.
        levels = [impacts * BLOCK_DOCUMENTS + keys % BLOCK_DOCUMENTS]
        while 2 ** len(levels) <= min(len(doc_ids), len(keys)):
            half, last = 2 ** (len(levels) - 1), levels[-1]
            levels.append(np.concatenate([np.maximum(last[:-half], last[half:]), last[-half:]]))
        self.levels = np.stack(levels)

    def highest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The greatest packed impact of postings ``first`` to ``end`` of one list; 0 if there are none."""
        size = end - first
        level = np.frexp(np.maximum(size, 1))[1] - 1
        first = np.minimum(first, len(self.keys) - 1)
        return np.where(size > 0, np.maximum(self.levels[level, first], self.levels[level, np.maximum(end - (1 << level), 0)]), 0)

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, best first) together with what this block adds to the first ``k``."""
        lists = terms.astype(np.int64) * BLOCK_DOCUMENTS
        held = lists[np.searchsorted(self.keys, lists) < np.searchsorted(self.keys, lists + BLOCK_DOCUMENTS)]
        repeats, lists = repeats[np.isin(lists, held)], held
        if not len(lists):
            return best
        # An interval is its documents ``low`` to ``high`` and, for each term, its postings ``first`` to ``end``.
        low, high = np.array([0]), np.array([len(self.doc_ids)])
        first, end = (np.searchsorted(self.keys, lists + x)[None] for x in (0, BLOCK_DOCUMENTS))
        bound, split = self._bounds(first, end, repeats)
        while len(low):
            least = best[0][k - 1] if len(best[0]) >= k else 1
            order = np.argsort(-bound, kind="stable")
            order = order[bound[order] >= least]
            now, later = order[:AT_ONCE], order[AT_ONCE:]
            if not len(now):
                break
            short = high[now] - low[now] <= SHORT
            best = self._with_scores(best, first[now[short]], end[now[short]], repeats, k)
            now = now[~short]
            at = split[now]
            left = np.searchsorted(self.keys, lists + at[:, None])
            right = left + (self.keys[np.minimum(left, len(self.keys) - 1)] == lists + at[:, None])
            best = self._with_scores(best, left, right, repeats, k)
            new_first, new_end = np.concatenate([first[now], right]), np.concatenate([left, end[now]])
            new_bound, new_split = self._bounds(new_first, new_end, repeats)
            low, high = np.concatenate([low[later], low[now], at + 1]), np.concatenate([high[later], at, high[now]])
            first, end = np.concatenate([first[later], new_first]), np.concatenate([end[later], new_end])
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])
        return best

    def _bounds(self, first: np.ndarray, end: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the sum of its terms' maxima, and the document of the greatest one."""
        packed = self.highest(first, end)
        highest = packed // BLOCK_DOCUMENTS * repeats
        return highest.sum(axis=1), np.take_along_axis(packed, highest.argmax(axis=1)[:, None], 1)[:, 0] % BLOCK_DOCUMENTS

    def _with_scores(self, best, first: np.ndarray, end: np.ndarray, repeats: np.ndarray, k: int):
        """``best`` with all documents that have one of the postings ``first`` to ``end`` of each term."""
        sizes = (end - first).ravel()
        if not sizes.any():
            return best
        at = np.arange(sizes.sum()) + np.repeat(first.ravel() - np.cumsum(sizes) + sizes, sizes)
        scores = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(scores, self.keys[at] % BLOCK_DOCUMENTS, self.impacts[at] * np.repeat(np.broadcast_to(repeats, first.shape).ravel(), sizes))
        scores[self.doc_ids == np.iinfo(np.int64).min] = 0
        good = np.flatnonzero(scores >= (best[0][k - 1] if len(best[0]) >= k else 1))
        if not len(good):
            return best
        scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.doc_ids[good]])
        order = np.lexsort((ids, -scores))[:k]
        return scores[order], ids[order]


def impacts(weights: np.ndarray, times: np.ndarray, sizes: np.ndarray, n_documents: int, n_words: int) -> np.ndarray:
    """What postings add to a score: the term's weight times its saturated frequency in a document of ``sizes`` terms."""
    return weights * (1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * sizes * n_documents // n_words)))


def _searched(held: Broadcast, k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, n_documents, n_words = held.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(terms)
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, sizes, steps, times = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "sizes", "keys", "times"))
                if len(steps):
                    keys = np.cumsum(steps)
                    found = impacts(weights[keys // BLOCK_DOCUMENTS], times, sizes[keys % BLOCK_DOCUMENTS], n_documents, n_words)
                    block = Postings(doc_ids, keys, found)
                    best = [block.search(*own, so_far, k) for own, so_far in zip(terms, best)]
        item = np.repeat(np.arange(len(terms), dtype=np.int32), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([b[x] for b in best]) for x in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return searched


def _search_block(documents: DataFrame, rows: list, k: int) -> DataFrame | None:
    """``item`` (its place in ``rows``), rank, doc_id and score; None if no item has a term."""
    spark = documents.sparkSession
    items = Items.of([r["text"] for r in rows])
    if not len(items.codes):
        return None
    held = spark.sparkContext.broadcast(items)
    index = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_postings(held), _POSTINGS), "ranked_search_postings")
    n_documents, n_words = index.agg(F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    # One row for each term of this block of items.
    holding = np.zeros(len(items.codes), np.int64)
    for term, count in index.select(F.inline(F.arrays_zip("terms", "documents"))).groupBy("terms").agg(F.sum("documents")).collect():
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)
    counted = spark.sparkContext.broadcast((items.terms, weights, n_documents, n_words))
    found = index.select("doc_ids", "sizes", "keys", "times").mapInArrow(_searched(counted, k), _FOUND)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = stored(found.select("item", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k), "ranked_search")
    for used in (held, counted):
        used.destroy()
    return ranked


def ranked_search(documents: DataFrame, items: DataFrame, k: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """For each row of ``items`` (item_id, text) its ``k`` best ``documents`` with a score above 0.

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked by doc_id.
    """
    spark, kind = documents.sparkSession, items.schema["item_id"].dataType
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // query_bytes
    parts = [spark.createDataFrame([], "rank int, doc_id long, score long").select(F.lit(None).cast(kind).alias("item_id"), "*")]
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).where("text is not null").select("item_id", "text").collect()
        found = _search_block(documents, rows, k) if rows else None
        if found is not None:
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {kind.simpleString()}")
            parts.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return ranked_search(read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, BENCHMARK))
