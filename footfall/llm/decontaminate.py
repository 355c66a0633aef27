"""Finding benchmark passages in training documents.

The words of every benchmark item are cut into overlapping windows of
``window`` words; an item with fewer words is one window. The windows' hashes
are a small set that every task holds. Each task slides over its documents'
words, looks every window up and compares the words themselves where a hash is
found. Documents are never shuffled.

The benchmark is read in blocks of at most ``block_bytes`` bytes of text, each
broadcast on its own, so that what a task holds is bounded however large the
benchmark grows; one block is the normal case.

Null and empty documents have no words and are clean. Benchmark items without
words are ignored; items with equal ids are one item; words of an item whose id
is null count as hits, but the item is not listed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import scan
from footfall.llm.tables import BENCHMARK, DOCUMENTS, read_table

#: Words in a window.
WINDOW = 13
#: A document is contaminated if at least one in this many of its words is hit.
ONE_IN = 20
#: Bytes of benchmark text in one broadcast block.
BLOCK_BYTES = 8_000_000

_SPANS = "array<struct<start:int,end:int,item:string>>"
_FOUND = f"struct<n_words:bigint,spans:{_SPANS}>"
_DIGEST = "struct<n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean>"
_FILTER_BITS = 22


class Windows:
    """The windows of a block of benchmark items, by number of words and hash."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.by_size: dict[int, dict[int, list[tuple[bytes, str | None]]]] = {}
        texts = pa.array([text for _, text in items], pa.large_string())
        for i, j, data, offsets in scan.chunks(texts):
            words = scan.Words(data, offsets, scan.ALPHANUMERIC)
            for k in range(i, j):
                a, b = int(words.first[k - i]), int(words.first[k - i + 1])
                size = min(window, b - a)
                if not size:
                    continue
                codes = words.windows(size)
                found = self.by_size.setdefault(size, {})
                for p in range(a, b - size + 1):
                    entry = (_plain(data, words, p, size), items[k][0])
                    known = found.setdefault(int(codes[p]), [])
                    if entry not in known:
                        known.append(entry)
        self.sorted = {size: np.sort(np.fromiter(found, np.uint64, len(found))) for size, found in self.by_size.items()}
        self.filters = {}
        for size, codes in self.sorted.items():
            self.filters[size] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[size][codes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, texts: pa.Array) -> list[tuple[int, list[tuple[int, int, str | None]]]]:
        """Per text: its number of words and its hits as (first word, end word, item)."""
        out: list[tuple[int, list]] = []
        for _, _, data, offsets in scan.chunks(texts):
            words = scan.Words(data, offsets, scan.ALPHANUMERIC)
            hits = [(int(n), []) for n in words.counts()]
            for size, known in self.sorted.items():
                codes = words.windows(size)
                at = np.flatnonzero(self.filters[size][codes >> np.uint64(64 - _FILTER_BITS)])
                at = at[known[np.minimum(np.searchsorted(known, codes[at]), len(known) - 1)] == codes[at]]
                for p, text in zip(at.tolist(), (np.searchsorted(words.first, at, "right") - 1).tolist()):
                    first = int(words.first[text])
                    if p + size > words.first[text + 1]:
                        continue
                    plain = _plain(data, words, p, size)
                    hits[text][1].extend((p - first, p - first + size, item) for exact, item in self.by_size[size][int(codes[p])] if exact == plain)
            out.extend(hits)
        return out


def _plain(data: np.ndarray, words: scan.Words, first: int, size: int) -> bytes:
    """The words themselves, lower-cased and joined by spaces."""
    return b" ".join(data[words.start[k] : words.end[k]].tobytes().lower() for k in range(first, first + size))


def _blocks(benchmark: DataFrame, block_bytes: int):
    """Items in runs of at most ``block_bytes`` bytes, read one partition at a time."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        size = len(row[1].encode())
        if block and held + size > block_bytes:
            yield block
            block, held = [], 0
        block.append((row[0], row[1]))
        held += size
    yield block


def _look_up(held: Broadcast):
    @F.arrow_udf(_FOUND)
    def look_up(texts: pa.Array) -> pa.Array:
        rows = [{"n_words": n, "spans": [{"start": a, "end": b, "item": i} for a, b, i in hits]} for n, hits in held.value.find(texts)]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item", pa.string())])))]))

    return look_up


def find_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, text: str = "text", to: str = "found") -> DataFrame:
    """``documents`` with a column ``to``: ``n_words`` and ``spans``.

    A span is a window of an item found in the document: its first word, the
    word after its last, counted from 0, and the item's id as text.
    """
    context = documents.sparkSession.sparkContext
    per_block = []
    for items in _blocks(benchmark, block_bytes):
        per_block.append(_look_up(context.broadcast(Windows(items, window)))(F.col(text)))
    if len(per_block) == 1:
        return documents.withColumn(to, per_block[0])
    every = F.array(*per_block)
    return documents.withColumn(to, F.struct(every[0]["n_words"].alias("n_words"), F.flatten(F.transform(every, lambda x: x["spans"])).alias("spans")))


def summarise(found, one_in: int = ONE_IN):
    """Hit words and items of a ``found`` column; ``contaminated`` if one word in ``one_in`` or more is hit."""

    @F.arrow_udf(_DIGEST)
    def digest(column: pa.Array) -> pa.Array:
        rows = []
        for x in column.to_pylist():
            hit, end = 0, 0
            for a, b in sorted({(s["start"], s["end"]) for s in x["spans"]}):
                hit += max(0, b - max(a, end))
                end = max(end, b)
            items = sorted({s["item"] for s in x["spans"]} - {None})
            rows.append({"n_words": x["n_words"], "n_hit": hit, "n_items": len(items), "items_sha256": hashlib.sha256(",".join(items).encode()).hexdigest(), "contaminated": hit > 0 and one_in * hit >= x["n_words"]})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()), ("contaminated", pa.bool_())]))

    return digest(found)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those that stand in a benchmark passage, and the verdict."""
    documents = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    found = find_spans(documents, read_table(spark, tables_dir, BENCHMARK)).select("doc_id", "found")
    return found.select("doc_id", summarise(F.col("found")).alias("x")).select("doc_id", "x.*")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold benchmark passages; the others stay as they are."""
    columns = documents.columns
    row = documents.select(F.struct(*[documents[c] for c in columns]).alias("row"), documents["text"].alias("text"))
    found = find_spans(row, benchmark)
    return found.where(~summarise(F.col("found"))["contaminated"]).select("row.*")
