"""Removing long byte strings that stand earlier in the corpus.

A window is ``WINDOW`` consecutive bytes of one text. Every byte of a window
that also starts earlier (smaller doc_id, or the same text further left) goes.
The windows of a corpus are its suffixes cut to that depth; grouping equal ones
needs no full suffix order, but one row for each byte would be far too many:

* Each window is named by the smallest hash among its ``GRAM``-byte strings.
  Neighbouring windows mostly share it, so they form stretches of about thirty;
  equal windows have equal names.
* A compact map of the names that occur twice drops nearly all other stretches.
* Stretches with equal bytes are grouped. All but the first are repeated whole.
* Where stretches share a name but not all bytes, repeated text begins or ends.
  Only the first of each different stretch there is taken apart, first into parts
  of ``PART`` windows, which are grouped in the same way, then into windows.

Null and empty texts, and texts shorter than a window, stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import scan
from footfall.llm.repeats import later_occurrences
from footfall.llm.tables import DOCUMENTS, read_table, stored
from footfall.llm.taken_places import is_set, often_taken, places

WINDOW = 100
#: Bytes in the strings that name windows. A window has 65 of them.
GRAM = 36
#: Windows in the parts that stretches are first taken apart into.
PART = 8

_PLACE_BITS = 26
_CODES = scan.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_POWERS = scan._Powers(0xC2B2AE3D27D4EB4F)


class Bytes:
    """Hashes of any stretch of a run of texts."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _POWERS.upto(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.up[: len(data)], out=self.total[1:])

    def every(self, size: int) -> np.ndarray:
        n = max(0, len(self.total) - size)
        return scan.mix((self.total[size:] - self.total[:n]) * self.down[:n])

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scan.mix((self.total[end] - self.total[first]) * self.down[first])


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(name, hash of the bytes, text, first window, last window, place of the naming string) of each stretch; windows by where they start."""
    if len(data) < WINDOW:
        empty = np.zeros(0, np.int64)
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty, empty
    held = Bytes(data)
    grams = held.every(GRAM)
    # The hash in the high bits, the place below: the leftmost wins a tie.
    least = (grams & ~np.uint64((1 << _PLACE_BITS) - 1)) | (np.arange(len(grams), dtype=np.uint64) & np.uint64((1 << _PLACE_BITS) - 1))
    for step in (1, 2, 4, 8, 16, 32, 1):
        least = np.minimum(least[:-step], least[step:])
    start = np.arange(len(least))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = start + WINDOW <= offsets[text + 1]
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    ends = inside
    ends[:-1] &= begins[1:] | ~inside[1:]
    last = np.flatnonzero(ends)
    place = first + ((least[first] - first.astype(np.uint64)) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    # The smallest of many hashes are small; mixing spreads the names again.
    return scan.mix(grams[place]), held.between(first, last + WINDOW), text[first], first, last, place


def _names(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in scan.chunks(texts):
        yield _stretches(data, offsets)[0]


_ROWS = "name long, key long, doc_id long, span long"
_FIRST, _LAST = np.int64(1 << 16), np.int64(1 << 8)


def _rows(names: np.ndarray, keys: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Stretches as rows. A span is one number that sorts by its first window."""
    spans = first * _FIRST + (last - first) * _LAST + (at - first)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (names.view(np.int64), keys.view(np.int64), ids.astype(np.int64), spans)], ["name", "key", "doc_id", "span"])


def _unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, place of the naming string) of each span."""
    first = spans // _FIRST
    return first, first + spans % _FIRST // _LAST, first + spans % _LAST


def _shared_stretches(held: Broadcast):
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = held.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for i, _, data, offsets in scan.chunks(batch.column("text")):
                names, keys, text, *found = _stretches(data, offsets)
                keep = np.flatnonzero(is_set(twice, places(names)))
                text = text[keep]
                yield _rows(names[keep], keys[keep], ids[i + text], *[f[keep] - offsets[text] for f in found])

    return shared


def _parts(size: int):
    """Takes the ``spans`` of each text apart into stretches of at most ``size`` windows.

    A window's part follows from its distance to the string that names it, so
    equal windows lie in equal parts. A part is named by the bytes that all its
    possible windows share.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("spans")
            row = np.repeat(np.arange(len(ids)), spans.value_lengths().to_numpy(zero_copy_only=False))
            flat = spans.flatten().to_numpy(zero_copy_only=False)
            for i, j, data, offsets in scan.chunks(batch.column("text")):
                held, (a, b) = Bytes(data), np.searchsorted(row, [i, j])
                text = row[a:b] - i
                first, last, at = [f + offsets[text] for f in _unpacked(flat[a:b])]
                number = (at - first) // size - (at - last) // size + 1
                span = np.repeat(np.arange(b - a), number)
                nearest = ((at - last) // size)[span] + np.arange(len(span)) - np.repeat(np.cumsum(number) - number, number)
                latest = at[span] - nearest * size
                first, last = np.maximum(first[span], latest - size + 1), np.minimum(last[span], latest)
                begin = offsets[text[span]]
                names = held.between(latest, latest - size + 1 + WINDOW)
                yield _rows(names, held.between(first, last + WINDOW), ids[i + text[span]], first - begin, last - begin, at[span] - begin)

    return parts


def _rest():
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for i, j, data, offsets in scan.chunks(texts):
            for k in range(i, j):
                own = data[offsets[k - i] : offsets[k - i + 1]]
                gone = np.zeros(len(own) + 1, np.int32)
                if spans[k].is_valid:
                    first, last, _ = _unpacked(spans[k].values.to_numpy(zero_copy_only=False))
                    np.add.at(gone, first, 1)
                    np.add.at(gone, last + WINDOW, -1)
                gone = np.cumsum(gone)[:-1] > 0
                rows.append({"n_bytes": len(own), "n_removed": int(gone.sum()), "n_spans": int((gone & ~np.concatenate([[False], gone[:-1]])).sum()), "kept": own[~gone].tobytes()})
        return pa.array(rows, kind)

    return rest


def _firsts(rows: DataFrame, name: str) -> DataFrame:
    """The first of each different stretch, and how many there are. Equal bytes have equal names, so the key alone groups them."""
    place = F.min(F.struct("doc_id", "span", "name"))
    return stored(rows.groupBy("key").agg(place.alias("place"), F.count("*").alias("times")).select("key", "place.*", "times"), name)


def _later(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows with the same bytes as an earlier one."""
    known = firsts.where("times > 1").select("key", F.struct("doc_id", "span").alias("place"))
    return rows.join(known, "key").where(F.struct("doc_id", "span") > F.col("place")).select("doc_id", "span")


def _edges(firsts: DataFrame) -> DataFrame:
    """By document, the first of each different stretch whose name also stands on others."""
    mixed = firsts.groupBy("name").agg(F.count("*").alias("kinds")).where("kinds > 1").select("name")
    return firsts.join(mixed, "name").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_bytes, n_removed, n_spans (runs of removed bytes) and the ``kept`` bytes."""
    documents = documents.select("doc_id", "text")
    long = documents.where(F.octet_length("text") >= WINDOW)
    twice = often_taken(long.select("text"), _names, 2)
    stretches = stored(long.mapInArrow(_shared_stretches(twice), _ROWS), "repeated_bytes_stretches")
    firsts = _firsts(stretches, "repeated_bytes_first_stretches")
    parts = stored(long.join(_edges(firsts), "doc_id").mapInArrow(_parts(PART), _ROWS), "repeated_bytes_parts")
    first_parts = _firsts(parts, "repeated_bytes_first_parts")
    windows = stored(long.join(_edges(first_parts), "doc_id").mapInArrow(_parts(1), _ROWS).select("key", "doc_id", "span"), "repeated_bytes_windows")

    later = _later(stretches, firsts).union(_later(parts, first_parts)).union(later_occurrences(windows, "doc_id", "span").select("doc_id", "span"))
    spans = later.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return documents.join(spans, "doc_id", "left").select("doc_id", _rest()("text", "spans").alias("x")).select("doc_id", "x.*")


def repeated_byte_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document stand earlier in the corpus, and a checksum of the others."""
    return remove_repeated_bytes(read_table(spark, tables_dir, DOCUMENTS)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
