"""Removing passages that repeat, sentence by sentence.

A run is the shortest one of several consecutive sentences with at least
``RUN_WORDS`` words. Every run of every document is hashed and the hashes are
joined over the corpus. What a repeated run covers is removed, except where the
run stands first (smallest doc_id, then place). A single sentence that others
also say stays.

Repeated passages rarely begin and end with a sentence. So sentences of
``PART_WORDS`` words or more are cut into parts, and runs begin and end with
those: a long sentence is cut before the word with the smallest hash among any
``PART_WORDS`` in a row, which cuts copies at the same words, whatever stands
around them. If a run has enough words within one sentence, it goes on to that
sentence's end, and ``NEXT_WORDS`` of the next sentence must be the same too (or
to its beginning, with the words before). Only sentences of ``LONG`` words or
more count as several. So a repeated passage of ``2 * PART_WORDS - 1 +
RUN_WORDS`` words (49) holds a whole run wherever it begins and ends.

Sentences end at a word that ends in ``.``, ``!`` or ``?``, or at a line end.
Words are compared without regard to ASCII case. Null and empty texts have no
sentences and stay as they are; a text shorter than a run is never removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import scan
from footfall.llm.repeats import later_occurrences
from footfall.llm.tables import DOCUMENTS, read_table

RUN_WORDS = 20
PART_WORDS = 15
NEXT_WORDS = 5
LONG = 40

_CLOSING = np.isin(np.arange(256), list(b".!?"))
_OPEN_MARKS = np.isin(np.arange(256), list(b"\"')]"))
_LINE_END = np.isin(np.arange(256), [0x0A, 0x0D])


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[scan.Words, np.ndarray]:
    """The words, and the number of the first word of each sentence, plus the number of words."""
    words = scan.Words(data, offsets, scan.SPACED)
    if not len(words.start):
        return words, np.zeros(1, np.int64)
    lines = np.concatenate([[0], np.cumsum(_LINE_END[data])])
    last = words.end - 1
    last = np.where(_OPEN_MARKS[data[last]] & (last > words.start), last - 1, last)
    ends = _CLOSING[data[last]]
    ends[:-1] |= lines[words.start[1:]] > lines[words.end[:-1]]
    begins = np.concatenate([[True], ends[:-1]])
    begins[words.first[:-1][words.first[:-1] < len(begins)]] = True
    return words, np.append(np.flatnonzero(begins), len(begins))


def _parts(words: scan.Words, edges: np.ndarray) -> np.ndarray:
    """``edges`` of sentences, with those of the parts of long ones."""
    if len(words.code) < PART_WORDS:
        return edges
    order = scan.mix(words.code)
    # The last of the smallest in every stretch of words.
    least, at = order[: len(order) - PART_WORDS + 1].copy(), np.arange(len(order) - PART_WORDS + 1)
    for k in range(1, PART_WORDS):
        later = order[k : k + len(least)]
        smaller = later <= least
        np.copyto(least, later, where=smaller)
        at[smaller] = np.flatnonzero(smaller) + k
    sentence = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    whole = sentence[: len(at)] == sentence[PART_WORDS - 1 :]
    return np.union1d(edges, at[whole])


def _runs(words: scan.Words, sentences: np.ndarray, edges: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(text, first part, end part, hash) of every run, each once."""
    part = np.arange(len(edges) - 1)
    text = np.searchsorted(words.first, edges[:-1], "right") - 1
    sentence = np.searchsorted(sentences, edges[:-1], "right") - 1
    begins, ends = sentences[sentence], sentences[sentence + 1]
    last = np.searchsorted(edges, edges[:-1] + least) - 1
    first = np.searchsorted(edges, edges[1:] - least, "right") - 1

    forward = part[edges[:-1] + least <= words.first[text + 1]]
    backward = part[edges[1:] - least >= words.first[text]]
    pairs = np.concatenate([np.stack([forward, last[forward]], 1), np.stack([first[backward], backward], 1)])
    several = (sentence[pairs[:, 0]] != sentence[pairs[:, 1]]) | ((ends - begins)[pairs[:, 0]] >= LONG)
    code = np.unique(pairs[several] @ np.array([len(edges), 1]))
    a, b = code // len(edges), code % len(edges) + 1

    # Runs within a sentence, with words of the next or of the one before.
    forward = forward[(sentence[last[forward]] == sentence[forward]) & (ends[forward] + NEXT_WORDS <= words.first[text[forward] + 1])]
    backward = backward[(sentence[first[backward]] == sentence[backward]) & (begins[backward] - NEXT_WORDS >= words.first[text[backward]])]
    kind = np.repeat(np.arange(3, dtype=np.uint64), [len(a), len(forward), len(backward)])
    hashes = words.between(np.concatenate([edges[a], edges[forward], begins[backward] - NEXT_WORDS]), np.concatenate([edges[b], ends[forward] + NEXT_WORDS, edges[backward + 1]]))
    a = np.concatenate([a, forward, np.searchsorted(edges, begins[backward])])
    b = np.concatenate([b, np.searchsorted(edges, ends[forward]), backward + 1])
    # Runs of different kinds may have the same words but cover different parts.
    return text[a], a, b, hashes + kind


def _hashed_runs(least: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for i, _, data, offsets in scan.chunks(batch.column("text")):
                words, sentences = _sentences(data, offsets)
                if len(sentences) < 2:
                    continue
                edges = _parts(words, sentences)
                text, first, end, hashes = _runs(words, sentences, edges, least)
                before = np.searchsorted(edges, words.first[text])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[i + text].astype(np.int64)), pa.array((first - before).astype(np.int32)), pa.array((end - before).astype(np.int32))],
                    ["key", "doc_id", "first", "end"],
                )

    return hashed


_KEPT = pa.struct([("text", pa.string()), ("n_sentences", pa.int64()), ("n_removed", pa.int64()), ("words_removed", pa.int64())])


def _without():
    @F.arrow_udf("struct<text:string,n_sentences:bigint,n_removed:bigint,words_removed:bigint>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for i, j, data, offsets in scan.chunks(texts):
            words, sentences = _sentences(data, offsets)
            edges = _parts(words, sentences)
            at, begins = np.searchsorted(edges, words.first), np.isin(edges, sentences)
            for k in range(i, j):
                a, b, found = int(at[k - i]), int(at[k - i + 1]), spans[k].as_py()
                n_sentences = int(begins[a:b].sum())
                if not found:
                    rows.append({"text": texts[k].as_py(), "n_sentences": n_sentences, "n_removed": 0, "words_removed": 0})
                    continue
                gone = np.zeros(b - a + 1, np.int64)
                for span in found:
                    gone[span["first"]] += 1
                    gone[span["end"]] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                # A part reaches to the next one's first word.
                starts = np.append(words.start[edges[a:b]], offsets[k - i + 1])
                starts[0] = offsets[k - i]
                kept = b"".join(data[x:y].tobytes() for x, y, g in zip(starts[:-1], starts[1:], gone) if not g)
                rows.append({"text": kept.decode(), "n_sentences": n_sentences, "n_removed": len(np.unique(np.cumsum(begins[a:b])[gone])), "words_removed": int(np.diff(edges[a : b + 1])[gone].sum())})
        return pa.array(rows, _KEPT)

    return without


def remove_repeated_sentences(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Per document (doc_id, text): its text without repeated passages, how many sentences lost words, and how many words went."""
    documents = documents.select("doc_id", "text")
    runs = documents.where("text is not null").mapInArrow(_hashed_runs(run_words), "key long, doc_id long, first int, end int")
    spans = later_occurrences(runs, "doc_id", "first").groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    return documents.join(spans, "doc_id", "left").select("doc_id", _without()("text", "spans").alias("x")).select("doc_id", "x.*")


def repeated_sentence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or it itself, has already."""
    return remove_repeated_sentences(read_table(spark, tables_dir, DOCUMENTS))
