"""Token-id files: a corpus encoded for training, compressed, with random access.

Documents are sorted over the whole corpus, by id or as the caller asks, and
encoded; each gets an end id. A file row is a shard, a run of documents of about ``SHARD_IDS`` ids:

=============  ==============================================================
part, place    its place: shards are in order of part, then place
before         ids in earlier shards of the part
doc_ids        int64 ids of its documents
ends           int64, where each document's sequence ends in ``sequence``
first_new      ids from here on stand for rules
rules, sizes   pairs of ids, and the number of ids each rule expands to
sequence       the compressed ids
=============  ==============================================================

Binary columns are little-endian; ``wide`` says whether ids take four bytes
instead of two. The rows are written as Parquet by Spark, so files can be in any
store and a repeated task leaves no second copy.

Null texts are encoded like empty ones: the end id alone. Sorted by id,
documents with equal ids follow each other.
"""

from __future__ import annotations

import codecs
import json
import os
import string
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm import repair
from footfall.llm.tables import DOCUMENTS, read_table
from footfall.plans.workspace import new_run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARD_IDS = 2_000_000
#: Words whose ids a task remembers.
REMEMBERED = 200_000

_SHARDS = "part int, place int, before long, n_ids long, wide boolean, doc_ids binary, ends binary, first_new int, rules binary, sizes binary, sequence binary"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: An apostrophe can begin a word part, so it isn't among the marks that may follow a word.
_MARKS = string.punctuation.replace("'", "")


def _byte_letters() -> str:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return "".join(chr(b if b in printable else 256 + sum(x not in printable for x in range(b))) for b in range(256))


class Encoder:
    """Encodes whole texts to packed ids.

    Where the tokenizer lower-cases and never joins text across white space, a
    text's ids are those of its words in turn, so each different word is
    encoded once. Words of Latin letters go straight to the tokenizer's BPE
    model. Any other tokenizer gets each text whole.
    """

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        size = self.tokenizer.get_vocab_size()
        self.wide = size > 1 << 15 and size + repair.ROUNDS * repair.RULES_PER_ROUND > 1 << 16
        self.first_new, self.kind = size, "I" if self.wide else "H"
        read = json.loads(config)
        steps = [x["type"] for x in (read.get("normalizer") or {}).get("normalizers", [])]
        splits = [x.get("pattern", {}).get("Regex") for x in (read.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and splits == [_WORD_PATTERN, None] and not any(x["lstrip"] or x["rstrip"] or " " in x["content"] for x in read["added_tokens"])
        self.letters, self.known = _byte_letters(), {"": b""}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        known, kind, bpe, letters = self.known, self.kind, self.tokenizer.model.tokenize, self.letters
        rest = []
        for word in words:
            body = word.rstrip(_MARKS)
            tail = known.get(word[len(body) :])
            # The tokenizer lower-cases the dotted capital I in another way than Python.
            if tail is not None and body.isalpha() and (body.isascii() or max(body) < "\u0250" and "\u0130" not in body):
                low = body.lower()
                if not low.isascii():
                    low = codecs.charmap_decode(low.encode(), "strict", letters)[0]
                known[word] = array(kind, [x.id for x in bpe(low)]).tobytes() + tail
            else:
                rest.append(word)
        for k in range(0, len(rest), 1000):
            known.update(zip(rest[k : k + 1000], self._whole(rest[k : k + 1000])))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._whole(texts)
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        if len(known) > REMEMBERED or len(known) == 1:
            known.clear()
            known[""] = b""
            tails = [mark * n for mark in _MARKS for n in (1, 2, 3)]
            known.update(zip(tails, self._whole(tails)))
        new = set().union(*split).difference(known)
        if new:
            self._learn(list(new))
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(config: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that later tasks know the earlier ones' words."""
    return Encoder(config)


def _shard(encoder: Encoder, part: int, place: int, before: int, doc_ids: list[int], packed: list[bytes]) -> pa.RecordBatch:
    kind = np.uint32 if encoder.wide else np.uint16
    ids = np.frombuffer(b"".join(packed), kind)
    last = np.zeros(len(ids), bool)
    last[np.cumsum([len(x) // ids.itemsize for x in packed]) - 1] = True
    sequence, last, rules = repair.compress(ids, last, encoder.first_new, (1 << 8 * ids.itemsize) - 1)
    row = {
        "part": part, "place": place, "before": before, "n_ids": len(ids), "wide": encoder.wide, "doc_ids": np.array(doc_ids, np.int64).tobytes(), "ends": (np.flatnonzero(last) + 1).tobytes(),
        "first_new": encoder.first_new, "rules": rules.tobytes(), "sizes": repair.lengths(rules, encoder.first_new).astype(np.uint32).tobytes(), "sequence": sequence.tobytes(),
    }
    kinds = {"part": pa.int32(), "place": pa.int32(), "before": pa.int64(), "n_ids": pa.int64(), "wide": pa.bool_(), "first_new": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.binary())) for k, v in row.items()], list(row))


def _encoded(config: Broadcast, end_id: int, shard_ids: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part = _encoder(config.value), TaskContext.get().partitionId()
        end = array(encoder.kind, [end_id]).tobytes()
        place = before = held = 0
        doc_ids, packed = [], []
        for batch in batches:
            for k in range(0, len(batch), 256):
                rows = batch.slice(k, 256)
                doc_ids += rows.column("doc_id").to_pylist()
                new = [ids + end for ids in encoder.encode([text or "" for text in rows.column("text").to_pylist()])]
                packed += new
                held += sum(map(len, new)) // len(end)
                if held >= shard_ids:
                    yield _shard(encoder, part, place, before, doc_ids, packed)
                    place, before, held, doc_ids, packed = place + 1, before + held, 0, [], []
        if doc_ids:
            yield _shard(encoder, part, place, before, doc_ids, packed)

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, shard_ids: int = SHARD_IDS, order: Sequence[Column] = ()) -> None:
    """Encode ``documents`` (doc_id, text) with the tokenizer file ``tokenizer`` into a new folder ``path``.

    They are sorted by the columns ``order``, or by doc_id if there are none.
    """
    with open(tokenizer, encoding="utf-8") as file:
        config = documents.sparkSession.sparkContext.broadcast(file.read())
    places = [f"_place{k}" for k in range(len(order))]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[column.alias(place) for column, place in zip(order, places)])
    keys = places or ["doc_id"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(_encoded(config, end_id, shard_ids), _SHARDS).write.parquet(path)


def shard_documents(row: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, ids before it in the shard, its ids) of each document of a shard."""
    kind = np.uint32 if row["wide"] else np.uint16
    decoder = repair.Decoder(np.frombuffer(row["rules"], kind).reshape(-1, 2), np.frombuffer(row["sizes"], np.uint32).astype(np.int64), row["first_new"])
    sequence, begin, start = np.frombuffer(row["sequence"], kind), 0, 0
    for doc_id, end in zip(np.frombuffer(row["doc_ids"], np.int64).tolist(), np.frombuffer(row["ends"], np.int64).tolist()):
        ids = decoder.expand(sequence[begin:end])
        yield doc_id, start, ids
        begin, start = end, start + len(ids)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            found = [(doc_id, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, start, ids in shard_documents(row)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start (ids of all documents before it), n_tokens and the CRC-32 of its ids."""
    shards = spark.read.schema(_SHARDS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids")).select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first"))
    # One row for each task that wrote.
    placed = shards.join(F.broadcast(parts), "part").withColumn("start", F.col("first") + F.col("before"))
    return placed.select("start", "wide", "doc_ids", "ends", "first_new", "rules", "sizes", "sequence").mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_and_digest(documents: DataFrame, tokenizer: str | None = None, order: Sequence[Column] = ()) -> DataFrame:
    """Write token files of ``documents`` to a new shared folder and read every document's digest back."""
    path = new_run_dir(documents.sparkSession, "token_files")
    write_token_files(documents, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order=order)
    return read_digests(documents.sparkSession, path)


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, number of ids and checksum, as read back from its token file."""
    return write_and_digest(read_table(spark, tables_dir, DOCUMENTS))
