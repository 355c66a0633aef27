"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

A document's set holds the hashes of its distinct shingles (runs of
``SHINGLE`` words). Sorted by one global order, two sets that are similar enough
must share a hash among their first few, the prefix. Any order gives the same
links; shingles that are common in the corpus come last, which keeps them out of
prefixes.

* Documents with the same prefix and the same number of shingles form a group.
  Only one of them enters the join.
* A compact map of the hashes that stand in two prefixes drops nearly all others.
* Two groups are candidates if their prefixes share a hash after which both have
  enough hashes left to overlap as much as similar sets must. The first hash that
  two similar sets share is always such a one. As rare hashes come first, copies
  with too many shingles of their own never meet. Groups are then expanded to
  their different sets, and each pair is verified on the whole sets.
* First every set is compared with only one of those that share a hash with it,
  so the pairs grow with the prefixes and not with their square. That joins most
  copies into components. Then all candidate pairs that still lie in different
  components are compared, so no link is missed that could join two of them.
  A pair that shares many hashes is only looked at where the ones just before differ,
  which holds for the first. What stands before that in either set is missing in
  the other. For hashes that many sets share, the join also compares parity bits of
  the common hashes: two sets differ in at least as many of them as in bits. Both
  counts together can't be too high for similar sets, so no such pair is lost.

Texts without words, null among them, have empty sets and are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from footfall.llm import scan
from footfall.llm.components import components
from footfall.llm.tables import DOCUMENTS, read_table, stored
from footfall.llm.taken_places import is_set, often_taken, places

#: Words in a shingle; a shorter text is one shingle.
SHINGLE = 5
#: Least similarity of linked documents, as a fraction.
SIMILAR = (75, 100)
#: Shingles in so many documents come last in the order. It changes speed only.
COMMON = 3

#: From this many sets on, a shared hash's rows carry parity bits. It changes speed only.
CROWDED = 16
#: Parity bits of a set, in words of 64.
PARITY_WORDS = 8

#: Ids of documents to verify are sent to all tasks up to this number; beyond it the texts are shuffled to them.
BROADCAST_IDS = 1_000_000

_TOKEN = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text."""
    for i, _, data, offsets in scan.chunks(texts):
        words = scan.Words(data, offsets, scan.SPACED)
        by_size = {SHINGLE: words.windows(SHINGLE)}
        for k, n in enumerate(words.counts().tolist()):
            size, first = min(n, SHINGLE), words.first[k]
            if size and size not in by_size:
                by_size[size] = words.windows(size)
            yield i + k, np.unique(by_size[size][first : first + n - size + 1]) if n else np.zeros(0, np.uint64)


def _prefix_length(n: int) -> int:
    part, whole = SIMILAR
    return n - -(-part * n // whole) + 1


def _parity(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of the hashes falls on each bit, as 64-bit words."""
    bits = 64 * PARITY_WORDS
    return np.packbits(np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.int64)


def _prefixes(often: Broadcast):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = often.value
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for k, tokens in shingle_sets(batch.column("text")):
                n = len(tokens)
                if not n:
                    rows.append((0, b"", b"", [], 0, _parity(tokens)))
                    continue
                is_late = is_set(held, places(tokens))
                prefix = np.concatenate([tokens[~is_late], tokens[is_late]])[: _prefix_length(n)]
                rows.append((n, hashlib.blake2b(tokens.tobytes(), digest_size=16).digest(), hashlib.blake2b(prefix.tobytes() + n.to_bytes(8, "little"), digest_size=16).digest(), (prefix & _TOKEN).view(np.int64), n - int(is_late.sum()), _parity(tokens[is_late])))
            n, same, alike, prefix, early, parity = zip(*rows) if rows else ((), (), (), (), (), ())
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefix])]).astype(np.int32)
            flat = np.concatenate([np.asarray(p, np.int64) for p in prefix]) if prefix else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(alike, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(early, pa.int64()), pa.array(parity, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "alike", "prefix", "early", "parity"],
            )

    return cut


def _spread(prefixes: pa.Array) -> np.ndarray:
    """The hashes in ``prefixes``, mixed: prefixes hold the smallest ones, which would crowd a map."""
    return scan.mix(prefixes.flatten().to_numpy(zero_copy_only=False).view(np.uint64))


def _met_elsewhere(twice: Broadcast):
    """Keeps of each prefix the hashes that may stand in another one, with their places and the hashes just before."""

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column("prefix")
            length = prefixes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(length)])
            keep = np.flatnonzero(is_set(twice.value, places(_spread(prefixes))))
            at = (keep - np.repeat(ends[:-1], length)[keep]).astype(np.int32)
            flat = prefixes.flatten().to_numpy(zero_copy_only=False)
            kept = pa.StructArray.from_arrays([pa.array(at), pa.array(flat[keep]), pa.array(flat[keep - 1], mask=at == 0)], ["at", "token", "before"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(keep, ends).astype(np.int32)), kept)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_shingles"), lists], ["doc_id", "n", "tokens"])

    return met


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [s.tobytes() for _, s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(held, pa.binary())], ["doc_id", "held"])


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    part, whole = SIMILAR
    out = []
    for a, b in zip(left, right):
        x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        out.append(whole * shared >= part * (len(both) - shared))
    return pa.array(out, pa.bool_())


def _may_link(n, at, m, other) -> F.Column:
    """Whether sets of n and m hashes can be similar enough if the first one they share has these places."""
    part, whole = SIMILAR
    return (part + whole) * F.least(n - at, m - other) >= part * (n + m)


def _may_differ_so(one: dict[str, F.Column], other: dict[str, F.Column]) -> F.Column:
    """Whether two sets can be similar enough by their parity bits and what stands before the first hash they share; true where bits are missing."""
    part, whole = SIMILAR
    differ = sum((F.bit_count(one["parity"][i].bitwiseXOR(other["parity"][i])) for i in range(PARITY_WORDS)), F.lit(0))
    alone = F.least(one["at"], one["early"]) + F.least(other["at"], other["early"])
    return F.coalesce((part + whole) * (differ + alone) <= (whole - part) * (one["n"] + other["n"]), F.lit(True))


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) of documents whose whole sets are similar."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near_duplicate_ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    sets = stored(documents.join(ids, "doc_id", "left_semi").mapInArrow(_packed_sets, "doc_id long, held binary"), "near_duplicate_sets")
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("held").alias("right")), "b").join(sets.select(F.col("doc_id").alias("a"), F.col("held").alias("left")), "a")
    return both.where(_similar("left", "right")).select("a", "b")


_PLACED = ["component", "set_id", "n", "at"]
_COMPARED = ["before", "early", "parity"]


def _labelled(sets: DataFrame, joined: DataFrame) -> DataFrame:
    return sets.join(joined, sets["set_id"] == joined["node"], "left").select("group_id", "set_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))


def _apart(shared: DataFrame, sets: DataFrame, joined: DataFrame) -> DataFrame:
    """The places of tokens that still stand in several components, by set."""
    placed = shared.join(_labelled(sets, joined), "group_id").select("token", "before", *_PLACED)
    split = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sets")).where("low < high").select("token", "sets")
    return stored(placed.join(split, "token"), "near_duplicate_places")


def _with_parity(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """``rest`` with the sets' parity bits and number of rare hashes where many sets share the token, else null."""
    crowded = rest.where(F.col("sets") >= CROWDED).join(sets.select("set_id", "early", "parity"), "set_id")
    return rest.where(F.col("sets") < CROWDED).withColumns({"early": F.lit(None).cast("long"), "parity": F.lit(None).cast("array<long>")}).unionByName(crowded)


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs in different components that may be similar, from rows for each token that two sets share."""
    apart = (F.col("component") != F.col("other_component")) & _may_link(F.col("n"), F.col("at"), F.col("other_n"), F.col("other_at"))
    return met.where(apart).select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b")).distinct()


def _within_groups(sets: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of sets with equal prefixes that are still in different components."""
    placed = _labelled(sets, joined)
    several = placed.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("group_id")
    placed = placed.join(several, "group_id")
    other = placed.select("group_id", F.col("set_id").alias("other"), F.col("component").alias("apart"))
    return placed.join(other, "group_id").where((F.col("set_id") < F.col("other")) & (F.col("component") != F.col("apart"))).select(F.col("set_id").alias("a"), F.col("other").alias("b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): ``n_shingles`` and ``component_id``, the smallest id it is linked to directly or through others."""
    documents = documents.select("doc_id", "text")
    held = often_taken(documents.select("text"), lambda texts: (tokens for _, tokens in shingle_sets(texts)), COMMON, relative=True)
    cut = stored(documents.mapInArrow(_prefixes(held), "doc_id long, n_shingles long, same binary, alike binary, prefix array<long>, early long, parity array<long>"), "near_duplicate_prefixes")
    held.destroy()

    # One document for each different set; its group's smallest id stands for the group.
    worded = cut.where("n_shingles > 0")
    sets = worded.groupBy("same", "alike", "n_shingles", "early", "parity").agg(F.min("doc_id").alias("set_id"))
    groups = sets.groupBy("alike").agg(F.min("set_id").alias("group_id"))
    sets = stored(sets.join(groups, "alike").select("same", "n_shingles", "early", "parity", "set_id", "group_id"), "near_duplicate_groups")

    leaders = sets.where("set_id = group_id").select("group_id")
    twice = often_taken(worded.select("prefix"), lambda prefixes: [_spread(prefixes)], 2)
    met = worded.select("doc_id", "n_shingles", "prefix").mapInArrow(_met_elsewhere(twice), "doc_id long, n long, tokens array<struct<at:int,token:long,before:long>>").where(F.size("tokens") > 0)
    tokens = met.join(leaders, met["doc_id"] == leaders["group_id"]).select("group_id", "n", F.explode("tokens").alias("t")).select("group_id", "n", "t.*")
    shared = tokens.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1").select("token")
    shared = stored(tokens.join(shared, "token"), "near_duplicate_tokens")
    twice.destroy()

    # A star: each set against one of its token's, which joins most copies.
    alone = sets.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)
    members = sets.where("set_id > group_id").select(F.col("group_id").alias("a"), F.col("set_id").alias("b"))
    rest = _apart(shared, sets, alone)
    hubs = rest.groupBy("token").agg(F.min(F.struct(*_PLACED)).alias("hub"))
    star = _candidates(rest.join(hubs, "token").select("*", *[F.col(f"hub.{c}").alias(f"other_{c}") for c in _PLACED]))
    joined = components(_verified(star.union(members), documents))

    # All other candidates in different components.
    rest = _with_parity(_apart(shared, sets, joined), sets)
    others = rest.select("token", *[F.col(c).alias(f"other_{c}") for c in [*_PLACED, *_COMPARED]])
    names = ["n", "at", "early", "parity"]
    near = _may_differ_so({c: F.col(c) for c in names}, {c: F.col(f"other_{c}") for c in names}) & F.coalesce(F.col("before") != F.col("other_before"), F.lit(True))
    pairs = stored(_candidates(rest.join(others, "token").where(F.col("set_id") < F.col("other_set_id")).where(near)).union(_within_groups(sets, joined)), "near_duplicate_pairs")
    if not pairs.isEmpty():
        joined = components(joined.select(F.col("component").alias("a"), F.col("node").alias("b")).union(_verified(pairs, documents)))

    named = sets.join(joined, sets["set_id"] == joined["node"], "left").select("same", F.coalesce("component", "set_id").alias("component"))
    # Empty sets have no other to look up; their own ids keep them spread over the tasks.
    key = F.when(F.col("n_shingles") > 0, F.col("same")).otherwise(F.col("doc_id").cast("string").cast("binary"))
    return cut.select("doc_id", "n_shingles", key.alias("same")).join(named, "same", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and component."""
    return near_duplicates(read_table(spark, tables_dir, DOCUMENTS))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without those that are near-duplicates of one with a smaller id."""
    again = near_duplicates(documents).where("component_id <> doc_id").select(F.col("doc_id").alias("again"))
    return documents.join(again, documents["doc_id"] == again["again"], "left_anti")
