"""Language identification in two steps: the family, then the language within it.

A text is a unit vector of hashed letter trigrams. Linear support vector
machines, one for each pair, first choose between language families. Others then
choose between the languages of that family, which differ in far less. All pairs
are trained in parallel, each in one task, on a bounded sample: about
``PER_LANGUAGE`` texts of each language, taken by a hash of their ids. A language
that ``FAMILIES`` does not list is a family of its own.

Null texts and texts without a letter are ``und`` with score 0. With no labelled
text every result is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import scan
from footfall.llm.tables import DOCUMENTS, read_table, stored

#: Texts of each language to learn from, about.
PER_LANGUAGE = 300
UNKNOWN = "und"
#: Languages by family, as ISO 639-1 codes.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nb nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
}

_BITS = 12
_ROWS = 256


def family(language: str) -> str:
    """The family of a language code; an unlisted code is its own."""
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def _letters() -> np.ndarray:
    """Bytes as letters: lower-case, with all other ASCII characters as spaces."""
    out = np.arange(256, dtype=np.uint32)
    out[65:91] = out[97:123]
    out[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return out


_FOLDED = _letters()


def vectors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, unit vectors) of runs of texts."""
    for k in range(0, len(texts), _ROWS):
        for i, j, data, offsets in scan.chunks(texts.slice(k, _ROWS)):
            folded = _FOLDED[data]
            n = max(0, len(data) - 2)
            slot = ((folded[:n] << np.uint32(16) | folded[1 : n + 1] << np.uint32(8) | folded[2 : n + 2]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
            text = np.repeat(np.arange(j - i), np.diff(offsets))
            # Trigrams that reach into the next text belong to none; they are counted in a row of their own.
            owner = np.where(text[:n] == text[2:], text[:n], j - i)
            counts = np.bincount(owner << _BITS | slot, minlength=(j - i + 1) << _BITS).reshape(-1, 1 << _BITS)[: j - i]
            out = np.sqrt(counts, dtype=np.float32)
            yield k + i, out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [v.tobytes() for _, many in vectors(batch.column("text")) for v in many]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(rows, pa.binary())], ["doc_id", "lang", "vector"])


def separate(x: np.ndarray, y: np.ndarray, cost: float = 10.0, sweeps: int = 30) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by dual coordinate descent; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, (y < 0).sum(), (y > 0).sum()) / len(y)
    slack = 1 / (2 * cost * np.maximum(share, 1e-3))
    norms, alpha, w = (x * x).sum(axis=1) + slack, np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(7)
    for _ in range(sweeps):
        for i in order.permutation(len(x)):
            new = max(0.0, alpha[i] - (y[i] * (w @ x[i]) - 1 + slack[i] * alpha[i]) / norms[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


def _train(pair: pd.DataFrame) -> pd.DataFrame:
    pair = pair.sort_values(["doc_id", "vector"])
    x = np.frombuffer(b"".join(pair["vector"]), np.float32).reshape(len(pair), -1)
    w = separate(x, np.where(pair["side"], 1.0, -1.0))
    return pd.DataFrame({"high": [pair["high"].iloc[0]], "low": [pair["low"].iloc[0]], "weights": [w.astype(np.float32).tobytes()]})


class Choice:
    """Chooses among names by the votes of one machine for each pair."""

    def __init__(self, names: list[str], machines: dict[tuple[str, str], np.ndarray]):
        self.names = sorted(names)
        self.pairs = list(combinations(range(len(self.names)), 2))
        self.weights = np.stack([machines[self.names[a], self.names[b]] for a, b in self.pairs], axis=1) if self.pairs else None

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the chosen name's number, and how sure its closest decision was (0 to 1)."""
        votes, closest = np.zeros((len(x), len(self.names))), np.full((len(x), len(self.names)), np.inf)
        if self.pairs:
            margins = x @ self.weights[:-1] + self.weights[-1]
            for (a, b), m in zip(self.pairs, margins.T):
                votes[:, a] += (m > 0) + 1e-3 * np.tanh(m)
                votes[:, b] += (m <= 0) - 1e-3 * np.tanh(m)
                closest[:, a], closest[:, b] = np.minimum(closest[:, a], m), np.minimum(closest[:, b], -m)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * np.minimum(closest[np.arange(len(x)), best], 20)))


class Model:
    """A choice between families, and one between the languages of each."""

    def __init__(self, languages: list[str], machines: dict[tuple[str, str], np.ndarray]):
        groups: dict[str, list[str]] = {}
        for language in languages:
            groups.setdefault(family(language), []).append(language)
        self.families = Choice([_level(name) for name in groups], machines)
        self.within = {_level(name): Choice(members, machines) for name, members in groups.items()}

    def predict(self, texts: pa.Array) -> Iterator[dict]:
        worded = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for i, x in vectors(texts):
            names, scores = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
            if self.within:
                first, sure = self.families.choose(x)
                for number, name in enumerate(self.families.names):
                    rows = np.flatnonzero((first == number) & worded[i : i + len(x)])
                    if len(rows):
                        second, closer = self.within[name].choose(x[rows])
                        names[rows], scores[rows] = np.array(self.within[name].names, object)[second], sure[rows] * closer
            yield from ({"lang_pred": n, "score": s} for n, s in zip(names, scores.tolist()))


def _level(name: str) -> str:
    """Families' names, told apart from languages'."""
    return f"family {name}"


def fit(documents: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Learn from ``documents`` (doc_id, text, lang) with a language."""
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < 1_000_000 * per_language
    # One row for each language, as the model has too; texts stay where they are.
    sample = stored(known.join(F.broadcast(sizes), "lang").where(chance).select("doc_id", "text", "lang").mapInArrow(_packed, "doc_id long, lang string, vector binary"), "language_sample")
    languages = sorted(r[0] for r in sample.select("lang").distinct().collect())
    groups = {language: family(language) for language in languages}
    pairs = [(a, b, a, b) for a, b in combinations(languages, 2) if groups[a] == groups[b]]
    pairs += [(_level(f), _level(g), a, b) for f, g in combinations(sorted(set(groups.values())), 2) for a in languages for b in languages if groups[a] == f and groups[b] == g]
    machines = {}
    if pairs:
        sides = sorted({(low, high, lang, side) for low, high, a, b in pairs for lang, side in ((a, True), (b, False))})
        tasks = documents.sparkSession.createDataFrame(sides, "low string, high string, lang string, side boolean")
        trained = sample.join(F.broadcast(tasks), "lang").groupBy("low", "high").applyInPandas(_train, "high string, low string, weights binary")
        machines = {(r["low"], r["high"]): np.frombuffer(r["weights"], np.float32) for r in trained.collect()}
    return Model(languages, machines)


def predictions(spark: SparkSession, model: Model):
    """A function of a text column: ``lang_pred`` and a ``score`` from 0 to 1."""
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(list(held.value.predict(texts)), pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    return predict


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the two thirds of the ids that are not held out."""
    documents = read_table(spark, tables_dir, DOCUMENTS)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), predictions(spark, model)("text").alias("x")).select("doc_id", "held_out", "x.*")
