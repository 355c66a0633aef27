"""Fill-in-the-middle training examples.

A document is cut at two random places into prefix, middle and suffix, and
written with the middle last, so that a model learns to fill it in. Cuts lie
between whole characters, words or lines.

Where the cuts fall is found on the UTF-8 bytes of a batch of texts. Each byte
has a class (inside a character, inner character, start of a word, of a line or of
both), and the classes are kept as a wavelet matrix: one row of bits for each bit
of the class, sorted stably from row to row, with running counts. Ranks of
classes add up to the number of characters, words or lines up to any byte, and
bisection on these counts finds the byte of a cut for all texts at once.

Null text counts as empty. Empty texts and texts that hold a marker stay as they
are, as does a share of all others. What is drawn for a document depends on its
id and the seed only (a null id counts as an empty one), so equal ids are cut at
the same shares of their texts and reruns agree. Columns of ``documents`` that have
the name of a new column are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.scan import chunks
from footfall.llm.tables import DOCUMENTS, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents that stay plain, and of the others those whose suffix comes first.
PLAIN, SUFFIX_FIRST = 10, 20

INSIDE, INNER, WORD, LINE, WORD_AND_LINE = range(5)
#: Classes of bytes that begin a unit.
UNITS = {"character": (INNER, WORD, LINE, WORD_AND_LINE), "word": (WORD, WORD_AND_LINE), "line": (LINE, WORD_AND_LINE)}
_BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class WaveletMatrix:
    """How often each class stands before any place of a sequence of small numbers."""

    def __init__(self, classes: np.ndarray, bits: int):
        self.rows = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            words = np.packbits(ones, bitorder="little")
            words = np.concatenate([words, np.zeros(8 - len(words) % 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.rows.append((bit, words, before, len(classes) - int(before[-1])))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` classes are ``value``."""
        first, end = np.zeros_like(at), at
        for bit, words, before, zeros in self.rows:
            first, end = (self._ones(words, before, x) for x in (first, end)) if value >> bit & 1 else (x - self._ones(words, before, x) for x in (first, end))
            if value >> bit & 1:
                first, end = first + zeros, end + zeros
        return end - first

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that begin at ``starts``."""
    blank, first = _BLANKS[data], np.zeros(len(data), bool)
    first[starts[starts < len(data)]] = True
    begins_word, begins_line = ~blank, first.copy()
    begins_word[1:] &= blank[:-1] | first[1:]
    begins_line[1:] |= data[:-1] == 0x0A
    return np.where(data & 0xC0 == 0x80, INSIDE, INNER + begins_word + 2 * begins_line).astype(np.uint8)


class Boundaries:
    """Counts and finds the units of a run of texts, given as bytes and offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str):
        self.start, self.end, self.classes = offsets[:-1], offsets[1:], UNITS[unit]
        self.matrix = WaveletMatrix(byte_classes(data, self.start), 3)
        self.before = self._count(self.start)
        self.units = self._count(self.end) - self.before

    def _count(self, at: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, at) for c in self.classes)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The byte, counted from each text's start, at which its first ``units`` units end."""
        low, high, wanted = self.start.copy(), self.end.copy(), self.before + units
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self._count(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return np.where(units == 0, 0, low - self.start)


def _cuts(unit: str):
    """Units of a text, and two cuts in order: units before them and their bytes."""

    @F.arrow_udf("struct<n:bigint,first:bigint,second:bigint,first_byte:bigint,second_byte:bigint>")
    def cuts(texts: pa.Array, draw: pa.Array, other: pa.Array) -> pa.Array:
        drawn, found = np.stack([draw.to_numpy(), other.to_numpy()]), []
        for a, b, data, offsets in chunks(texts):
            bounds = Boundaries(data, offsets, unit)
            units = np.sort(drawn[:, a:b] % (bounds.units + 1), axis=0)
            found.append(np.stack([bounds.units, *units, *map(bounds.cut, units)]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "first", "second", "first_byte", "second_byte"])

    return cuts


def _draw(doc_id: Column, seed: int, k: int) -> Column:
    """The k-th 32-bit number drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, unit: str = "character", seed: int = 1, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``documents`` with their training text ``output`` and how it was made.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``; ``n`` is the text's number of units. ``prefix_chars`` and
    ``middle_chars`` are characters, null if plain.
    """
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [documents[c] for c in documents.columns if c.lower() not in added]
    text, doc_id = F.coalesce(documents["text"], F.lit("")), documents["doc_id"]
    rows = documents.select(F.struct(*kept).alias("row"), text.alias("text"), *[_draw(doc_id, seed, k).alias(f"h{k + 1}") for k in range(4)])
    rows = rows.withColumn("cut", _cuts(unit)("text", "h1", "h2"))
    as_is = (F.col("text") == "") | F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE) | (F.col("h3") % 100 >= 100 - plain)
    rows = rows.withColumn("form", F.when(as_is, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    whole, first, second = F.encode("text", "UTF-8"), F.col("cut.first_byte").cast("int"), F.col("cut.second_byte").cast("int")

    def part(begin: Column, length: Column) -> Column:
        return F.decode(F.substring(whole, begin + 1, length), "UTF-8")

    rows = rows.select("row", "text", "form", F.col("cut.n").alias("n"), part(F.lit(0), first).alias("prefix"), part(first, second - first).alias("middle"), part(second, F.octet_length("text") - second).alias("suffix"))
    ordered = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
    ordered = ordered.when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
    moved = F.col("form") != "plain"
    return rows.select(
        "row.*",
        "n",
        "form",
        F.when(moved, F.char_length("prefix").cast("long")).alias("prefix_chars"),
        F.when(moved, F.char_length("middle").cast("long")).alias("middle_chars"),
        ordered.otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    after_prefix, after_suffix = F.instr(output, PREFIX) + 3, F.instr(output, SUFFIX) + 3
    at_middle = F.instr(output, MIDDLE)
    middle = F.substring(output, at_middle + 3, F.char_length(output))
    psm = F.concat(F.substring(output, after_prefix, after_suffix - 3 - after_prefix), middle, F.substring(output, after_suffix, at_middle - after_suffix))
    spm = F.concat(F.substring(output, after_prefix, at_middle - after_prefix), middle, F.substring(output, after_suffix, after_prefix - 3 - after_suffix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how it was cut, and digests of its training text and of the text rebuilt from that."""
    made = fill_in_middle(read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
