"""Vectorised scanning of many texts at once.

A batch of texts is one array of UTF-8 bytes plus offsets, as Arrow keeps it.
Words are found and hashed for the whole batch with a handful of NumPy passes,
so the cost per byte does not depend on how many words or texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes scanned at a time. A longer text is scanned alone, whole.
CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse, self.n = base, pow(base, -1, 1 << 64), 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.n:
            self.n = max(n, CHUNK_BYTES + 1)
            self.up, self.down = self._row(self.base), self._row(self.inverse)
        return self.up, self.down

    def _row(self, base: int) -> np.ndarray:
        out = np.full(self.n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_STEP)


def byte_classes(separators: bytes | set[int]) -> np.ndarray:
    """A 64-bit code for each byte: 0 for separators, upper-case ASCII letters like lower-case ones."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words are whatever stands between spaces, tabs and line ends.
SPACED = byte_classes({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC = byte_classes({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole texts of at most ``limit`` bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    ends = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i, n = 0, len(texts)
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + limit, "right")) - 1)
        yield i, j, raw[ends[i] : ends[j]], ends[i : j + 1] - ends[i]
        i = j


class Words:
    """The words of a run of texts.

    ``start`` and ``end`` are byte positions, ``code`` 64-bit hashes of the
    case-folded words; words ``first[i]`` to ``first[i + 1]`` belong to text i.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray):
        codes = classes[data]
        inside = codes != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
        self.start = np.flatnonzero(begins)
        ends = inside
        ends[:-1] &= ~inside[1:] | begins[1:]
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        if len(self.start):
            up, down = _BYTE_POWERS.upto(len(data))
            codes *= up[: len(data)]
            self.code = mix(np.add.reduceat(codes, self.start) * down[self.start])
        else:
            self.code = np.zeros(0, np.uint64)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words starting at each word, also where the text ends before."""
        n = len(self.code)
        if n < size:
            return np.zeros(0, np.uint64)
        up, down = _WORD_POWERS.upto(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.code * up[:n], out=total[1:])
        return mix((total[size:] - total[:-size]) * down[: n - size + 1])

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from each ``first`` up to its ``end``."""
        up, down = _WORD_POWERS.upto(len(self.code) + 1)
        total = np.zeros(len(self.code) + 1, np.uint64)
        np.cumsum(self.code * up[: len(self.code)], out=total[1:])
        return mix((total[end] - total[first]) * down[first])
