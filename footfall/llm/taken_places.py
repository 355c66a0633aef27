"""A compact map of the hashes that occur often in a corpus.

Hashes are places in a map of ``2**BITS`` bits. Each task sends the places that
its hashes take, as packed numbers by part of the map; a bit is set where enough
of them meet. Different hashes can share a place, so a set bit means "maybe
often", a clear one "surely not". The map's size is fixed: 16 MB.

In a large corpus nearly every place is taken by several hashes. A map that only
has to tell frequent hashes apart can be ``relative``: places count as often taken
if they are so for a map that is this full, and clear bits promise nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from footfall.llm.tables import shuffles_removed

BITS, PARTS = 27, 64
_PART_BITS = BITS - 6
#: Places that a task gathers before it sends them, which bounds its memory.
PORTION = 1 << 20
_IN_PART = np.uint32((1 << _PART_BITS) - 1)


def places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.uint32)


def is_set(held: bytes | bytearray, at: np.ndarray) -> np.ndarray:
    return np.frombuffer(held, np.uint8)[at >> np.uint32(3)] >> (at & np.uint32(7)).astype(np.uint8) & 1 == 1


def _packed(places: np.ndarray) -> bytes:
    """Sorted places as their differences, lowest bytes first: the high bytes are nearly all 0 and compress well."""
    return np.diff(places, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4")
    return np.cumsum(steps, dtype=np.uint32)


def least_for(load: float, least: int) -> int:
    """How often a place is taken that stands out of a map with ``load`` hashes a place."""
    return max(least, math.ceil(load + 3 * math.sqrt(load)))


def often_taken(texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], least: int, relative: bool = False) -> Broadcast:
    """The map of places that are taken ``least`` times or more; ``hashes`` gives those of a batch of texts.

    Whoever asks for a map destroys it once all results that need it are stored.
    """
    most = 8 * least if relative else least

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        place = np.concatenate(found)
        place.sort()
        # More than ``most`` equal places in one portion say nothing new.
        place = np.concatenate([place[:most], place[most:][place[most:] != place[:-most]]])
        edges = np.searchsorted(place, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(_PART_BITS))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), pa.array([_packed(place[a:b] & _IN_PART) for a, b in zip(edges[:-1], edges[1:])], pa.binary())], ["part", "places"])

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for h in hashes(batch.column(0)):
                found.append(places(h))
                size += len(h)
                if size >= PORTION:
                    yield packed(found)
                    found, size = [], 0
        if size:
            yield packed(found)

    def met(part: pa.Table) -> pa.Table:
        place = np.sort(np.concatenate([_unpacked(p) for p in part["places"].to_pylist()]))
        bits = np.zeros(1 << _PART_BITS, bool)
        number = least_for(len(place) / len(bits), least) if relative else least
        bits[place[number - 1 :][place[number - 1 :] == place[: max(0, len(place) - number + 1)]]] = True
        return pa.table([part["part"].slice(0, 1), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["part", "places"])

    with shuffles_removed(texts.sparkSession):
        rows = texts.mapInArrow(taken, "part int, places binary").groupBy("part").applyInArrow(met, "part int, places binary").collect()
    size = 1 << (_PART_BITS - 3)
    held = bytearray(PARTS * size)
    while rows:  # each part is let go once it is in the map
        part, bits = rows.pop()
        held[part * size : (part + 1) * size] = bits
    return texts.sparkSession.sparkContext.broadcast(held)
