"""Running totals and maxima over a whole table, worked out range by range.

A window over all rows would put them into one task. Here rows are folded within
ranges of their order, the ranges' own results are folded the same way over longer
ranges, and each row adds what came before its range to what came before it within
the range. Only the results of the longest ranges meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_start(at: Column, length: int) -> Column:
    """Start of the range of ``length`` that holds a whole number."""
    return at - F.pmod(at, F.lit(int(length)))


def _add(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


#: How results are folded, and how two of them are put together; ``greatest`` skips nulls.
_FOLDS = {"sum": (F.sum, _add), "max": (F.max, F.greatest)}


def fold_before(rows: DataFrame, at: str, value: str, to: str, ranges: Sequence[int], fold: str = "sum") -> DataFrame:
    """``rows`` with a column ``to``: the sum or maximum of ``value`` over all rows with a smaller ``at``.

    ``at`` is a long. ``ranges`` are lengths in its unit, each a multiple of the
    one before. Where no row is smaller the sum is 0 and the maximum null.
    """
    over, both = _FOLDS[fold]
    earlier = (Window.unboundedPreceding, -1)
    if not ranges:
        return rows.withColumn(to, both(over(value).over(Window.orderBy(at).rangeBetween(*earlier)), F.lit(None)))
    key, own, before, totalled = (f"_{name}_{len(ranges)}" for name in ("range", "own", "before", "totalled"))
    ranged = rows.withColumn(key, range_start(F.col(at), ranges[0]))
    totals = ranged.groupBy(key).agg(over(value).alias(own))
    totals = fold_before(totals, key, own, before, ranges[1:], fold).select(F.col(key).alias(totalled), before)
    within = over(value).over(Window.partitionBy(key).orderBy(at).rangeBetween(*earlier))
    # Unlike a plain one, this equality adds no filters to one side only, so ``rows`` are worked out once for both.
    same = F.col(key).eqNullSafe(F.col(totalled))
    return ranged.join(totals, same).withColumn(to, both(F.col(before), within)).drop(key, before, totalled)
