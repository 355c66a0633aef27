"""Top-1 selections: the door winners of each pane and the period winners of
each sliding horizon, plus the combined statistics feed.

Three chained aggregations compute all six statistics in one plan that also
runs as one append-mode streaming query:

1. per (pane, door): ``count``, ``in_count``, ``out_count`` (``counts``);
2. per pane: the total and the four door winners (``pane_stats``);
3. per horizon: the quietest and busiest pane (``horizon_stats``). The
   horizon ending at a pane's end also carries that pane's door winners, so
   the four door statistics leave the chain exactly once, with no second
   branch over the same input.

Winners are whole rows picked as the maximum or minimum of a struct that
leads with the ranking fields: the ranked value, then the tie-break (the
lowest door id, the earliest pane). A ranked value that is null ranks below
every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import counts as C

DOOR_ROW = ["door_id", "count", "in_count", "out_count"]


def _door_row() -> Column:
    return F.struct(*[F.col(c) for c in DOOR_ROW])


def _lowest_door_first() -> Column:
    # bitwise_not orders door ids in reverse and cannot overflow.
    return F.bitwise_not(F.col("door_id"))


def _extreme(fn, order: list[Column], row: Column, name: str) -> Column:
    """``fn`` (max or min) of ``struct(order..., row)``, i.e. the row of the extreme order.

    Structs compare field by field, so the order fields decide and ``row``
    rides along; the order is unique within a group, so the row is too. This
    plans cheaper than ``max_by``/``min_by`` and ranks nulls the same way
    (below every number).
    """
    return fn(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], row.alias("row"))).alias(name)


def door_winner_aggs() -> list[Column]:
    """The four door statistics of a group of (pane, door) count rows."""
    row = _door_row()
    count, door = F.col("count"), F.col("door_id")
    return [
        _extreme(F.max, [count, _lowest_door_first()], row, S.DOOR_MOST_USED),
        _extreme(F.min, [count, door], row, S.DOOR_LESS_USED),
        _extreme(F.max, [F.col("in_count"), _lowest_door_first()], row, S.DOOR_MAX_INS),
        _extreme(F.max, [F.col("out_count"), _lowest_door_first()], row, S.DOOR_MAX_OUTS),
    ]


def pane_stats(counts: DataFrame, pane_ms: int = S.PANE_MS) -> DataFrame:
    """Per pane: ``window``, ``total`` and one struct column per door statistic.

    A stream re-windows the pane column, which keeps its watermark; a batch
    groups by the pane start as a long.
    """
    aggs = [F.sum("count").alias("total"), *door_winner_aggs()]
    winners = [F.col(f"{s}.row").alias(s) for s in S.DOOR_STATS]
    if counts.isStreaming:
        panes = counts.groupBy(F.window("window", S.duration(pane_ms)).alias("window")).agg(*aggs)
        return panes.select("window", "total", *winners)
    panes = counts.groupBy(F.unix_micros(F.col("window.start")).alias("_ps")).agg(*aggs)
    return panes.select(C.window_from_start(F.col("_ps"), pane_ms), "total", *winners)


def door_stat(panes: DataFrame, stat: str) -> DataFrame:
    """One door statistic per pane, flat, with the pane bounds in milliseconds."""
    return panes.select(
        F.unix_millis(F.col("window.start")).alias("window_start_ms"),
        F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        *[F.col(f"{stat}.{c}").alias(c) for c in DOOR_ROW],
    )


def _pane_row() -> Column:
    return F.struct(
        F.unix_millis(F.col("window.start")).alias("period_start_ms"),
        F.unix_millis(F.col("window.end")).alias("period_end_ms"),
        F.col("total").alias("period_count"),
    )


def horizon_stats(
    panes: DataFrame,
    pane_ms: int = S.PANE_MS,
    horizon_ms: int = S.HORIZON_MS,
    carry_door_stats: bool = False,
) -> DataFrame:
    """Per sliding horizon (length ``horizon_ms``, slide one pane): the winners.

    Only panes with events exist, so the quietest pane is the quietest
    non-empty one. Each pane lies in ``horizon_ms / pane_ms`` horizons; the
    sliding window expands pane totals, never events. With
    ``carry_door_stats`` the latest pane's door winners ride along.
    """
    S.check_windows(pane_ms, horizon_ms)
    start_ms = F.unix_millis(F.col("window.start"))
    total = F.col("total")
    aggs = [
        _extreme(F.min, [total, start_ms], _pane_row(), S.LESS_BUSY_WINDOW),
        _extreme(F.max, [total, F.bitwise_not(start_ms)], _pane_row(), S.BUSIEST_WINDOW),
    ]
    carried = []
    if carry_door_stats:
        end_ms = F.unix_millis(F.col("window.end"))
        latest = F.struct(end_ms.alias("pane_end_ms"), *[F.col(s) for s in S.DOOR_STATS])
        aggs.append(_extreme(F.max, [end_ms], latest, "latest_pane"))
        carried = [F.col("latest_pane.row").alias("latest_pane")]
    winners = [F.col(f"{s}.row").alias(s) for s in S.PERIOD_STATS]
    if panes.isStreaming:
        horizons = panes.groupBy(F.window("window", S.duration(horizon_ms), S.duration(pane_ms)).alias("window")).agg(*aggs)
        return horizons.select("window", *winners, *carried)
    # Each pane lies in the horizons ending 1..n panes after its start.
    n = horizon_ms // pane_ms
    ps = F.unix_micros(F.col("window.start"))
    step = F.lit(pane_ms * 1000)
    ends = panes.select("*", F.explode(F.sequence(ps + step, ps + F.lit(n) * step, step)).alias("_he"))
    horizons = ends.groupBy("_he").agg(*aggs)
    start = F.col("_he") - F.lit(horizon_ms * 1000)
    return horizons.select(C.window_from_start(start, horizon_ms), *winners, *carried)


def period_stat(horizons: DataFrame, stat: str) -> DataFrame:
    """One period statistic per horizon, flat."""
    return horizons.select(
        F.unix_millis(F.col("window.start")).alias("window_start_ms"),
        F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        F.col(f"{stat}.period_start_ms").alias("period_start_ms"),
        F.col(f"{stat}.period_end_ms").alias("period_end_ms"),
        F.col(f"{stat}.period_count").alias("period_count"),
    )


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def door_stat_struct(stat: str, pane_start: Column, pane_end: Column, winner: Column) -> Column:
    return F.struct(
        F.lit(stat).alias("stat"),
        pane_start.alias("window_start_ms"),
        pane_end.alias("window_end_ms"),
        winner["door_id"].alias("door_id"),
        winner["count"].alias("count"),
        winner["in_count"].alias("in_count"),
        winner["out_count"].alias("out_count"),
        _null("bigint").alias("period_start_ms"),
        _null("bigint").alias("period_end_ms"),
        _null("bigint").alias("period_count"),
    )


def period_stat_struct(stat: str, start: Column, end: Column, winner: Column) -> Column:
    return F.struct(
        F.lit(stat).alias("stat"),
        start.alias("window_start_ms"),
        end.alias("window_end_ms"),
        _null("int").alias("door_id"),
        _null("bigint").alias("count"),
        _null("bigint").alias("in_count"),
        _null("bigint").alias("out_count"),
        winner["period_start_ms"].alias("period_start_ms"),
        winner["period_end_ms"].alias("period_end_ms"),
        winner["period_count"].alias("period_count"),
    )


def stats_feed(counts: DataFrame, pane_ms: int = S.PANE_MS, horizon_ms: int = S.HORIZON_MS) -> DataFrame:
    """All six statistics as labelled rows (``schemas.STAT_SCHEMA``), from counts.

    Four door statistics per pane with events, two period statistics per
    horizon. Nothing is deduplicated: a pane that wins several horizons gives
    one row for each.
    """
    S.check_windows(pane_ms, horizon_ms)
    horizons = horizon_stats(pane_stats(counts, pane_ms), pane_ms, horizon_ms, carry_door_stats=True)
    h_start = F.unix_millis(F.col("window.start"))
    h_end = F.unix_millis(F.col("window.end"))
    latest = F.col("latest_pane")
    pane_closes_here = latest["pane_end_ms"] == h_end
    door_structs = [
        F.when(pane_closes_here, door_stat_struct(s, h_end - F.lit(pane_ms), h_end, latest[s])) for s in S.DOOR_STATS
    ]
    period_structs = [period_stat_struct(s, h_start, h_end, F.col(s)) for s in S.PERIOD_STATS]
    rows = F.filter(F.array(*door_structs, *period_structs), lambda r: r.isNotNull())
    return horizons.select(F.inline(rows))


def pane_summary(panes: DataFrame) -> DataFrame:
    """One row per pane: the total and the four winning door ids side by side."""
    return panes.select(
        F.unix_millis(F.col("window.start")).alias("window_start_ms"),
        F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        F.col("total"),
        F.col(f"{S.DOOR_MOST_USED}.door_id").alias("most_used_door"),
        F.col(f"{S.DOOR_LESS_USED}.door_id").alias("less_used_door"),
        F.col(f"{S.DOOR_MAX_INS}.door_id").alias("max_ins_door"),
        F.col(f"{S.DOOR_MAX_OUTS}.door_id").alias("max_outs_door"),
    )


def horizon_summary(horizons: DataFrame) -> DataFrame:
    """One row per horizon: its quietest and busiest pane and their totals."""
    return horizons.select(
        F.unix_millis(F.col("window.start")).alias("window_start_ms"),
        F.unix_millis(F.col("window.end")).alias("window_end_ms"),
        F.col(f"{S.LESS_BUSY_WINDOW}.period_start_ms").alias("less_busy_start_ms"),
        F.col(f"{S.LESS_BUSY_WINDOW}.period_count").alias("less_busy_count"),
        F.col(f"{S.BUSIEST_WINDOW}.period_start_ms").alias("busiest_start_ms"),
        F.col(f"{S.BUSIEST_WINDOW}.period_count").alias("busiest_count"),
    )
