"""Wire formats of the two topics, as column expressions.

Events travel keyed by door id with a compact JSON value
``{"doorId":1,"eventType":"in","timestamp":1234567}``. Statistics travel keyed
by statistic name with ``{"key":NAME,"value":V}``; for door statistics ``V``
carries the door id quoted as text, for period statistics the winning pane's
bounds. Door statistics carry no time on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall import schemas as S


def event_key(door_id: Column) -> Column:
    """Message key of an event: the door id as decimal text."""
    return door_id.cast("string")


def event_value(door_id: Column, event_type: Column, event_time: Column) -> Column:
    """Compact JSON of one event; the time in whole epoch milliseconds."""
    return F.to_json(
        F.struct(
            door_id.alias("doorId"),
            event_type.alias("eventType"),
            F.unix_millis(event_time).alias("timestamp"),
        )
    )


def door_stat_value(stat: Column, door_id: Column, count: Column, in_count: Column, out_count: Column) -> Column:
    """``{"key":stat,"value":{"doorId":"<id>","count":..,"inCount":..,"outCount":..}}``."""
    return F.to_json(
        F.struct(
            stat.alias("key"),
            F.struct(
                door_id.cast("string").alias("doorId"),
                count.alias("count"),
                in_count.alias("inCount"),
                out_count.alias("outCount"),
            ).alias("value"),
        )
    )


def period_stat_value(stat: Column, start_ms: Column, end_ms: Column, count: Column) -> Column:
    """``{"key":stat,"value":{"period":{"start":ms,"end":ms},"count":n}}``."""
    return F.to_json(
        F.struct(
            stat.alias("key"),
            F.struct(
                F.struct(start_ms.alias("start"), end_ms.alias("end")).alias("period"),
                count.alias("count"),
            ).alias("value"),
        )
    )


def stat_value(row_prefix: str = "") -> Column:
    """Wire value of a statistic row with the columns of ``schemas.STAT_SCHEMA``."""

    def c(name: str) -> Column:
        return F.col(row_prefix + name)

    is_door = c("stat").isin(*S.DOOR_STATS)
    return F.when(
        is_door, door_stat_value(c("stat"), c("door_id"), c("count"), c("in_count"), c("out_count"))
    ).otherwise(period_stat_value(c("stat"), c("period_start_ms"), c("period_end_ms"), c("period_count")))
