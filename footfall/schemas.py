"""Record schemas, statistic names and window defaults shared by all modules."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw message-topic record, as a Kafka source delivers it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]

# A decoded door passage.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("door_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

WINDOW_TYPE = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

# Per-door counts of one pane.
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window", WINDOW_TYPE),
        T.StructField("door_id", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("in_count", T.LongType()),
        T.StructField("out_count", T.LongType()),
    ]
)

# Stored partial counts, as written by earlier micro-batches.
PARTIAL_COUNTS_SCHEMA = T.StructType(COUNTS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

# Directions a door event may carry; anything else is rejected.
IN = "in"
OUT = "out"
EVENT_TYPES = (IN, OUT)

# The six statistic names, as they appear as message keys on the stats topic.
DOOR_MOST_USED = "door_most_used"
DOOR_LESS_USED = "door_less_used"
DOOR_MAX_INS = "door_max_ins"
DOOR_MAX_OUTS = "door_max_outs"
LESS_BUSY_WINDOW = "less_busy_window"
BUSIEST_WINDOW = "busiest_window"
DOOR_STATS = (DOOR_MOST_USED, DOOR_LESS_USED, DOOR_MAX_INS, DOOR_MAX_OUTS)
PERIOD_STATS = (LESS_BUSY_WINDOW, BUSIEST_WINDOW)
ALL_STATS = DOOR_STATS + PERIOD_STATS

# One statistic row: door columns are set for door statistics, period columns
# for period statistics. The window is the pane for door statistics and the
# sliding horizon for period statistics.
STAT_SCHEMA = T.StructType(
    [
        T.StructField("stat", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("window_end_ms", T.LongType()),
        T.StructField("door_id", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("in_count", T.LongType()),
        T.StructField("out_count", T.LongType()),
        T.StructField("period_start_ms", T.LongType()),
        T.StructField("period_end_ms", T.LongType()),
        T.StructField("period_count", T.LongType()),
    ]
)
STAT_COLUMNS = [f.name for f in STAT_SCHEMA.fields]

# Window defaults: a 10 s pane, and a one-minute horizon sliding by one pane.
PANE_MS = 10_000
HORIZON_MS = 60_000

# Default topics and consumer settings of the continuous job.
DEFAULT_BROKERS = "kafka:9092"
DEFAULT_GROUP = "flink"
DEFAULT_EVENTS_TOPIC = "doors"
DEFAULT_STATS_TOPIC = "doors-stats"

# Valid event times: years 1 to 9999, in epoch milliseconds.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def duration(ms: int) -> str:
    """Spark interval text for a window length given in milliseconds."""
    return f"{int(ms)} milliseconds"


def check_windows(pane_ms: int, horizon_ms: int) -> None:
    """Reject window settings the statistics chain cannot serve.

    Horizons slide by one pane, so the horizon must be a whole number of panes.
    """
    if pane_ms <= 0 or horizon_ms <= 0:
        raise ValueError("pane and horizon must be positive")
    if horizon_ms % pane_ms != 0:
        raise ValueError(f"horizon {horizon_ms} ms is not a multiple of the pane {pane_ms} ms")
