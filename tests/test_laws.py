"""Laws each report must satisfy, checked on the table copy with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from footfall import schemas as S
from footfall.operators import counts as C
from footfall.operators import winners as W
from footfall.plans import batch
from footfall.sources import tables as T


def _one(df):
    return df.collect()[0]


def test_count_laws(spark, odd):
    counts = batch.door_counts(spark, odd)
    assert counts.where(F.col("count") != F.col("in_count") + F.col("out_count")).count() == 0
    events = T.read_table(spark, odd, T.DOOR_EVENTS).count()
    assert _one(counts.agg(F.sum("count")))[0] == events
    assert _one(batch.window_totals(spark, odd).agg(F.sum("count")))[0] == events
    from_records = batch.door_counts_from_records(spark, odd)
    assert _one(from_records.agg(F.sum("count")))[0] == batch.valid_events(spark, odd).count()


def test_record_laws(spark, odd):
    valid = batch.valid_events(spark, odd).count()
    invalid = batch.invalid_records(spark, odd).count()
    distinct = T.read_table(spark, odd, T.DOOR_RECORDS).select(*S.RECORD_ID).distinct().count()
    assert valid + invalid == distinct
    assert _one(batch.reject_reasons(spark, odd).agg(F.sum("records")))[0] == invalid
    report = batch.ingest_quality_report(spark, odd)
    assert report.where((F.col("records") != F.col("valid") + F.col("invalid")) | (F.col("rows") < F.col("records"))).count() == 0
    sums = _one(report.agg(F.sum("valid"), F.sum("invalid")))
    assert (sums[0], sums[1]) == (valid, invalid)


def test_statistic_laws(spark, odd):
    stats = batch.all_stats(spark, odd)
    panes = batch.window_totals(spark, odd).count()
    horizons = batch.less_busy_window(spark, odd).count()
    assert stats.count() == 4 * panes + 2 * horizons
    assert batch.busiest_window(spark, odd).count() == horizons
    summary = batch.pane_summary(spark, odd)
    most = batch.door_most_used(spark, odd).select("window_start_ms", F.col("count").alias("most"))
    assert summary.join(most, "window_start_ms").where(F.col("total") < F.col("most")).count() == 0
    assert batch.door_less_used(spark, odd).where(F.col("count") < 1).count() == 0
    h = batch.horizon_summary(spark, odd)
    assert h.where(F.col("less_busy_count") > F.col("busiest_count")).count() == 0
    assert h.where(F.col("window_end_ms") - F.col("window_start_ms") != S.HORIZON_MS).count() == 0


def test_results_do_not_depend_on_order_or_partitioning(spark, odd):
    events = T.read_table(spark, odd, T.DOOR_EVENTS)
    shuffled = events.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(3))
    a = W.stats_feed(C.door_counts(events))
    b = W.stats_feed(C.door_counts(shuffled))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_merge_of_any_split_equals_merge_of_all(spark, odd):
    partials = T.read_table(spark, odd, T.PARTIAL_COUNTS)
    whole = C.merge_partials(partials)
    distinct = partials.dropDuplicates()
    first = C.merge_partials(distinct.where(F.col("batch_id") % 2 == 0))
    second = C.merge_partials(distinct.where(F.col("batch_id") % 2 == 1))
    again = C.merge_counts(first, second)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, again.collect()))
