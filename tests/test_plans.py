"""Physical plan shapes that matter at scale: pruned scans, pushed filters,
partial aggregation and broadcast lookups."""

import os

from eventline.plans import batch


def _plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_report_scans_three_columns_and_aggregates_partially(spark, data_root):
    plan = _plan(batch.event_report(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<context_device_type:string,event:string,timestamp:timestamp_ntz>" in plan
    assert "partial_count" in plan
    assert "BroadcastHashJoin" in plan


def test_named_report_pushes_the_name_to_the_scan(spark, data_root):
    plan = _plan(batch.daily_platform_counts(spark, os.path.join(data_root, "sf0.01"), "submission_success"))
    assert "EqualTo(event,submission_success)" in plan


def test_window_bounds_reach_the_scan(spark, data_root):
    plan = _plan(batch.scan_events_window(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThanOrEqual(timestamp,2026-03-29T00:00)" in plan
    assert "LessThan(timestamp,2026-04-05T00:00)" in plan


def test_pending_listing_does_not_read_file_contents(spark, data_root):
    plan = _plan(batch.list_pending_files(spark, os.path.join(data_root, "sf0.01")))
    assert "content" not in plan


def test_lookups_are_broadcast(spark, data_root):
    plan = _plan(batch.label_mismatches(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("BroadcastHashJoin LeftOuter") == 2
    assert "SortMergeJoin" not in plan
