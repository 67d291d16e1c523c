"""Approximate monitoring views stay within their stated error bounds."""

import bisect

from pyspark.sql import functions as F

from eventline.plans import batch


def test_device_counts_within_five_percent(spark, tables_dir):
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    exact = {
        (r.date, r.platform): (r.rows, r.devices)
        for r in events.groupBy(
            F.to_date("timestamp").cast("string").alias("date"), F.col("context_device_type").alias("platform")
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("anonymous_id").alias("devices"))
        .collect()
    }
    approx = batch.daily_active_devices_approx(spark, tables_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        rows, devices = exact[(r.date, r.platform)]
        assert r.rows == rows
        assert abs(r.devices - devices) <= 0.05 * devices


def test_latency_quantiles_rank_error(spark, tables_dir):
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    delays = {}
    for r in events.select(
        F.to_date("received_at").alias("day"),
        (F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at")) / 1e6).alias("d"),
    ).collect():
        delays.setdefault(r.day, []).append(r.d)
    for r in batch.ingest_latency_quantiles(spark, tables_dir).collect():
        values = sorted(delays[r.day])
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            assert got in values
            lo = bisect.bisect_left(values, got)
            hi = bisect.bisect_right(values, got)
            target = q * n
            # Some rank held by the reported value lies within 1% of n of q*n.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
