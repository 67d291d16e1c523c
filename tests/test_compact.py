"""Compaction of the events table."""

import collections
import math

from pyspark.sql import functions as F

from eventline.plans import batch, compact, flows
from eventline.schema import EVENT_COLUMN_NAMES
from eventline.sources import versions


def test_days_get_the_fewest_files_in_time_order(spark, data_root):
    tables, limit = f"{data_root}/sf0.001", 20
    store = flows.stored_events(spark, tables)
    compact.compact_events(spark, store, limit)
    files = [r for r in versions.data_files(spark, store).collect() if r.table == "events"]
    by_day = collections.defaultdict(list)
    for file in files:
        by_day[file.path.split("event_date=")[1][:10]].append((file.first_timestamp, file.last_timestamp, file.rows))
    for parts in by_day.values():
        parts.sort()
        assert len(parts) == math.ceil(sum(rows for *_, rows in parts) / limit)
        assert max(rows for *_, rows in parts) <= limit
        assert all(a[1] <= b[0] for a, b in zip(parts, parts[1:]))
    assert max(map(len, by_day.values())) > 1

    (events,) = batch.read_tables(spark, tables, "app_events")
    rows = lambda df: collections.Counter(map(tuple, df.select(*EVENT_COLUMN_NAMES).collect()))
    assert rows(versions.read(spark, store)) == rows(events)
    sorted_files = versions.read(spark, store).select(F.input_file_name().alias("f"), "timestamp")
    for row in sorted_files.groupBy("f").agg(F.collect_list("timestamp").alias("t")).collect():
        assert row.t == sorted(row.t)

    number = versions.latest(spark, store).number
    compact.compact_events(spark, store, limit)
    assert versions.latest(spark, store).number == number


def test_days_match_the_table(spark, tables_dir):
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    time = F.col("timestamp")
    want = events.groupBy(F.to_date(time)).agg(F.lit(1), F.count("*"), F.min(time), F.max(time))
    found = flows.compact_events_table(spark, tables_dir)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
