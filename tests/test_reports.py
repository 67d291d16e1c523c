"""The daily report family on hand-made rows and laws over the tables."""

import datetime as dt

from pyspark.sql import functions as F

from eventline.operators import reports
from eventline.plans import batch

# Made-up events for the test: a duplicate, a name differing in case, one with
# a trailing space, and a platform spelled with a capital letter.
ROWS = [
    ("submission_success", "2019-12-30 08:00:00", "android"),
    ("submission_success", "2019-03-10 00:00:00", "ios"),
    ("submission_success", "2019-03-10 00:00:00", "ios"),
    ("submission_success", "2019-03-10 23:59:59.999999", "android"),
    ("submission_success", "2019-03-11 00:00:00", "ios"),
    ("Submission_Success", "2019-03-11 01:00:00", "ios"),
    ("submission_success ", "2019-03-11 01:00:00", "ios"),
    ("registration_initiated", "2019-03-11 09:00:00", "android"),
    ("registration_initiated", "2019-03-11 09:00:00", "Android"),
    ("another_event", "2019-03-12 09:00:00", "ios"),
]


def _events(spark):
    df = spark.createDataFrame(ROWS, "event string, ts string, context_device_type string")
    return df.select(
        "event",
        F.col("ts").cast("timestamp_ntz").alias("timestamp"),
        "context_device_type",
        (F.col("ts").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")).alias("received_at"),
    )


def test_wide_report_for_one_name(spark):
    wide = reports.wide_report(_events(spark), ["submission_success"], ["android", "ios"]).collect()
    assert [(r.date, r.android, r.ios) for r in wide] == [
        ("2019-03-10", 1, 2),
        ("2019-03-11", None, 1),
        ("2019-12-30", 1, None),
    ]


def test_long_report_counts_exact_names(spark):
    got = sorted(tuple(r) for r in reports.event_report(_events(spark), ["submission_success", "registration_initiated"]).collect())
    assert got == sorted(
        [
            ("registration_initiated", "2019-03-11", "Android", 1),
            ("registration_initiated", "2019-03-11", "android", 1),
            ("submission_success", "2019-03-10", "android", 1),
            ("submission_success", "2019-03-10", "ios", 2),
            ("submission_success", "2019-03-11", "ios", 1),
            ("submission_success", "2019-12-30", "android", 1),
        ]
    )


def test_empty_and_unknown_names(spark):
    assert reports.event_report(_events(spark), []).count() == 0
    assert reports.event_report(_events(spark), ["nobody_sent_this"]).count() == 0


def test_wide_drops_days_with_only_unlisted_platforms(spark):
    wide = reports.wide_report(_events(spark), ["registration_initiated"], ["ios"]).collect()
    assert wide == []


def test_pivot_of_long_report_equals_direct_wide(spark):
    events = _events(spark)
    names = ["submission_success", "registration_initiated"]
    direct = [tuple(r) for r in reports.wide_report(events, names, ["android", "ios"]).collect()]
    pivoted = [tuple(r) for r in reports.pivot_platforms(reports.event_report(events, names), ["android", "ios"]).collect()]
    assert direct == pivoted


def test_changes_since_law(spark, tables_dir):
    changes = batch.report_changes_since(spark, tables_dir, "2026-04-01 00:00:00").collect()
    delta = sum(r.count_after - (r.count_before or 0) for r in changes)
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    (catalog,) = batch.read_tables(spark, tables_dir, "event_names")
    names = [r.event for r in catalog.where("reported").collect()]
    late = events.where(F.col("event").isin(names) & (F.col("received_at") > dt.datetime(2026, 4, 1))).count()
    assert delta == late


def test_as_of_after_everything_equals_report(spark, tables_dir):
    full = sorted(tuple(r) for r in batch.event_report(spark, tables_dir).collect())
    as_of = sorted(tuple(r) for r in batch.report_as_of(spark, tables_dir, "2100-01-01 00:00:00").collect())
    assert full == as_of


def test_report_counts_sum_to_matching_rows(spark, tables_dir):
    report = batch.report_all_events(spark, tables_dir)
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    assert report.agg(F.sum("count")).collect()[0][0] == events.count()


def test_lookup_label_from_fixed_mapping(spark):
    from eventline.functions.labels import lookup_label

    # Made-up platform codes for the test, including an unknown one.
    df = spark.createDataFrame([("ios",), ("android",), ("Android",), (None,)], "p string")
    got = [r.os for r in df.select(lookup_label(F.col("p"), {"android": "Android", "ios": "iOS"}).alias("os")).collect()]
    assert got == ["iOS", "Android", None, None]
