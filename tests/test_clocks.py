"""Clock parsing and rendering, including daylight-saving changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from eventline.functions import clocks

# Made-up clock texts for the test, valid and invalid.
PARSE_CASES = [
    "2019-03-10 12:00:00.000000",
    "2019-03-10 12:00:00",
    "2019-03-10T12:00:00Z",
    "2019-03-10 12:59:59.999950+0100",
    "2019-03-10 12:59:59.99995+01:00",
    "2019-03-10 01:00:00-0530",
    "2019-03-10",
    "2019-02-30 00:00:00",
    "2019",
    "12:00:00",
    "2019-03-10 24:00:00",
    "2019-03-10 12:00:00.1234567",
    "2019-3-10 12:00:00",
    "2019-03-10 12:00",
    "2019-03-10 12:00:00+2500",
    "2019-03-10 12:00:00 +0100",
    "2024-02-29 23:59:59.999999",
    "",
    "2019-03-10T12:00:00.5",
]


def test_parse_matches_rules(spark):
    df = spark.createDataFrame([(c,) for c in PARSE_CASES], "t string")
    got = df.select("t", clocks.parse_wall(F.col("t")).alias("w")).collect()
    for r in got:
        assert r.w == bf.parse_clock(r.t), r.t


# Berlin local time with offset, across both 2019 daylight-saving changes.
LOCALIZE_CASES = [
    ("2019-03-31 00:59:59.999999", "2019-03-31 01:59:59.999999+0100"),
    ("2019-03-31 01:00:00.000000", "2019-03-31 03:00:00.000000+0200"),
    ("2019-10-27 00:30:00.000000", "2019-10-27 02:30:00.000000+0200"),
    ("2019-10-27 01:30:00.000000", "2019-10-27 02:30:00.000000+0100"),
    ("2019-12-31 23:30:00.000000", "2020-01-01 00:30:00.000000+0100"),
]


@pytest.mark.parametrize("zone_setting", ["UTC", "America/New_York"])
def test_localize_and_back(spark, zone_setting):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone_setting)
    try:
        _check_localize(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _check_localize(spark):
    df = spark.createDataFrame([(u,) for u, _ in LOCALIZE_CASES], "u string").select(
        clocks.wall_to_instant(F.col("u").cast("timestamp_ntz")).alias("ts"), "u"
    )
    rendered = df.select("u", clocks.localize(F.col("ts"), F.lit("Europe/Berlin")).alias("text"))
    back = rendered.select("u", "text", clocks.format_wall(clocks.parse_wall(F.col("text"))).alias("back"))
    rows = {r.u: (r.text, r.back) for r in back.collect()}
    for utc, text in LOCALIZE_CASES:
        assert rows[utc][0] == text
        assert rows[utc][1] == utc


def test_format_wall_six_digits(spark):
    values = ["2026-03-01 00:00:00", "2026-03-01 00:00:00.5", "2026-03-01 23:59:59.000001", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.s for r in df.select(clocks.format_wall(F.col("v").cast("timestamp_ntz")).alias("s")).collect()]
    assert got == [
        "2026-03-01 00:00:00.000000",
        "2026-03-01 00:00:00.500000",
        "2026-03-01 23:59:59.000001",
        None,
    ]


def test_day_and_hour_are_zone_free(spark):
    df = spark.createDataFrame([("2026-03-29 01:30:00.25",)], "v string").select(
        F.col("v").cast("timestamp_ntz").alias("ts")
    )
    row = df.select(
        clocks.format_day(clocks.utc_day(F.col("ts"))).alias("d"),
        clocks.truncate_to_hour(F.col("ts")).alias("h"),
    ).collect()[0]
    assert row.d == "2026-03-29"
    assert row.h == dt.datetime(2026, 3, 29, 1, 0)


def test_localized_device_times_match_zoneinfo(spark, data_root):
    import os
    from zoneinfo import ZoneInfo

    from eventline.plans import batch

    tables = os.path.join(data_root, "sf0.01")
    (events,) = batch.read_tables(spark, tables, "app_events")
    utc = {
        r.id: r.u
        for r in events.select("id", clocks.format_wall(clocks.instant_to_wall(F.col("original_timestamp"))).alias("u")).collect()
    }
    berlin = ZoneInfo("Europe/Berlin")
    for r in batch.localize_event_times(spark, tables).collect():
        if utc[r.id] is None:
            assert r.original_local is None
            continue
        instant = dt.datetime.strptime(utc[r.id], "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
        local = instant.astimezone(berlin)
        assert r.original_local == local.strftime("%Y-%m-%d %H:%M:%S.%f%z")


def test_shifted_times_move_back(spark):
    rows = [(dt.datetime(2026, 3, 1), 1), (dt.datetime(2026, 3, 1), -86_400_000_000), (None, 5), (dt.datetime(2026, 3, 1), None)]
    table = spark.createDataFrame(rows, "t timestamp_ntz, micros long")
    found = [r[0] for r in table.select(clocks.shift(F.col("t"), F.col("micros"))).collect()]
    assert found == [t and m and t - dt.timedelta(microseconds=m) for t, m in rows]
