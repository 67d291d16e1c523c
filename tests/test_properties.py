"""Property checks with generated inputs: classification agrees with Python's
JSON reader, and encoding an event then validating it gives the event back."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as bf
from eventline.operators import conform
from eventline.plans import batch

_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=8),
)
_values = st.recursive(
    _scalars,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=6,
)


def _mutate(text, how, cut):
    if how == 0:
        return text
    if how == 1:
        return text[: cut % (len(text) + 1)]
    if how == 2:
        return text + [" x", ",", "]", "}", " ", "\n", "{}"][cut % 7]
    if how == 3:
        return text.replace('"', "'")
    return " \t" + text + "\r\n"


# Generated message bodies for the test: valid JSON values, some damaged.
_bodies = st.builds(
    _mutate,
    st.one_of(st.dictionaries(st.text(max_size=5), _values, max_size=4), _values).map(json.dumps),
    st.integers(min_value=0, max_value=4),
    st.integers(min_value=0, max_value=1000),
)


_ids = st.text(alphabet="0123456789ABCDEF-", min_size=1, max_size=36)
_short = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=5).filter(
    lambda s: len(s.encode("utf-8")) <= 5
)
_times = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 12, 31))


# Generated events for the test, within the table's declared widths.
@st.composite
def _events(draw):
    ts = draw(_times)
    return (
        draw(_ids),
        draw(_ids),
        draw(st.none() | st.integers(min_value=-(2**31), max_value=2**31 - 1)),
        draw(st.none() | st.booleans()),
        draw(st.sampled_from(["ios", "android", "Android"])),
        draw(_short),
        draw(st.none() | st.booleans()),
        draw(st.text(min_size=1, max_size=10)),
        ts - dt.timedelta(microseconds=draw(st.integers(0, 10**7))),
        ts,
        ts + dt.timedelta(microseconds=draw(st.integers(1, 10**6))),
    )


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_events(), min_size=1, max_size=25))
def test_encode_then_validate_round_trip(spark, rows):
    schema = (
        "id string, anonymous_id string, user_id int, context_device_ad_tracking_enabled boolean, "
        "context_device_type string, context_locale string, context_network_wifi boolean, event string, "
        "original_ntz timestamp_ntz, timestamp timestamp_ntz, sent_at timestamp_ntz"
    )
    df = spark.createDataFrame(rows, schema)
    from eventline.functions import clocks

    events = df.select(
        "*",
        clocks.wall_to_instant(F.col("original_ntz")).alias("original_timestamp"),
        F.col("event").alias("event_text"),
        F.col("sent_at").alias("received_at"),
    )
    for name in bf.NAMES:
        if name not in events.columns:
            events = events.withColumn(name, F.lit(None).cast("string"))
    events = events.select(*bf.NAMES)
    encoded = batch.encode_events(events)
    bus = encoded.select(F.col("id").alias("message_id"), F.col("value").alias("body"), F.lit(None).cast("timestamp").alias("enqueued_at"))
    checked = conform.conform_bodies(bus)
    assert checked.where(F.size("reasons") > 0).count() == 0
    back = checked.select(*conform.typed_columns())
    assert back.exceptAll(events).count() == 0
    assert events.exceptAll(back).count() == 0


# Generated raw files for the test: arrays of mixed JSON values, some damaged,
# and line files with blank and damaged lines.
_array_files = st.builds(
    _mutate,
    st.lists(st.one_of(st.dictionaries(st.text(max_size=4), _values, max_size=3), _values), max_size=5).map(json.dumps),
    st.integers(min_value=0, max_value=4),
    st.integers(min_value=0, max_value=1000),
)
_line_files = st.lists(st.one_of(_bodies, st.just(""), st.just("  ")), max_size=5).map("\n".join)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_array_files, max_size=8), st.lists(_line_files, max_size=4))
def test_raw_elements_agree_with_python_json(spark, arrays, lines):
    from eventline.operators import raw

    files = [(f"d/{i}.json", c) for i, c in enumerate(arrays)] + [
        (f"ingest_date=20260101/{i}.jsonl", c) for i, c in enumerate(lines)
    ]
    if not files:
        return
    df = spark.createDataFrame(files, "path string, content string")
    got = sorted(
        ((r.source_file, r.position, r.status) for r in raw.read_raw_elements(df).collect()),
        key=repr,
    )
    want = sorted(
        ((p, pos, status) for p, c in files for pos, _, status in bf.raw_elements(p, c)),
        key=repr,
    )
    assert got == want
