"""Load validation on a base event with one change at a time."""

import json

import pytest
from pyspark.sql import functions as F

from eventline.functions import clocks
from eventline.operators import conform, raw

# A made-up base event as the app sends it: the 16 keys always present, a
# quoted user_id and a key that has no column.
BASE = {
    "id": "00000000-0000-4000-8000-00000000000A",
    "anonymous_id": "00000000-0000-4000-8000-00000000000B",
    "user_id": "42",
    "event": "submission_success",
    "event_text": "submissionSuccess",
    "original_timestamp": "2019-03-10 12:59:59.999950+0100",
    "timestamp": "2019-03-10 12:00:00.000000",
    "sent_at": "2019-03-10 12:00:00.000500",
    "received_at": "2019-03-10 12:00:00.001500",
    "context_device_manufacturer": "Acme",
    "context_device_model": "Phone8,4",
    "context_device_token": None,
    "context_device_type": "ios",
    "context_locale": "de-DE",
    "context_network_carrier": "carrier-de",
    "context_network_wifi": True,
    "context_os_name": "iOS",
    "context_traits_language": "en-DE",
}

CASES = [
    ({}, []),
    ({"user_id": 42}, []),
    ({"user_id": None}, []),
    ({"unknown_key": {"n": 1}}, []),
    ({"original_timestamp": None}, []),
    ({"timestamp": "2019-03-10T12:00:00Z"}, []),
    ({"context_timezone": "America/New_York"}, []),
    ({"user_id": "abc"}, ["bad_type:user_id"]),
    ({"user_id": "2147483648"}, ["bad_type:user_id"]),
    ({"user_id": "-2147483648"}, []),
    ({"user_id": 4.0}, ["bad_type:user_id"]),
    ({"context_network_wifi": "maybe"}, ["bad_type:context_network_wifi"]),
    ({"context_network_wifi": "true"}, ["bad_type:context_network_wifi"]),
    ({"context_device_ad_tracking_enabled": 1}, ["bad_type:context_device_ad_tracking_enabled"]),
    ({"timestamp": "2019-02-30 00:00:00"}, ["bad_type:timestamp"]),
    ({"timestamp": "2019"}, ["bad_type:timestamp"]),
    ({"sent_at": "12:00:00"}, ["bad_type:sent_at"]),
    ({"event": None}, ["missing:event"]),
    ({"context_timezone": "America/Los_Angeles"}, ["too_long:context_timezone"]),
    ({"context_locale": "dé-DE"}, ["too_long:context_locale"]),
    ({"id": None, "user_id": "abc"}, ["missing:id", "bad_type:user_id"]),
    ({"event_text": {"a": [1, 2]}}, []),
    ({"event": ""}, []),
]


@pytest.mark.parametrize("patch,reasons", CASES)
def test_validation_case(spark, patch, reasons):
    body = json.dumps({**BASE, **patch})
    bus = spark.createDataFrame([("m", body, None)], "message_id string, body string, enqueued_at timestamp")
    row = conform.conform_bodies(bus).select("reasons").collect()[0]
    assert list(row.reasons) == reasons


def test_loaded_base_event(spark):
    bus = spark.createDataFrame([("m", json.dumps(BASE), None)], "message_id string, body string, enqueued_at timestamp")
    row = conform.conform_bodies(bus).select(*conform.typed_columns()).collect()[0]
    assert row.user_id == 42
    assert row.context_network_wifi is True
    assert row.context_timezone is None and row.context_app_version is None

    text = (
        spark.createDataFrame([(json.dumps(BASE),)], "b string")
        .select(clocks.format_wall(clocks.instant_to_wall(clocks.parse_instant(F.get_json_object("b", "$.original_timestamp")))).alias("t"))
        .collect()[0]
        .t
    )
    assert text == "2019-03-10 11:59:59.999950"


def test_alias_keys_feed_columns(spark):
    body = json.dumps({**BASE, "context_network_wifi": None, "wifi": False, "ua": "ios"})
    del_type = json.loads(body)
    del del_type["context_device_type"]
    bus = spark.createDataFrame(
        [("m", json.dumps(del_type), None)], "message_id string, body string, enqueued_at timestamp"
    )
    aliases = {"context_network_wifi": ["wifi"], "context_device_type": ["ua"]}
    row = conform.conform_bodies(bus, aliases).select("reasons", *conform.typed_columns()).collect()[0]
    assert list(row.reasons) == []
    assert row.context_network_wifi is False
    assert row.context_device_type == "ios"


def test_alias_keys_may_differ_only_in_case(spark):
    body = json.dumps({**BASE, "context_traits_language": None, "Lang": None, "lang": "de-DE"})
    bus = spark.createDataFrame([("m", body)], "message_id string, body string")
    aliases = {"context_traits_language": ["Lang", "lang"]}
    row = conform.conform_bodies(bus, aliases).select(*conform.typed_columns()).collect()[0]
    assert row.context_traits_language == "de-DE"


@pytest.mark.parametrize(
    "number,reasons",
    [("1.10", []), ("10000000.0", ["too_long:context_app_version"]), ("-0", []), ("1E2", []), ("NaN", [])],
)
def test_numbers_keep_their_text_in_text_columns(spark, number, reasons):
    body = json.dumps(BASE)[:-1] + f', "context_app_version": {number}}}'
    bus = spark.createDataFrame([("m", body)], "message_id string, body string")
    row = conform.conform_bodies(bus).select("reasons", *conform.typed_columns()).collect()[0]
    assert (list(row.reasons), row.context_app_version) == (reasons, number)


# Made-up bodies: each value's text is to come back as it stands here.
EXACT = {
    "plain": "1.10",
    "long": "12345678901234567890123.45",
    "nested": '{"v":[1.50,-0,NaN],"s":"at 1.10, [2.50]"}',
    "power": "1e5",
    "small": "-Infinity",
    "whole": "12",
    "truth": "true",
}
