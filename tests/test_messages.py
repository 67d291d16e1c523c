"""Message classification, decoding and validation against a row-by-row
statement of the same rules."""

import datetime as dt
import json
import math

import duckdb
import pytest

import brute_force as bf
from eventline.plans import batch


def _bus(tables_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT message_id, body FROM read_parquet('{tables_dir}/bus_messages.parquet')"
    ).fetchall()


def _same_json_value(spark_text, value):
    if isinstance(value, str):
        return spark_text == value
    if value is None:
        return spark_text is None
    parsed = json.loads(spark_text)
    if isinstance(value, float) and math.isnan(value):
        return isinstance(parsed, float) and math.isnan(parsed)
    return parsed == value


def test_classes_match_python_json(spark, tables_dir):
    got = sorted(
        (r.message_id, r.body, r["class"]) for r in batch.classify_messages(spark, tables_dir).collect()
    )
    want = sorted((m, b, bf.classify(b)) for m, b in _bus(tables_dir))
    assert got == want


def test_decoded_fields_match(spark, tables_dir):
    rows = batch.decode_messages(spark, tables_dir).collect()
    expected = [(m, b) for m, b in _bus(tables_dir) if bf.classify(b) == "ok"]
    assert len(rows) == len(expected)
    for r in rows:
        want = bf.decode(r.body)
        assert set(r.fields) == set(want)
        for k, v in want.items():
            assert _same_json_value(r.fields[k], v), (k, r.fields[k], v)


def test_validation_reasons_match(spark, tables_dir):
    got = sorted(
        (r.message_id, r.body, tuple(r.reasons), r.accepted)
        for r in batch.validate_events(spark, tables_dir).collect()
    )
    want = []
    for m, b in _bus(tables_dir):
        if bf.classify(b) != "ok":
            continue
        res = bf.check(bf.decode(b))
        want.append((m, b, tuple(res["reasons"]), not res["reasons"]))
    assert got == sorted(want)


def test_required_and_length_lists_match(spark, tables_dir):
    req = sorted((r.message_id, r.body, tuple(r.missing)) for r in batch.check_required(spark, tables_dir).collect())
    lng = sorted((r.message_id, r.body, tuple(r.too_long)) for r in batch.check_lengths(spark, tables_dir).collect())
    want_req, want_len = [], []
    for m, b in _bus(tables_dir):
        if bf.classify(b) != "ok":
            continue
        res = bf.check(bf.decode(b))
        want_req.append((m, b, tuple(res["missing"])))
        want_len.append((m, b, tuple(res["too_long"])))
    assert req == sorted(want_req)
    assert lng == sorted(want_len)


def test_coerced_values_match(spark, tables_dir):
    rows = batch.coerce_types(spark, tables_dir).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.message_id, r.body), []).append(r)
    for (m, b), group in by_key.items():
        res = bf.check(bf.decode(b))
        for r in group:
            assert tuple(r.bad_types) == tuple(res["bad"])
            for name in bf.NAMES:
                got = r[name]
                if name == "original_timestamp":
                    # Collected instants are naive local times of this process.
                    got = _local_to_utc(got)
                assert got == res["values"][name], (name, r[name], res["values"][name], b)


def _local_to_utc(value):
    if value is None:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_accepted_plus_rejected_equals_input(spark, tables_dir):
    total = len(_bus(tables_dir))
    bad = batch.quarantine_bad_messages(spark, tables_dir).count()
    objects = batch.decode_messages(spark, tables_dir).count()
    assert bad + objects == total


def test_parsed_clocks_match(spark, tables_dir):
    rows = batch.parse_event_timestamps(spark, tables_dir).collect()
    assert len(rows) == sum(1 for _, b in _bus(tables_dir) if bf.classify(b) == "ok")
    for r in rows:
        fields = bf.decode(r.body)
        assert _local_to_utc(r.original_timestamp) == bf.parse_clock(fields.get("original_timestamp"))
        for name in ("timestamp", "sent_at", "received_at"):
            assert r[name] == bf.parse_clock(fields.get(name)), (name, r.body)


def test_key_statistics_match(spark, tables_dir):
    objects = [bf.decode(b) for _, b in _bus(tables_dir) if bf.classify(b) == "ok"]
    presence = {r.column: (r.present, r.messages, r.share) for r in batch.field_presence_rates(spark, tables_dir).collect()}
    assert set(presence) == set(bf.NAMES)
    for name in bf.NAMES:
        present = sum(1 for o in objects if o.get(name) is not None)
        assert presence[name][:2] == (present, len(objects))
    dropped = {r.key: (r.messages, r.null_values) for r in batch.dropped_key_counts(spark, tables_dir).collect()}
    want = {}
    for o in objects:
        for k, v in o.items():
            if k in bf.NAMES:
                continue
            n, nulls = want.get(k, (0, 0))
            want[k] = (n + 1, nulls + (v is None))
    assert dropped == want


def test_reject_reason_summary_matches(spark, tables_dir):
    rows = duckdb.connect().execute(
        f"SELECT body, CAST(timezone('UTC', enqueued_at) AS DATE) FROM read_parquet('{tables_dir}/bus_messages.parquet')"
    ).fetchall()
    want = {}
    for body, day in rows:
        cls = bf.classify(body)
        reasons = [cls] if cls != "ok" else bf.check(bf.decode(body))["reasons"]
        for reason in reasons:
            want[(day, reason)] = want.get((day, reason), 0) + 1
    got = {(r.day, r.reason): r.messages for r in batch.reject_reason_summary(spark, tables_dir).collect()}
    assert got == want
