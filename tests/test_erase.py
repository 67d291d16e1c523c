"""Erasing accounts. All events are made up for the tests."""

import json
import os

import pytest

from eventline.plans import erase, load
from eventline.sources import versions
from test_streaming import GOOD


def _event(event_id, user, device):
    return json.loads(GOOD) | {"id": event_id, "user_id": user, "anonymous_id": device}


# Account 7 uses the devices D1, known from the table, and D2, known from a raw file only.
TABLE = [("t1", "7", "D1"), ("t2", None, "d1"), ("t3", "8", "D1"), ("t4", None, "D2"), ("t5", None, "D3"), ("t5", None, "D3")]
ARRAY = '[ {"user_id": 7, "anonymous_id": "D2", "n": 1.10} ,\n 42, {"user_id":"8","anonymous_id":"D2","s":"a ] ,"},{"anonymous_id":"D1"} ]\n'
LINES = '{"anonymous_id":"d2"}\n\n{"anonymous_id": "D3"}\r\n{"user_id":"7"}\nbroken'
FILES = {"a/x.json": ARRAY, "b/y.jsonl": LINES, "b/cut.json": '[{"user_id": 7}, {"us', "c/other.json": '[{"user_id": 9}]'}


def _prepare(spark, tmp_path):
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    for event in TABLE:
        content = json.dumps([_event(*event)])
        load.load_files(spark, spark.createDataFrame([(f"{event}{os.urandom(4).hex()}", content)], "path string, content string"), store) if event[0] != "t5" else None
    both = json.dumps([_event(*event) for event in TABLE[-2:]])
    load.load_files(spark, spark.createDataFrame([("both", both)], "path string, content string"), store)
    for path, content in FILES.items():
        (landing / path).parent.mkdir(parents=True, exist_ok=True)
        (landing / path).write_bytes(content.encode())
        os.utime(landing / path, (1000, 1000))
    return landing, store


def _check(spark, landing, store):
    assert sorted(r.id for r in versions.read(spark, store).collect()) == ["t3", "t5", "t5"]
    assert (landing / "a/x.json").read_bytes() == b'[\n 42, {"user_id":"8","anonymous_id":"D2","s":"a ] ,"}]\n'
    assert (landing / "b/y.jsonl").read_bytes() == b'\n{"anonymous_id": "D3"}\r\nbroken'
    for path in ("b/cut.json", "c/other.json"):
        assert (landing / path).read_text() == FILES[path] and os.stat(landing / path).st_mtime == 1000
    assert len([p for p in landing.rglob("*") if p.is_file() and p.suffix != ".crc"]) == len(FILES)


@pytest.mark.parametrize("stop_at", [0, 1, 2])
def test_an_account_is_erased_also_after_a_stop(spark, tmp_path, monkeypatch, stop_at):
    landing, store = _prepare(spark, tmp_path)
    if stop_at:
        steps, real_rewrite = [], erase._rewrite

        def stop(*_):
            raise InterruptedError

        def rewrite(*args):
            if steps:
                stop()
            steps.append(1)
            real_rewrite(*args)

        monkeypatch.setattr(erase, *(("_erase_from_table", stop) if stop_at == 1 else ("_rewrite", rewrite)))
        with pytest.raises(InterruptedError):
            erase.erase_accounts(spark, store, str(landing), [7])
        monkeypatch.undo()
    erase.erase_accounts(spark, store, str(landing), [7])
    _check(spark, landing, store)


def test_raw_files_are_parsed_once_and_empty_ones_not_looked_for(spark, tmp_path, monkeypatch):
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    table = json.dumps([_event("t1", "7", "D1"), _event("t2", "8", "D1")])
    load.load_files(spark, spark.createDataFrame([("t", table)], "path string, content string"), store)
    # Events without an account stand before, between and after those of account 7.
    mixed = [{"anonymous_id": "D1"}, {"user_id": 7}, {"user_id": 8}, {"anonymous_id": "d1"}, {"user_id": "007"}, 5, {"anonymous_id": "D1"}]
    landing.mkdir()
    (landing / "mixed.json").write_text(json.dumps(mixed))
    (landing / "mixed.jsonl").write_text("\n".join(map(json.dumps, mixed)))
    (landing / "empty.json").write_text("")
    # Devices are compared as they were sent: 1.10 isn't 1.1, and 7.0 is no account.
    (landing / "n.json").write_text('[{"user_id": 7, "anonymous_id": 1.10}, {"anonymous_id": 1.1}, {"anonymous_id": "1.10"}, {"user_id": 7.0}]')
    parses, read_elements = [], erase.raw.read_raw_elements
    monkeypatch.setattr(erase.raw, "read_raw_elements", lambda files: parses.append(1) or read_elements(files))
    monkeypatch.setattr(erase.raw_source, "_empty_files", None)
    erase.erase_accounts(spark, store, str(landing), [7])
    assert len(parses) == 1
    assert [r.id for r in versions.read(spark, store).collect()] == ["t2"]
    assert json.loads((landing / "mixed.json").read_text()) == [{"user_id": 8}, 5]
    assert (landing / "mixed.jsonl").read_text() == '{"user_id": 8}\n5'
    assert (landing / "empty.json").read_text() == ""
    assert (landing / "n.json").read_text() == '[ {"anonymous_id": 1.1}, {"user_id": 7.0}]'


def test_raw_files_are_listed_once_and_only_those_with_erased_events_opened_again(spark, tmp_path, monkeypatch):
    landing, store = _prepare(spark, tmp_path)
    listings, read_files = [], erase.raw_source.read_filled_files
    monkeypatch.setattr(erase.raw_source, "read_filled_files", lambda *args: listings.append(1) or read_files(*args))
    monkeypatch.setattr(erase, "FILES_PER_TASK", 1)
    erase.erase_accounts(spark, store, str(landing), [7])
    assert len(listings) == 1
    _check(spark, landing, store)


def test_a_raw_file_that_was_moved_away_is_left_alone(spark, tmp_path):
    (tmp_path / "here.json").write_text("[1, 2]")
    found = [("gone.json", [0], [0]), ("here.json", [1], [1])]
    erased = spark.createDataFrame(found, "path string, named array<int>, unnamed array<int>")
    erase._rewrite(str(tmp_path), erased, "unnamed")
    assert {p.name: p.read_text() for p in tmp_path.glob("[!.]*")} == {"here.json": "[1]"}


@pytest.mark.parametrize("few_devices", [True, False])
def test_events_that_stay_are_shuffled_only_to_join_many_devices(spark, tmp_path, monkeypatch, few_devices):
    landing, store = _prepare(spark, tmp_path)
    shuffles, cluster = [], versions.cluster_by_time
    monkeypatch.setattr(versions, "cluster_by_time", lambda *args: shuffles.append(1) or cluster(*args))
    if not few_devices:
        monkeypatch.setattr(erase, "broadcast_if_small", lambda df: df)
    erase.erase_accounts(spark, store, str(landing), [7])
    assert len(shuffles) == (0 if few_devices else 1)
    _check(spark, landing, store)


def test_rewritten_files_keep_their_order_of_time(spark, tmp_path):
    store, hours = str(tmp_path / "store"), [5, 3, 9, 1, 7]
    events = [_event(f"t{h}", "7" if h == 3 else None, f"D{h}") | {"timestamp": f"2026-03-01 0{h}:00:00.000000"} for h in hours]
    load.load_files(spark, spark.createDataFrame([("t", json.dumps(events))], "path string, content string"), store)
    (tmp_path / "landing").mkdir()
    erase.erase_accounts(spark, store, str(tmp_path / "landing"), [7])
    files = versions.data_files(spark, store).where("table = 'events'").collect()
    assert sum(f.rows for f in files) == 4
    for file in files:
        hours = [r.timestamp.hour for r in spark.read.parquet(f"{store}/{file.path}").collect()]
        assert hours == sorted(hours) and (hours[0], hours[-1]) == (file.first_timestamp.hour, file.last_timestamp.hour)


def test_unknown_accounts_change_nothing(spark, tmp_path):
    landing, store = _prepare(spark, tmp_path)
    number = versions.latest(spark, store).number
    for users in ([], [12345]):
        erase.erase_accounts(spark, store, str(landing), users)
    assert versions.latest(spark, store).number == number
    assert all((landing / path).read_bytes() == text.encode() for path, text in FILES.items())


def test_cutting_elements():
    assert erase.without_elements("[1, 2 ,3]", {1}, False) == "[1,3]"
    assert erase.without_elements("[1]", {0}, False) == "[]"
    assert erase.without_elements(" [ ] ", {0}, False) == " [ ] "
    assert erase.without_elements('["a,]", {"b":[1]}]', {0}, False) == '[ {"b":[1]}]'
