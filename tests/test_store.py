"""The store: simultaneous writers, runs that stop halfway, and what readers open."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from eventline.plans import flows, load
from eventline.sources import raw as raw_source, versions
from test_streaming import GOOD


def _files(spark, *names):
    rows = [(f"20260301/{name}.json", "[" + GOOD.replace('"A"', f'"{name}"') + ", 42]") for name in names]
    return spark.createDataFrame(rows, "path string, content string")


def _state(spark, store):
    ids = sorted(r.id for r in load.read_loaded(spark, store).collect())
    log = sorted((r.path, r.load_id) for r in versions.read(spark, store, "load_log").collect())
    return ids, log, versions.read(spark, store, "rejects").count()


def test_simultaneous_loads_keep_all_rows_and_entries(spark, tmp_path):
    store, failed = str(tmp_path / "store"), []

    def run(files):
        try:
            load.load_files(spark, files, store)
        except Exception as error:
            failed.append(error)

    # Two loads of other files and two of the same one.
    threads = [threading.Thread(target=run, args=(_files(spark, *names),)) for names in (["a", "b"], ["c"], ["d"], ["d"])]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert not failed
    ids, log, rejects = _state(spark, store)
    assert ids == ["a", "b", "c", "d"] and rejects == 4
    assert [path[-6] for path, _ in log] == ["a", "b", "c", "d"]
    assert len({load_id for _, load_id in log}) == 3


@pytest.mark.parametrize("step", ["events", "rejects", "load_log", "version"])
def test_a_rebuild_stopped_anywhere_leaves_the_old_store(spark, tmp_path, monkeypatch, step):
    store = str(tmp_path / "store")
    load.load_files(spark, _files(spark, "a", "b"), store)
    before = _state(spark, store)
    write, create = versions.add_files, versions.create_file

    def failing_write(df, store, table):
        if table == step:
            raise InterruptedError
        return write(df, store, table)

    def failing_create(spark, path, text):
        if "/versions/" in path and step == "version":
            raise InterruptedError
        return create(spark, path, text)

    monkeypatch.setattr(versions, "add_files", failing_write)
    monkeypatch.setattr(versions, "create_file", failing_create)
    with pytest.raises(InterruptedError):
        load.rebuild_events(spark, _files(spark, "b", "c", "d"), store)
    assert _state(spark, store) == before
    monkeypatch.undo()
    load.rebuild_events(spark, _files(spark, "b", "c", "d"), store)
    ids, log, rejects = _state(spark, store)
    assert (ids, len(log), rejects) == (["b", "c", "d"], 3, 3)
    assert versions.unused_files(spark, store).count() > 0


@pytest.mark.parametrize("step", ["load", "list", "move"])
def test_a_scheduled_load_stopped_anywhere_is_finished_by_the_next(spark, tmp_path, monkeypatch, step):
    landing, store, archive = tmp_path / "landing", str(tmp_path / "store"), tmp_path / "kept"
    for path, content in _files(spark, "a", "b").collect():
        (landing / path).parent.mkdir(parents=True, exist_ok=True)
        (landing / path).write_text(content)
    (landing / "20260301" / "empty.json").write_text("")
    (landing / "20260301" / "old.json").write_text("[]")
    old = spark.createDataFrame(
        [("20260301/old.json", 1, dt.datetime(2026, 3, 1))], "path string, load_id long, loaded_at timestamp"
    )

    def stop(*_, **__):
        raise InterruptedError

    place, name = {
        "load": (versions, "commit"),
        "list": (raw_source, "list_landing_files"),
        "move": (raw_source, "move_files"),
    }[step]
    monkeypatch.setattr(place, name, stop)
    run = lambda: load.load_and_archive(spark, str(landing), store, str(archive), old).collect()
    with pytest.raises(InterruptedError):
        run()
    assert len(list(landing.rglob("*.json"))) == 4
    monkeypatch.undo()
    found = sorted(tuple(r) for r in run())
    assert found == [
        (f"20260301/{n}.json", good, bad, f"{archive}/20260301/{n}.json")
        for n, good, bad in (("a", 1, 1), ("b", 1, 1), ("empty", 0, 1))
    ]
    assert _state(spark, store)[0] == ["a", "b"]
    assert [p.name for p in landing.rglob("*.json")] == ["old.json"]
    assert run() == []


def test_a_replaced_file_cannot_be_replaced_again(spark, tmp_path):
    store = str(tmp_path / "store")
    load.load_files(spark, _files(spark, "a"), store)
    old = versions.data_files(spark, store)
    load.rebuild_events(spark, _files(spark, "a"), store)
    with pytest.raises(versions.Conflict):
        versions.commit(spark, store, [], old)


def test_many_manifests_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MOST_MANIFESTS", 3)
    store = str(tmp_path / "store")
    for name in "abc":
        load.load_files(spark, _files(spark, name), store)
    assert len(versions.latest(spark, store).manifests) < 9
    assert _state(spark, store)[0] == ["a", "b", "c"]


def _first_copies(events):
    """One row per id: least received_at, then the first in column order, nulls first."""
    key = lambda row: (row.received_at, [(v is not None, v if v is not None else 0) for v in row])
    best = {}
    for row in events:
        if row.id not in best or key(row) < key(best[row.id]):
            best[row.id] = row
    return sorted(map(tuple, best.values()), key=repr)


def test_each_event_id_stays_once(spark, tables_dir):
    events = flows.batch.read_tables(spark, tables_dir, "app_events")[0].collect()
    found = flows.remove_duplicate_events(spark, tables_dir)
    assert sorted(map(tuple, found.collect()), key=repr) == _first_copies(events)


def test_duplicates_are_removed_only_where_they_are(spark, tmp_path):
    store = str(tmp_path / "store")
    load.load_files(spark, _files(spark, "a"), store)
    load.load_files(spark, _files(spark, "b", "b2"), store)
    first = {r.path for r in versions.data_files(spark, store).collect()}
    load.remove_duplicates(spark, store)
    assert {r.path for r in versions.data_files(spark, store).collect()} == first
    again = _files(spark, "b").withColumn("path", F.lit("20260302/again.json"))
    load.load_files(spark, again, store)
    load.remove_duplicates(spark, store)
    assert _state(spark, store)[0] == ["a", "b", "b2"]
    kept = {r.path for r in versions.data_files(spark, store).collect()} & first
    assert any(r.id == "a" for r in versions.read(spark, store).collect())
    assert any(p.startswith("events/") for p in kept)


def test_a_window_opens_only_files_in_its_range(spark, tmp_path):
    store = str(tmp_path / "store")
    for day in ("01", "02", "03"):
        files = spark.createDataFrame([(f"{day}.json", f"[{GOOD.replace('2026-03-01', f'2026-03-{day}')}]")], "path string, content string")
        load.load_files(spark, files, store)
    window = versions.read(spark, store, start=dt.datetime(2026, 3, 2), end=dt.datetime(2026, 3, 3, 10))
    assert [r.timestamp.day for r in window.collect()] == [2]
    assert len(window.inputFiles()) == 1
