"""Undone loads, repaired labels and device sessions."""

import collections
import datetime as dt
import unicodedata

import duckdb
from pyspark.sql import functions as F

from eventline.operators import quality, reports
from eventline.plans import batch, flows, load
from eventline.sources import versions
from test_streaming import GOOD


def _rows(df):
    return collections.Counter(map(tuple, df.collect()))


def test_undo_removes_one_load_only(spark, tables_dir):
    files, log = batch.read_tables(spark, tables_dir, "raw_files", "load_log")
    paths = {r.path for r in files.select("path").collect()}
    entries = [r for r in log.collect() if r.path in paths]
    last = max((r.loaded_at, r.load_id) for r in entries)[1]
    pairs = {(r.path, r.load_id) for r in entries if r.load_id != last}
    want = collections.Counter()
    for row in flows.rebuild_events_from_raw(spark, tables_dir).collect():
        want.update((*row, load_id) for path, load_id in pairs if path == row.source_file)
    assert _rows(flows.undo_load_run(spark, tables_dir)) == want and want
    assert last in {r.load_id for r in flows.undo_load_run(spark, tables_dir, -12345).select("load_id").distinct().collect()}


def test_undone_files_load_again(spark, tmp_path):
    store = str(tmp_path / "store")
    file = lambda i: (f"20260301/00000{i}-f.json", "[" + GOOD.replace('"A"', f'"F{i}"') + ", 42]")
    frame = lambda *numbers: spark.createDataFrame([file(i) for i in numbers], "path string, content string")
    first = load.load_files(spark, frame(1), store)
    second = load.load_files(spark, frame(1, 2), store)
    ids = lambda: sorted(r.id for r in load.read_loaded(spark, store).collect())
    load.undo_load(spark, store, second)
    assert ids() == ["F1"] and versions.read(spark, store, "rejects").count() == 1
    number = versions.latest(spark, store).number
    load.undo_load(spark, store, second)
    assert versions.latest(spark, store).number == number
    third = load.load_files(spark, frame(1, 2), store)
    assert ids() == ["F1", "F2"] and third > second
    # Rows of both loads in one file: only those of the undone load go.
    load.remove_duplicates(spark, store)
    files = versions.data_files(spark, store)
    merged = versions.add_files(versions.read(spark, store), store, "events")
    versions.commit(spark, store, [merged], files.where(F.col("table") == "events"))
    load.undo_load(spark, store, first)
    assert ids() == ["F2"]
    assert [r.path for r in versions.read(spark, store, "load_log").collect()] == ["20260301/000002-f.json"]


def test_labels_are_repaired(spark, tables_dir):
    events, names, platforms = batch.read_tables(spark, tables_dir, "app_events", "event_names", "platforms")
    meant = {r.event: r.catalog_event for r in quality.uncatalogued_event_names(events, names).collect()}
    texts = {r.event: r.event_text for r in names.collect()}
    systems = {r.platform: r.os_name for r in platforms.collect()}
    spelt = lambda name: unicodedata.normalize("NFKC", name).lower().strip(" \t\r\n\u200b\u200c\u200d\ufeff")
    want = collections.Counter()
    for row in events.collect():
        new = row.asDict()
        new["event"] = meant.get(row.event) or row.event
        new["event_text"] = texts.get(new["event"], row.event_text)
        kind = row.context_device_type
        new["context_device_type"] = kind if kind in systems else next((p for p in systems if spelt(p) == spelt(kind)), kind)
        new["context_os_name"] = systems.get(new["context_device_type"], row.context_os_name)
        want[tuple(new.values())] += 1
    repaired = flows.repair_event_labels(spark, tables_dir)
    assert _rows(repaired) == want != _rows(events)
    assert quality.label_mismatches(repaired, names, platforms).isEmpty()
    assert quality.uncatalogued_event_names(repaired, names).where("catalog_event is not null").isEmpty()


def test_repair_rewrites_affected_files_only(spark, tmp_path):
    store = str(tmp_path / "store")
    names = spark.createDataFrame([("submission_success", "submissionSuccess")], "event string, event_text string")
    platforms = spark.createDataFrame([("ios", "iOS")], "platform string, os_name string")
    for i, body in enumerate([GOOD, GOOD.replace('"ios"', '" IOS"')]):
        load.load_files(spark, spark.createDataFrame([(f"{i}.json", f"[{body}]")], "path string, content string"), store)
    load.repair_labels(spark, store, names, platforms)  # the first file lacks its OS name
    assert {(r.context_device_type, r.context_os_name) for r in load.read_loaded(spark, store).collect()} == {("ios", "iOS")}
    before = versions.latest(spark, store)
    load.repair_labels(spark, store, names, platforms)
    assert versions.latest(spark, store) == before


def test_sessions_match_reference_sql(spark, tables_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW app_events AS SELECT * FROM '{tables_dir}/app_events.parquet'")
    want = con.execute(reports.DEVICE_SESSIONS_SQL).fetchall()
    assert _rows(batch.device_sessions(spark, tables_dir)) == collections.Counter(want) and want


def test_session_edges(spark):
    at = lambda minute, micros=0: dt.datetime(2026, 3, 1, 23, 0) + dt.timedelta(minutes=minute, microseconds=micros)
    rows = [("d", "a", at(0)), ("d", "b", at(30)), ("d", "b", at(60)), ("d", "b", at(60)), ("d", "c", at(90, 1)), ("D", "c", at(5))]
    events = spark.createDataFrame(rows, "anonymous_id string, id string, timestamp timestamp_ntz")
    assert sorted(map(tuple, reports.device_sessions(events, 30).collect())) == [
        ("D", at(5), at(5), 1),
        ("d", at(0), at(60), 2),
        ("d", at(90, 1), at(90, 1), 1),
    ]
    assert reports.device_sessions(events.limit(0)).count() == 0
    assert reports.device_sessions(events, 31).count() == 2
