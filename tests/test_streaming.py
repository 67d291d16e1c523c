"""Streaming ingest, loads and report refresh: restarts, empty batches,
replayed loads and late events."""

import os

from pyspark.sql import functions as F

from eventline.operators import reports
from eventline.plans.load import add_load, load_files, read_loaded
from eventline.schema import BUS_SCHEMA
from eventline.sources import raw as raw_source
from eventline.sources import sinks, versions
from eventline.sources.tables import read_folder_stream, read_table
from eventline.streaming import ingest, load as load_stream, report as report_stream

# Made-up queue messages for the test.
GOOD = '{"id": "A", "anonymous_id": "B", "context_device_type": "ios", "event": "submission_success", "event_text": "submissionSuccess", "timestamp": "2026-03-01 10:00:00.000000", "sent_at": "2026-03-01 10:00:00.000100", "received_at": "2026-03-01 10:00:00.000200", "user_id": "7"}'


def _drop_bus_file(spark, folder, rows):
    df = spark.createDataFrame(rows, BUS_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def _msg(i, body):
    import datetime as dt

    return (f"m{i}", body, dt.datetime(2026, 3, 1, 10, 0, i), 1)


def _run_ingest(spark, bus_dir, root):
    stream = read_folder_stream(spark, bus_dir, "bus_messages", max_files_per_trigger=1)
    q = ingest.start_ingest(stream, f"{root}/raw", f"{root}/dead", f"{root}/ck", {"availableNow": True})
    q.awaitTermination()


def _landed_files(raw_dir):
    found = []
    for base, _, names in os.walk(raw_dir):
        found += [os.path.join(base, n) for n in names if n.startswith("part-")]
    return found


def test_ingest_restart_and_empty_batch(spark, tmp_path):
    bus_dir, root = str(tmp_path / "bus"), str(tmp_path / "out")
    _drop_bus_file(spark, bus_dir, [_msg(1, GOOD), _msg(2, "{oops")])
    _drop_bus_file(spark, bus_dir, [_msg(3, "42")])
    _drop_bus_file(spark, bus_dir, [_msg(4, GOOD.replace('"A"', '"C"')), _msg(5, GOOD.replace("\\n", ""))])
    _run_ingest(spark, bus_dir, root)
    landed = ingest.read_landed(spark, f"{root}/raw").collect()
    dead = ingest.read_dead_letters(spark, f"{root}/dead").collect()
    assert len(landed) == 3 and len(dead) == 2
    assert sorted(r.reason for r in dead) == ["malformed", "not_object"]
    # The batch holding only a bad message wrote no raw file.
    assert len({r.batch_id for r in landed}) == 2
    assert len(_landed_files(f"{root}/raw")) == 2
    # A rerun with nothing new changes nothing; a new file adds only its rows.
    _run_ingest(spark, bus_dir, root)
    assert ingest.read_landed(spark, f"{root}/raw").count() == 3
    _drop_bus_file(spark, bus_dir, [_msg(6, GOOD.replace('"A"', '"D"'))])
    _run_ingest(spark, bus_dir, root)
    assert ingest.read_landed(spark, f"{root}/raw").count() == 4
    assert ingest.read_dead_letters(spark, f"{root}/dead").count() == 2


def test_line_breaks_become_spaces(spark, tmp_path):
    bus_dir, root = str(tmp_path / "bus"), str(tmp_path / "out")
    _drop_bus_file(spark, bus_dir, [_msg(1, '{"a":\r\n1,\n"b":\r2}')])
    _run_ingest(spark, bus_dir, root)
    (row,) = ingest.read_landed(spark, f"{root}/raw").collect()
    assert row.body == '{"a": 1, "b": 2}'
    assert len(row.ingest_date) == 8


def _raw_files_frame(spark):
    return spark.createDataFrame(
        [
            ("20260301/000000-a.json", "[" + GOOD + ", 42]"),
            ("20260301/000001-b.json", "[" + GOOD.replace('"A"', '"B2"') + "]"),
        ],
        "path string, content string",
    )


def test_load_replay_after_failure_is_exactly_once(spark, tmp_path):
    from eventline.operators import load, raw

    store = str(tmp_path / "store")
    files = _raw_files_frame(spark)
    # A run that wrote its rows but failed before its commit leaves nothing to see ...
    checked = load.checked_elements(raw.read_raw_elements(files))
    add_load(checked, files.select("path"), store, 7)
    assert versions.latest(spark, store).number == 0
    # ... and is replayed.
    assert load_files(spark, files, store) == 1
    assert read_loaded(spark, store).count() == 2
    # Nothing is pending afterwards, and an empty input writes nothing.
    assert load_files(spark, files, store) is None
    assert load_files(spark, files.where(F.lit(False)), store) is None
    assert read_loaded(spark, store).count() == 2
    rejects = versions.read(spark, store, "rejects").collect()
    assert [tuple(r.reasons) for r in rejects] == [("not_object",)]


def test_file_stream_load_with_archive(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "20260301").mkdir(parents=True)
    for i in range(3):
        (landing / "20260301" / f"00000{i}-f.json").write_text("[" + GOOD.replace('"A"', f'"F{i}"') + "]")
    store = str(tmp_path / "store")
    stream = raw_source.read_landing_stream(spark, str(landing), 1)
    load_stream.start_file_load(
        stream, store, str(tmp_path / "ck"), landing=str(landing), archive_dir=str(tmp_path / "archive")
    ).awaitTermination()
    assert not list(landing.rglob("*.json"))
    assert len(list((tmp_path / "archive" / "20260301").iterdir())) == 3
    rows = read_loaded(spark, store).collect()
    assert sorted(r.id for r in rows) == ["F0", "F1", "F2"]
    assert sorted(r.source_file for r in rows) == [f"20260301/00000{i}-f.json" for i in range(3)]
    logged = versions.read(spark, store, "load_log").select("path").collect()
    assert len(logged) == 3


def test_empty_landing_folder(spark, tmp_path):
    landing = tmp_path / "empty"
    landing.mkdir()
    store = str(tmp_path / "store")
    stream = raw_source.read_landing_stream(spark, str(landing))
    load_stream.start_file_load(stream, store, str(tmp_path / "ck")).awaitTermination()
    assert versions.latest(spark, store).number == 0


def test_report_refresh_counts_late_rows(spark, tmp_path, data_root):
    events = read_table(spark, os.path.join(data_root, "sf0.01"), "app_events")
    older = events.where(F.col("received_at") >= "2026-04-10")
    newer = events.where(F.col("received_at") < "2026-04-10")
    folder = str(tmp_path / "events")
    names = ["submission_success", "registration_initiated"]
    for part in (newer, older):
        part.coalesce(1).write.mode("append").parquet(folder)
        stream = read_folder_stream(spark, folder, "app_events", 1)
        q = report_stream.start_report_refresh(
            stream, names, ["android", "ios"], str(tmp_path / "r"), str(tmp_path / "w"), str(tmp_path / "ck")
        )
        q.awaitTermination()
    got = sorted(tuple(r) for r in report_stream.read_report(spark, str(tmp_path / "r")).collect())
    want = sorted(tuple(r) for r in reports.event_report(events, names).collect())
    assert got == want
    wide = report_stream.read_wide_report(spark, str(tmp_path / "w"), ["android", "ios"])
    assert list(map(tuple, wide.collect())) == list(map(tuple, reports.wide_report(events, names, ["android", "ios"]).collect()))


def test_report_triggers_write_changed_cells_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_stream, "TRIGGERS_PER_BASE", 3)
    report, wide = str(tmp_path / "r"), str(tmp_path / "w")
    write = report_stream._ReportWriter(report, wide, ["android", "ios"])
    cells = lambda *rows: spark.createDataFrame(list(rows), report_stream.REPORT_SCHEMA)
    rows_of = lambda trigger: spark.read.parquet(report).where(f"batch_id = {trigger}").count()
    write(cells(("e", "2026-03-01", "ios", 1), ("e", "2026-03-01", "android", 4), ("e", "2026-03-02", "ios", 2)), 0)
    write(cells(("e", "2026-03-01", "ios", 5)), 1)
    write(cells(("e", "2026-03-01", "ios", 5)), 1)  # replayed after a failure
    assert (rows_of(0), rows_of(1)) == (3, 1)
    read = lambda: sorted(map(tuple, report_stream.read_report(spark, report).collect()))
    assert read() == [("e", "2026-03-01", "android", 4), ("e", "2026-03-01", "ios", 5), ("e", "2026-03-02", "ios", 2)]
    assert [tuple(r) for r in report_stream.read_wide_report(spark, wide, ["android", "ios"]).collect()] == [
        ("e", "2026-03-01", 4, 5),
        ("e", "2026-03-02", None, 2),
    ]
    write(cells(), 2)
    for trigger in range(3, 10):
        write(cells(("e", "2026-03-02", "ios", trigger)), trigger)
    assert read()[-1] == ("e", "2026-03-02", "ios", 9) and len(read()) == 3
    # Every third trigger writes the whole report; of these, two are kept.
    assert sorted(n for n in os.listdir(report) if n.startswith("base=")) == ["base=6", "base=9"]


def test_new_checkpoint_over_loaded_table_is_refused(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "20260301").mkdir(parents=True)
    (landing / "20260301" / "000000-f.json").write_text("[" + GOOD + "]")
    store = str(tmp_path / "store")
    stream = raw_source.read_landing_stream(spark, str(landing))
    load_stream.start_file_load(stream, store, str(tmp_path / "ck")).awaitTermination()
    # Resuming with the same checkpoint is fine ...
    load_stream.start_file_load(stream, store, str(tmp_path / "ck")).awaitTermination()
    assert read_loaded(spark, store).count() == 1
    # ... a fresh checkpoint would reuse load ids and is refused.
    try:
        load_stream.start_file_load(stream, store, str(tmp_path / "ck2"))
    except RuntimeError:
        pass
    else:
        raise AssertionError("a new checkpoint over a loaded table must be refused")


def test_published_events_ingest_back(spark, tmp_path, data_root):
    from eventline.plans import batch
    from eventline.sources.bus import read_bus_stream

    (events,) = batch.read_tables(spark, os.path.join(data_root, "sf0.001"), "app_events")
    bus_dir, root = str(tmp_path / "bus"), str(tmp_path / "out")
    sinks.publish_messages(batch.encode_events(events), bus_dir, "text")
    stream = read_bus_stream(spark, "text", bus_dir, max_per_trigger=1)
    ingest.start_ingest(stream, f"{root}/raw", f"{root}/dead", f"{root}/ck").awaitTermination()
    assert ingest.read_landed(spark, f"{root}/raw").count() == events.count()
    assert not os.path.exists(f"{root}/dead")
