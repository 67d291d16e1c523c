"""Laws of the writing jobs over the sample tables."""

import json

from pyspark.sql import functions as F

from eventline.operators import conform, reports
from eventline.plans import batch, flows
from eventline.schema import EVENT_COLUMN_NAMES, TABLE_SCHEMA


def test_ingest_lands_every_object_once(spark, tables_dir):
    landed = flows.ingest_messages_to_raw(spark, tables_dir)
    objects = batch.decode_messages(spark, tables_dir)
    got = sorted(r.body for r in landed.collect())
    want = sorted(r.body.replace("\r\n", " ").replace("\r", " ").replace("\n", " ") for r in objects.collect())
    assert got == want


def test_the_flow_lands_all_objects_and_counts_the_loaded_events_once(spark, tables_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(flows, "new_run_dir", lambda _, job: str(tmp_path / job))
    report = flows.messages_to_report(spark, tables_dir)
    assert not [name for name in report.inputFiles() if "/events/" in name]
    events = spark.read.schema(TABLE_SCHEMA).parquet(str(tmp_path / "flow/events"))
    (catalog,) = batch.read_tables(spark, tables_dir, "event_names")
    assert sorted(report.collect()) == sorted(reports.event_report(events, reports.reported_names(catalog)).collect())
    landed = spark.read.schema("value string, ingest_date string").text(str(tmp_path / "flow/raw"))
    (bus,) = batch.read_tables(spark, tables_dir, "bus_messages")
    objects = conform.conform_bodies(bus).where("class = 'ok'").select("body", F.date_format("enqueued_at", "yyyyMMdd"))
    one_line = lambda text: text.replace("\r\n", " ").replace("\r", " ").replace("\n", " ")
    assert sorted(map(tuple, landed.collect())) == sorted((one_line(body), day) for body, day in objects.collect())


def test_message_load_accepts_exactly_the_valid_objects(spark, tables_dir):
    loaded = flows.load_messages_to_events(spark, tables_dir)
    accepted = batch.validate_events(spark, tables_dir).where("accepted")
    assert loaded.count() == accepted.count()
    coerced = batch.coerce_types(spark, tables_dir).where(F.size("bad_types") == 0)
    assert loaded.select("event_date").where(F.col("event_date").isNull()).count() == 0
    assert coerced.count() >= loaded.count()


def test_rebuild_equals_load_with_empty_log(spark, tables_dir):
    from eventline.operators import load, raw

    (files,) = batch.read_tables(spark, tables_dir, "raw_files")
    rebuilt = flows.rebuild_events_from_raw(spark, tables_dir)
    direct = load.accepted_rows(load.checked_elements(raw.read_raw_elements(files)))
    cols = [*EVENT_COLUMN_NAMES, "event_date", "source_file"]
    assert rebuilt.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(rebuilt.select(*cols)).count() == 0


def test_union_keeps_both_sides(spark, tables_dir):
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    union = flows.union_loads(spark, tables_dir)
    loaded = flows.load_raw_files(spark, tables_dir)
    assert union.count() == events.count() + loaded.count()


def test_clustered_write_keeps_rows_and_file_order(spark, tables_dir):
    written = flows.write_events_clustered(spark, tables_dir)
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    assert written.count() == events.count()
    per_file = (
        written.select(F.input_file_name().alias("f"), "timestamp")
        .groupBy("f")
        .agg(F.collect_list("timestamp").alias("ts"))
        .collect()
    )
    for row in per_file:
        assert row.ts == sorted(row.ts)


def test_encoded_events_validate_back_to_their_rows(spark, tables_dir):
    encoded = batch.encode_events_json(spark, tables_dir)
    bus = encoded.select(
        F.col("id").alias("message_id"), F.col("value").alias("body"), F.current_timestamp().alias("enqueued_at")
    )
    checked = conform.conform_bodies(bus)
    assert checked.where(F.col("class") != "ok").count() == 0
    assert checked.where(F.size("reasons") > 0).count() == 0
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    back = checked.select(*conform.typed_columns())
    assert back.exceptAll(events.select(*EVENT_COLUMN_NAMES)).count() == 0
    assert events.select(*EVENT_COLUMN_NAMES).exceptAll(back).count() == 0


def test_published_messages_are_objects(spark, tables_dir):
    published = flows.publish_events_to_bus(spark, tables_dir).collect()
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    assert len(published) == events.count()
    assert all(isinstance(json.loads(r.value), dict) for r in published)


def test_snapshot_runs_are_kept(spark, tables_dir):
    first = flows.save_report_snapshot(spark, tables_dir, "20260101-000000")
    wide = batch.event_report_wide(spark, tables_dir)
    assert first.count() == wide.count()
    assert {r.run_ts for r in first.collect()} == {"20260101-000000"}


def test_resume_lands_only_the_backlog(spark, tables_dir):
    from eventline.session import new_run_dir

    root = new_run_dir(spark, "resume-test")
    first = flows.resume_ingest(spark, tables_dir, root)
    objects = batch.decode_messages(spark, tables_dir).count()
    assert first.count() == objects
    second = flows.resume_ingest(spark, tables_dir, root)
    assert second.count() == 0


def test_snapshots_keep_earlier_runs_and_refuse_a_repeated_stamp(spark, tables_dir, tmp_path):
    from eventline.sources import sinks

    wide = batch.event_report_wide(spark, tables_dir)
    out = str(tmp_path / "snapshots")
    sinks.write_report_snapshot(wide, out, "20260101-000000")
    sinks.write_report_snapshot(wide, out, "20260101-000100")
    stored = spark.read.parquet(out)
    runs = {r.run_ts: r["count"] for r in stored.groupBy("run_ts").count().collect()}
    n = wide.count()
    assert runs == {"20260101-000000": n, "20260101-000100": n}
    try:
        sinks.write_report_snapshot(wide, out, "20260101-000000")
    except FileExistsError:
        pass
    else:
        raise AssertionError("a repeated run stamp must be refused")
    events = {r.event for r in stored.select("event").distinct().collect()}
    assert events == {r.event for r in wide.select("event").distinct().collect()}
