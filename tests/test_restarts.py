"""Streams over whole tables, several writers of one table, and runs that stop
halfway."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from eventline.operators import load, ordering, raw, reports
from eventline.plans import flows
from eventline.plans.load import load_files, read_loaded
from eventline.schema import BUS_SCHEMA
from eventline.sources.tables import read_table_stream
from eventline.streaming import ingest, load as load_stream, report as report_stream
from test_streaming import GOOD, _msg


def _tables(spark, tmp_path, *parts):
    """A tables folder whose queue table is a folder of part files."""
    for rows in parts:
        spark.createDataFrame(rows, BUS_SCHEMA).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "tables" / "bus_messages.parquet")
        )
    return str(tmp_path / "tables")


def _store(tmp_path):
    return str(tmp_path / "store")


def test_folder_table_with_an_old_file_is_read_whole(spark, tmp_path):
    tables = _tables(spark, tmp_path, [_msg(1, GOOD)])
    root = str(tmp_path / "out")
    assert flows.resume_ingest(spark, tables, root).count() == 1
    _tables(spark, tmp_path, [_msg(2, GOOD), _msg(3, GOOD)])
    folder = tmp_path / "tables" / "bus_messages.parquet"
    newest = max(folder.glob("part-*"), key=os.path.getmtime)
    os.utime(newest, (0, 0))  # dated 1970
    assert flows.resume_ingest(spark, tables, root).count() == 2


def test_ingest_without_objects_returns_no_rows(spark, tmp_path):
    tables = _tables(spark, tmp_path, [_msg(1, "42")])
    assert flows.ingest_messages_to_raw(spark, tables).count() == 0


def test_batch_written_but_not_committed_belongs_to_the_next_run(spark, tmp_path):
    tables, root = _tables(spark, tmp_path, [_msg(1, GOOD)]), str(tmp_path / "out")
    flows.run_ingest(spark, tables, root)
    os.remove(f"{root}/checkpoint/commits/0")
    crc = f"{root}/checkpoint/commits/.0.crc"
    if os.path.exists(crc):
        os.remove(crc)
    assert flows.resume_ingest(spark, tables, root).count() == 1
    assert ingest.read_landed(spark, f"{root}/raw").count() == 1


def test_stream_and_file_loads_share_a_table(spark, tmp_path):
    tables, store = _tables(spark, tmp_path, [_msg(1, GOOD), _msg(2, GOOD)]), _store(tmp_path)

    def stream():
        bus = read_table_stream(spark, tables, "bus_messages")
        load_stream.start_message_load(bus, store, str(tmp_path / "ck")).awaitTermination()

    stream()
    files = spark.createDataFrame([("20260301/000000-a.json", f"[{GOOD}]")], "path string, content string")
    assert load_files(spark, files, store) == 1
    _tables(spark, tmp_path, [_msg(3, GOOD), _msg(4, GOOD)])
    stream()
    assert read_loaded(spark, store).count() == 5
    stream()
    assert load_files(spark, files, store) is None
    assert read_loaded(spark, store).count() == 5


def test_loads_take_alias_keys(spark, tmp_path):
    body = GOOD.replace('"user_id": "7"', '"language": "en-DE"')  # made up for the test
    aliases = {"context_traits_language": ["language"]}
    files = spark.createDataFrame([("20260301/000000-a.json", f"[{body}]")], "path string, content string")
    load_files(spark, files, _store(tmp_path / "a"), aliases=aliases)
    bus = read_table_stream(spark, _tables(spark, tmp_path, [_msg(1, body)]), "bus_messages")
    load_stream.start_message_load(bus, _store(tmp_path / "b"), str(tmp_path / "ck"), aliases=aliases).awaitTermination()
    for part in ("a", "b"):
        (row,) = read_loaded(spark, str(tmp_path / part / "store")).collect()
        assert row.context_traits_language == "en-DE"


def test_new_checkpoint_over_a_report_is_refused(spark, tmp_path, data_root):
    events = read_table_stream(spark, os.path.join(data_root, "sf0.001"), "app_events")
    start = lambda ck: report_stream.start_report_refresh(
        events, ["submission_success"], ["ios"], str(tmp_path / "r"), str(tmp_path / "w"), str(tmp_path / ck)
    )
    start("first").awaitTermination()
    with pytest.raises(RuntimeError):
        start("second")


def test_text_before_a_line_break_is_no_number_or_clock(spark):
    body = GOOD.replace('"7"', '"7\\n"').replace('"2026-03-01 10:00:00.000000"', '"2026-03-01\\n"')
    elements = spark.createDataFrame([("f", body, "ok")], "source_file string, body string, status string")
    (row,) = load.checked_elements(elements).collect()
    assert row.reasons == ["bad_type:user_id", "bad_type:timestamp"]


def test_numbering_is_dense_with_columns_outside_the_order(spark):
    df = spark.range(400_000).select((F.col("id") * 7919 % 400_003).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    numbered = ordering.dense_sequence(df, ["k"])
    assert numbered.agg(F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()[:] == (400_000, 0, 399_999)
    assert numbered.select("seq").distinct().count() == 400_000


def test_snapshot_history_matches_reference_sql(spark, tables_dir):
    got = flows.report_snapshot_history(spark, tables_dir)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW report_snapshots AS SELECT * FROM '{tables_dir}/report_snapshots.parquet'")
    want = con.execute(reports.REPORT_SNAPSHOT_HISTORY_SQL).fetchall()
    assert len(want) > 0
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_new_report_runs_join_the_history(spark, tmp_path, data_root):
    tables, store = os.path.join(data_root, "sf0.001"), str(tmp_path / "store")
    saved = flows.save_report_snapshot(spark, tables, "20990101-000000", store).collect()
    added = flows.report_snapshot_history(spark, tables, store).where("run_ts = '20990101-000000'").collect()
    counts = {(r.event, r.date, r.platform): r["count"] for r in added if r["count"] is not None}
    assert counts == {(r.event, r.date, p): r[p] for r in saved for p in ("android", "ios") if r[p] is not None}
    assert all(r.previous_run_ts for r in added)
