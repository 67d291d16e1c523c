"""End-to-end jobs that write: ingest, loads, table layout, report refresh,
snapshots and publishing.

Each job writes below a fresh folder under the session's shared folder
(``spark.checkpoint.dir``), runs to completion, and returns what it wrote,
read back, so its result is what a downstream reader would see.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.functions import jsontext
from eventline.operators import conform, load, raw, reports
from eventline.operators.ordering import cluster_by_time
from eventline.operators.staging import stored
from eventline.plans import batch, compact
from eventline.plans import load as load_plans
from eventline.plans.load import load_files, read_loaded
from eventline.schema import EVENT_COLUMN_NAMES, TABLE_SCHEMA
from eventline.session import new_run_dir, prepare_session
from eventline.sources import sinks, versions
from eventline.sources.tables import read_table_stream
from eventline.streaming import ingest as ingest_stream
from eventline.streaming import load as load_stream
from eventline.streaming import report as report_stream

DEFAULT_ARCHIVE_DIR = "archive"


# ---------------------------------------------------------------- ingest


def run_ingest(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Drain the bus into ``root``/raw and ``root``/dead_letter, resuming from
    ``root``/checkpoint, and stop once caught up."""
    prepare_session(spark)
    bus = read_table_stream(spark, tables_dir, "bus_messages")
    query = ingest_stream.start_ingest(
        bus, f"{root}/raw", f"{root}/dead_letter", f"{root}/checkpoint", {"availableNow": True}
    )
    query.awaitTermination()


def ingest_messages_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land object messages as JSON lines by arrival date; dead-letter the rest."""
    root = new_run_dir(spark, "ingest")
    run_ingest(spark, tables_dir, root)
    return ingest_stream.read_landed(spark, f"{root}/raw").select("body", "ingest_date")


def resume_ingest(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Resume the ingest stored under ``root``: land only what its checkpoint
    has not committed, stop when caught up, and return this run's rows."""
    before = ingest_stream.last_committed_batch(spark, f"{root}/checkpoint")
    run_ingest(spark, tables_dir, root)
    landed = ingest_stream.read_landed(spark, f"{root}/raw")
    return landed.where(F.col("batch_id") > before).select("body", "ingest_date")


def resume_ingest_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog run of a new ingest checkpoint: every object message."""
    return resume_ingest(spark, tables_dir, new_run_dir(spark, "ingest"))


# ---------------------------------------------------------------- loads


def load_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw files no earlier run logged; return the accepted rows."""
    files, prior_log = batch.read_tables(spark, tables_dir, "raw_files", "load_log")
    store = new_run_dir(spark, "load")
    load_id = load_files(spark, files.select("path", "content"), store, prior_log)
    if load_id is None:
        return spark.createDataFrame([], TABLE_SCHEMA).select(*EVENT_COLUMN_NAMES, "event_date", "source_file")
    return read_loaded(spark, store, load_id).select(*EVENT_COLUMN_NAMES, "event_date", "source_file")


def rebuild_events_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the events table from every raw file, loaded or not."""
    (files,) = batch.read_tables(spark, tables_dir, "raw_files")
    store = new_run_dir(spark, "rebuild")
    load_plans.rebuild_events(spark, files, store)
    return read_loaded(spark, store).select(*EVENT_COLUMN_NAMES, "event_date", "source_file")


def recover_truncated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every raw file, then what can still be read of those that were cut off;
    returns the latter rows."""
    (files,) = batch.read_tables(spark, tables_dir, "raw_files")
    store = new_run_dir(spark, "recover")
    load_files(spark, files.select("path", "content"), store)
    return load_plans.recover_files(spark, store).select(*EVENT_COLUMN_NAMES, "event_date", "source_file")


def pending_accepted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a load of the pending raw files would accept, without writing."""
    files, log = batch.read_tables(spark, tables_dir, "raw_files", "load_log")
    pending = files.select("path", "content").join(log.select("path"), "path", "left_anti")
    return load.accepted_rows(load.checked_elements(raw.read_raw_elements(pending)))


def verify_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events of each loaded raw file are not in the events table."""
    files, log, events = batch.read_tables(spark, tables_dir, "raw_files", "load_log", "app_events")
    loaded = raw.loaded_files(files.select("path", "content"), log)
    checked = load.checked_elements(raw.read_raw_elements(loaded))
    accepted = stored(load.accepted_rows(checked).select("source_file", "id"), "loaded-ids")
    return raw.missing_events(accepted, loaded.select("path"), events)


def union_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table after one more load of the pending files: both sides
    appended as they are, duplicates kept, columns matched by name."""
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    loaded = pending_accepted_rows(spark, tables_dir)
    return events.unionByName(loaded, allowMissingColumns=True).select(*EVENT_COLUMN_NAMES)


def stored_events(spark: SparkSession, tables_dir: str) -> str:
    """A new store with the rows of ``app_events`` as its events table."""
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    store = new_run_dir(spark, "store")
    rows = conform.with_event_date(events).select(
        "*", F.lit(None).cast("string").alias("source_file"), F.lit(0).cast("long").alias("load_id")
    )
    versions.commit(spark, store, [versions.add_files(rows, store, "events")])
    return store


def remove_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table with each event id once: the copy that was received first."""
    store = stored_events(spark, tables_dir)
    load_plans.remove_duplicates(spark, store)
    return read_loaded(spark, store).select(*EVENT_COLUMN_NAMES)


def repair_event_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table after misspelt names and labels were put right."""
    event_names, platforms = batch.read_tables(spark, tables_dir, "event_names", "platforms")
    store = stored_events(spark, tables_dir)
    load_plans.repair_labels(spark, store, event_names, platforms)
    return read_loaded(spark, store).select(*EVENT_COLUMN_NAMES)


def stored_loads(spark: SparkSession, tables_dir: str) -> str:
    """A new store with what the logged loads took from the raw files that still exist. A
    file that two loads took has its rows twice."""
    files, log = batch.read_tables(spark, tables_dir, "raw_files", "load_log")
    store = new_run_dir(spark, "store")
    log = log.join(files.select("path"), "path", "left_semi")
    checked = load.checked_elements(raw.read_raw_elements(raw.loaded_files(files.select("path", "content"), log)))
    loads = log.select(F.col("path").alias("source_file"), "load_id").distinct()
    entries = log.select("*", *[F.lit(None).cast("long").alias(c) for c in ("accepted", "rejected")])
    added = [
        versions.add_files(load.accepted_rows(checked).join(loads, "source_file"), store, "events"),
        versions.add_files(entries, store, "load_log"),
    ]
    versions.commit(spark, store, added)
    return store


def undo_load_run(spark: SparkSession, tables_dir: str, load_id: int | None = None) -> DataFrame:
    """The events table after one load was undone, by default the latest."""
    store = stored_loads(spark, tables_dir)
    if load_id is None:
        load_id = load_plans.latest_load(versions.read(spark, store, "load_log"))
    if load_id is not None:
        load_plans.undo_load(spark, store, load_id)
    return read_loaded(spark, store).select(*EVENT_COLUMN_NAMES, "event_date", "source_file", "load_id")


def _store_of_messages(spark: SparkSession, tables_dir: str) -> str:
    prepare_session(spark)
    root = new_run_dir(spark, "message-load")
    bus = read_table_stream(spark, tables_dir, "bus_messages")
    load_stream.start_message_load(bus, f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return f"{root}/store"


def compact_events_table(spark: SparkSession, tables_dir: str, rows_per_file: int = 100_000) -> DataFrame:
    """The events table in as few files as hold each day, and what these are."""
    store = stored_events(spark, tables_dir)
    compact.compact_events(spark, store, rows_per_file)
    return compact.days(spark, store)


def load_messages_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream queue messages straight into the typed events table."""
    return read_loaded(spark, _store_of_messages(spark, tables_dir)).select(*EVENT_COLUMN_NAMES, "event_date")


# Time zone names may have 32 bytes where a replay has no other limits.
WIDER_COLUMNS = {"context_timezone": 32}


def replay_rejected_messages(
    spark: SparkSession, tables_dir: str, widths: Mapping[str, int] = WIDER_COLUMNS
) -> DataFrame:
    """Load the queue's messages, raise the ``widths`` of some columns, and load those of the
    rejected messages that now pass; returns these."""
    return load_plans.replay_rejects(spark, _store_of_messages(spark, tables_dir), widths)


def write_events_clustered(spark: SparkSession, tables_dir: str, load_id: int = 1) -> DataFrame:
    """Write app_events partitioned by event date, time-ordered within files."""
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    table = f"{new_run_dir(spark, 'clustered')}/events"
    sinks.write_events_table(conform.with_event_date(events), table, load_id)
    schema = TABLE_SCHEMA
    return spark.read.schema(schema).parquet(table).select(*EVENT_COLUMN_NAMES, "event_date")


# ---------------------------------------------------------------- reports


def refresh_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the events table into the daily report and return its final state."""
    prepare_session(spark)
    root = new_run_dir(spark, "report-refresh")
    (catalog,) = batch.read_tables(spark, tables_dir, "event_names")
    events = read_table_stream(spark, tables_dir, "app_events")
    query = report_stream.start_report_refresh(
        events,
        reports.reported_names(catalog),
        batch.platform_values(spark, tables_dir),
        f"{root}/report",
        f"{root}/report_wide",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return report_stream.read_report(spark, f"{root}/report")


def run_stamp() -> str:
    """The UTC run time as ``yyyyMMdd-HHmmss``."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d-%H%M%S")


def save_report_snapshot(
    spark: SparkSession, tables_dir: str, run_ts: str | None = None, store: str | None = None
) -> DataFrame:
    """Store this run of the wide report per event name, stamped with the run time,
    beside the earlier runs in ``store`` (by default a new folder)."""
    run_ts = run_ts or run_stamp()
    wide = batch.event_report_wide(spark, tables_dir)
    out = store or f"{new_run_dir(spark, 'snapshots')}/report"
    sinks.write_report_snapshot(wide, out, run_ts)
    platforms = batch.platform_values(spark, tables_dir)
    saved = spark.read.schema(
        "date string, "
        + ", ".join("`" + p.replace("`", "``") + "` bigint" for p in platforms)
        + ", event string, run_ts string"
    ).parquet(out)
    return saved.where(F.col("run_ts") == run_ts).select(
        "event", "run_ts", "date", *[F.col("`" + p.replace("`", "``") + "`") for p in platforms]
    )


def report_snapshot_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """How each cell of the report changed from run to run, over the stored runs and
    those that ``save_report_snapshot`` has added to ``store``."""
    (snapshots,) = batch.read_tables(spark, tables_dir, "report_snapshots")
    if store:
        added = spark.read.option("basePath", store).schema(snapshots.schema).parquet(store)
        snapshots = snapshots.unionByName(added, allowMissingColumns=True)
    return reports.snapshot_history(snapshots)


def messages_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow from queue messages to the stored daily report.

    Object messages are landed as raw JSON lines by UTC arrival date, the
    rest dead-lettered; landed messages are validated, rejects written with
    their reasons, accepted rows appended to the events table, and the report
    computed from that table and stored as a snapshot. Each message is parsed
    and checked once; what the writes need of it is kept for them.
    """
    bus, catalog = batch.read_tables(spark, tables_dir, "bus_messages", "event_names")
    root = new_run_dir(spark, "flow")
    needed = ["message_id", "body", "enqueued_at", "class", "reasons"]
    checked = conform.conform_bodies(bus).select(*needed, *conform.typed_columns()).persist()
    try:
        is_object = F.col("class") == jsontext.OK
        day = ingest_stream.arrival_date(F.col("enqueued_at"))
        landed = checked.where(is_object).select("body", day.alias("ingest_date"), "enqueued_at")
        # Range-clustered by arrival, so each task writes a few files of
        # consecutive messages rather than one file per arrival day. Clustering reads
        # its input twice, so line breaks are replaced after it.
        (
            cluster_by_time(landed, ["ingest_date"], "enqueued_at")
            .select(ingest_stream.one_line(F.col("body")).alias("value"), "ingest_date")
            .write.partitionBy("ingest_date")
            .text(f"{root}/raw")
        )
        (
            checked.where(~is_object)
            .select("message_id", "body", "enqueued_at", F.col("class").alias("reason"))
            .write.parquet(f"{root}/dead_letter")
        )
        (
            checked.where(is_object & (F.size("reasons") > 0))
            .select("body", "reasons", F.lit(None).cast("string").alias("source_file"))
            .write.parquet(f"{root}/rejects")
        )
        accepted = conform.with_event_date(
            checked.where(is_object & (F.size("reasons") == 0)).select(
                *EVENT_COLUMN_NAMES, F.lit(None).cast("string").alias("source_file")
            )
        )
        sinks.write_events_table(accepted, f"{root}/events", 1)
    finally:
        checked.unpersist()
    table = spark.read.schema(TABLE_SCHEMA).parquet(f"{root}/events")
    report = stored(reports.event_report(table, reports.reported_names(catalog)), "report")
    wide = reports.pivot_platforms(report, batch.platform_values(spark, tables_dir))
    sinks.write_report_snapshot(wide, f"{root}/snapshots", run_stamp())
    return report


# ---------------------------------------------------------------- bus and files


def publish_events_to_bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the events table onto a file bus as wire JSON, one message per row."""
    (events,) = batch.read_tables(spark, tables_dir, "app_events")
    bus = f"{new_run_dir(spark, 'publish')}/bus"
    sinks.publish_messages(batch.encode_events(events), bus, "text")
    return spark.read.schema("value string").text(bus)


def retire_loaded_files(spark: SparkSession, tables_dir: str, archive_dir: str = DEFAULT_ARCHIVE_DIR) -> DataFrame:
    """Where each loaded raw file moves: ``archive_dir/<path>``.

    This is the plan for a table of files; ``plans.load.archive_loaded_files`` makes
    the same moves in a landing folder, once the load has committed.
    """
    files, log = batch.read_tables(spark, tables_dir, "raw_files", "load_log")
    return raw.archive_plan(files, log, archive_dir)


# Reference SQL (DuckDB dialect): the clustered table read back is the events
# table plus its UTC event day.
WRITE_EVENTS_CLUSTERED_SQL = 'SELECT *, CAST("timestamp" AS DATE) AS event_date FROM app_events'
