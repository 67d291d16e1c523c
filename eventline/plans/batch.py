"""Batch jobs over the pipeline's tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns its result DataFrame without collecting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.functions import clocks
from eventline.operators import conform, messages, quality, raw, reports
from eventline.schema import EVENT_COLUMN_NAMES
from eventline.session import prepare_session
from eventline.sources.tables import read_table

DEFAULT_EVENT = "submission_success"
DEFAULT_CUTOFF = "2026-04-01 00:00:00"
DEFAULT_WINDOW = ("2026-03-29 00:00:00", "2026-04-05 00:00:00")
DEFAULT_ZONE = "Europe/Berlin"
DEFAULT_BATCH_SIZE = 50


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Prepare the session and read the named tables from ``tables_dir``."""
    prepare_session(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def _report_names(spark: SparkSession, tables_dir: str, names: Sequence[str] | None):
    if names is not None:
        return list(names)
    (catalog,) = read_tables(spark, tables_dir, "event_names")
    return reports.reported_names(catalog)


def platform_values(spark: SparkSession, tables_dir: str) -> list[str]:
    """The platform lookup's values, sorted; they name the wide report's columns.

    Column names must be known when the plan is built, so the distinct values
    are fetched, as Spark's own pivot does, and held to the same limit
    (``spark.sql.pivotMaxValues``).
    """
    (platforms,) = read_tables(spark, tables_dir, "platforms")
    limit = int(spark.conf.get("spark.sql.pivotMaxValues", "10000"))
    values = [r["platform"] for r in platforms.select("platform").distinct().collect()]
    if len(values) > limit:
        raise ValueError(f"{len(values)} platforms exceed spark.sql.pivotMaxValues={limit}")
    return sorted(v for v in values if v is not None)


# ---------------------------------------------------------------- reports


def event_report(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Daily counts per platform for the reported event names."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.event_report(events, _report_names(spark, tables_dir, names))


def event_report_wide(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """The daily report with one count column per platform, ordered by event and date."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.wide_report(
        events, _report_names(spark, tables_dir, names), platform_values(spark, tables_dir)
    )


def daily_platform_counts(spark: SparkSession, tables_dir: str, name: str = DEFAULT_EVENT) -> DataFrame:
    """Daily counts per platform for one event name."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.daily_platform_counts(events, name)


def filter_event(spark: SparkSession, tables_dir: str, name: str = DEFAULT_EVENT) -> DataFrame:
    """The loaded events with one event name."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.filter_event(events, name)


def registration_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that began a registration, by day and platform, and how many submitted later."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.registration_conversion(events)


def device_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of app use per device, with start, end and number of events."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.device_sessions(events, gap_minutes)


def report_all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per platform for every event name present."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.report_all_events(events)


def report_as_of(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The daily report counting only rows received by ``cutoff``."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.report_as_of(events, _report_names(spark, tables_dir, None), cutoff)


def report_changes_since(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Report cells changed by rows received after ``cutoff``."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return reports.report_changes_since(events, _report_names(spark, tables_dir, None), cutoff)


def scan_events_window(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]
) -> DataFrame:
    """Events with start <= timestamp < end (bounds reach the Parquet scan)."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return scan_window(events, start, end)


def scan_window(events: DataFrame, start: str, end: str) -> DataFrame:
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    if "event_date" in events.columns:
        # On the partitioned table, bound the partition column too, so whole
        # day folders are pruned before any file is opened.
        events = events.where(
            (F.col("event_date") >= F.to_date(lo)) & (F.col("event_date") <= F.to_date(hi))
        )
    return events.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


# ---------------------------------------------------------------- events table checks


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = read_tables(spark, tables_dir, "app_events")
    return quality.duplicate_event_ids(events)


def clock_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = read_tables(spark, tables_dir, "app_events")
    return quality.clock_order_violations(events)


def lookup_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, names, platforms = read_tables(spark, tables_dir, "app_events", "event_names", "platforms")
    return quality.label_lookups(events, names, platforms)


def label_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, names, platforms = read_tables(spark, tables_dir, "app_events", "event_names", "platforms")
    return quality.label_mismatches(events, names, platforms)


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = read_tables(spark, tables_dir, "app_events")
    return quality.late_arrivals_by_day(events)


def ingest_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = read_tables(spark, tables_dir, "app_events")
    return quality.ingest_latency_quantiles(events)


def daily_active_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = read_tables(spark, tables_dir, "app_events")
    return quality.daily_active_devices_approx(events)


def arrival_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = read_tables(spark, tables_dir, "app_events")
    return quality.arrival_volume_by_hour(events)


def device_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and device: rows, distinct event names, first and last event time."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return quality.device_activity_by_day(events)


def busiest_device_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: rows, devices and the busiest device with its share."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return quality.busiest_device_by_day(events)


def uncatalogued_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, names = read_tables(spark, tables_dir, "app_events", "event_names")
    return quality.uncatalogued_event_names(events, names)


def format_event_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone-less clocks of every event as text with six fractional digits."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return events.select(
        "id",
        *[clocks.format_wall(F.col(c)).alias(f"{c}_text") for c in ("timestamp", "sent_at", "received_at")],
    )


def localize_event_times(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each event's device time as local time in ``zone`` with its offset."""
    (events,) = read_tables(spark, tables_dir, "app_events")
    return events.select("id", clocks.localize(F.col("original_timestamp"), F.lit(zone)).alias("original_local"))


# ---------------------------------------------------------------- queue messages


def classify_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return messages.message_classes(bus)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return messages.quarantine_bad_messages(bus)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return messages.decode_messages(bus)


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return messages.redelivered_messages(bus)


def pack_event_batches(spark: SparkSession, tables_dir: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return messages.pack_event_batches(bus, size)


def project_to_schema(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return conform.project_to_schema(messages.decode_messages(bus), aliases)


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return conform.coerce_types(_object_checks(bus))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object messages with their ``missing:<col>`` list (one parse per body)."""
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return _object_checks(bus).select("message_id", "body", "missing")


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object messages with their ``too_long:<col>`` list (one parse per body)."""
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return _object_checks(bus).select("message_id", "body", "too_long")


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return conform.validate_events(_object_checks(bus))


def parse_event_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object messages with their four clocks parsed (one parse per body)."""
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    checked = _object_checks(bus)
    return checked.select(
        "message_id", "body", *[F.col(f"_v_{c}").alias(c) for c in ("original_timestamp", "timestamp", "sent_at", "received_at")]
    )


def _object_checks(bus: DataFrame) -> DataFrame:
    """The object messages with their checked columns (see ``conform_bodies``)."""
    return conform.conform_bodies(bus).where(F.col("class") == "ok")


def message_reasons(bus: DataFrame) -> DataFrame:
    """Every message with its reject reasons: its class when it is not an
    object, else its validation reasons (empty when accepted). One pass per
    message."""
    checked = conform.conform_bodies(bus)
    return checked.select(
        "message_id",
        "body",
        "enqueued_at",
        F.when(F.col("class") == "ok", F.col("reasons")).otherwise(F.array(F.col("class"))).alias("reasons"),
    )


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per UTC arrival day and reason."""
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    return (
        message_reasons(bus)
        .select(
            clocks.utc_day(clocks.instant_to_wall(F.col("enqueued_at"))).alias("day"),
            F.explode("reasons").alias("reason"),
        )
        .groupBy("day", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def dropped_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys with no events column: messages holding each and null values."""
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    entries = messages.decode_messages(bus).select(F.explode("fields").alias("key", "value"))
    return (
        entries.where(~F.col("key").isin(*EVENT_COLUMN_NAMES))
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
        )
    )


def field_presence_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per events column: object messages carrying a non-null value for it."""
    (bus,) = read_tables(spark, tables_dir, "bus_messages")
    decoded = messages.decode_messages(bus)
    counts = decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        *[
            F.count(conform.column_text(F.col("fields"), n)).alias(f"_p{i}")
            for i, n in enumerate(EVENT_COLUMN_NAMES)
        ],
    )
    stacked = counts.select(
        "messages",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column"), F.col(f"_p{i}").alias("present"))
                    for i, n in enumerate(EVENT_COLUMN_NAMES)
                ]
            )
        ).alias("c"),
    )
    return stacked.select(
        "c.column",
        "c.present",
        "messages",
        F.when(F.col("messages") > 0, F.col("c.present") / F.col("messages")).alias("share"),
    )


def encode_events(events: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """id and the wire JSON object of each row (null columns left out)."""
    wire = []
    for name in EVENT_COLUMN_NAMES:
        c = F.col(name)
        if name == "user_id":
            c = c.cast("string")
        elif name == "original_timestamp":
            c = clocks.localize(c, F.lit(zone))
        elif name in ("timestamp", "sent_at", "received_at"):
            c = clocks.format_wall(c)
        wire.append(c.alias(name))
    return events.select("id", F.to_json(F.struct(*wire)).alias("value"))


def encode_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = read_tables(spark, tables_dir, "app_events")
    return encode_events(events)


# ---------------------------------------------------------------- raw files and loads


def read_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    (files,) = read_tables(spark, tables_dir, "raw_files")
    return raw.read_raw_elements(files)


def count_events_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    (files,) = read_tables(spark, tables_dir, "raw_files")
    return raw.count_events_per_file(files)


def list_pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, log = read_tables(spark, tables_dir, "raw_files", "load_log")
    return raw.list_pending_files(files, log)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, log = read_tables(spark, tables_dir, "raw_files", "load_log")
    return raw.load_audit(log, files)


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, log = read_tables(spark, tables_dir, "raw_files", "load_log")
    return raw.reloaded_files(log, files)


def file_load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: how long its files waited between upload and load."""
    files, log = read_tables(spark, tables_dir, "raw_files", "load_log")
    return raw.file_load_latency(log, files)
