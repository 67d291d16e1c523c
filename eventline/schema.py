"""The events table contract: one column specification drives the typed
schema, the type conversions and the validation checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # "text", "int", "bool", "instant" or "wall"
    required: bool = False
    width: int | None = None  # maximum UTF-8 bytes for text columns

    @property
    def spark_type(self) -> T.DataType:
        return {
            "text": T.StringType(),
            "int": T.IntegerType(),
            "bool": T.BooleanType(),
            "instant": T.TimestampType(),
            "wall": T.TimestampNTZType(),
        }[self.kind]


# The 22 columns of the events table in their declared order, with the
# NOT NULL flags and VARCHAR widths of the table definition.
EVENT_COLUMNS: tuple[Column, ...] = (
    Column("id", "text", True, 36),
    Column("anonymous_id", "text", True, 36),
    Column("user_id", "int"),
    Column("context_app_version", "text", False, 8),
    Column("context_device_ad_tracking_enabled", "bool"),
    Column("context_device_manufacturer", "text", False, 32),
    Column("context_device_model", "text", False, 32),
    Column("context_device_type", "text", True, 16),
    Column("context_library_name", "text", False, 16),
    Column("context_library_version", "text", False, 8),
    Column("context_locale", "text", False, 5),
    Column("context_network_wifi", "bool"),
    Column("context_os_name", "text", False, 32),
    Column("context_network_carrier", "text", False, 16),
    Column("context_timezone", "text", False, 16),
    Column("context_traits_language", "text", False, 5),
    Column("event", "text", True, 32),
    Column("event_text", "text", True, 64),
    Column("original_timestamp", "instant"),
    Column("timestamp", "wall", True),
    Column("sent_at", "wall", True),
    Column("received_at", "wall", True),
)

EVENT_COLUMN_NAMES: tuple[str, ...] = tuple(c.name for c in EVENT_COLUMNS)
REQUIRED_COLUMNS: tuple[str, ...] = tuple(c.name for c in EVENT_COLUMNS if c.required)
CLOCK_COLUMNS: tuple[str, ...] = ("original_timestamp", "timestamp", "sent_at", "received_at")

EVENTS_SCHEMA = T.StructType([T.StructField(c.name, c.spark_type, True) for c in EVENT_COLUMNS])
LOADED_EVENTS_SCHEMA = T.StructType(
    EVENTS_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)]
)

# The stored events table: the 22 columns, the file each row came from, and
# the partition columns (UTC event day, load run).
TABLE_SCHEMA = T.StructType(
    EVENTS_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("load_id", T.LongType(), True),
    ]
)

BUS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("enqueued_at", T.TimestampType(), True),
        T.StructField("receive_count", T.IntegerType(), True),
    ]
)

RAW_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("load_id", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

EVENT_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType(), True),
        T.StructField("event_text", T.StringType(), True),
        T.StructField("reported", T.BooleanType(), True),
    ]
)

PLATFORMS_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType(), True),
        T.StructField("os_name", T.StringType(), True),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("body", T.StringType(), True),
        T.StructField("reasons", T.ArrayType(T.StringType()), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bus_messages": BUS_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "app_events": EVENTS_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
    "event_names": EVENT_NAMES_SCHEMA,
    "platforms": PLATFORMS_SCHEMA,
}
