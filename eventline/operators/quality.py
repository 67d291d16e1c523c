"""Data-quality and monitoring views over the loaded events table."""

from __future__ import annotations


import pandas as pd
from pyspark.sql import DataFrame, functions as F

from eventline.functions import clocks
from eventline.operators.staging import broadcast_if_small, broadcast_lookup, stored
from eventline.schema import EVENT_COLUMN_NAMES


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Ids held by more than one row, with copy counts and receipt range.

    Copies and receipt times aggregate per id with only the id and clock
    columns crossing the shuffle. ``distinct_rows`` (distinct full rows, nulls
    equal) then needs only the rows of duplicated ids: those ids are
    broadcast when their count is proven small, so the full rows are filtered
    map-side and only duplicates are shuffled.
    """
    per_id = stored(
        events.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1),
        "duplicate-ids",
    )
    dup_ids = broadcast_if_small(per_id.select("id"))
    distinct_rows = (
        events.join(dup_ids, "id", "left_semi")
        .select(*EVENT_COLUMN_NAMES)
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return per_id.join(distinct_rows, "id").select(
        "id", "copies", "distinct_rows", "first_received_at", "last_received_at"
    )


def clock_order_violations(events: DataFrame) -> DataFrame:
    """Rows whose clocks break original <= timestamp < sent_at < received_at."""
    original_wall = clocks.instant_to_wall(F.col("original_timestamp"))
    rules = F.array_compact(
        F.array(
            F.when(
                F.col("original_timestamp").isNotNull() & (original_wall > F.col("timestamp")),
                F.lit("original_after_timestamp"),
            ),
            F.when(F.col("sent_at") <= F.col("timestamp"), F.lit("sent_not_after_timestamp")),
            F.when(F.col("received_at") <= F.col("sent_at"), F.lit("received_not_after_sent")),
        )
    )
    return (
        events.select(
            "id", "timestamp", "sent_at", "received_at", "original_timestamp", rules.alias("rules")
        ).where(F.size("rules") > 0)
    )


def lookup_labels(events: DataFrame, event_names: DataFrame, platforms: DataFrame) -> DataFrame:
    """Attach the catalog display text and the platform's OS name to each row.

    Both lookups are left joins on exact keys against small catalogs,
    broadcast after a check of their estimated size.
    """
    names = broadcast_lookup(event_names.select("event", F.col("event_text").alias("expected_event_text")))
    oses = broadcast_lookup(
        platforms.select(F.col("platform").alias("context_device_type"), F.col("os_name").alias("expected_os_name"))
    )
    return events.join(names, "event", "left").join(oses, "context_device_type", "left")


def label_lookups(events: DataFrame, event_names: DataFrame, platforms: DataFrame) -> DataFrame:
    """id, event, context_device_type and the two expected labels per row."""
    return lookup_labels(
        events.select("id", "event", "context_device_type"), event_names, platforms
    ).select("id", "event", "context_device_type", "expected_event_text", "expected_os_name")


def label_mismatches(events: DataFrame, event_names: DataFrame, platforms: DataFrame) -> DataFrame:
    """Rows whose event_text or os_name disagrees with the lookups."""
    joined = lookup_labels(
        events.select("id", "event", "event_text", "context_device_type", "context_os_name"),
        event_names,
        platforms,
    )
    text_off = F.col("expected_event_text").isNotNull() & (
        F.col("event_text") != F.col("expected_event_text")
    )
    os_off = (
        F.col("expected_os_name").isNotNull()
        & F.col("context_os_name").isNotNull()
        & (F.col("context_os_name") != F.col("expected_os_name"))
    )
    text_off = F.coalesce(text_off, F.lit(False))
    os_off = F.coalesce(os_off, F.lit(False))
    return joined.where(text_off | os_off).select(
        "id",
        "event",
        "event_text",
        "expected_event_text",
        "context_device_type",
        "context_os_name",
        "expected_os_name",
        F.when(text_off & os_off, F.lit("both"))
        .when(text_off, F.lit("event_text"))
        .otherwise(F.lit("os_name"))
        .alias("mismatch"),
    )


def repair_labels(events: DataFrame, event_names: DataFrame, platforms: DataFrame) -> DataFrame:
    """``events`` with misspelt event names and platforms replaced by the catalog's, and
    with the display text and OS name that belong to them.

    A name is misspelt if it equals one in the catalog but for case, compatibility forms,
    or white space and zero-width marks around it. Unknown names keep all their labels."""
    as_names = lambda df, column: df.select(F.col(column).alias("event"))
    repaired = events
    for column, known in (
        ("event", uncatalogued_event_names(events, event_names)),
        ("context_device_type", uncatalogued_event_names(as_names(events, "context_device_type"), as_names(platforms, "platform"))),
    ):
        right = known.where("catalog_event is not null").select(F.col("event").alias(column), "catalog_event")
        repaired = repaired.join(broadcast_if_small(right), column, "left").withColumn(
            column, F.coalesce("catalog_event", column)
        )
        repaired = repaired.drop("catalog_event")
    labelled = lookup_labels(repaired, event_names, platforms).withColumns(
        {
            "event_text": F.coalesce("expected_event_text", "event_text"),
            "context_os_name": F.coalesce("expected_os_name", "context_os_name"),
        }
    )
    return labelled.select(*events.columns)


def late_arrivals_by_day(events: DataFrame) -> DataFrame:
    """Per UTC event day: rows, rows received on a later day, greatest lag in days."""
    day = clocks.utc_day(F.col("timestamp"))
    lag = F.datediff(clocks.utc_day(F.col("received_at")), day)
    return (
        events.select(day.alias("date"), lag.alias("_lag"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") > 0, F.lit(1))).alias("late_rows"),
            F.max("_lag").cast("int").alias("max_days_late"),
        )
    )


def ingest_latency_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC receipt day: rows and approximate p50/p95/p99 delivery delay in
    seconds (received_at minus timestamp).

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot day does
    not gather its rows in one place; ``accuracy`` bounds the rank error at
    1/accuracy of the day's rows.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at")) / F.lit(1e6)
    quantiles = F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy)
    return (
        events.select(clocks.utc_day(F.col("received_at")).alias("day"), delay.alias("_delay"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
        .select(
            "day",
            "rows",
            F.col("_q")[0].alias("p50_s"),
            F.col("_q")[1].alias("p95_s"),
            F.col("_q")[2].alias("p99_s"),
        )
    )


def daily_active_devices_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and platform: exact rows and a HyperLogLog++ estimate of
    distinct devices (relative standard deviation ``rsd``)."""
    return (
        events.select(
            clocks.format_day(clocks.utc_day(F.col("timestamp"))).alias("date"),
            F.col("context_device_type").alias("platform"),
            "anonymous_id",
        )
        .groupBy("date", "platform")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("anonymous_id", rsd).alias("devices"),
        )
    )


def arrival_volume_by_hour(events: DataFrame) -> DataFrame:
    """Per UTC hour of receipt: rows, distinct ids and rows more than an hour late."""
    hour = clocks.truncate_to_hour(F.col("received_at"))
    late = F.col("timestamp") < F.timestamp_add("HOUR", F.lit(-1), F.col("received_at"))
    return (
        events.select(hour.alias("hour"), "id", late.alias("_late"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count(F.when(F.col("_late"), F.lit(1))).alias("late_rows"),
        )
    )


def device_activity_by_day(events: DataFrame) -> DataFrame:
    """Per UTC event day and device: rows, distinct event names, and the first
    and last event time.

    The distinct count is Spark's two-level aggregation: (day, device, name)
    triples are combined map-side first, so a device sending a large share
    of all events contributes only one row per name and task to the shuffle.
    """
    return events.groupBy(clocks.utc_day(F.col("timestamp")).alias("date"), "anonymous_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event").alias("event_names"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def busiest_device_by_day(events: DataFrame) -> DataFrame:
    """Per UTC event day: rows, distinct devices, the device with the most rows
    (the smallest id on a tie), its rows and its share of the day.

    One device can hold a large part of all events. Rows are first counted
    per (day, device), combined map-side, and each day's summary is then one
    more aggregation whose partial results are also combined map-side, so the
    busiest device never gathers its rows in one task.
    """
    day = clocks.utc_day(F.col("timestamp"))
    per_device = events.groupBy(day.alias("date"), "anonymous_id").agg(F.count(F.lit(1)).alias("n"))
    # The top device: the least (-rows, id), i.e. most rows, then smallest id.
    rank = F.struct((-F.col("n")).alias("neg_rows"), F.col("anonymous_id").alias("id"))
    per_day = per_device.groupBy("date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("devices"),
        F.max("n").alias("top_rows"),
        F.min_by("anonymous_id", rank).alias("top_device"),
    )
    return per_day.select(
        "date",
        "rows",
        "devices",
        "top_device",
        "top_rows",
        (F.col("top_rows") / F.col("rows")).alias("top_share"),
    )


# Zero-width characters removed, with surrounding white space, before names
# are compared with the catalog: ZERO WIDTH SPACE, ZERO WIDTH NON-JOINER,
# ZERO WIDTH JOINER and ZERO WIDTH NO-BREAK SPACE (byte order mark).
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"


def _normalized_names_udf():
    """NFKC-normalized names in lower case, without white space and zero-width marks around."""
    # Built in a closure so the function travels to the executors by value and
    # needs no copy of this package on the Python workers.
    zero_width = ZERO_WIDTH

    def normalize_series(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(name):
            if name is None:
                return None
            text = ud.normalize("NFKC", name).lower()
            previous = None
            while previous != text:
                previous = text
                text = text.strip().strip(zero_width)
            return text

        return names.map(one)

    return F.pandas_udf(normalize_series, "string")


def uncatalogued_event_names(events: DataFrame, event_names: DataFrame) -> DataFrame:
    """Event names not in the catalog, with their row counts and the catalog
    name each most likely means.

    Rows are first reduced to one row per distinct name (partial aggregation),
    so the Python normalization only sees distinct names, never event rows.
    """
    catalog = event_names.select(F.col("event").alias("catalog_event"))
    counts = events.groupBy("event").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counts.join(catalog, counts["event"] == catalog["catalog_event"], "left_anti")
    normalized = _normalized_names_udf()
    normalized_catalog = catalog.select("catalog_event", normalized(F.col("catalog_event")).alias("_key"))
    candidates = unknown.withColumn("_key", normalized(F.col("event")))
    matched = candidates.join(normalized_catalog, "_key", "left")
    # Two catalog names could normalize alike; keep the least for a stable answer.
    return matched.groupBy("event", "rows").agg(F.min("catalog_event").alias("catalog_event"))


# Reference SQL (DuckDB dialect) for the exact views above.

DUPLICATE_EVENT_IDS_SQL = """
WITH per_row AS (
  SELECT *, count(*) AS n FROM app_events GROUP BY ALL
)
SELECT id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM per_row GROUP BY id HAVING sum(n) > 1
"""

CLOCK_ORDER_VIOLATIONS_SQL = """
WITH r AS (
  SELECT id, "timestamp", sent_at, received_at, original_timestamp,
         list_filter([
           CASE WHEN original_timestamp IS NOT NULL
                 AND original_timestamp > timezone('UTC', "timestamp") THEN 'original_after_timestamp' END,
           CASE WHEN sent_at <= "timestamp" THEN 'sent_not_after_timestamp' END,
           CASE WHEN received_at <= sent_at THEN 'received_not_after_sent' END
         ], lambda x: x IS NOT NULL) AS rules
  FROM app_events
)
SELECT * FROM r WHERE len(rules) > 0
"""

LOOKUP_LABELS_SQL = """
SELECT e.id, e.event, e.context_device_type, n.event_text AS expected_event_text,
       p.os_name AS expected_os_name
FROM app_events e
LEFT JOIN event_names n ON e.event = n.event
LEFT JOIN platforms p ON e.context_device_type = p.platform
"""

LABEL_MISMATCHES_SQL = """
WITH j AS (
  SELECT e.id, e.event, e.event_text, n.event_text AS expected_event_text,
         e.context_device_type, e.context_os_name, p.os_name AS expected_os_name,
         coalesce(n.event_text IS NOT NULL AND e.event_text <> n.event_text, false) AS text_off,
         coalesce(p.os_name IS NOT NULL AND e.context_os_name IS NOT NULL
                  AND e.context_os_name <> p.os_name, false) AS os_off
  FROM app_events e
  LEFT JOIN event_names n ON e.event = n.event
  LEFT JOIN platforms p ON e.context_device_type = p.platform
)
SELECT id, event, event_text, expected_event_text, context_device_type, context_os_name,
       expected_os_name,
       CASE WHEN text_off AND os_off THEN 'both' WHEN text_off THEN 'event_text' ELSE 'os_name' END
         AS mismatch
FROM j WHERE text_off OR os_off
"""

LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST("timestamp" AS DATE) AS date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(received_at AS DATE) > CAST("timestamp" AS DATE)) AS BIGINT)
         AS late_rows,
       CAST(max(date_diff('day', CAST("timestamp" AS DATE), CAST(received_at AS DATE))) AS INTEGER)
         AS max_days_late
FROM app_events GROUP BY 1
"""

ARRIVAL_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', received_at) AS hour, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE "timestamp" < received_at - INTERVAL 1 HOUR) AS BIGINT) AS late_rows
FROM app_events GROUP BY 1
"""

DEVICE_ACTIVITY_BY_DAY_SQL = """
SELECT CAST("timestamp" AS DATE) AS date, anonymous_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT event) AS BIGINT) AS event_names,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM app_events GROUP BY 1, 2
"""

BUSIEST_DEVICE_BY_DAY_SQL = """
WITH per_device AS (
  SELECT CAST("timestamp" AS DATE) AS date, anonymous_id, count(*) AS n
  FROM app_events GROUP BY ALL
), per_day AS (
  SELECT date, sum(n) AS rows, count(*) AS devices, max(n) AS top_rows FROM per_device GROUP BY date
)
SELECT d.date, CAST(d.rows AS BIGINT) AS rows, CAST(d.devices AS BIGINT) AS devices,
       min(p.anonymous_id) AS top_device, CAST(d.top_rows AS BIGINT) AS top_rows,
       d.top_rows / d.rows AS top_share
FROM per_day d JOIN per_device p ON p.date = d.date AND p.n = d.top_rows
GROUP BY d.date, d.rows, d.devices, d.top_rows
"""

FORMAT_EVENT_TIMESTAMPS_SQL = """
SELECT id, strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') AS timestamp_text,
       strftime(sent_at, '%Y-%m-%d %H:%M:%S.%f') AS sent_at_text,
       strftime(received_at, '%Y-%m-%d %H:%M:%S.%f') AS received_at_text
FROM app_events
"""
