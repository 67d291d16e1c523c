"""The daily event report and its variants.

All reports count rows by event name, UTC day of ``timestamp`` and platform
(``context_device_type`` as stored). Repeats count; matching is exact.
Aggregations are partial on the map side, so only one row per
(event, day, platform) and task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from eventline.functions import clocks
from eventline.operators.staging import broadcast_lookup

REPORT_COLUMNS = ("event", "date", "platform", "count")


def _day_text(ts_col: str = "timestamp"):
    return clocks.format_day(clocks.utc_day(F.col(ts_col)))


def reported_names(event_names: DataFrame) -> DataFrame:
    """The catalog's names flagged for the daily report (one column, ``event``)."""
    return event_names.where(F.col("reported")).select("event")


def filter_event(events: DataFrame, name: str) -> DataFrame:
    """Rows whose ``event`` equals ``name`` exactly (pushed to the Parquet scan)."""
    return events.where(F.col("event") == F.lit(name))


def _select_names(events: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    if isinstance(names, DataFrame):
        # A catalog of names: a semi join, broadcast after a size check so a
        # frequent name never lands in one shuffle task.
        return events.join(broadcast_lookup(names.select("event")), "event", "left_semi")
    names = list(names)
    if not names:
        return events.where(F.lit(False))
    return events.where(F.col("event").isin(names))


def count_report(events: DataFrame) -> DataFrame:
    """event, date, platform, count over all given rows."""
    return (
        events.select(
            "event",
            _day_text().alias("date"),
            F.col("context_device_type").alias("platform"),
        )
        .groupBy("event", "date", "platform")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def event_report(events: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Daily counts per platform for each of ``names`` (a list or a one-column
    ``event`` DataFrame), in one scan and one aggregation."""
    return count_report(_select_names(events.select("event", "timestamp", "context_device_type"), names))


def daily_platform_counts(events: DataFrame, name: str) -> DataFrame:
    """date, platform, count for one event name: one run of the original report."""
    return event_report(events, [name]).select("date", "platform", "count")


def report_all_events(events: DataFrame) -> DataFrame:
    """Daily counts per platform for every event name present."""
    return count_report(events.select("event", "timestamp", "context_device_type"))


def _any_filled(platforms: Sequence[str]):
    """True where at least one platform column holds a count."""
    return reduce(lambda a, b: a | b, [_column(p).isNotNull() for p in platforms], F.lit(False))


def _column(name: str):
    """A column by its exact name, even one holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def wide_report(events: DataFrame, names: Sequence[str] | DataFrame, platforms: Sequence[str]) -> DataFrame:
    """One row per event and date with one nullable count column per platform,
    ordered by event and date.

    The pivot is computed in the same aggregation as the counts: a conditional
    count per platform is null, not 0, where the platform has no rows. Rows
    whose only platforms are outside ``platforms`` are dropped.
    """
    platforms = list(dict.fromkeys(platforms))
    selected = _select_names(events.select("event", "timestamp", "context_device_type"), names)
    grouped = selected.groupBy("event", _day_text().alias("date")).agg(
        *[
            F.sum(F.when(F.col("context_device_type") == F.lit(p), F.lit(1).cast("long"))).alias(p)
            for p in platforms
        ]
    )
    return grouped.where(_any_filled(platforms)).orderBy("event", "date")


def pivot_platforms(report: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Turn a long report (event, date, platform, count) into a wide one."""
    platforms = list(dict.fromkeys(platforms))
    wide = report.groupBy("event", "date").pivot("platform", platforms).agg(F.sum("count"))
    return wide.where(_any_filled(platforms)).orderBy("event", "date")


def report_as_of(events: DataFrame, names: Sequence[str] | DataFrame, cutoff) -> DataFrame:
    """The report as it stood at ``cutoff``: only rows received by then."""
    received = events.where(F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return event_report(received, names)


def report_changes_since(events: DataFrame, names: Sequence[str] | DataFrame, cutoff) -> DataFrame:
    """Cells whose count changed because rows arrived after ``cutoff``.

    One aggregation yields both counts: the count over all rows and the count
    over rows received by ``cutoff``.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    selected = _select_names(
        events.select("event", "timestamp", "context_device_type", "received_at"), names
    )
    cells = (
        selected.groupBy(
            "event", _day_text().alias("date"), F.col("context_device_type").alias("platform")
        )
        .agg(
            F.count(F.lit(1)).alias("count_after"),
            F.count(F.when(F.col("received_at") <= cut, F.lit(1))).alias("_before"),
        )
        .where(F.col("count_after") != F.col("_before"))
    )
    return cells.select(
        "event",
        "date",
        "platform",
        F.when(F.col("_before") > 0, F.col("_before")).alias("count_before"),
        "count_after",
    )


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Every cell (date and platform) of the stored report runs with its count in the
    event's run before, for cells with a count in either.

    ``snapshots`` has ``event, run_ts, date`` and a count column for each platform;
    of several rows for one run and date, each cell takes the greatest count. Each
    count is passed on to the run after it, so the two meet in one aggregation.
    """
    keys = ["event", "run_ts", "date"]
    platforms = [c for c in snapshots.columns if c not in keys]
    in_order = Window.partitionBy("event").orderBy("run_ts")
    runs = (
        snapshots.select("event", "run_ts")
        .distinct()
        .withColumns({"before": F.lag("run_ts").over(in_order), "after": F.lead("run_ts").over(in_order)})
    )
    cells = (
        snapshots.unpivot(keys, [F.col(_quoted(p)) for p in platforms], "platform", "count")
        .where(F.col("count").isNotNull())
        .groupBy(*keys, "platform")
        .agg(F.max("count").alias("count"))
        .join(runs, ["event", "run_ts"])
    )
    none = F.lit(None).cast("long")
    own = cells.select(*keys, "platform", "before", "count", none.alias("previous_count"))
    passed_on = cells.where(F.col("after").isNotNull()).select(
        "event", F.col("after").alias("run_ts"), "date", "platform", F.col("run_ts").alias("before"), none, "count"
    )
    zero = F.lit(0)
    return (
        own.union(passed_on)
        .groupBy(*keys, "platform", F.col("before").alias("previous_run_ts"))
        .agg(F.max("count").alias("count"), F.max("previous_count").alias("previous_count"))
        .select(
            *keys,
            "platform",
            "count",
            "previous_run_ts",
            "previous_count",
            F.when(
                F.col("previous_run_ts").isNotNull(),
                F.coalesce("count", zero) - F.coalesce("previous_count", zero),
            ).alias("change"),
        )
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def registration_conversion(
    events: DataFrame, first: str = "registration_initiated", then: str = "submission_success"
) -> DataFrame:
    """Per day and platform of devices' first ``first`` event: how many devices registered,
    and how many of them have a ``then`` event at that time or later.

    A device's rows are reduced to one per platform before the shuffle, so one that sends
    a large share of all events costs no more than others."""
    time = F.col("timestamp")
    per_platform = (
        events.where(F.col("event").isin(first, then))
        .groupBy("anonymous_id", "context_device_type")
        .agg(
            F.min(F.when(F.col("event") == first, time)).alias("began"),
            F.max(F.when(F.col("event") == then, time)).alias("last"),
        )
    )
    start = F.when(F.col("began").isNotNull(), F.struct("began", F.col("context_device_type").alias("platform")))
    devices = per_platform.groupBy("anonymous_id").agg(F.min(start).alias("start"), F.max("last").alias("last"))
    return (
        devices.where("start is not null")
        .groupBy(F.date_format("start.began", "yyyy-MM-dd").alias("date"), "start.platform")
        .agg(F.count("*").alias("registered"), F.count_if(F.col("last") >= F.col("start.began")).alias("submitted"))
    )


def device_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each device: stretches without a pause of more than ``gap_minutes``.

    Events within one fixed window of that length always share a session. So each window
    is first reduced to its first and last time, and only these are put in order: a device
    costs by the time it was in use, not by its events. ``events`` counts distinct ids."""
    span = F.window("timestamp", f"{gap_minutes} minutes")["start"].alias("span")
    rows = events.select("anonymous_id", "id", "timestamp", span)
    spans = rows.groupBy("anonymous_id", "span").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    in_order = Window.partitionBy("anonymous_id").orderBy("span")
    pause = F.make_dt_interval(mins=F.lit(gap_minutes))
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + pause, F.lit(True))
    session = Window.partitionBy("anonymous_id", "session")
    sessions = (
        spans.withColumn("begins", begins)
        .withColumn("session", F.count_if("begins").over(in_order))
        .select(
            "anonymous_id",
            "span",
            F.min("first").over(session).alias("started_at"),
            F.max("last").over(session).alias("ended_at"),
        )
    )
    return (
        rows.select("anonymous_id", "span", "id")
        .join(sessions, ["anonymous_id", "span"])
        .groupBy("anonymous_id", "started_at", "ended_at")
        .agg(F.count_distinct("id").alias("events"))
    )


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the report queries return, for checking the Spark plans against.

_REPORTED_NAMES_SQL = "SELECT event FROM event_names WHERE reported"

EVENT_REPORT_SQL = f"""
SELECT event, strftime("timestamp", '%Y-%m-%d') AS date,
       context_device_type AS platform, CAST(count(*) AS BIGINT) AS count
FROM app_events
WHERE event IN ({_REPORTED_NAMES_SQL})
GROUP BY ALL
"""

EVENT_REPORT_WIDE_SQL = f"""
SELECT event, strftime("timestamp", '%Y-%m-%d') AS date,
       CAST(sum(CASE WHEN context_device_type = 'android' THEN 1 END) AS BIGINT) AS android,
       CAST(sum(CASE WHEN context_device_type = 'ios' THEN 1 END) AS BIGINT) AS ios
FROM app_events
WHERE event IN ({_REPORTED_NAMES_SQL})
GROUP BY ALL
HAVING android IS NOT NULL OR ios IS NOT NULL
ORDER BY event, date
"""

DAILY_PLATFORM_COUNTS_SQL = """
SELECT strftime("timestamp", '%Y-%m-%d') AS date, context_device_type AS platform,
       CAST(count(*) AS BIGINT) AS count
FROM app_events
WHERE event = 'submission_success'
GROUP BY ALL
"""

FILTER_EVENT_SQL = "SELECT * FROM app_events WHERE event = 'submission_success'"

REPORT_ALL_EVENTS_SQL = """
SELECT event, strftime("timestamp", '%Y-%m-%d') AS date,
       context_device_type AS platform, CAST(count(*) AS BIGINT) AS count
FROM app_events
GROUP BY ALL
"""

REPORT_AS_OF_SQL = f"""
SELECT event, strftime("timestamp", '%Y-%m-%d') AS date,
       context_device_type AS platform, CAST(count(*) AS BIGINT) AS count
FROM app_events
WHERE event IN ({_REPORTED_NAMES_SQL}) AND received_at <= TIMESTAMP '2026-04-01 00:00:00'
GROUP BY ALL
"""

REPORT_CHANGES_SINCE_SQL = f"""
WITH cells AS (
  SELECT event, strftime("timestamp", '%Y-%m-%d') AS date, context_device_type AS platform,
         count(*) FILTER (WHERE received_at <= TIMESTAMP '2026-04-01 00:00:00') AS before_n,
         count(*) AS after_n
  FROM app_events
  WHERE event IN ({_REPORTED_NAMES_SQL})
  GROUP BY ALL
)
SELECT event, date, platform,
       CAST(CASE WHEN before_n > 0 THEN before_n END AS BIGINT) AS count_before,
       CAST(after_n AS BIGINT) AS count_after
FROM cells WHERE before_n <> after_n
"""

SCAN_EVENTS_WINDOW_SQL = """
SELECT * FROM app_events
WHERE "timestamp" >= TIMESTAMP '2026-03-29 00:00:00' AND "timestamp" < TIMESTAMP '2026-04-05 00:00:00'
"""

REPORT_SNAPSHOT_HISTORY_SQL = """
WITH cells AS (
  SELECT event, run_ts, date, platform, max(n) AS count
  FROM (SELECT event, run_ts, date, 'android' AS platform, android AS n FROM report_snapshots
        UNION ALL SELECT event, run_ts, date, 'ios', ios FROM report_snapshots)
  WHERE n IS NOT NULL GROUP BY ALL
),
runs AS (
  SELECT event, run_ts, lag(run_ts) OVER (PARTITION BY event ORDER BY run_ts) AS before
  FROM (SELECT DISTINCT event, run_ts FROM report_snapshots)
),
places AS (
  SELECT r.event, r.run_ts, r.before, c.date, c.platform
  FROM runs r JOIN cells c ON c.event = r.event AND (c.run_ts = r.run_ts OR c.run_ts = r.before)
  GROUP BY ALL
)
SELECT p.event, p.run_ts, p.date, p.platform, c.count, p.before AS previous_run_ts, b.count AS previous_count,
       CASE WHEN p.before IS NOT NULL THEN coalesce(c.count, 0) - coalesce(b.count, 0) END AS change
FROM places p
LEFT JOIN cells c ON (c.event, c.run_ts, c.date, c.platform) = (p.event, p.run_ts, p.date, p.platform)
LEFT JOIN cells b ON (b.event, b.run_ts, b.date, b.platform) = (p.event, p.before, p.date, p.platform)
"""

REGISTRATION_CONVERSION_SQL = """
WITH began AS (
    SELECT anonymous_id, "timestamp" AS began_at, context_device_type AS platform FROM app_events
    WHERE event = 'registration_initiated'
    QUALIFY row_number() OVER (PARTITION BY anonymous_id ORDER BY "timestamp", context_device_type) = 1
)
SELECT strftime(began_at, '%Y-%m-%d') AS date, platform, count(*) AS registered,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM app_events e WHERE e.anonymous_id = began.anonymous_id
           AND e.event = 'submission_success' AND e."timestamp" >= began.began_at)) AS submitted
FROM began GROUP BY ALL
"""

DEVICE_SESSIONS_SQL = """
WITH marked AS (
    SELECT anonymous_id, id, "timestamp" AS moment,
           coalesce("timestamp" > lag("timestamp") OVER device + INTERVAL 30 MINUTE, true) AS begins
    FROM app_events WINDOW device AS (PARTITION BY anonymous_id ORDER BY "timestamp")
),
numbered AS (
    SELECT *, sum(begins::int) OVER (PARTITION BY anonymous_id ORDER BY moment) AS session FROM marked
)
SELECT anonymous_id, min(moment) AS started_at, max(moment) AS ended_at, count(DISTINCT id) AS events
FROM numbered GROUP BY anonymous_id, session
"""
