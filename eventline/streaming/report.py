"""Keeping the daily report current as events arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventline.operators import reports
from eventline.sources import sinks

CELL = ["event", "date", "platform"]
REPORT_SCHEMA = "event string, date string, platform string, count bigint"

# So many triggers add only what changed; the next one writes the whole report again, so
# that readers open a bounded number of files.
TRIGGERS_PER_BASE = 100


def _bases(spark: SparkSession, path: str) -> list[int]:
    """The triggers that wrote a whole report, in order."""
    numbers = sorted(int(name[5:]) for name in sinks.list_names(spark, path) if name.startswith("base="))
    return [n for n in numbers if sinks.list_names(spark, f"{path}/base={n}")]


def _read_latest(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], before: int | None = None
) -> DataFrame:
    """The newest row of each key, optionally as it was before a trigger."""
    base = max((n for n in _bases(spark, path) if before is None or n < before), default=None)
    if base is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, base bigint, batch_id bigint").parquet(path).where(F.col("base") == base)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    values = [c for c in rows.columns if c not in (*keys, "base", "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*map(_quoted, values)), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _wide_schema(platforms: Sequence[str]) -> str:
    return "event string, date string, " + ", ".join(f"{_quoted(p)} bigint" for p in platforms)


class _ReportWriter:
    """Writes what each trigger changes. A replayed trigger replaces only its own rows."""

    def __init__(self, report_dir: str, wide_dir: str, platforms: Sequence[str]):
        self.report_dir, self.wide_dir, self.platforms = report_dir.rstrip("/"), wide_dir.rstrip("/"), platforms
        self.own_bases: list[int] = []  # those that this run began

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        bases = [n for n in _bases(spark, self.report_dir) if n < batch_id]
        whole = not bases or batch_id - bases[-1] >= TRIGGERS_PER_BASE
        base = batch_id if whole else bases[-1]
        changed = changed.persist()
        try:
            if not whole and changed.isEmpty():
                return
            before = _read_latest(spark, self.report_dir, REPORT_SCHEMA, CELL, batch_id)
            days = changed.select("event", "date").distinct()
            same = [F.col(f"b.{c}").eqNullSafe(F.col(f"c.{c}")) for c in CELL]
            unchanged = before.alias("b").join(changed.alias("c"), same, "left_anti")
            if not whole:
                unchanged = unchanged.join(days, ["event", "date"], "left_semi")
            cells = changed.unionByName(unchanged)
            self._write(cells if whole else changed, self.report_dir, base, batch_id)
            self._write(reports.pivot_platforms(cells, self.platforms), self.wide_dir, base, batch_id)
        finally:
            changed.unpersist()
        if whole:
            self.own_bases.append(base)
            # Readers may still be in the base before this one, but in none before that.
            for old in self.own_bases[:-2]:
                for path in (self.report_dir, self.wide_dir):
                    sinks.remove_folder(spark, f"{path}/base={old}")
            self.own_bases = self.own_bases[-2:]

    @staticmethod
    def _write(rows: DataFrame, path: str, base: int, batch_id: int) -> None:
        numbered = rows.withColumns({"base": F.lit(base).cast("long"), "batch_id": F.lit(batch_id).cast("long")})
        # A shuffle, not coalesce(): that would join and sort all partitions of the report in the
        # few writing tasks, which keep the memory of each partition until they end.
        (
            numbered.repartition(1 + rows.sparkSession.sparkContext.defaultParallelism // 8)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("base", "batch_id")
            .parquet(path)
        )


def start_report_refresh(
    events: DataFrame,
    names: Sequence[str] | DataFrame,
    platforms: Sequence[str],
    report_dir: str,
    wide_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count a stream of events into the daily report, bringing the stored long and
    wide reports up to date after every trigger.

    A trigger writes the cells whose count has changed, and the wide rows of their days.

    There is no watermark: a row counts toward its own day however late it
    arrives. The state is one count per (event, day, platform), so it grows
    with days, not with events.
    """
    spark = events.sparkSession
    if not sinks.list_names(spark, f"{checkpoint.rstrip('/')}/offsets") and sinks.path_exists(spark, report_dir):
        # Versions are numbered by batch, from 0 again with a new checkpoint, so the
        # old report would go on counting as the latest.
        raise RuntimeError(f"{report_dir} already holds a report but {checkpoint} is a new checkpoint")
    counts = reports.event_report(events, names)
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_ReportWriter(report_dir, wide_dir, platforms))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The refreshed report as of the last trigger."""
    return _read_latest(spark, report_dir.rstrip("/"), REPORT_SCHEMA, CELL)


def read_wide_report(spark: SparkSession, wide_dir: str, platforms: Sequence[str]) -> DataFrame:
    """The refreshed report with one column per platform, ordered by event and date."""
    wide = _read_latest(spark, wide_dir.rstrip("/"), _wide_schema(platforms), ["event", "date"])
    return wide.orderBy("event", "date")


# The refreshed report must end equal to the batch report over all rows.
REFRESH_REPORT_STREAM_SQL = reports.EVENT_REPORT_SQL
