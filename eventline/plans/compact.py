"""Merging the small files that frequent loads leave in the events table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventline.operators.ordering import dense_sequence
from eventline.operators.staging import stored
from eventline.sources import versions


def _day() -> Column:
    return F.regexp_extract("path", "/event_date=([^/]*)/", 1)


def days(spark: SparkSession, store: str) -> DataFrame:
    """Per day of the events table its files and rows, with the first and last event time.
    Taken from the manifests; no data file is opened."""
    files = versions.data_files(spark, store).where(F.col("table") == "events")
    return files.groupBy(_day().try_cast("date").alias("event_date")).agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
    )


def scattered_files(files: DataFrame, rows_per_file: int) -> DataFrame:
    """The events files of days that could do with fewer files, or whose files overlap."""
    events = files.where(F.col("table") == "events").withColumn("day", _day())
    before = Window.partitionBy("day").orderBy("first_timestamp", "last_timestamp", "path")
    overlap = F.lag("last_timestamp").over(before) > F.col("first_timestamp")
    least = F.ceil(F.sum("rows") / rows_per_file)
    untidy = (
        events.withColumn("overlap", F.coalesce(overlap, F.lit(False)))
        .groupBy("day")
        .agg((F.bool_or("overlap") | (F.count("*") > least) | (F.max("rows") > rows_per_file)).alias("untidy"))
        .where("untidy")
    )
    return events.join(untidy, "day", "left_semi").select(*files.columns)


def compact_events(spark: SparkSession, store: str, rows_per_file: int = 100_000) -> None:
    """Give each day the fewest files of at most ``rows_per_file`` rows, in order of time, in
    one commit. Days that have them are left alone.

    Rows are numbered over all tasks and cut into slices of equal size, so a busy day is
    written by many tasks; a slice is one file."""
    while True:
        scattered = stored(scattered_files(versions.data_files(spark, store), rows_per_file), "scattered")
        if scattered.isEmpty():
            return
        rows = versions.read_files(spark, store, "events", scattered).drop("_metadata")
        numbered = dense_sequence(rows, ["event_date", "timestamp"])
        counts = scattered.groupBy(_day().try_cast("date").alias("day")).agg(F.sum("rows").alias("n"))
        earlier = F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        starts = counts.select("day", earlier.alias("start"))
        cut = numbered.join(F.broadcast(starts), F.col("event_date").eqNullSafe(F.col("day"))).withColumn(
            "slice", F.floor((F.col("seq") - F.col("start")) / rows_per_file)
        )
        # Only a day's last slice isn't full, so files end between slices also where one
        # task has several of them.
        laid_out = cut.repartition("event_date", "slice").sortWithinPartitions("event_date", "slice", "timestamp")
        added = versions.add_files(laid_out, store, "events", rows_per_file)
        try:
            versions.commit(spark, store, [added], scattered)
            return
        except versions.Conflict:
            continue
