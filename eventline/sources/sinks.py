"""Writers for the events table, rejects, the load log, reports and the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.operators.ordering import cluster_by_time

TABLE_PARTITIONS = ("event_date", "load_id")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``, none if it doesn't exist."""
    p, fs = _hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made in this run."""
    p, fs = _hadoop_path(spark, folder)
    fs.delete(p, True)


def write_events_table(events: DataFrame, path: str, load_id: int) -> None:
    """Write one load into the events table, partitioned by event date and load.

    Rows are range-clustered so each file holds a contiguous, time-ordered
    slice. Only the (event_date, load_id) partitions of this load are
    replaced, so writing the same load again replaces its rows rather than
    adding them, and other loads are untouched.
    """
    staged = events.withColumn("load_id", F.lit(load_id).cast("long"))
    clustered = cluster_by_time(staged, list(TABLE_PARTITIONS))
    (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*TABLE_PARTITIONS)
        .parquet(path)
    )


def write_report_snapshot(wide: DataFrame, path: str, run_ts: str) -> None:
    """Store one report run, one folder per event name and run.

    Earlier runs are kept: the write appends, and a run stamp that already
    exists is refused instead of being mixed with an earlier run.
    """
    spark = wide.sparkSession
    pattern, fs = _hadoop_path(spark, f"{path.rstrip('/')}/event=*/run_ts={run_ts}")
    found = fs.globStatus(pattern)
    if found is not None and len(found) > 0:
        raise FileExistsError(f"report run {run_ts} already stored under {path}")
    (
        wide.withColumn("run_ts", F.lit(run_ts))
        .coalesce(1)
        .write.mode("append")
        .partitionBy("event", "run_ts")
        .parquet(path)
    )


def publish_messages(messages: DataFrame, bus: str, fmt: str = "text", options: dict | None = None) -> None:
    """Write a ``value`` column as bus messages, one per row.

    ``fmt="text"`` appends JSON lines to a folder that a file stream reads;
    ``fmt="kafka"`` publishes to the topic named in ``options`` (untested here:
    the Kafka connector is not bundled).
    """
    writer = messages.select("value").write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(bus)
