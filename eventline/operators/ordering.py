"""Ordering operators: dense numbering and time clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eventline.operators.staging import stored


def dense_sequence(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``seq``, a 0-based dense row number in ``order_cols`` order, without
    moving all rows through one task.

    Rows are range-partitioned and sorted within each partition; each row's
    index inside its partition comes from ``monotonically_increasing_id``. The
    per-partition row counts (one row per partition, so a known, small size)
    give each partition's starting offset. Counts and rows must come from the same
    partitions, so the numbered rows are stored before either is used: planned twice,
    the range exchange would draw its boundaries from different samples.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal on every order column are interchangeable; a tiebreak drawn
    # from the row's position in the scan lets the range exchange split even a
    # run of equal keys over several tasks.
    keys = [*order_cols, "_tiebreak"]
    ranged = (
        df.withColumn("_tiebreak", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
        )
    )
    ranged = stored(ranged, "numbered")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("seq", F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset", "_tiebreak")
    )


def cluster_by_time(events: DataFrame, partition_cols: list[str], time_col: str = "timestamp") -> DataFrame:
    """Lay rows out for a partitioned write with each file in ``time_col`` order.

    Range partitioning on (partition columns, time) gives each task a
    contiguous slice, and sorting within the task by the partition columns
    first keeps the order that the writer's own per-partition sort would
    otherwise undo. A tiebreak from the scan position lets even a run of equal
    times spread over several tasks.
    """
    keys = [*partition_cols, time_col, "_tiebreak"]
    return (
        events.withColumn("_tiebreak", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("_tiebreak")
    )
