"""Queue messages to raw landing files, with a dead-letter output."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventline.functions import clocks, jsontext
from eventline.operators import messages
from eventline.sources import sinks

LANDED_SCHEMA = "value string, ingest_date string, batch_id long"
DEAD_LETTER_SCHEMA = "message_id string, body string, enqueued_at timestamp, reason string, batch_id long"


def arrival_date(now: Column) -> Column:
    """``yyyyMMdd`` of the UTC day of an instant."""
    day = clocks.utc_day(clocks.instant_to_wall(now))
    return F.translate(day.cast("string"), "-", "")


def one_line(body: Column) -> Column:
    """The body with each line break (CRLF, CR or LF) replaced by a space."""
    return F.regexp_replace(body, "\r\n|\r|\n", " ")


def land_batch(batch: DataFrame, batch_id: int, raw_dir: str, dead_letter_dir: str) -> None:
    """Write one micro-batch: object bodies as JSON lines under
    ``ingest_date=yyyyMMdd/batch_id=N`` and everything else to the dead-letter
    folder. Only this batch's partitions are (re)written, and a batch with no
    rows of a kind writes no file of that kind."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # At most two rows: how many objects and how many rejects the batch holds.
        kinds = {
            r["ok"]: r["n"]
            for r in batch.groupBy((F.col("class") == jsontext.OK).alias("ok"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        }
        if kinds.get(True):
            (
                batch.where(F.col("class") == jsontext.OK)
                .select(
                    one_line(F.col("body")).alias("value"),
                    "ingest_date",
                    F.lit(batch_id).cast("long").alias("batch_id"),
                )
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ingest_date", "batch_id")
                .text(raw_dir)
            )
        if kinds.get(False):
            (
                batch.where(F.col("class") != jsontext.OK)
                .select(
                    "message_id",
                    "body",
                    "enqueued_at",
                    F.col("class").alias("reason"),
                    F.lit(batch_id).cast("long").alias("batch_id"),
                )
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(dead_letter_dir)
            )
    finally:
        batch.unpersist()


def start_ingest(
    bus: DataFrame,
    raw_dir: str,
    dead_letter_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingest query on a streaming DataFrame of bus messages.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "100 seconds"}`` or ``{"availableNow": True}``); the
    bound on messages per trigger is a source option (``maxFilesPerTrigger``
    for a file bus, ``maxOffsetsPerTrigger`` for Kafka). The arrival date
    comes from the micro-batch's own timestamp, which a replayed batch reuses.
    """
    spark = bus.sparkSession
    if not sinks.path_exists(spark, f"{checkpoint.rstrip('/')}/offsets") and sinks.path_exists(spark, raw_dir):
        # Batch ids restart at 0 with a new checkpoint and name the landed
        # partitions, so a new checkpoint could overwrite earlier landings.
        raise RuntimeError(f"{raw_dir} already holds landed files but {checkpoint} is a new checkpoint")
    writer = (
        _classified(bus)
        .writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, raw_dir, dead_letter_dir))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _classified(bus: DataFrame) -> DataFrame:
    classified = messages.classify_messages(bus.select("message_id", "body", "enqueued_at"))
    return classified.select(
        "message_id", "body", "enqueued_at", "class", arrival_date(F.current_timestamp()).alias("ingest_date")
    )


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that a checkpoint has committed, -1 if there is none.

    A batch that was written but not committed runs again, so its rows belong to
    the next run.
    """
    names = sinks.list_names(spark, f"{checkpoint.rstrip('/')}/commits")
    return max((int(name) for name in names if name.isdigit()), default=-1)


def read_landed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed rows: body and ingest_date (plus the writing batch id); none before
    the first object message landed."""
    if not sinks.path_exists(spark, raw_dir):
        return spark.createDataFrame([], "body string, ingest_date string, batch_id long")
    return (
        spark.read.schema(LANDED_SCHEMA)
        .text(raw_dir)
        .select(F.col("value").alias("body"), "ingest_date", "batch_id")
    )


def read_dead_letters(spark: SparkSession, dead_letter_dir: str) -> DataFrame:
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(dead_letter_dir)
