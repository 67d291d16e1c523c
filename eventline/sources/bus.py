"""The message bus as a stream of ``message_id, body, enqueued_at,
receive_count`` rows, from Kafka or from a folder of message files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.sources.tables import ALL_AGES, read_folder_stream


def read_bus_stream(
    spark: SparkSession,
    fmt: str,
    location: str | None = None,
    options: dict | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Read the bus as a stream with the bus message schema.

    ``fmt="kafka"``: ``options`` name the brokers and topic
    (``kafka.bootstrap.servers``, ``subscribe``); at most ``max_per_trigger``
    messages are read per trigger, the record key is the message id, the
    value the body and the record timestamp the enqueue time. The Kafka
    connector is not bundled, so this path needs it on the classpath.

    ``fmt="parquet"``: a folder of message files; at most ``max_per_trigger``
    files are read per trigger.

    ``fmt="text"``: a folder of JSON-lines files, as ``publish_messages``
    writes them; each line is a message, its id derived from the file and the
    body, its enqueue time the file's modification time.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**(options or {}))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        records = reader.load()
        return records.select(
            F.col("key").cast("string").alias("message_id"),
            F.col("value").cast("string").alias("body"),
            F.col("timestamp").alias("enqueued_at"),
            F.lit(1).alias("receive_count"),
        )
    if fmt == "parquet":
        if location is None:
            raise ValueError("a folder is needed for a file bus")
        return read_folder_stream(spark, location, "bus_messages", max_per_trigger)
    if fmt == "text":
        if location is None:
            raise ValueError("a folder is needed for a file bus")
        reader = spark.readStream.schema("value string").option("maxFileAge", ALL_AGES)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        lines = reader.text(location).select("value", "_metadata")
        return lines.select(
            F.sha2(F.concat_ws("\n", F.col("_metadata.file_path"), F.col("value")), 256).alias("message_id"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("enqueued_at"),
            F.lit(1).alias("receive_count"),
        )
    raise ValueError(f"unsupported bus format: {fmt}")
