"""Streaming loads into the events table.

``start_message_load`` validates queue messages straight into the table;
``start_file_load`` loads files as they land. In both, a micro-batch is one load,
with an id that no other stream and no batch load uses. Its rows, rejects and log
entries become one version of the store; a replayed batch whose id the log has is
passed over. The checkpoint commits the source offsets only after that.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventline.functions import jsontext
from eventline.operators import conform, load, raw
from eventline.operators.staging import stored
from eventline.plans.load import add_load, archive_loaded_files
from eventline.sources import sinks, versions

Aliases = Mapping[str, Sequence[str]]


def stream_load_id(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """The load id of a micro-batch: negative, while batch loads count up from 1,
    and in a range of its own for each stream, by the id in its checkpoint."""
    metadata = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    stream = zlib.crc32(json.loads(metadata)["id"].encode())
    return batch_id - (stream + 1) * 2**31


def checked_messages(bus: DataFrame, aliases: Aliases | None = None) -> DataFrame:
    """Every message with ``reasons`` (its class for non-objects, its
    validation reasons for objects) and the converted events columns."""
    checked = conform.conform_bodies(bus.select("message_id", "body", "enqueued_at"), aliases)
    return checked.select(
        "message_id",
        "body",
        F.when(F.col("class") == jsontext.OK, F.col("reasons"))
        .otherwise(F.array(F.col("class")))
        .alias("reasons"),
        *conform.typed_columns(),
        F.lit(None).cast("string").alias("source_file"),
    )


def _write_checked(checked: DataFrame, paths: DataFrame, load_id: int, store: str) -> None:
    spark = checked.sparkSession
    if versions.read(spark, store, "load_log").where(F.col("load_id") == load_id).isEmpty():
        versions.commit(spark, store, add_load(stored(checked, "checked"), paths, store, load_id))


def _check_pairing(spark: SparkSession, store: str, checkpoint: str) -> None:
    # A new checkpoint reads its source from the start, so over a table that has
    # those rows already it would load them a second time.
    if not sinks.path_exists(spark, f"{checkpoint.rstrip('/')}/offsets") and versions.latest(spark, store).number:
        raise RuntimeError(
            f"{store} already holds loads but {checkpoint} is a new checkpoint; "
            "resume with the table's own checkpoint or load into a new table"
        )


def start_message_load(
    bus: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    aliases: Aliases | None = None,
) -> StreamingQuery:
    """Validate a stream of queue messages into the events table and rejects.

    ``aliases`` names further keys that may hold a column's value."""
    _check_pairing(bus.sparkSession, store, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Messages come from no file: the log has one entry without a path for each batch.
        spark = batch.sparkSession
        paths = spark.createDataFrame([(None,)], "path string")
        _write_checked(batch, paths, stream_load_id(spark, checkpoint, batch_id), store)

    return (
        checked_messages(bus, aliases)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_file_load(
    files: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    aliases: Aliases | None = None,
    landing: str | None = None,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """Load a stream of landed files (``path, content``), each file once.

    The file source's log records which files each batch took; the load log
    records them again, by load id, for audits. With ``archive_dir``, files move there
    from the folder ``landing`` as soon as their batch has committed; a replayed batch
    doesn't read them again.
    """
    _check_pairing(files.sparkSession, store, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = load.checked_elements(raw.read_raw_elements(batch), aliases)
        _write_checked(checked, batch.select("path"), stream_load_id(batch.sparkSession, checkpoint, batch_id), store)
        if archive_dir:
            archive_loaded_files(batch.sparkSession, landing, store, archive_dir)

    return (
        files.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
