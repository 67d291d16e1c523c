"""Batch and streaming readers for the pipeline's tables.

Each table is read with its stated schema, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventline.schema import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


# No file is too old to be read: the source would skip files that are older than
# this, compared with the newest one.
ALL_AGES = "1000000d"
# Bounds a micro-batch by what it reads, however many files that is.
TRIGGER_BYTES = 4 * 1024**3


def _is_folder(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def read_table_stream(
    spark: SparkSession, base: str, name: str, max_bytes_per_trigger: int = TRIGGER_BYTES
) -> DataFrame:
    """Read table ``name`` as a file stream, ``max_bytes_per_trigger`` at a time.

    A table stored as a folder of part files is watched itself. The file source
    wants a folder, so for a table in one file the stream watches ``base`` and
    keeps only that file's name.
    """
    reader = (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFileAge", ALL_AGES)
        .option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    )
    path = table_path(base, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files holding table ``name``'s rows as a stream
    (for example a file-based message bus that producers drop files into)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", ALL_AGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(TRIGGER_BYTES))
    return reader.parquet(folder)
