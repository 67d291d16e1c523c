"""Reading landed raw files from a landing folder.

Files are read whole (``wholetext``), one row per file, with the stated schema
``path, content``: an element's position is its index within its file, so a
file is one unit of work. Array files hold a few dozen events, and the ingest
bounds each line file by its per-trigger message bound, so a file fits in one
task. ``operators.raw`` then splits each file into its elements.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.sources.tables import ALL_AGES


def _relative_path(root: str):
    # _metadata.file_path is a URI; keep the path relative to the landing root
    # so it matches the names recorded in the load log.
    bare = F.regexp_replace(F.col("_metadata.file_path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    # URI escapes are undone first; a plus sign in a URI's path means itself.
    bare = F.url_decode(F.replace(bare, F.lit("+"), F.lit("%2B")))
    # Python's escaping only adds backslashes before non-alphanumeric characters,
    # which Java regular expressions read as the literal characters.
    return F.regexp_replace(bare, "^.*?" + re.escape(_bare_root(root)) + "/", "").alias("path")


def _with_relative_path(df: DataFrame, root: str) -> DataFrame:
    return df.select(_relative_path(root), F.col("value").alias("content"))


def _empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Files without any bytes as ``path, content, length, modified_at``; Spark's own
    readers pass over them."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    store = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, folders = [], [base]
    while folders:
        # listFiles() would also ask for the owner and rights of each file, on a local disk by
        # starting a process.
        for status in store.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            elif status.getLen() == 0:
                path = status.getPath().toUri().getPath().partition(_bare_root(root) + "/")[2]
                found.append((path, "", 0, status.getModificationTime()))
    table = spark.createDataFrame(found, "path string, content string, length long, modified_ms long")
    return table.select("path", "content", "length", F.timestamp_millis("modified_ms").alias("modified_at"))


def read_filled_files(spark: SparkSession, root: str) -> DataFrame:
    """The files below ``root`` that hold any bytes, as ``path, content``."""
    df = (
        spark.read.format("text")
        .schema("value string")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return _with_relative_path(df.select("value", "_metadata"), root)


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """All files below ``root`` (array and line form) as ``path, content``."""
    return read_filled_files(spark, root).union(_empty_files(spark, root).select("path", "content"))


def read_landing_stream(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files below ``root`` as a stream of ``path, content`` rows."""
    reader = (
        spark.readStream.format("text")
        .schema("value string")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ALL_AGES)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_relative_path(reader.load(root).select("value", "_metadata"), root)


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Files below ``root`` as ``path, length, modified_at``, without reading
    their content (only the listing's metadata columns are selected)."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", F.col("modificationTime").alias("modified_at"), "_metadata")
    )
    return listed.select(_relative_path(root), "length", "modified_at").union(
        _empty_files(spark, root).select("path", "length", "modified_at")
    )


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """A file system that Python code in tasks can use, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", folder)).rstrip("/"))


def move_files(moves: DataFrame, root: str) -> None:
    """Move files of the folder ``root``: from ``path`` in it to ``archive_path``, which
    starts beside ``root`` if it is relative.

    Spark's tasks rename the files, so both places must be in one file system that
    ``pyarrow.fs`` can open. A task that runs again passes over files already moved;
    a target that exists beside its source is never overwritten.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(root)
        for batch in batches:
            for path, target in zip(*(batch.column(c).to_pylist() for c in ("path", "archive_path"))):
                whole = target.startswith("/") or re.match("[a-z0-9]+:/", target)
                source, target = f"{base}/{path}", open_folder(target)[1] if whole else f"{base}/../{target}"
                target = os.path.normpath(target)
                here, there = (i.type != fs.FileType.NotFound for i in store.get_file_info([source, target]))
                if here and there:
                    raise FileExistsError(target)
                if here:
                    store.create_dir(target.rpartition("/")[0], recursive=True)
                    store.move(source, target)
            yield batch

    moves.select("path", "archive_path").mapInArrow(move, "path string, archive_path string").write.format(
        "noop"
    ).mode("overwrite").save()


def _bare_root(root: str) -> str:
    """The path part of a folder URI (scheme and authority removed)."""
    match = re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?(.*)$", root.rstrip("/"))
    return match.group(2) if match else root.rstrip("/")
