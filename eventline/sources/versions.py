"""A store: the events table, its rejects and its load log, which change together.

Data files are written once and never changed. Manifests list them, and a version is a
small text file that names the manifests of the current files. A change writes its files
and their manifest first; creating the next version file is its commit. So readers see
all of a change or nothing, and a run that stops halfway leaves unused files only. Of two
writers that want the same next version one succeeds; the other looks at what has changed
and tries the version after it.

    events/write=<name>/event_date=<day>/...   rejects/write=<name>/...   load_log/write=<name>/...
    manifests/<name>/...   versions/<number>   load_ids/<number>

Nothing is deleted here: files of former versions stay readable, and ``unused_files``
lists them for whoever cleans the storage. The file system must refuse to rename a file
onto another one, as HDFS does; on a local disk a hard link does the same.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventline.operators.ordering import cluster_by_time
from eventline.schema import LOAD_LOG_SCHEMA, REJECT_SCHEMA, TABLE_SCHEMA
from eventline.sources.sinks import list_names

_LOAD_ID = T.StructField("load_id", T.LongType(), True)
_COUNTS = [T.StructField(name, T.LongType(), True) for name in ("accepted", "rejected")]
SCHEMAS = {
    "events": TABLE_SCHEMA,
    "rejects": T.StructType([*REJECT_SCHEMA.fields, T.StructField("message_id", T.StringType(), True), _LOAD_ID]),
    "load_log": T.StructType([*LOAD_LOG_SCHEMA.fields, *_COUNTS]),
}
FILES_SCHEMA = "table string, path string, rows long, first_timestamp timestamp_ntz, last_timestamp timestamp_ntz"

# With more manifests than this, a commit merges them, so that versions stay small.
MOST_MANIFESTS = 50


class Conflict(RuntimeError):
    """Another writer has changed what this change is based on."""


@dataclass(frozen=True)
class Version:
    number: int = 0
    manifests: tuple[str, ...] = ()


def latest(spark: SparkSession, store: str) -> Version:
    """The current version; number 0 for a store that holds nothing yet."""
    numbers = [int(name) for name in list_names(spark, f"{store}/versions") if name.isdigit()]
    if not numbers:
        return Version()
    text = spark.read.text(f"{store}/versions/{max(numbers):012d}", wholetext=True).first()[0]
    return Version(max(numbers), tuple(json.loads(text)))


def data_files(spark: SparkSession, store: str, version: Version | None = None) -> DataFrame:
    """The data files of a version, with their rows and range of event times."""
    version = version or latest(spark, store)
    if not version.manifests:
        return spark.createDataFrame([], FILES_SCHEMA)
    return spark.read.schema(FILES_SCHEMA).parquet(*[f"{store}/manifests/{name}" for name in version.manifests])


def read_files(spark: SparkSession, store: str, table: str, files: DataFrame) -> DataFrame:
    """The rows in some files of ``table``. Their names pass through the driver, as in any
    scan of a folder."""
    schema = SCHEMAS[table]
    paths = [f"{store}/{row.path}" for row in files.where(F.col("table") == table).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).option("basePath", f"{store}/{table}").parquet(*paths)
    return found.select(*schema.names, "_metadata")


def read(
    spark: SparkSession, store: str, table: str = "events", version: Version | None = None, start=None, end=None
) -> DataFrame:
    """A table as of ``version``. With ``start`` and ``end``, only events in that half-open
    range of event times; files outside of it are not opened."""
    files = data_files(spark, store, version)
    inside = F.lit(True)
    if start is not None:
        files, inside = files.where(F.col("last_timestamp") >= F.lit(start)), inside & (F.col("timestamp") >= F.lit(start))
    if end is not None:
        files, inside = files.where(F.col("first_timestamp") < F.lit(end)), inside & (F.col("timestamp") < F.lit(end))
    return read_files(spark, store, table, files).where(inside).select(*SCHEMAS[table].names)


def add_files(df: DataFrame, store: str, table: str, rows_per_file: int | None = None) -> str:
    """Write rows of ``table`` as new files, events by day and in order of time. Returns the
    name of their manifest; nobody sees them until ``commit`` takes it. With
    ``rows_per_file``, events are written as they are laid out, in files of so many rows."""
    spark, name = df.sparkSession, uuid.uuid4().hex
    schema, folder = SCHEMAS[table], f"{store}/{table}/write={name}"
    rows = df.select(*schema.names)
    if rows_per_file:
        rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy("event_date").parquet(folder)
    elif table == "events":
        cluster_by_time(rows, ["event_date"]).write.partitionBy("event_date").parquet(folder)
    else:
        rows.write.parquet(folder)
    time = F.col("timestamp") if table == "events" else F.lit(None).cast("timestamp_ntz")
    path = F.regexp_extract("_metadata.file_path", f"/({table}/write={name}/.*)$", 1)
    found = spark.read.schema(schema).parquet(folder).groupBy(F.lit(table).alias("table"), path.alias("path"))
    listed = found.agg(F.count("*").alias("rows"), F.min(time).alias("first_timestamp"), F.max(time).alias("last_timestamp"))
    _write_manifest(listed, store, name)
    return name


def _write_manifest(files: DataFrame, store: str, name: str) -> None:
    files.coalesce(1 + files.sparkSession.sparkContext.defaultParallelism // 8).write.parquet(f"{store}/manifests/{name}")


def commit(
    spark: SparkSession,
    store: str,
    added: Iterable[str],
    replaced: DataFrame | None = None,
    check: Callable[[Version], None] | None = None,
) -> Version:
    """Make the files of the manifests ``added`` current, and those in ``replaced`` (rows of
    ``data_files``) no longer so.

    ``check`` gets the version that the new one will follow and may raise ``Conflict``,
    which is also raised if a replaced file isn't current any more."""
    while True:
        now = latest(spark, store)
        if check:
            check(now)
        kept = list(now.manifests)
        if replaced is not None or len(kept) > MOST_MANIFESTS:
            files, name = data_files(spark, store, now), uuid.uuid4().hex
            if replaced is not None:
                gone = replaced.select("path")
                if not gone.join(files, "path", "left_anti").isEmpty():
                    raise Conflict(f"files of {store} were replaced by another writer")
                files = files.join(gone, "path", "left_anti")
            _write_manifest(files, store, name)
            kept = [name]
        manifests = (*kept, *added)
        if create_file(spark, f"{store}/versions/{now.number + 1:012d}", json.dumps(manifests)):
            return Version(now.number + 1, manifests)


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file as a whole; False if it exists, whoever creates it."""
    jvm = spark.sparkContext._jvm
    target, draft = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = target.getFileSystem(conf)
    out = files.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if files.getUri().getScheme() == "file":
            local = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, draft)]
            jvm.java.nio.file.Files.createLink(*local)
        else:
            rename = jvm.org.apache.hadoop.fs.Options.Rename
            plain = spark.sparkContext._gateway.new_array(rename, 1)
            plain[0] = rename.NONE
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, plain)
        return True
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        files.delete(draft, False)


def reserve_load_id(spark: SparkSession, store: str, least: int) -> int:
    """A load id that no other load gets, from ``least`` upwards."""
    taken = [int(name) for name in list_names(spark, f"{store}/load_ids") if name.isdigit()]
    number = max([least, *(n + 1 for n in taken)])
    while not create_file(spark, f"{store}/load_ids/{number}", ""):
        number += 1
    return number


def unused_files(spark: SparkSession, store: str) -> DataFrame:
    """``path`` of the data files that only former versions name."""
    names = list_names(spark, f"{store}/manifests")
    every = data_files(spark, store, Version(0, tuple(names)))
    return every.select("path").distinct().join(data_files(spark, store), "path", "left_anti")
