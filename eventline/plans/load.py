"""Loading raw files into the store of events, exactly once per file.

A load run (1) finds the files that no load has logged, (2) reads and checks their
elements, and (3) commits their rows, their rejects and their log entries as one version
of the store. A run that fails before that leaves its files pending. If another run has
logged one of the files meanwhile, this one starts again with what is left.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.functions import jsontext
from eventline.operators import conform, load, quality, raw
from eventline.operators.staging import stored
from eventline.schema import EVENT_COLUMN_NAMES, LOAD_LOG_SCHEMA
from eventline.sources import raw as raw_source, versions


def read_log(
    spark: SparkSession, store: str, prior_log: DataFrame | None = None, version: versions.Version | None = None
) -> DataFrame:
    """The load log: the store's entries plus those of an optional earlier log."""
    log = versions.read(spark, store, "load_log", version).select(*LOAD_LOG_SCHEMA.names)
    return log if prior_log is None else log.unionByName(prior_log.select(*LOAD_LOG_SCHEMA.names))


def next_load_id(log: DataFrame) -> int:
    """One more than the largest logged load id of a batch load (1 without any);
    loads of streams have negative ids."""
    top = log.agg(F.max("load_id").alias("m")).collect()[0]["m"]
    return max(0, int(top or 0)) + 1


def add_load(checked: DataFrame, paths: DataFrame, store: str, load_id: int) -> list[str]:
    """Write the accepted rows, rejects and log entries of one load; returns manifests.

    ``checked`` is read several times, so it should be stored. ``paths`` are all files of
    the load, also those without elements."""
    marked = F.lit(load_id).cast("long").alias("load_id")
    ok = F.size("reasons") == 0
    counts = checked.groupBy(F.col("source_file").alias("path")).agg(
        F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected")
    )
    rejects = load.rejected_rows(checked)
    if "message_id" not in rejects.columns:
        rejects = rejects.withColumn("message_id", F.lit(None).cast("string"))
    log = paths.join(counts, "path", "left").select(
        "path", marked, F.current_timestamp().alias("loaded_at"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("accepted", "rejected")]
    )
    return [
        versions.add_files(load.accepted_rows(checked).select("*", marked), store, "events"),
        versions.add_files(rejects.select("*", marked), store, "rejects"),
        versions.add_files(log, store, "load_log"),
    ]


def load_files(
    spark: SparkSession,
    files: DataFrame,
    store: str,
    prior_log: DataFrame | None = None,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> int | None:
    """Load every pending file of ``files`` (``path, content``); return the
    load id used, or None when nothing was pending. ``aliases`` names further keys
    that may hold a column's value."""
    while True:
        base = versions.latest(spark, store)
        log = read_log(spark, store, prior_log, base)
        # Read once and kept: files that land from now on are left to the next load.
        pending = stored(files.select("path", "content").join(log.select("path"), "path", "left_anti"), "pending")
        paths = pending.select("path")
        if paths.isEmpty():
            return None
        elements = raw.read_raw_elements(pending.where(F.col("path").isNotNull()))
        checked = stored(load.checked_elements(elements, aliases), "checked")
        load_id = versions.reserve_load_id(spark, store, next_load_id(log))
        added = add_load(checked, paths, store, load_id)

        def still_pending(now: versions.Version) -> None:
            if now.number != base.number:
                others = read_log(spark, store, version=now).join(paths, "path", "left_semi")
                if not others.isEmpty():
                    raise versions.Conflict("another load has taken some of the files")

        try:
            versions.commit(spark, store, added, check=still_pending)
            return load_id
        except versions.Conflict:
            continue


def rebuild_events(spark: SparkSession, files: DataFrame, store: str) -> int:
    """Replace the whole store by what every file of ``files`` gives, in one commit."""
    while True:
        base = versions.latest(spark, store)
        files = files.select("path", "content")
        checked = stored(load.checked_elements(raw.read_raw_elements(files)), "checked")
        load_id = versions.reserve_load_id(spark, store, next_load_id(read_log(spark, store, version=base)))
        added = add_load(checked, files.select("path"), store, load_id)

        def unchanged(now: versions.Version) -> None:
            if now.number != base.number:
                raise versions.Conflict("a load has been added during the rebuild")

        try:
            versions.commit(spark, store, added, versions.data_files(spark, store, base), unchanged)
            return load_id
        except versions.Conflict:
            continue


def replay_rejects(spark: SparkSession, store: str, widths: Mapping[str, int]) -> DataFrame:
    """Check rejected events again with new greatest widths of some columns, and load those
    that pass. Returns them, with ``message_id`` and ``event_date``.

    The accepted rows and the remaining rejects, with their new reasons, become one
    version of the store, so an event can't be taken twice. What is no JSON object stays
    rejected."""
    while True:
        base = versions.latest(spark, store)
        files = versions.data_files(spark, store, base).where(F.col("table") == "rejects")
        rejects = versions.read_files(spark, store, "rejects", files).drop("_metadata")
        no_object = F.col("reasons")[0].isin(jsontext.MALFORMED, jsontext.NOT_OBJECT)
        events = rejects.where(~no_object).select("message_id", "source_file", "body", F.col("load_id").alias("first_load"))
        checked = stored(
            conform.conform_bodies(events, widths=widths).select(
                "message_id", "source_file", "body", "reasons", "first_load", *conform.typed_columns()
            ),
            "replayed",
        )
        passed = checked.where(F.size("reasons") == 0)
        rows = conform.with_event_date(passed.select("message_id", *EVENT_COLUMN_NAMES, "source_file"))
        if not passed.isEmpty():
            load_id = versions.reserve_load_id(spark, store, next_load_id(read_log(spark, store, version=base)))
            left = checked.where(F.size("reasons") > 0).withColumnRenamed("first_load", "load_id")
            names = versions.SCHEMAS["rejects"].names
            added = [
                versions.add_files(rows.select("*", F.lit(load_id).cast("long").alias("load_id")), store, "events"),
                versions.add_files(rejects.where(no_object).unionByName(left.select(*names)), store, "rejects"),
                versions.add_files(
                    spark.createDataFrame([(None, load_id)], "path string, load_id long").select(
                        "*", F.current_timestamp().alias("loaded_at"), *[F.lit(0).cast("long").alias(c) for c in ("accepted", "rejected")]
                    ),
                    store,
                    "load_log",
                ),
            ]
            try:
                versions.commit(spark, store, added, files)
            except versions.Conflict:
                continue
        return rows.select("message_id", *EVENT_COLUMN_NAMES, "event_date")


# Second reason of what is left of a damaged file, so that it isn't read again.
REST_OF_FILE = "rest_of_file"


def recover_files(spark: SparkSession, store: str) -> DataFrame:
    """Load the whole elements that stand before the damage in array files, which loads
    reject as one piece. Returns the accepted rows.

    In one commit, the file's reject gives way to these rows, to rejects for elements that
    don't pass, and to one for the rest of the file. So a file is recovered once. All keep
    the id of the load that took the file."""
    while True:
        files = versions.data_files(spark, store).where(F.col("table") == "rejects")
        rejects = versions.read_files(spark, store, "rejects", files).select(*versions.SCHEMAS["rejects"].names)
        is_array = F.coalesce(~F.col("source_file").endswith(".jsonl"), F.lit(False))
        is_whole = is_array & F.col("reasons").eqNullSafe(F.array(F.lit(jsontext.MALFORMED)))
        whole = rejects.where(is_whole)
        loads = stored(whole.select("source_file", "load_id").distinct(), "damaged")
        damaged = whole.select(F.col("source_file").alias("path"), F.col("body").alias("content"))
        parts = stored(raw.readable_parts(damaged.dropDuplicates(["path"])), "parts")
        checked = stored(load.checked_elements(raw.read_raw_elements(parts.select("path", "content"))), "recovered")
        rows = load.accepted_rows(checked).join(loads, "source_file")
        if parts.isEmpty():
            return rows
        found = parts.select(F.col("path").alias("source_file"), "rest")
        left = found.select(
            "source_file", F.col("rest").alias("body"), F.array(F.lit(jsontext.MALFORMED), F.lit(REST_OF_FILE)).alias("reasons")
        )
        failed = load.rejected_rows(checked).select("source_file", "body", "reasons").unionByName(left)
        others = whole.join(found, "source_file", "left_anti").unionByName(rejects.where(~is_whole))
        new = failed.join(loads, "source_file").withColumn("message_id", F.lit(None).cast("string"))
        added = [
            versions.add_files(rows, store, "events"),
            versions.add_files(others.unionByName(new), store, "rejects"),
        ]
        try:
            versions.commit(spark, store, added, files)
            return rows
        except versions.Conflict:
            continue


def remove_duplicates(spark: SparkSession, store: str) -> None:
    """Rewrite the events so that each id occurs once, in one commit.

    The row with the least ``received_at`` stays; if several have it, the first one when
    all columns are compared in table order, nulls first. Ids are counted first, and only
    files that hold an id more than once are written again."""
    while True:
        base = versions.latest(spark, store)
        files = versions.data_files(spark, store, base)
        events = versions.read_files(spark, store, "events", files)
        repeated = stored(events.groupBy("id").count().where("count > 1").select("id"), "repeated")
        if repeated.isEmpty():
            return
        name = F.regexp_extract("_metadata.file_path", "/(events/write=.*)$", 1)
        copies = events.join(repeated, "id", "left_semi")
        affected = stored(files.join(copies.select(name.alias("path")).distinct(), "path", "left_semi"), "affected")
        columns = versions.SCHEMAS["events"].names
        chosen = copies.groupBy("id").agg(F.min(F.struct("received_at", F.struct(*columns).alias("row"))).alias("first"))
        others = versions.read_files(spark, store, "events", affected).join(repeated, "id", "left_anti")
        added = versions.add_files(others.select(*columns).unionByName(chosen.select("first.row.*")), store, "events")
        try:
            versions.commit(spark, store, [added], affected)
            return
        except versions.Conflict:
            continue


def latest_load(log: DataFrame) -> int | None:
    """The load that was logged last; the greatest id if several were at that time."""
    last = log.agg(F.max(F.struct("loaded_at", "load_id")).alias("last")).first()["last"]
    return last and last["load_id"]


def undo_load(spark: SparkSession, store: str, load_id: int) -> None:
    """Take the rows, rejects and log entries of one load out of the store, in one commit,
    so that its files are pending again. An unknown load changes nothing.

    Only files that hold rows of the load are written again, without them; a load that was
    never merged with others has files of its own, which are just no longer listed. The
    replay of rejected messages has no files to load again and can't be undone."""
    while True:
        base = versions.latest(spark, store)
        files = versions.data_files(spark, store, base)
        log = versions.read(spark, store, "load_log", base).where(F.col("load_id") == load_id)
        if log.isEmpty():
            return
        if not log.where("path is null").isEmpty():
            raise ValueError(f"load {load_id} replayed rejected messages and can't be undone")
        affected, added = [], []
        for table, schema in versions.SCHEMAS.items():
            if files.where(F.col("table") == table).isEmpty():
                continue
            rows = versions.read_files(spark, store, table, files)
            name = F.regexp_extract("_metadata.file_path", f"/({table}/write=.*)$", 1)
            holding = rows.where(F.col("load_id") == load_id).select(name.alias("path")).distinct()
            found = stored(files.join(holding, "path", "left_semi"), "affected")
            others = versions.read_files(spark, store, table, found).where(~F.col("load_id").eqNullSafe(load_id))
            if not others.isEmpty():
                added.append(versions.add_files(others.select(*schema.names), store, table))
            affected.append(found)
        try:
            versions.commit(spark, store, added, reduce(DataFrame.unionByName, affected))
            return
        except versions.Conflict:
            continue


def repair_labels(spark: SparkSession, store: str, event_names: DataFrame, platforms: DataFrame) -> None:
    """Put misspelt names and labels right in the events table, in one commit. Only files
    that hold such rows are written again."""
    while True:
        files = versions.data_files(spark, store).where(F.col("table") == "events")
        if files.isEmpty():
            return
        columns = versions.SCHEMAS["events"].names
        labels = ["event", "event_text", "context_device_type", "context_os_name"]
        path = F.regexp_extract("_metadata.file_path", "/(events/write=.*)$", 1).alias("path")
        stored_labels = F.struct(*labels).alias("stored")
        seen = versions.read_files(spark, store, "events", files).select(path, *labels, stored_labels)
        wrong = quality.repair_labels(seen, event_names, platforms).where(~F.struct(*labels).eqNullSafe(F.col("stored")))
        affected = stored(files.join(wrong.select("path").distinct(), "path", "left_semi"), "affected")
        if affected.isEmpty():
            return
        rows = versions.read_files(spark, store, "events", affected).select(*columns)
        added = versions.add_files(quality.repair_labels(rows, event_names, platforms), store, "events")
        try:
            versions.commit(spark, store, [added], affected)
            return
        except versions.Conflict:
            continue


def archive_loaded_files(spark: SparkSession, landing: str, store: str, archive_dir: str) -> DataFrame:
    """Move every file of the folder ``landing`` that a committed load has logged to
    ``archive_dir/<path>``; the others stay. Safe to run again. Returns the moved files
    with what their load gave: ``path, accepted, rejected, archive_path``."""
    files = raw_source.list_landing_files(spark, landing).select("path")
    log = versions.read(spark, store, "load_log").where(F.col("path").isNotNull())
    latest = log.groupBy("path").agg(F.max_by(F.struct("accepted", "rejected"), "loaded_at").alias("load"))
    moves = stored(
        files.join(latest, "path").select(
            "path", "load.*", F.concat(F.lit(archive_dir.rstrip("/") + "/"), "path").alias("archive_path")
        ),
        "archive",
    )
    raw_source.move_files(moves, landing)
    return moves


def load_and_archive(
    spark: SparkSession,
    landing: str,
    store: str,
    archive_dir: str,
    prior_log: DataFrame | None = None,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One scheduled run: load the pending files of ``landing``, then move all files that
    the store has logged. Returns what ``archive_loaded_files`` does.

    The log is the journal of the run. Stopped before its commit, nothing has happened and
    the next run loads the files; stopped after it, the next run moves and reports them.
    Files that only ``prior_log`` names are neither loaded nor moved."""
    load_files(spark, raw_source.read_landing_files(spark, landing), store, prior_log, aliases)
    return archive_loaded_files(spark, landing, store, archive_dir)


def read_loaded(spark: SparkSession, store: str, load_id: int | None = None) -> DataFrame:
    """Rows of the events table, optionally of one load only."""
    df = versions.read(spark, store)
    return df if load_id is None else df.where(F.col("load_id") == load_id)
