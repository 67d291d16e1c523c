"""Erasing accounts from the events table and the landed raw files.

An event goes if it names one of the accounts, or if it names none and comes from a device
that some event links to one of them. These links are in the data that is erased. So events
without an account go first from the raw files, then everything from the table, and the raw
files' events that name an account last: stopped anywhere, the same call finds and erases
what is left.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventline.functions import jsontext
from eventline.operators import conform, raw
from eventline.operators.staging import broadcast_if_small, stored
from eventline.sources import raw as raw_source, versions

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Raw files that one task rewrites, one after the other.
FILES_PER_TASK = 100
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=str, strict=False)


def _device(name: str) -> Column:
    return F.translate(name, _UPPER, _LOWER)


def without_elements(content: str, positions: set[int], lines: bool) -> str:
    """A raw file's text without the elements at ``positions``; the others keep theirs."""
    if lines:
        return "\n".join(line for i, line in enumerate(content.split("\n")) if i not in positions)
    start = content.index("[") + 1
    at, index, kept = start, 0, []
    while True:
        value = at
        while content[value] in " \t\n\r":
            value += 1
        if content[value] == "]":  # an empty array
            return content
        _, end = _DECODER.raw_decode(content, value)
        close = end
        while content[close] in " \t\n\r":
            close += 1
        if index not in positions:
            kept.append(content[at:close])
        if content[close] == "]":
            return content[:start] + ",".join(kept) + content[close:]
        at, index = close + 1, index + 1


def _raw_events(spark: SparkSession, landing: str) -> DataFrame:
    """``source_file, position, user_id, device`` of the event objects in raw files."""
    elements = raw.read_raw_elements(raw_source.read_filled_files(spark, landing))
    events = conform.convert_columns(elements.where(F.col("status") == jsontext.OK), ["user_id", "anonymous_id"])
    return events.select("source_file", "position", "user_id", _device("anonymous_id").alias("device"))


def _rewrite(landing: str, erased: DataFrame, column: str) -> None:
    """Take the elements whose positions are in ``column`` out of their files. ``erased`` has
    ``path``, ``unnamed`` and ``named``: positions as they were before the unnamed went.
    No other file is opened, and one that has been moved away meanwhile is left alone."""
    files = erased.where(F.size(column) > 0)
    tasks = 1 + files.count() // FILES_PER_TASK

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = raw_source.open_folder(landing)
        for rows in batches:
            for row in rows.to_pylist():
                target = f"{base}/{row['path']}"
                try:
                    with store.open_input_stream(target) as file:
                        content = file.read().decode()
                except FileNotFoundError:
                    continue
                positions, gone = set(row[column]), sorted(row["unnamed"])
                if column == "named":
                    positions = {at - bisect_left(gone, at) for at in positions}
                text = without_elements(content, positions, row["path"].endswith(".jsonl"))
                with store.open_output_stream(f"{target}.new") as out:
                    out.write(text.encode())
                store.move(f"{target}.new", target)
            yield rows.select(["path"])

    files.repartition(tasks, "path").mapInArrow(write, "path string").write.format("noop").mode("overwrite").save()


def _erase_from_table(spark: SparkSession, store: str, erased: Column, devices: DataFrame, in_place: bool) -> None:
    """One commit that replaces the data files with erased events. ``in_place`` tells that the
    join with ``devices`` leaves the events where they were read."""
    while True:
        files = versions.data_files(spark, store)
        name = F.regexp_extract("_metadata.file_path", "/(events/write=.*)$", 1)
        linked = versions.read_files(spark, store, "events", files).withColumn("device", _device("anonymous_id"))
        hit = linked.join(devices, "device", "left").where(erased).select(name.alias("path")).distinct()
        affected = stored(files.join(hit, "path", "left_semi"), "affected")
        if affected.isEmpty():
            return
        rows = versions.read_files(spark, store, "events", affected).withColumn("device", _device("anonymous_id"))
        kept, most = rows.join(devices, "device", "left").where(~erased), None
        if in_place:
            # Each task writes the events it has read, in files no larger than before.
            kept = kept.sortWithinPartitions("event_date", "timestamp")
            most = affected.agg(F.max("rows")).first()[0]
        added = versions.add_files(kept, store, "events", most)
        try:
            versions.commit(spark, store, [added], affected)
            return
        except versions.Conflict:
            continue


def erase_accounts(spark: SparkSession, store: str, landing: str, user_ids: Sequence[int]) -> None:
    """Erase all events of the accounts ``user_ids`` from the store's events and from the raw
    files of the folder ``landing``.

    Files without such events are not touched. Former versions of the store keep their data
    files until the storage is cleaned (``versions.unused_files``)."""
    accounts = [int(user) for user in user_ids]
    if not accounts:
        return
    named = F.coalesce(F.col("user_id").isin(accounts), F.lit(False))
    raw_events = stored(_raw_events(spark, landing).where(named | F.col("user_id").isNull()), "raw-events")
    events = versions.read(spark, store).select("user_id", _device("anonymous_id").alias("device"))
    # Without coalesce(), the condition reaches the scan, which skips parts without the accounts.
    links = events.unionByName(raw_events.select("user_id", "device")).where(
        F.col("user_id").isin(accounts) & F.col("device").isNotNull()
    )
    linked = stored(links.select("device", F.lit(True).alias("linked")).distinct(), "devices")
    devices = broadcast_if_small(linked)
    unnamed = F.col("user_id").isNull() & F.coalesce("linked", F.lit(False))

    marked = raw_events.join(devices, "device", "left").where(named | unnamed)
    positions = [F.collect_set(F.when(kind, F.col("position"))).alias(name) for name, kind in (("named", named), ("unnamed", unnamed))]
    erased = stored(marked.groupBy(F.col("source_file").alias("path")).agg(*positions), "erased")
    _rewrite(landing, erased, "unnamed")
    # Too many devices to broadcast come back as they are; events are then shuffled to join them.
    _erase_from_table(spark, store, named | unnamed, devices, devices is not linked)
    _rewrite(landing, erased, "named")


def busiest_account(events: DataFrame) -> list[int]:
    """The account with the most events, the smallest of several; none without accounts."""
    counts = events.where("user_id is not null").groupBy("user_id").count()
    return [row.user_id for row in counts.orderBy(F.desc("count"), "user_id").limit(1).collect()]
