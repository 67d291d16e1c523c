"""Landed raw files: reading their elements, per-file audits and load bookkeeping.

A raw file is either array form (one JSON array of events, the original
landing layout) or line form (one JSON text per line, ``.jsonl``). The
functions here take a DataFrame of files with ``path`` and ``content``
columns, whether it comes from a table of files or from ``sources.raw``
reading a landing folder.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from eventline.functions import jsontext
from eventline.operators.staging import evaluate_once

ELEMENT_COLUMNS = ("source_file", "position", "body", "status")


def _is_line_form(path: Column) -> Column:
    return path.endswith(".jsonl")


def _array_text(content: Column, marked: bool) -> Column:
    """The JSON text of an array-form file's array, its numbers marked on request, or null
    when the content is not exactly one JSON array.

    It is read as a queue message's value is, which rejects trailing text; the second
    parse is needed only where something follows a closed array.
    """
    lead = F.substring(F.ltrim(content, F.lit(" \t\n\r")), 1, 1)
    parsed = jsontext.value_parse(jsontext.mark_numbers(content) if marked else content)
    again = F.when(
        content.rlike(r"\]\s*,"), jsontext.ends_with(jsontext.value_parse(content, "second"), "second")
    ).otherwise(F.lit(True))
    return F.when((lead == "[") & jsontext.ends_with(parsed, "first") & again, parsed[0])


def _lines(content: Column) -> Column:
    """The lines of a line-form file with their 0-based index, blank lines dropped."""
    lines = F.split(content, "\n")
    indexed = F.transform(
        lines, lambda line, i: F.struct(i.alias("pos"), F.regexp_replace(line, "\r$", "").alias("line"))
    )
    return F.filter(indexed, lambda x: F.trim(x["line"], F.lit(" \t\r\n")) != "")


def _variant_status(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.lit(jsontext.OK)).otherwise(
        F.lit(jsontext.NOT_OBJECT)
    )


def _staged_arrays(files: DataFrame, with_texts: bool = True) -> DataFrame:
    """Files with their array-form parses computed once per file: ``_arr``
    (elements as variants) and, on request, ``_texts`` (elements as JSON text), both null
    for line-form files and for contents that are not one JSON array."""
    path, content = F.col("path"), F.col("content")
    text = F.when(~_is_line_form(path), _array_text(content, with_texts))
    staged = evaluate_once(files.select("path", "content"), {"_text": text})
    parses = {"_arr": F.from_json(F.col("_text"), "array<variant>")}
    if with_texts:
        parses["_texts"] = F.from_json(F.col("_text"), "array<string>")
    return evaluate_once(staged, parses)


def read_raw_elements(files: DataFrame) -> DataFrame:
    """One row per element of each file: source_file, position, body, status.

    Array form: each element with its index; ``body`` is the element's JSON
    text and ``status`` ok for objects, not_object otherwise. A file that is not
    one JSON array gives a single row with null position, the whole content and
    status malformed; an empty array gives no rows. Line form: each non-blank
    line with its line index and its class as a message body.
    """
    path, content = F.col("path"), F.col("content")
    staged = _staged_arrays(files)
    arr, texts = F.col("_arr"), F.col("_texts")
    # Object elements keep their own text (key order and repeated keys as
    # sent); other elements take their JSON text from the variant, which keeps
    # the quotes of a string element.
    array_items = F.transform(
        arr,
        lambda v, i: F.struct(
            i.alias("position"),
            jsontext.unmark_numbers(
                F.when(F.schema_of_variant(v).startswith("OBJECT"), texts[i]).otherwise(F.to_json(v))
            ).alias("body"),
            _variant_status(v).alias("status"),
        ),
    )
    unreadable = F.array(
        F.struct(
            F.lit(None).cast("int").alias("position"),
            content.alias("body"),
            F.lit(jsontext.MALFORMED).alias("status"),
        )
    )
    line_items = F.transform(
        _lines(content),
        lambda x: F.struct(
            x["pos"].alias("position"), x["line"].alias("body"), F.lit(None).cast("string").alias("status")
        ),
    )
    items = F.when(_is_line_form(path), line_items).when(arr.isNull(), unreadable).otherwise(array_items)
    exploded = staged.select(path.alias("source_file"), F.explode(items).alias("e")).select(
        "source_file", "e.position", "e.body", "e.status"
    )
    # Lines are classified like queue messages, after the explode, so the
    # classification is one column expression over one row per line.
    classified = evaluate_once(
        exploded.withColumnRenamed("status", "_status"),
        {"status": F.coalesce(F.col("_status"), jsontext.classify(F.col("body")))},
    )
    return classified.select(*ELEMENT_COLUMNS)


def count_events_per_file(files: DataFrame) -> DataFrame:
    """Per file: elements, objects and whether an array-form file was unreadable.

    Counted per file inside one projection, so no shuffle is needed.
    """
    path, content = F.col("path"), F.col("content")
    staged = _staged_arrays(files, with_texts=False)
    arr = F.col("_arr")
    lines = _lines(content)
    line_objects = F.size(
        F.filter(lines, lambda x: jsontext.classify(x["line"]) == F.lit(jsontext.OK))
    )
    array_objects = F.size(F.filter(arr, lambda v: F.schema_of_variant(v).startswith("OBJECT")))
    is_lines = _is_line_form(path)
    return staged.select(
        path.alias("path"),
        F.when(is_lines, F.size(lines)).otherwise(F.coalesce(F.size(arr), F.lit(0))).cast("long").alias("elements"),
        F.when(is_lines, line_objects).otherwise(F.coalesce(array_objects, F.lit(0))).cast("long").alias("objects"),
        (~is_lines & arr.isNull()).alias("unreadable"),
    )


def list_pending_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Raw files whose path no load has logged (exact match)."""
    return files.select("path", "length", "modified_at").join(
        load_log.select("path"), "path", "left_anti"
    )


def _readable_length(content: str) -> int:
    """Characters from the start of a damaged array to the end of its last whole element
    before the damage; 0 if there is none."""
    decode, space = json.JSONDecoder().raw_decode, re.compile(r"[ \t\r\n]*")
    at, end = space.match(content).end(), 0
    if content[at : at + 1] != "[":
        return 0
    while True:
        try:
            _, end = decode(content, space.match(content, at + 1).end())
        except (ValueError, RecursionError):
            return end
        at = space.match(content, end).end()
        if content[at : at + 1] != ",":
            return end


def readable_parts(files: DataFrame) -> DataFrame:
    """Damaged array files (``path, content``) that begin with whole elements:
    ``path, content``, an array of these, and ``rest``, the text after them."""

    @F.pandas_udf("int")
    def length(contents: pd.Series) -> pd.Series:
        return contents.map(_readable_length).astype("int32")

    content = F.col("content")
    return (
        files.withColumn("length", length(content))
        .where("length > 0")
        .select(
            "path",
            F.concat(content.substr(F.lit(1), F.col("length")), F.lit("]")).alias("content"),
            content.substr(F.col("length") + 1, F.length(content)).alias("rest"),
        )
    )


def loaded_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Raw files whose path some load has logged."""
    return files.join(load_log.select("path"), "path", "left_semi")


def reloaded_files(load_log: DataFrame, files: DataFrame) -> DataFrame:
    """Paths loaded by more than one run, with the first and last run and
    whether the file is still present."""
    per_path = (
        load_log.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min(F.struct("loaded_at", "load_id")).alias("_first"),
            F.max(F.struct("loaded_at", "load_id")).alias("_last"),
        )
        .where(F.col("loads") > 1)
    )
    present = files.select("path", F.lit(True).alias("_present"))
    return per_path.join(present, "path", "left").select(
        "path",
        "loads",
        F.col("_first.load_id").alias("first_load_id"),
        F.col("_last.load_id").alias("last_load_id"),
        F.coalesce(F.col("_present"), F.lit(False)).alias("in_raw"),
    )


def load_audit(load_log: DataFrame, files: DataFrame) -> DataFrame:
    """Per load run: latest commit time, distinct files, files no longer
    present and event objects in its present files."""
    runs = load_log.groupBy("load_id").agg(F.max("loaded_at").alias("loaded_at"))
    run_files = load_log.select("load_id", "path").distinct()
    per_file = count_events_per_file(files.where(F.col("path").isNotNull())).select(
        "path", F.col("objects").alias("_objects"), F.lit(True).alias("_present")
    )
    per_run = (
        run_files.join(per_file, "path", "left")
        .groupBy("load_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("_present").isNull(), F.lit(1))).alias("missing_files"),
            F.coalesce(F.sum("_objects"), F.lit(0)).cast("long").alias("objects"),
        )
    )
    return runs.join(per_run, "load_id").select("load_id", "loaded_at", "files", "missing_files", "objects")


# Bits of the filter that finds candidate ids: 16 MB in bitmaps of 4 KB, whatever the input.
ID_BITS = 1 << 27


def _id_bit(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(ID_BITS)) + 1


def _possible_ids(ids: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct ``id`` of ``ids`` that may be in ``wanted``: all that are and a few others.

    Each wanted id sets one bit. Only ids whose bit is set are shuffled."""
    bits = wanted.groupBy(F.bitmap_bucket_number(_id_bit("id")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_id_bit("id"))).alias("bits")
    )
    at = F.bitmap_bit_position(_id_bit("id"))
    byte = F.ascii(F.decode(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    marked = ids.join(F.broadcast(bits), F.bitmap_bucket_number(_id_bit("id")) == F.col("bucket"))
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select("id").distinct()


def missing_events(accepted: DataFrame, paths: DataFrame, events: DataFrame) -> DataFrame:
    """Per file of ``paths``: its accepted rows (``source_file, id``), ``events``, and those
    among them whose id is not in the events table, ``missing``."""
    present = _possible_ids(events.select("id"), accepted).withColumn("_here", F.lit(True))
    counts = (
        accepted.join(present, "id", "left")
        .groupBy(F.col("source_file").alias("path"))
        .agg(F.count("*").alias("events"), F.count_if(F.col("_here").isNull()).alias("missing"))
    )
    return paths.join(counts, "path", "left").select(
        "path", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "missing")]
    )


def file_load_latency(load_log: DataFrame, files: DataFrame) -> DataFrame:
    """Per load run: logged files still present, and the least, mean and
    greatest delay in seconds from a file's upload to the run's commit."""
    delay = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.col("loaded_at")) / F.lit(1e6)
    joined = load_log.select("load_id", "path", "loaded_at").join(
        files.select("path", "modified_at"), "path"
    )
    return joined.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.min(delay).alias("min_delay_s"),
        F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )


def archive_plan(files: DataFrame, load_log: DataFrame, archive_dir: str) -> DataFrame:
    """For each loaded raw file: its path and the archive path it moves to."""
    base = archive_dir.rstrip("/")
    return loaded_files(files.select("path"), load_log).select(
        "path", F.concat(F.lit(base + "/"), F.col("path")).alias("archive_path")
    )


# Reference SQL (DuckDB dialect) for the bookkeeping views above.

LIST_PENDING_FILES_SQL = """
SELECT path, length, modified_at FROM raw_files
WHERE path NOT IN (SELECT path FROM load_log WHERE path IS NOT NULL)
"""

RELOADED_FILES_SQL = """
SELECT l.path, CAST(count(*) AS BIGINT) AS loads,
       arg_min(l.load_id, (l.loaded_at, l.load_id)) AS first_load_id,
       arg_max(l.load_id, (l.loaded_at, l.load_id)) AS last_load_id,
       bool_or(r.path IS NOT NULL) AS in_raw
FROM load_log l LEFT JOIN (SELECT DISTINCT path FROM raw_files) r ON l.path = r.path
GROUP BY l.path HAVING count(*) > 1
"""

FILE_LOAD_LATENCY_SQL = """
SELECT l.load_id, CAST(count(*) AS BIGINT) AS files,
       min(epoch_us(l.loaded_at) - epoch_us(r.modified_at)) / 1e6 AS min_delay_s,
       avg(epoch_us(l.loaded_at) - epoch_us(r.modified_at)) / 1e6 AS avg_delay_s,
       max(epoch_us(l.loaded_at) - epoch_us(r.modified_at)) / 1e6 AS max_delay_s
FROM load_log l JOIN raw_files r ON l.path = r.path
GROUP BY l.load_id
"""

ARCHIVE_PLAN_SQL = """
SELECT path, 'archive/' || path AS archive_path FROM raw_files
WHERE path IN (SELECT path FROM load_log)
"""
