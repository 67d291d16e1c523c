"""Checking events against the events table contract.

Each events column gets its text, its converted value and at most one reason
(missing, bad_type or too_long), in one pass: ``conform_bodies`` parses message
bodies once, into just the events columns. The public functions select from that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from eventline.functions import clocks, jsontext
from eventline.operators.staging import evaluate_once
from eventline.schema import EVENT_COLUMNS

_BOOL_COLUMNS = tuple(c.name for c in EVENT_COLUMNS if c.kind == "bool")
_INTEGER_TEXT = r"^-?[0-9]+\z"


def column_text(fields: Column, name: str, aliases: Sequence[str] = ()) -> Column:
    """The text of column ``name``: the value under its exact key or else the
    first non-null alias key."""
    candidates = [F.try_element_at(fields, F.lit(k)) for k in (name, *aliases)]
    return candidates[0] if len(candidates) == 1 else F.coalesce(*candidates)


def project_to_schema(decoded: DataFrame, aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """message_id plus one text column per events table column."""
    aliases = aliases or {}
    return decoded.select(
        "message_id",
        *[column_text(F.col("fields"), c.name, aliases.get(c.name, ())).alias(c.name) for c in EVENT_COLUMNS],
    )


def _converted(kind: str, text: Column, boolean: Column | None) -> Column:
    if kind == "text":
        return text
    if kind == "int":
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))
    if kind == "bool":
        return boolean
    if kind == "instant":
        return clocks.parse_instant(text)
    if kind == "wall":
        return clocks.parse_wall(text)
    raise ValueError(kind)


def _bool_keys(aliases: Mapping[str, Sequence[str]]) -> dict[str, tuple[str, ...]]:
    return {n: (n, *aliases.get(n, ())) for n in _BOOL_COLUMNS}


def _check(staged: DataFrame, booleans: Mapping[str, Column], widths: Mapping[str, int]) -> DataFrame:
    """From staged ``_t_<col>`` text columns and the typed boolean columns:
    typed values and reason lists."""
    staged = staged.select(
        "*",
        *[
            _converted(c.kind, F.col(f"_t_{c.name}"), booleans.get(c.name)).alias(f"_v_{c.name}")
            for c in EVENT_COLUMNS
        ],
    )
    # The checks only compare the staged text and value columns, so they are
    # written as SQL text: one expression per list, parsed once by Spark.
    missing, bad, long_, reasons = [], [], [], []
    for c in EVENT_COLUMNS:
        t, v = f"`_t_{c.name}`", f"`_v_{c.name}`"
        checks = []
        if c.required:
            checks.append((f"{t} IS NULL", f"missing:{c.name}", missing))
        if c.kind != "text":
            checks.append((f"{t} IS NOT NULL AND {v} IS NULL", f"bad_type:{c.name}", bad))
        width = widths.get(c.name, c.width)
        if width is not None:
            checks.append((f"octet_length({t}) > {width}", f"too_long:{c.name}", long_))
        for cond, label, target in checks:
            target.append(f"CASE WHEN {cond} THEN '{label}' END")
        if checks:
            branches = " ".join(f"WHEN {cond} THEN '{label}'" for cond, label, _ in checks)
            reasons.append(f"CASE {branches} END")

    def _list(items: list[str]) -> Column:
        if not items:
            return F.array().cast("array<string>")
        return F.expr("array_compact(array(" + ", ".join(items) + "))")

    return evaluate_once(
        staged,
        {
            "missing": _list(missing),
            "bad_types": _list(bad),
            "too_long": _list(long_),
            "reasons": _list(reasons),
        },
    )


def conform_bodies(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]] | None = None,
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Classify each ``body`` and check it against the table, in one JSON parse.

    The object is parsed into just the events columns (and alias keys):
    unknown keys are skipped and no key map is built. Boolean keys are read
    as variants, which keep the JSON type, so ``true`` and ``"true"`` are told
    apart without a second parse.

    Adds ``class``; for every events column ``c``, ``_t_c`` (its text: the value under
    its exact key or else the first non-null alias key) and ``_v_c`` (its converted
    value); and the reason lists ``missing``, ``bad_types``, ``too_long`` and
    ``reasons``. ``reasons`` holds at most one reason per column, in column order:
    missing, else bad_type, else too_long. Rows that are no object get nulls and only
    ``missing`` reasons. ``widths`` replaces the greatest widths of some columns.
    """
    aliases = aliases or {}
    bool_keys = _bool_keys(aliases)
    typed_keys = {k for keys in bool_keys.values() for k in keys}
    keys = list(dict.fromkeys(k for c in EVENT_COLUMNS for k in (c.name, *aliases.get(c.name, ()))))

    def field(key: str) -> str:
        quoted = "`" + key.replace("`", "``") + "`"
        return f"{quoted}:{'variant' if key in typed_keys else 'string'}"

    schema = "array<struct<" + ",".join([*(field(k) for k in keys), f"`{jsontext.END_KEY}`:string"]) + ">>"
    body = F.col("body")
    text_parsed = jsontext.wrapped(jsontext.mark_numbers(body))
    parsed = evaluate_once(
        df, {"_obj": F.from_json(text_parsed, schema, jsontext.STRICT_JSON), "_value": jsontext.value_parse(body)}
    )
    cls = jsontext.classify(body, F.col("_obj"), F.col("_value"))
    classified = evaluate_once(parsed, {"class": cls}).drop("_value")
    # Keys may differ only in case, which column names can't; so they get numbers.
    numbered = {key: f"_rec.k{i}" for i, key in enumerate(keys)}
    kinds = ["variant" if key in typed_keys else "string" for key in keys]
    plain = "struct<" + ",".join(f"k{i}:{kind}" for i, kind in enumerate([*kinds, "string"])) + ">"
    record = F.when(F.col("class") == jsontext.OK, F.col("_obj")[0]).cast(plain)
    staged = classified.withColumn("_rec", record).drop("_obj")

    def text(key: str) -> Column:
        value = F.col(numbered[key])
        if key in typed_keys:
            value = F.when(~F.is_variant_null(value), F.to_json(value))
        return jsontext.unmark_numbers(value)

    columns = []
    for c in EVENT_COLUMNS:
        candidates = [text(k) for k in (c.name, *aliases.get(c.name, ()))]
        first = candidates[0] if len(candidates) == 1 else F.coalesce(*candidates)
        columns.append(first.alias(f"_t_{c.name}"))
    # A boolean column takes the first of its keys with a non-null value; it
    # converts only when that value is a JSON boolean.
    for n, ks in bool_keys.items():
        chain = None
        for k in ks:
            v = F.col(numbered[k])
            present = v.isNotNull() & ~F.is_variant_null(v)
            value = F.when(F.schema_of_variant(v) == "BOOLEAN", v.try_cast("boolean"))
            chain = F.when(present, value) if chain is None else chain.when(present, value)
        columns.append(chain.alias(f"_b_{n}"))
    staged = staged.select("*", *columns).drop("_rec")
    checked = _check(staged, {n: F.col(f"_b_{n}") for n in bool_keys}, widths or {})
    return checked.drop(*[f"_b_{n}" for n in bool_keys])


def convert_columns(objects: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the text and integer columns ``names`` as converted from ``body``, which must be a
    JSON object. Nothing is checked and no other key is read."""
    kinds = {c.name: c.kind for c in EVENT_COLUMNS}
    schema = "struct<" + ",".join(f"{name}:string" for name in names) + ">"
    record = F.from_json(jsontext.mark_numbers(F.col("body")), schema, jsontext.STRICT_JSON)
    parsed = evaluate_once(objects, {"_rec": record})
    texts = {name: jsontext.unmark_numbers(F.col(f"_rec.{name}")) for name in names}
    return parsed.select(objects["*"], *[_converted(kinds[name], text, None).alias(name) for name, text in texts.items()])


def typed_columns() -> list[Column]:
    """The converted events columns of a ``conform_bodies`` result, in table order."""
    return [F.col(f"_v_{c.name}").alias(c.name) for c in EVENT_COLUMNS]


def coerce_types(checked: DataFrame) -> DataFrame:
    """message_id, body, every events column in its declared type and the
    ``bad_type:<col>`` list, from ``conform_bodies`` output."""
    return checked.select("message_id", "body", *typed_columns(), "bad_types")


def validate_events(checked: DataFrame) -> DataFrame:
    """message_id, body, the full reason list and ``accepted``, from
    ``conform_bodies`` output."""
    return checked.select("message_id", "body", "reasons", (F.size("reasons") == 0).alias("accepted"))


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC calendar day of ``timestamp``."""
    return events.withColumn("event_date", clocks.utc_day(F.col("timestamp")))
