"""Turning raw elements or queue messages into typed table rows and rejects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from eventline.functions import jsontext
from eventline.operators import conform
from eventline.schema import EVENT_COLUMN_NAMES


def checked_elements(elements: DataFrame, aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Every element with ``reasons`` (empty when accepted) and, for objects,
    the converted events columns. Non-objects carry their status as the only
    reason. ``aliases`` names further keys that may hold a column's value."""
    checked = conform.conform_bodies(elements, aliases)
    return checked.select(
        "source_file",
        "body",
        F.when(F.col("status") == jsontext.OK, F.col("reasons"))
        .otherwise(F.array(F.col("status")))
        .alias("reasons"),
        *conform.typed_columns(),
    )


def accepted_rows(checked: DataFrame) -> DataFrame:
    """The typed events columns, ``event_date`` and ``source_file`` of accepted elements."""
    return conform.with_event_date(
        checked.where(F.size("reasons") == 0).select(*EVENT_COLUMN_NAMES, "source_file")
    ).select(*EVENT_COLUMN_NAMES, "event_date", "source_file")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """body, reasons, source_file and, if there is one, message_id of rejected elements."""
    names = [c for c in ("body", "reasons", "source_file", "message_id") if c in checked.columns]
    return checked.where(F.size("reasons") > 0).select(*names)
