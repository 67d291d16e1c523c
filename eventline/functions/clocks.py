"""Clock parsing and rendering as built-in column expressions.

Zone-less values are moved through microsecond arithmetic against the epoch
and rendered through zone-free casts, so results do not depend on the session
time zone; only parsing zone-less text relies on the UTC session zone that
every job sets.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The wire shape of a clock: a calendar date, then optionally a space or "T", a
# time with up to six fractional digits and an offset (Z, +HHMM or +HH:MM).
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
)

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_to_instant(ts_ntz: Column) -> Column:
    """Read a zone-less UTC wall time as an instant (TIMESTAMP)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ts_ntz))


def instant_to_wall(ts: Column) -> Column:
    """The UTC wall time (TIMESTAMP_NTZ) of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def parse_instant(text: Column) -> Column:
    """Parse clock text to an instant (TIMESTAMP), or null.

    The shape test comes first because Spark's own timestamp cast is lenient
    (it takes a bare year, a bare time or one-digit fields); the cast then
    checks the calendar and applies the offset. Zone-less text is UTC: every
    job runs with a UTC session zone, which the cast binds when the plan is
    built.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_wall(text: Column) -> Column:
    """Parse clock text to its UTC wall time (TIMESTAMP_NTZ), or null."""
    return instant_to_wall(parse_instant(text))


def format_wall(ts_ntz: Column) -> Column:
    """Render a zone-less time as ``yyyy-MM-dd HH:mm:ss.ffffff``.

    Casting a zone-less time to text involves no zone; the cast drops trailing
    fractional zeros, which are padded back to six digits.
    """
    text = ts_ntz.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def localize(ts: Column, zone: Column) -> Column:
    """Render an instant as local wall time in ``zone`` followed by the offset
    in force at that instant, e.g. ``2026-03-29 03:00:00.000000+0200``."""
    utc_wall = instant_to_wall(ts)
    local = F.convert_timezone(F.lit("UTC"), zone, utc_wall)
    offset_minutes = F.timestamp_diff("MINUTE", utc_wall, local)
    magnitude = F.abs(offset_minutes)
    return F.concat(
        format_wall(local),
        F.when(offset_minutes < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.floor(magnitude / 60).cast("string"), 2, "0"),
        F.lpad((magnitude % 60).cast("string"), 2, "0"),
    )


def shift(ts: Column, micros: Column) -> Column:
    """Move a time back by a per-row number of microseconds."""
    return F.timestamp_add("MICROSECOND", -micros, ts)


def utc_day(ts_ntz: Column) -> Column:
    """The calendar day of a zone-less UTC time."""
    return F.to_date(ts_ntz)


def format_day(day: Column) -> Column:
    """``yyyy-MM-dd`` text of a date (a date's text involves no zone)."""
    return day.cast("string")


def truncate_to_hour(ts_ntz: Column) -> Column:
    """A zone-less time truncated to its hour, staying zone-less."""
    hours = F.floor(F.timestamp_diff("MINUTE", _epoch(), ts_ntz) / 60)
    return F.timestamp_add("HOUR", hours, _epoch())
