"""Plain-Python statements of the pipeline's rules, row by row, used only to
check the Spark jobs on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

COLUMNS = [
    ("id", "text", True, 36),
    ("anonymous_id", "text", True, 36),
    ("user_id", "int", False, None),
    ("context_app_version", "text", False, 8),
    ("context_device_ad_tracking_enabled", "bool", False, None),
    ("context_device_manufacturer", "text", False, 32),
    ("context_device_model", "text", False, 32),
    ("context_device_type", "text", True, 16),
    ("context_library_name", "text", False, 16),
    ("context_library_version", "text", False, 8),
    ("context_locale", "text", False, 5),
    ("context_network_wifi", "bool", False, None),
    ("context_os_name", "text", False, 32),
    ("context_network_carrier", "text", False, 16),
    ("context_timezone", "text", False, 16),
    ("context_traits_language", "text", False, 5),
    ("event", "text", True, 32),
    ("event_text", "text", True, 64),
    ("original_timestamp", "instant", False, None),
    ("timestamp", "wall", True, None),
    ("sent_at", "wall", True, None),
    ("received_at", "wall", True, None),
]
NAMES = [c[0] for c in COLUMNS]
REQUIRED = [c[0] for c in COLUMNS if c[2]]


def classify(body: str | None) -> str:
    if body is None:
        return "malformed"
    try:
        value = json.loads(body)
    except (ValueError, RecursionError):
        return "malformed"
    return "ok" if isinstance(value, dict) else "not_object"


def decode(body: str) -> dict:
    """Top-level key -> raw Python value, last repeated key winning."""
    return json.loads(body)


def as_text(value):
    """A decoded value as the text a column sees."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
        return "NaN" if math.isnan(value) else ("Infinity" if value > 0 else "-Infinity")
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


_TS = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\Z"
)


def parse_clock(value) -> dt.datetime | None:
    """UTC wall time of a clock value, or None."""
    if not isinstance(value, str):
        return None
    m = _TS.match(value)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
            int((frac or "").ljust(6, "0") or 0),
        )
    except ValueError:
        return None
    if off and off != "Z":
        digits = off.replace(":", "")
        hh, mm = int(digits[1:3]), int(digits[3:5])
        if hh > 23 or mm > 59:
            return None
        delta = dt.timedelta(hours=hh, minutes=mm)
        base = base - delta if digits[0] == "+" else base + delta
    return base


def convert(kind: str, value):
    """(converted value, ok) for one column value (already non-null)."""
    if kind == "text":
        return as_text(value), True
    if kind == "int":
        if isinstance(value, bool):
            return None, False
        if isinstance(value, int):
            text = str(value)
        elif isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
            text = value
        else:
            return None, False
        n = int(text)
        return (n, True) if -(2**31) <= n < 2**31 else (None, False)
    if kind == "bool":
        return (value, True) if isinstance(value, bool) else (None, False)
    parsed = parse_clock(value)
    return parsed, parsed is not None


def check(fields: dict) -> dict:
    """Per-object result: converted columns and the reason lists."""
    out, reasons, missing, bad, too_long = {}, [], [], [], []
    for name, kind, required, width in COLUMNS:
        value = fields.get(name)
        if value is None:
            out[name] = None
            if required:
                missing.append(f"missing:{name}")
                reasons.append(f"missing:{name}")
            continue
        converted, ok = convert(kind, value)
        out[name] = converted
        text = as_text(value)
        long_ = width is not None and len(text.encode("utf-8")) > width
        if long_:
            too_long.append(f"too_long:{name}")
        if not ok:
            bad.append(f"bad_type:{name}")
            reasons.append(f"bad_type:{name}")
        elif long_:
            reasons.append(f"too_long:{name}")
    return {"values": out, "reasons": reasons, "missing": missing, "bad": bad, "too_long": too_long}


def raw_elements(path: str, content: str) -> list[tuple]:
    """(position, body, status) of each element of a raw file."""
    if path.endswith(".jsonl"):
        rows = []
        for i, line in enumerate(content.split("\n")):
            line = line[:-1] if line.endswith("\r") else line
            if line.strip(" \t\r\n") == "":
                continue
            rows.append((i, line, classify(line)))
        return rows
    try:
        value = json.loads(content)
    except ValueError:
        value = None
        ok = False
    else:
        ok = isinstance(value, list)
    if not ok:
        return [(None, content, "malformed")]
    return [
        (i, json.dumps(v), "ok" if isinstance(v, dict) else "not_object") for i, v in enumerate(value)
    ]
