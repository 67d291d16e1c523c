"""JSON message handling as built-in column expressions.

Spark's JSON reader is lenient: it ignores text after the first value and, by
default, accepts single quotes. A body is therefore parsed inside a wrapper
array, ``[<body>,<marker>]``: the wrapper only parses when the body is complete
JSON, and it holds exactly two elements only when the body is exactly one
value. A comma-separated pair of values gives three elements and text after a
closed value breaks the wrapper. A body can close the wrapper itself, as the second
half of a damaged array does, but then the last element is its own. So the marker is
looked for, and where a body has a closing bracket, a second parse with another marker
must find that one: no body ends in both.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

OK = "ok"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"

# Strict JSON: no single quotes, no comments, no unquoted names, no leading
# zeros, no control characters inside strings. NaN and +/-Infinity stay allowed.
# Numbers may be of any length.
STRICT_JSON = {"allowSingleQuotes": "false", "maxNumLen": str(2**31 - 1)}

# Key of the marker objects, and the markers of the first and the second parse.
END_KEY = "end of body"
_FIRST, _SECOND = "first", "second"

_JSON_SPACE = " \t\n\r"


def _lead_char(body: Column) -> Column:
    return F.substring(F.ltrim(body, F.lit(_JSON_SPACE)), 1, 1)


def wrapped(body: Column, marker: str = _FIRST) -> Column:
    """``[body, marker]``, where the marker is an object with the key ``END_KEY``."""
    return F.concat(F.lit("["), body, F.lit(f',{{"{END_KEY}":"{marker}"}}]'))


# A reader turns 1.10 into 1.1 and a nested NaN into "NaN". So numbers that it would
# change are parsed as strings between two marks, and lose quotes and marks afterwards. A
# mark is a sequence of characters that Unicode keeps out of all exchanged text.
_MARK = "\ufdd0\ufdef\ufdd1"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"NaN|-?Infinity|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER = (
    rf'\G((?:[^"\-0-9NI]++|{_STRING}|-(?![0-9I])|N(?!aN)|I(?!nfinity))*+)'
    rf"({_NUMBER})(?=[ \t\n\r]*+[,}}\]])"
)
# After a key, a bracket or a comma: a number with a fraction or exponent, or -0. The
# pattern starts with one set of characters, which is what makes it fast on long bodies.
_FRACTION = r'["\[,](?:(?<=")[ \t\n\r]*+:|(?<=[\[,]))[ \t\n\r]*+-?(?:[0-9]++[.eE]|(?<=-)0)'


def _inexact(body: Column) -> Column:
    """Whether ``body`` may have a number that a JSON reader would write in another way."""
    return body.contains("NaN") | body.contains("Infinity") | body.rlike(_FRACTION)


def mark_numbers(body: Column) -> Column:
    """``body`` with its numbers as marked strings, where it has any that a JSON
    reader would write in another way. What is not valid JSON doesn't become so."""
    marked = F.regexp_replace(body, _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"')
    return F.when(_inexact(body), marked).otherwise(body)


def unmark_numbers(value: Column) -> Column:
    """Text parsed from ``mark_numbers`` with its numbers as they were sent."""
    return F.when(value.contains(_MARK), F.regexp_replace(value, f'"?{_MARK}"?', "")).otherwise(value)


def object_parse(body: Column) -> Column:
    """``array<map<string,string>>`` of the wrapped body, its numbers marked; for one
    valid JSON object the first element is its key/value map."""
    return F.from_json(wrapped(mark_numbers(body)), "array<map<string,string>>", STRICT_JSON)


def value_parse(body: Column, marker: str = _FIRST) -> Column:
    """``array<string>`` of ``[body, marker]``, only for bodies that do not start
    with ``{``."""
    text = F.concat(F.lit("["), body, F.lit(f',"{marker}"]'))
    return F.when(_lead_char(body) != "{", F.from_json(text, "array<string>", STRICT_JSON))


def _bad_number(body: Column) -> Column:
    """Whether a name for infinity that JSON readers take besides Infinity and
    -Infinity stands outside strings."""
    outside = F.regexp_replace(body, _STRING, '""')
    suspect = body.contains("INF") | body.contains("+Infinity")
    return F.when(suspect, outside.rlike(r"INF|\+Infinity")).otherwise(F.lit(False))


def ends_with(parsed: Column, marker: str) -> Column:
    """Whether a parse gave one value and then ``marker``."""
    return (F.size(parsed) == 2) & F.coalesce(parsed[1] == marker, F.lit(False))


def classify(body: Column, parsed_object: Column | None = None, parsed_value: Column | None = None) -> Column:
    """``ok`` for one JSON object, ``not_object`` for any other single JSON
    value, ``malformed`` for everything else (including empty text).

    ``parsed_object`` and ``parsed_value`` may be passed in as already computed:
    ``value_parse``, and ``object_parse`` or another parse of ``wrapped(body)`` into
    an array whose elements have ``END_KEY``."""
    parsed = parsed_object if parsed_object is not None else object_parse(body)
    other = parsed_value if parsed_value is not None else value_parse(body)
    can_close = body.contains("]")
    again = F.from_json(wrapped(body, _SECOND), f"array<struct<`{END_KEY}`:string>>", STRICT_JSON)
    one_object = (
        (F.size(parsed) == 2)
        & F.coalesce(parsed[1][END_KEY] == _FIRST, F.lit(False))
        & F.when(can_close, F.coalesce(again[1][END_KEY] == _SECOND, F.lit(False))).otherwise(F.lit(True))
    )
    one_value = ends_with(other, _FIRST) & F.when(
        can_close, ends_with(value_parse(body, _SECOND), _SECOND)
    ).otherwise(F.lit(True))
    return (
        F.when(_bad_number(body), F.lit(MALFORMED))
        .when(_lead_char(body) == "{", F.when(one_object, F.lit(OK)).otherwise(F.lit(MALFORMED)))
        .when(one_value, F.lit(NOT_OBJECT))
        .otherwise(F.lit(MALFORMED))
    )


def fields_map(parsed_object: Column) -> Column:
    """The top-level key/value map of an object parse (null for non-objects).

    String values are unescaped, other values are their JSON text, JSON null is
    null, and a repeated key keeps its last value.
    """
    first = F.when(F.size(parsed_object) == 2, parsed_object[0])
    exact = F.transform_values(first, lambda _k, v: unmark_numbers(v))
    marked = F.array_join(F.map_values(first), "").contains(_MARK)
    return F.when(marked, exact).otherwise(first)
