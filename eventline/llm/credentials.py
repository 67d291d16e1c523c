"""Finding secrets in text, also below layers of encoding.

Every text is scanned as it stands. Then a worklist unwraps what it holds in URL
escapes, Unicode escapes, base64 (also in lines) and gzip or zlib data; each layer
found is scanned and unwrapped in turn, until nothing new appears. A layer whose
text was seen before is not taken up again, so the loop ends. Large compressed data
is read in pieces, so that it can't fill a task's memory. Finds keep their place: each
character of a layer knows which characters of the document it stands for.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from eventline.llm.tables import read_text_table, small_batches

# Kinds in their order, with the pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = list(PATTERNS)
# One of these is in every "assign" match, in lower case.
_ASSIGN_HINTS = ("passw", "secret", "token", "api")

_URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# Base64 in lines: all go to their ends, and all but the first start at their beginnings.
_WRAPPED = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t>]*[A-Za-z0-9+/_-]+)+={0,2}"
    r"(?![A-Za-z0-9+/_=-]|[ \t]+\S)"
)
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# ASCII in UTF-16.
_WIDE = re.compile(rb"(?:[\x01-\x7f]\x00){6,}")
_PACKED = (b"\x1f\x8b", b"\x78")

# Decoded data is scanned in pieces of this size. They overlap, and begin before any
# encoded block that the piece before may have cut.
PIECE_BYTES = 16 << 20
_OVERLAP_BYTES = 4096
_BLOCK_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-%\\> \t\r\n\0"

SECRETS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("depth", T.IntegerType()),
        ]
    )
)


class Secret(NamedTuple):
    """A find from ``start`` to ``end`` (exclusive, in characters of the document);
    ``depth`` counts the encodings around it."""

    kind: str
    start: int
    end: int
    depth: int


class _Layer(NamedTuple):
    text: str
    depth: int
    places: list[tuple[int, int]] | None = None  # what each character stands for; None: itself
    block: tuple[int, int] | None = None  # what all characters stand for together

    def place(self, start: int, end: int) -> tuple[int, int]:
        if self.block:
            return self.block
        if self.places is None:
            return start, end
        return self.places[start][0], self.places[end - 1][1]


def find_secrets(text: str) -> list[Secret]:
    """All secrets by start, then kind; one place has each kind once, at its least
    depth."""
    found: dict[tuple[int, int, str], int] = {}
    seen: dict[tuple, int] = {}
    work = [iter([_Layer(text, 0)])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if layer.depth:
            digest = hashlib.sha1(layer.text.encode("utf-8", "surrogatepass")).digest()
            key = (digest, layer.place(0, 1))
            if seen.get(key, layer.depth + 1) <= layer.depth:
                continue
            seen[key] = layer.depth
        for kind, start, end in _scan(layer.text):
            place = (*layer.place(start, end), kind)
            found[place] = min(layer.depth, found.get(place, layer.depth))
        work.append(_unwrap(layer))
    order = sorted(found.items(), key=lambda x: (x[0][0], KINDS.index(x[0][2]), x[0][1]))
    return [Secret(kind, start, end, depth) for (start, end, kind), depth in order]


def _scan(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign":
            lower = text.lower()
            if not any(hint in lower for hint in _ASSIGN_HINTS):
                continue
        elif kind == "access" and "AKIA" not in text:
            continue
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield kind, match.start(), match.end()


def _unwrap(layer: _Layer) -> Iterator[_Layer]:
    """The texts that ``layer`` holds in some encoding."""
    if "%" in layer.text:
        yield from _unescaped(layer, _URL_ESCAPES, 3, "utf-8", lambda s: bytes.fromhex(s.replace("%", "")))
    if "\\u" in layer.text:
        decode = lambda s: bytes.fromhex(s.replace("\\u", ""))
        yield from _unescaped(layer, _UNICODE_ESCAPES, 3, "utf-16-be", decode)
    for start, end, data in _base64_blocks(layer.text):
        for piece in _pieces(_unpacked(data)):
            yield _Layer(_as_text(piece), layer.depth + 1, block=layer.place(start, end))


def _unescaped(layer: _Layer, pattern: re.Pattern, per_byte: int, encoding: str, decode) -> Iterator[_Layer]:
    """The whole layer with its escapes replaced, if there are any. Bytes that don't
    decode become a character each, so that they hide nothing beside them.
    ``per_byte``: characters that an escape has for each byte."""
    parts, places, last = [], [], 0
    errors = "surrogateescape" if encoding == "utf-8" else "surrogatepass"
    for match in pattern.finditer(layer.text):
        plain = decode(match[0]).decode(encoding, errors)
        parts += [layer.text[last : match.start()], plain]
        last, before = match.end(), last
        if layer.block:
            continue
        places += [layer.place(i, i + 1) for i in range(before, match.start())]
        at = match.start()
        for char in plain:
            size = per_byte * len(char.encode(encoding, errors))
            places.append(layer.place(at, at + size))
            at += size
    if parts:
        if not layer.block:
            places += [layer.place(i, i + 1) for i in range(last, len(layer.text))]
        yield _Layer("".join(parts) + layer.text[last:], layer.depth + 1, places, layer.block)


def _base64_blocks(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and content of all base64 in ``text``. Successive lines are one
    block if they make sense together, else each is its own."""
    single = [match.span() for match in _BASE64.finditer(text)]
    done = 0
    for run in _WRAPPED.finditer(text) if single else ():
        lines = [match.span() for match in _LINE.finditer(text, *run.span())]
        sizes = [end - start for start, end in lines]
        first = 0
        while first < len(lines) - 1:
            # The first line may share its place with other text, the last one be short.
            width = sizes[first] if first else max(sizes[:2])
            full = first + 1
            while full < len(lines) and sizes[full] == width:
                full += 1
            short = full < len(lines) and sizes[full] < width
            for last in (full + 1, full) if short else (full,):
                data = _decoded("".join(text[a:b] for a, b in lines[first:last])) if last - first > 1 else None
                if data and _makes_sense(data):
                    start, end = lines[first][0], lines[last - 1][1]
                    yield from _single_blocks(text, single, done, start)
                    yield start, end, data
                    first, done = last, end
                    break
            else:
                first = full if first else 1
    yield from _single_blocks(text, single, done, len(text))


def _single_blocks(text: str, spans: list[tuple[int, int]], after: int, before: int) -> Iterator[tuple[int, int, bytes]]:
    for start, end in spans[bisect_left(spans, (after, 0)) : bisect_left(spans, (before, 0))]:
        data = _decoded(text[start:end])
        if data:
            yield start, end, data


def _decoded(token: str) -> bytes | None:
    token = token.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(token + "=" * (-len(token) % 4))
    except binascii.Error:
        return None


def _makes_sense(data: bytes) -> bool:
    """Whether this is compressed data or text."""
    if data.startswith(_PACKED):
        try:
            zlib.decompressobj(wbits=47).decompress(data, 1 << 16)
            return True
        except zlib.error:
            pass
    try:
        data.decode()
        return True
    except UnicodeDecodeError:
        return False


def _unpacked(data: bytes) -> Iterator[bytes]:
    """``data`` in parts, decompressed as often as it is compressed. Data that
    unpacks to itself is unpacked once."""
    parts, seen = iter([data]), set()
    while True:
        head = next(parts, b"")
        parts = chain([head], parts)
        digest = hashlib.sha1(head).digest()
        if not head.startswith(_PACKED) or digest in seen:
            return parts
        seen.add(digest)
        parts = _decompressed(parts)


def _decompressed(parts: Iterator[bytes], size: int = 1 << 20) -> Iterator[bytes]:
    """All gzip or zlib members in a row; what follows them, or is damaged, as it is."""
    unpack = zlib.decompressobj(wbits=47)
    for part in parts:
        more = True
        while part or more:
            if unpack.eof:
                unpack = zlib.decompressobj(wbits=47)
            try:
                plain = unpack.decompress(part, size)
            except zlib.error:
                yield part
                yield from parts
                return
            if plain:
                yield plain
            part = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
            more = len(plain) == size and not unpack.eof


def _pieces(parts: Iterator[bytes]) -> Iterator[bytes]:
    held = bytearray()
    for part in parts:
        held += part
        while len(held) > PIECE_BYTES:
            piece = bytes(held[:PIECE_BYTES])
            yield piece
            # A block that fills half of the piece is cut all the same.
            del held[: max(PIECE_BYTES // 2, len(piece.rstrip(_BLOCK_BYTES)) - _OVERLAP_BYTES)]
    if held:
        yield bytes(held)


def _as_text(data: bytes) -> str:
    """ASCII stays what it is, also in UTF-16 or among other bytes."""
    if b"\0" in data:
        data = _WIDE.sub(lambda match: match[0][::2], data)
    return data.decode("utf-8", "replace")


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``secrets``, an array of ``kind, start,
    end, depth``; a null text has none. An older ``secrets`` column is replaced."""
    kept = docs.drop("secrets") if text != "secrets" else docs
    fields = [field for field in kept.schema if field.name != text]
    schema = T.StructType([*fields, T.StructField("secrets", SECRETS)])
    arrow = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())])
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, text):
                found = [
                    [secret._asdict() for secret in find_secrets(t or "")]
                    for t in batch.column(text).to_pylist()
                ]
                at = batch.schema.get_field_index(text)
                yield batch.remove_column(at).append_column("secrets", pa.array(found, arrow))

    return kept.mapInArrow(scan, schema)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; secrets that
    overlap become one. Null texts stay null."""

    def masked(value: str | None) -> str | None:
        if not value:
            return value
        parts, last = [], 0
        for secret in find_secrets(value):
            if secret.start >= last:
                parts += [value[last : secret.start], mask]
            last = max(last, secret.end)
        return "".join(parts) + value[last:]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, text):
                values = pa.array(map(masked, batch.column(text).to_pylist()), pa.string())
                yield batch.set_column(batch.schema.get_field_index(text), text, values)

    return docs.mapInArrow(replace, docs.schema)


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without secrets in ``text``, and with ``n_chars`` as it is then."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _listed(secrets: Column) -> Column:
    each = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(secrets, each), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind stand in plain sight, the SHA-256
    of their list ``kind:start:end``, and ``spans``, that list with those found
    below encodings."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return with_secrets(docs).select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
