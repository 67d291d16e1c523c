"""Web archives (WARC 1.1): writing pages and reading them back.

An archive is a row of gzip members, one for each record, so it can be read from
front to back with the memory of one record. A page whose payload another record
has already is written as a *revisit* that names that record and leaves the
payload out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.llm.tables import read_text_table, small_batches, stored
from eventline.session import new_run_dir

_END = b"\r\n\r\n"
_ID = "urn:page:"
_PAGE_ID = re.compile(rf"<?{_ID}(-?\d+)>?")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 256 << 20


class Record(NamedTuple):
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def packed_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a page's response, or its revisit if ``refers_to`` is
    the page that has the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    content = block.encode() + _END + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(content),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(content)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value)]
    pack = zlib.compressobj(level=4, wbits=31)
    return pack.compress("\r\n".join(lines).encode() + _END + content + _END) + pack.flush()


def read_records(archive: BinaryIO, chunk_bytes: int = 1 << 18) -> Iterator[Record]:
    """The records of an archive in order. Raises ValueError where one is cut off,
    its length is wrong or a digest doesn't match."""
    data = archive.read(chunk_bytes)
    while data:
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else archive.read(chunk_bytes)
        yield _parsed(b"".join(parts))
        data = data or archive.read(chunk_bytes)


class _Headers(dict):
    """Header values by name, in either case."""

    def get(self, name: str, default: str | None = None) -> str | None:
        return super().get(name.lower(), default)


def _headers(lines: bytes) -> _Headers:
    """The headers after a first line; lines that begin with white space go on the one before."""
    whole = re.sub(r"\r?\n[ \t]+", " ", lines.decode(errors="replace"))
    pairs = (line.partition(":") for line in whole.splitlines()[1:])
    return _Headers({name.strip().lower(): value.strip() for name, colon, value in pairs if colon})


def _matches(stated: str | None, content: bytes) -> bool:
    """Whether a stated digest is right; digests of other kinds than SHA-1 count as right."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower() != "sha1":
        return True
    return value.upper() == digest(content) or value.lower() == hashlib.sha1(content).hexdigest()


def _parsed(record: bytes) -> Record:
    head, _, rest = record.partition(_END)
    headers = _headers(head)
    name, size = headers.get("WARC-Record-ID"), int(headers.get("Content-Length", "-1"))
    content = rest[: max(size, 0)]
    if len(content) != size or rest[size:] != _END:
        raise ValueError(f"wrong length of record {name}")
    http, payload = b"", content
    if headers.get("Content-Type", "").lower().startswith("application/http"):
        http, _, payload = content.partition(_END)
    http_headers = _headers(http)
    if not _matches(headers.get("WARC-Block-Digest"), content):
        raise ValueError(f"the block digest of record {name} doesn't match")
    # A revisit leaves its payload out, and of a payload sent in chunks, tools take the
    # digest before or after joining them.
    whole = headers.get("WARC-Type") != "revisit" and not http_headers.get("Transfer-Encoding")
    if whole and not _matches(headers.get("WARC-Payload-Digest"), payload):
        raise ValueError(f"the payload digest of record {name} doesn't match")
    return Record(headers, http_headers, payload)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload`` (binary; a null ``html`` is empty) and ``refers_to``:
    of pages with equal payloads of at least ``min_bytes``, the one with the largest
    id, for all others. Null ids count as smallest; repeated rows of the largest id
    all keep their payload."""
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    repeated = (
        rows.where(F.length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    other = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    return rows.join(repeated, "sha1", "left").select("page_id", "url", "payload", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``page_id, url, payload, refers_to`` as archives below ``folder``, an
    address that all executors can open, and return their paths (``path``).

    Each attempt of a task writes files of its own; only those of successful ones
    are in the result, so a repeated task adds no record twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        out, paths = None, []
        for whole in batches:
            for batch in small_batches(whole, "payload"):
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        paths.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                        out = files.open_output_stream(f"{base}/{paths[-1]}", compression=None)
                    out.write(packed_record(*row, date))
        if out is not None:
            out.close()
        yield pa.record_batch([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    return stored(pages.mapInArrow(write, "path string"), "warc")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives at ``path``: ``page_id, url, record_type,
    refers_to, payload_bytes, payload_digest, payload`` (null for a revisit), and
    ``record_id, refers_to_record`` as the archive has them.

    Archives of other tools are read as well. Their records have no ``page_id``; what a
    revisit doesn't state of its payload is null. Records of all types are returned."""
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary, record_id string, refers_to_record string"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    kinds += [pa.string(), pa.string()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[] for _ in names]
        return pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(name, compression=None) as archive:
                    for record in read_records(archive):
                        rows.append(_as_row(record))
                        size += len(record.payload)
                        if size > 4 << 20 or len(rows) == 5000:
                            yield as_batch(rows)
                            rows, size = [], 0
                yield as_batch(rows)

    count = max(1, archives.count())
    return archives.repartition(count).mapInArrow(read, schema)


def _page_id(record_id: str | None) -> int | None:
    found = _PAGE_ID.fullmatch(record_id or "")
    return int(found[1]) if found else None


def _as_row(record: Record) -> tuple:
    get = record.headers.get
    kind, stated = get("WARC-Type"), get("WARC-Payload-Digest")
    revisit = kind == "revisit"
    size = record.http_headers.get("Content-Length") if revisit else len(record.payload)
    return (
        _page_id(get("WARC-Record-ID")),
        get("WARC-Target-URI"),
        kind,
        _page_id(get("WARC-Refers-To")),
        None if size is None else int(size),
        (stated and stated.partition(":")[2]) if revisit else digest(record.payload),
        None if revisit else record.payload,
        get("WARC-Record-ID"),
        get("WARC-Refers-To"),
    )


def archived_pages(spark: SparkSession, tables_dir: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write all pages as archives in the shared folder and read these back: one
    record per page, without the payloads themselves."""
    pages = with_revisits(read_text_table(spark, tables_dir, "pages"))
    folder = new_run_dir(spark, "warc")
    return read_archives(write_archives(pages, folder, date)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
