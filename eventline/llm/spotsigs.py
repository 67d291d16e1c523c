"""Document fingerprints from spot signatures.

Very common words (anchors) occur all over running text, and hardly in menus or
lists. Each anchor with the next content words after it is one signature; the set
of a document's signatures is its fingerprint. Two fingerprints are as alike as
their sets overlap (Jaccard).

Texts in other languages have anchors too, as every content word of a fixed hash
class is one. So a few words more or less change a few signatures in any text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.llm.tables import read_text_table

# Frequent function words of English, German, French and Spanish.
ANCHORS = frozenset(
    """
    a an and are as at be by for from has he in is it of on or that the this to was were what with
    das dem den der des die ein eine er es im ist mit nicht sich sie und von zu
    au ce dans des du elle en est et il la le les par pas pour que qui sur un une
    al como con de del el ella las los no para por se su una y
    """.split()
)
# One in so many different content words is an anchor as well.
_CONTENT_ANCHORS = 4
_WORDS = re.compile(r"\w+")
_ANCHOR_BIT = np.uint64(1 << 63)
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

_memo: dict[str, bytes] = {}
_MEMO_ENTRIES = 600_000


def _remember(part: str) -> bytes:
    """Hashes of the words in a part between white space; the top bit marks anchors."""
    hashes = []
    for word in _WORDS.findall(part.lower()):
        value = xxhash.xxh64_intdigest(word) >> 1
        hashes.append(value | 1 << 63 if word in ANCHORS else value)
    packed = np.array(hashes, dtype="<u8").tobytes()
    if len(part) <= 64:
        if len(_memo) >= _MEMO_ENTRIES:
            _memo.clear()
        _memo[part] = packed
    return packed


def signatures(text: str, chain: int = 2) -> np.ndarray:
    """The fingerprint: sorted distinct 32-bit hashes of an anchor and the ``chain``
    content words after it, or fewer at the end of the text.

    The first word counts as an anchor, so only a text without words has an empty
    fingerprint.
    """
    get = _memo.get
    packed = [_remember(p) if (known := get(p)) is None else known for p in text.split()]
    words = np.frombuffer(b"".join(packed), dtype="<u8")
    common = words >= _ANCHOR_BIT
    anchor = common | (words % np.uint64(_CONTENT_ANCHORS) == 0)
    anchor[:1] = True
    at, content = np.nonzero(anchor)[0], np.nonzero(~common)[0]
    following = np.concatenate([words[content], np.zeros(chain, dtype=np.uint64)])
    first = np.searchsorted(content, at, side="right")
    links = [words[at], *(following[first + i] for i in range(chain))]
    mixed = np.zeros(len(at), dtype=np.uint64)
    for i, link in enumerate(links):
        mixed = (mixed ^ link) * _MIX[i % 3]
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, 1 for two empty ones. A pair whose
    sizes alone keep it below ``at_least`` is not compared and gets 0."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < at_least * large or not small:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def as_text(fingerprint: np.ndarray) -> str:
    """Eight hexadecimal digits for each signature, in ascending order."""
    return fingerprint.astype(">u4").tobytes().hex()


_NO_ID = -(1 << 63)


def with_next_document(docs: DataFrame, rows_per_group: int = 1500) -> DataFrame:
    """Deal ``doc_id, text`` to groups of successive ids, in descending order, where
    each group ends with a copy of the document that follows it.

    Adds ``group`` and ``follows``, true for these copies; rows come sorted. The
    last document is followed by the first one. Null ids come after all others, and
    rows of one id are ordered by text. Texts are shuffled once.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"))
    groups = max(1, ids.count() // rows_per_group)
    shares = F.array(*[F.lit((i + 1) / groups) for i in range(groups)])
    # The quantiles are ids that exist, so each is the largest id of its group.
    ends = ids.agg(F.percentile_approx("id", shares, 10 * groups + 1000), F.max("id")).first()
    largest = np.unique([*(ends[0] or []), *([] if ends[1] is None else [ends[1]])])
    schema = "doc_id long, text string, group int, follows boolean"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            group = np.searchsorted(largest, own).astype(np.int32)
            yield _dealt(batch, group, False)
            first = np.nonzero(largest[group] == own)[0]
            if len(first):
                before = (group[first] + 1) % len(largest)
                yield _dealt(batch.take(pa.array(first)), before.astype(np.int32), True)

    def _dealt(batch: pa.RecordBatch, group: np.ndarray, follows: bool) -> pa.RecordBatch:
        flags = pa.array(np.full(batch.num_rows, follows))
        return pa.record_batch([*batch.columns, pa.array(group), flags], ["doc_id", "text", "group", "follows"])

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(deal, schema)
        .repartition("group")
        .sortWithinPartitions("group", "follows", F.desc_nulls_last("doc_id"), "text")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, whose last
    third is replaced by as much of the start of the next document; with the
    likeness of the document to its edited version and to the next document."""
    docs = read_text_table(spark, tables_dir, "documents")
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    names = [field.split()[0] for field in schema.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before: group, id, text, fingerprint
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("group", "doc_id", "text", "follows"))):
                group, doc_id, text, follows = row
                own = signatures(text)
                if last and last[0] == group:
                    rows.append(_compared(*last[1:], text, own))
                last = None if follows else (group, doc_id, text, own)
            columns = list(zip(*rows)) or [[] for _ in names]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return with_next_document(docs).mapInArrow(compare, schema)


def _compared(doc_id, text: str, own: np.ndarray, next_text: str, following: np.ndarray) -> tuple:
    third = len(text) // 3
    edited = text[: len(text) - third] + next_text[:third]
    changed = signatures(edited)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited.encode()).hexdigest(),
        as_text(own),
        as_text(changed),
        likeness(own, changed),
        likeness(own, following),
    )
