"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints at most ``max_bits`` apart differ by at most ``max_bits`` in
their distance to any third one. So each fingerprint's distances to a few dozen
fixed references, its pivots, are worked out first; a pair whose distances to
some pivot differ by more is discarded without being compared, and only the
survivors are verified bit by bit.

Pairs are looked for within groups only: cut into ``max_bits + spare`` blocks,
two such fingerprints agree in at least ``spare`` of them, so each is dealt to one
group for every choice of ``spare`` blocks, by the bits of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventline.llm.components import connected_components
from eventline.llm.tables import on_columns, read_text_table, small_batches, stored

BITS = 64
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(24)], dtype=np.uint64)


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint: bit i is set if it is set in over half of the XXH64
    hashes (seed 42) of the shingles, repeats included.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
    text with fewer words than a shingle is one shingle; without words, it is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=">u8", count=count)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 1 << 16):
        rows = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by its SimHash, ``fingerprint`` (long); a
    null text counts as empty."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "fingerprint")]
    rows = docs.select(*others, F.col(f"`{text}`").cast("binary").alias("fingerprint"))
    schema = rows.withColumn("fingerprint", F.lit(0).cast("long")).schema

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "fingerprint"):
                found = [simhash(t, shingle_words) for t in batch.column("fingerprint").to_pylist()]
                values = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
                at = batch.schema.get_field_index("fingerprint")
                yield batch.set_column(at, "fingerprint", values)

    return rows.mapInArrow(fingerprints, schema)


def near_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` at most ``max_bits`` apart.

    Links of one group are reduced to one for each fingerprint (to the smallest
    one that the group connects it to), so their number stays in proportion to
    the input, while everything that is connected stays so.
    """
    spare = _spare_blocks(fingerprints.count(), max_bits)
    schema = "node long, root long"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in _whole_groups(batches):
            nodes, roots = _linked(keys, values.view(np.uint64), max_bits)
            yield pa.record_batch([nodes.view(np.int64), roots.view(np.int64)], ["node", "root"])

    return (
        fingerprints.select("fingerprint", F.explode(_group_keys(max_bits, spare)).alias("key"))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link, schema)
        .distinct()
    )


def _spare_blocks(count: int, max_bits: int) -> int:
    """As many blocks as make the average group of unrelated fingerprints small."""
    spare = 1
    while count >> (BITS * spare // (max_bits + spare)) > 64 and spare < 4:
        spare += 1
    return spare


def _group_keys(max_bits: int, spare: int) -> Column:
    """A key for each choice of ``spare`` of the blocks: a hash of the choice and
    of the bits in its blocks."""
    edges = [BITS * i // (max_bits + spare) for i in range(max_bits + spare + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    chosen = [sum(choice) for choice in combinations(masks, spare)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in chosen]
    bits = F.col("fingerprint")
    return F.array(*[F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and fingerprints of rows sorted by key, cut only between keys."""
    keys, values = [], []
    for batch in batches:
        key, value = (batch.column(c).to_numpy() for c in ("key", "fingerprint"))
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        if cut or keys and keys[-1][-1] != key[-1]:
            yield np.concatenate([*keys, key[:cut]]), np.concatenate([*values, value[:cut]])
            keys, values = [], []
        keys.append(key[cut:])
        values.append(value[cut:])
    if keys:
        yield np.concatenate(keys), np.concatenate(values)


def _linked(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints with another one near them in their group, and the smallest
    fingerprint that links lead to.

    Rows are ordered by group and distance to the first pivot. Each is compared
    with the next one, then with the one after that, and so on while that distance
    differs by no more than ``max_bits``.
    """
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((values, table[:, 0], keys))
    keys, values, table = keys[order], values[order], table[order]
    first = table[:, 0]
    labels = np.arange(len(keys))
    pairs: list[np.ndarray] = []
    left, step = np.arange(len(keys)), 1
    while len(left):
        left = left[: np.searchsorted(left, len(keys) - step)]
        right = left + step
        inside = (keys[left] == keys[right]) & (first[right] - first[left] <= max_bits)
        left, right = left[inside], right[inside]
        a, b = left, right
        for some in (slice(1, 4), slice(4, None)):
            near = (np.abs(table[a, some] - table[b, some]) <= max_bits).all(axis=1)
            a, b = a[near], b[near]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        pairs.append(np.stack([a[near], b[near]]))
        if sum(p.shape[1] for p in pairs) > 1 << 20:
            labels, pairs = _joined(labels, np.concatenate(pairs, axis=1)), []
        step += 1
    if pairs:
        labels = _joined(labels, np.concatenate(pairs, axis=1))
    least = values.copy()
    np.minimum.at(least, labels, values)
    linked = np.bincount(labels, minlength=len(labels))[labels] > 1
    return values[linked], least[labels[linked]]


def _joined(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Component labels after adding ``pairs`` of positions."""
    while True:
        a, b = labels[pairs[0]], labels[pairs[1]]
        apart = a != b
        if not apart.any():
            return labels
        pairs = pairs[:, apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (shorter := labels[labels]).tolist() != labels.tolist():
            labels = shorter


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Each row's ``doc_id, text_hash, fingerprint`` (long), the component of
    fingerprints it belongs to, ``root`` (its smallest fingerprint), and
    ``component_id``, the smallest id in that component.

    Repeated rows stay. Null ids don't count as smallest; a component without any
    other id has the component id null. Empty texts have the fingerprint 0.
    """
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_hash"), F.col(f"`{text}`").alias("text")
    )
    prints = stored(with_fingerprints(rows, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    roots = connected_components(near_fingerprints(distinct, max_bits))
    known = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    members = known.select("fingerprint", "root").join(least, "root")
    return prints.join(members, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; all
    columns stay."""
    found = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits)
    chosen = (
        found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
        .select(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    # Repeated rows have both in common; one of them stays.
    keep = lambda rows: rows.join(chosen, same).dropDuplicates(["_id", "_hash"])
    return on_columns(docs, ["doc_id", "text"], keep)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their fingerprint as hexadecimal digits and the
    smallest document id that links of at most 4 differing bits lead to."""
    found = near_duplicates(read_text_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
