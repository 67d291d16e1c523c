"""Linking documents by the Jaccard similarity of their word shingles, exactly.

Two documents that are alike enough share one of their rarest shingles: with at least
85% in common, the first 15% of each, plus one, in one order of all shingles can't be
disjoint. Most documents have no such partner and need no further look. The others are
compared by groups:

- Similar documents form groups around a leader. A matrix tells for each rare shingle
  which groups have it, and with which sizes of documents.
- A document looks up its own rare shingles. For each group found, the number of its
  shingles that the group's union holds bounds the overlap with any member.
- Only where that bound is high enough is the group opened and the document compared with
  each member.

Documents of one group are linked through the leader, so copies of one text are not
compared with each other, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventline.llm.components import connected_components
from eventline.llm.tables import read_text_table, small_batches, stored
from eventline.operators.staging import broadcast_if_small

# Shingles are counted by 22 bits of their hash. Counts set the order of shingles and
# choose leaders, so they matter for speed only.
BUCKET_BITS = 22
BLOCK = 1 << 16
GROUP_KEYS = 3
# Shingles of a group that are held together; a larger group has several parts.
PART_SHINGLES = 32_768
NO_ID = (1 << 63) - 1
ODD_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class WordHashes(dict):
    """Hashes of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * ODD_FACTORS[0]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes | None, shingle_words: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of the distinct shingles, in ascending order.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; one without words has none."""
    words = (text or b"").lower().split()
    if len(words) < shingle_words:
        found = [xxhash.xxh64_intdigest(b" ".join(words), 1)] if words else []
        return np.array(found, dtype=np.uint64)
    numbers = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    count = len(words) - shingle_words + 1
    shingles = numbers[:count]
    for i in range(1, shingle_words):
        shingles = _mixed(shingles) + numbers[i : i + count]
    return np.unique(_mixed(shingles))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def shingle_counts(rows: DataFrame, shingle_words: int) -> np.ndarray:
    """In how many documents the shingles of each bucket occur: 2^22 numbers, whatever the
    size of the table. Tasks send theirs in compressed blocks, which are summed by block."""

    def packed(block: int, counts: np.ndarray) -> pa.RecordBatch:
        data = pa.compress(counts.astype(np.uint64).tobytes(), "zstd", asbytes=True)
        return pa.record_batch([pa.array([block], pa.int32()), pa.array([data])], ["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(1 << BUCKET_BITS, dtype=np.uint32)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                sets = [shingle_set(text, shingle_words, hashes) for text in batch.column("text").to_pylist()]
                found, times = np.unique(_bucket(np.concatenate(sets)), return_counts=True)
                total[found] += times.astype(np.uint32)
        for block, counts in enumerate(total.reshape(-1, BLOCK)):
            if counts.any():
                yield packed(block, counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(*(batch.column(name).to_pylist() for name in ("block", "counts"))):
                counts = np.frombuffer(pa.decompress(data, BLOCK * 8, "zstd"), dtype=np.uint64)
                sums[block] = sums[block] + counts if block in sums else counts
        for block, counts in sums.items():
            yield packed(block, counts)

    schema = "block int, counts binary"
    counts = np.zeros((1 << BUCKET_BITS) // BLOCK * BLOCK, dtype=np.uint64).reshape(-1, BLOCK)
    for block, data in rows.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        counts[block] = np.frombuffer(pa.decompress(bytes(data), BLOCK * 8, "zstd"), dtype=np.uint64)
    return np.minimum(counts.ravel(), 0xFFFFFFFF).astype(np.uint32)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.uint64).view(np.int64)))


def _summaries(rows: DataFrame, shingle_words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """For each document its set's size and digest, its rarest shingles, keys that similar
    documents are likely to share, and the share of shingles that hardly any other has."""
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def summarize(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        if not size:
            return 0, None, shingles, shingles, 0.0
        frequency = shared.value[_bucket(shingles)].astype(np.int64)
        order = np.lexsort((shingles, frequency))
        rarest = shingles[order[: size + (-percent * size // 100) + 1]]
        usual = frequency * 2 >= frequency[order[size // 2]]
        keys = np.array([_mixed(shingles[usual] * factor).min() for factor in ODD_FACTORS[:GROUP_KEYS]])
        return size, xxhash.xxh3_128_digest(shingles.tobytes()), rarest, keys, 1 - usual.mean()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for batch in small_batches(whole, "text"):
                texts = batch.column("text").to_pylist()
                size, digest, rarest, keys, odd = zip(*(summarize(shingle_set(t, shingle_words, hashes)) for t in texts))
                columns = [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(size, pa.int64()),
                    pa.array(digest, pa.binary()),
                    _lists(list(rarest)),
                    _lists(list(keys)),
                    pa.array(odd, pa.float64()),
                ]
                yield pa.record_batch(columns, ["doc_id", "text_hash", "size", "digest", "rarest", "keys", "odd"])

    schema = (
        "doc_id long, text_hash long, size long, digest binary, rarest array<long>, keys array<long>, odd double"
    )
    return rows.mapInArrow(describe, schema)


def _sets(rows: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node, shingles`` of the given nodes, computed again from their texts."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for batch in small_batches(whole, "text"):
                sets = [shingle_set(text, shingle_words, hashes) for text in batch.column("text").to_pylist()]
                yield pa.record_batch([batch.column("node"), _lists(sets)], ["node", "shingles"])

    wanted = broadcast_if_small(nodes.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "node"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    sets = stored(
        rows.join(wanted, same).select("node", "text").mapInArrow(shingles, "node long, shingles array<long>"), "sets"
    )
    # A repeated row has both in common, so its set comes twice; one is enough.
    return sets if sets.count() <= nodes.count() else stored(sets.dropDuplicates(["node"]), "sets")


def _could_link(size: Column, least: Column, greatest: Column, percent: int) -> Column:
    """Whether a set of ``size`` can be similar to one with a size in between."""
    return (greatest * 100 >= size * percent) & (least * percent <= size * 100)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The stored ``pairs`` (a, b) with 100 * intersection >= percent * union."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - common
    return pairs.join(first, "a").join(second, "b").where(common * 100 >= union * percent).select("a", "b")


def _leader_links(nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links of nodes to a leader: of the documents with one key, that with the fewest
    shingles of its own. Most keys must lead there; other links are found by the matrix."""
    keyed = nodes.select(F.explode("keys").alias("key"), "node", "size", "odd")
    leaders = (
        keyed.groupBy("key")
        .agg(F.min(F.struct("odd", "node", "size")).alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
    )
    pairs = keyed.join(leaders, "key").where(
        (F.col("node") != F.col("leader.node"))
        & _could_link(F.col("size"), F.col("leader.size"), F.col("leader.size"), percent)
    )
    agreed = pairs.groupBy(F.col("node").alias("a"), "leader").count().where(F.col("count") * 2 > GROUP_KEYS)
    best = stored(agreed.select("a", F.col("leader.node").alias("b")), "leaders")
    return _linked(best, sets_of(best.select(F.explode(F.array("a", "b")).alias("node"))), percent)


def _group_links(
    shared: DataFrame, sets_of: Callable[[DataFrame], DataFrame], groups: DataFrame, percent: int
) -> DataFrame:
    """Links between documents of different groups, found through the matrix."""
    sizes = groups.join(shared.select("node", "size").distinct(), "node")
    weights = sizes.groupBy("group").agg(F.sum("size").alias("weight"))
    parts = F.ceil(F.col("weight") / PART_SHINGLES)
    members = stored(
        sizes.join(weights, "group").select(
            "node", "group", "weight", F.pmod(F.xxhash64("node"), parts).alias("part")
        ),
        "groups",
    )
    rows = shared.join(members, "node")
    matrix = rows.groupBy("token", F.col("group").alias("other"), F.col("part").alias("other_part")).agg(
        F.min("size").alias("least"),
        F.max("size").alias("greatest"),
        F.max("rest").alias("other_rest"),
        F.first("weight").alias("other_weight"),
    )
    # Of two groups, the documents of the smaller one look into the larger one.
    smaller = F.struct("weight", "group") < F.struct(F.col("other_weight"), F.col("other"))
    # All common shingles come at or after the first one, in both sets.
    enough = F.least("rest", "other_rest") * (100 + percent) >= (F.col("size") + F.col("least")) * percent
    found = stored(
        rows.join(matrix, "token")
        .where(smaller & enough & _could_link(F.col("size"), F.col("least"), F.col("greatest"), percent))
        .select("node", "other", "other_part")
        .distinct(),
        "found-groups",
    )
    place = ["other", "other_part"]
    inside = members.select("node", F.col("group").alias("other"), F.col("part").alias("other_part"))
    looked_at = stored(inside.join(found.select(*place).distinct(), place), "found-members")
    sets = sets_of(looked_at.select("node").union(found.select("node")))
    unions = (
        looked_at.join(sets, "node")
        .groupBy(*place)
        .agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("union"))
    )
    overlap = F.size(F.array_intersect("shingles", "union"))
    opened = (
        found.join(sets, "node").join(unions, place).where(overlap * 100 >= F.size("shingles") * percent)
    ).select(F.col("node").alias("a"), *place)
    pairs = opened.join(looked_at.withColumnRenamed("node", "b"), place).select("a", "b")
    return _linked(stored(pairs, "opened"), sets, percent)


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links
    lead to, where two documents link if their sets of distinct shingles have at least
    ``percent`` % of their union in common.

    Texts without words, null ones included, have no shingles and no links. Repeated rows
    stay. Null ids never count as smallest; a component without any other id has the id
    null. Ids should be unique: of several texts with one id, links may be found for only
    one. Skewed joins (many copies around one leader) are left to adaptive execution.
    """
    rows = docs.select(
        F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
        F.xxhash64(f"`{text}`").alias("text_hash"),
        F.col(f"`{text}`").cast("binary").alias("text"),
    )
    counts = shingle_counts(rows, shingle_words)
    known = stored(_summaries(rows, shingle_words, percent, counts), "shingles")

    # Equal sets are one node, named by its smallest id; those without an id get numbers
    # above all others.
    unnamed = F.lit(NO_ID) - F.pmod(F.xxhash64("digest"), F.lit(1 << 40))
    named = known.where("size > 0").withColumn("node", F.coalesce("doc_id", unnamed))

    def distinct_sets(*columns: str) -> DataFrame:
        row = F.min(F.struct("node", "text_hash", "doc_id", "size", *columns)).alias("row")
        return named.groupBy("digest").agg(row).select("digest", "row.*")

    nodes = stored(distinct_sets("odd", "keys"), "nodes")
    tokens = distinct_sets("rarest").select("node", "size", F.posexplode("rarest").alias("rank", "token"))
    several = tokens.groupBy("token").count().where("count > 1").select("token")
    rare = tokens.select("token", "node", "size", (F.col("size") - F.col("rank")).alias("rest"))
    shared = stored(rare.join(several, "token"), "shared-shingles")
    partners = nodes.join(shared.select("node").distinct(), "node", "left_semi")

    def sets_of(some: DataFrame) -> DataFrame:
        return _sets(rows, nodes.join(some.distinct(), "node", "left_semi"), shingle_words)

    near_leader = stored(_leader_links(partners, sets_of, percent), "leader-links")
    led = near_leader.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("leader"))
    groups = partners.join(led, "node", "left").select("node", F.coalesce("leader", "node").alias("group"))
    links = near_leader.union(_group_links(shared, sets_of, groups, percent))

    roots = connected_components(links)
    components = nodes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id"))
    found = F.when(F.col("component_id") <= NO_ID - (1 << 40), F.col("component_id"))
    return known.join(components, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, found).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the component that shingles of four words give them."""
    return similar_documents(read_text_table(spark, tables_dir, "documents"))
