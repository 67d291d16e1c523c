"""Approximate nearest neighbours: one graph per shard, shard results merged.

Equal vectors are indexed once, with the smallest ids that have them: a node whose
neighbours all equal it leads a search nowhere. Distinct vectors are dealt to
shards of a fixed size by a hash. Each shard becomes one row with its graph (see
``hnsw``) as flat arrays, written to the shared folder. A stated set of queries is
then searched in every shard, in blocks, and the best of all shards are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventline.llm.hnsw import Hnsw
from eventline.llm.tables import read_text_table, stored

_INDEX = "shard long, dim int, ids array<array<long>>, vectors binary, sizes array<int>, layers binary"
_HITS = "query_id long, query_vector long, vec_id long, score double"


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Distinct ``vec_id, vector`` (array of double) without ids or vectors that
    are null, and without vectors that are zero, empty or hold a null, NaN or
    infinite component."""
    numbers = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), numbers.alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .distinct()
    )


def build_index(vectors: DataFrame, top: int, shard_rows: int = 8192) -> DataFrame:
    """One row per shard with the graph of its vectors, as a stored table.

    For equal vectors the ``top`` + 1 smallest ids are kept: no query can return
    more of them, its own id left out.
    """
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(
        vectors.withColumn("n", F.row_number().over(smallest))
        .where(F.col("n") <= top + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "neighbours",
    )
    shards = max(1, -(-distinct.count() // shard_rows))

    def build(shard: pa.Table) -> pa.Table:
        dim = shard["dim"][0].as_py()
        values = shard["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        order = np.lexsort(values.T)  # the same graph again if the task runs again
        order = order[np.random.default_rng(dim).permutation(len(order))]
        index = Hnsw.build(values[order])
        row = {
            "shard": shard["shard"][0].as_py(),
            "dim": dim,
            "ids": shard["ids"].take(pa.array(order)).to_pylist(),
            "vectors": values[order].tobytes(),
            "sizes": [n for layer in index.layers for n in layer.shape],
            "layers": b"".join(layer.tobytes() for layer in index.layers),
        }
        return pa.Table.from_pylist([row], schema=_arrow_index())

    shard = F.pmod(F.xxhash64("vector"), F.lit(shards))
    return stored(
        distinct.select(shard.alias("shard"), F.size("vector").alias("dim"), "vector", "ids")
        .groupBy("shard", "dim")
        .applyInArrow(build, _INDEX),
        "neighbours",
    )


def _arrow_index() -> pa.Schema:
    return pa.schema(
        [
            ("shard", pa.int64()),
            ("dim", pa.int32()),
            ("ids", pa.list_(pa.list_(pa.int64()))),
            ("vectors", pa.binary()),
            ("sizes", pa.list_(pa.int32())),
            ("layers", pa.binary()),
        ]
    )


def _load(row: dict) -> tuple[np.ndarray, Hnsw]:
    vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dim"])
    links, layers, at = np.frombuffer(row["layers"], dtype=np.int32), [], 0
    for n, width in zip(row["sizes"][::2], row["sizes"][1::2]):
        layers.append(links[at : at + n * width].reshape(n, width))
        at += n * width
    return vectors, Hnsw(vectors, layers)


def search_index(
    index: DataFrame, queries: DataFrame, top: int, beam: int = 200, block_rows: int = 20_000
) -> DataFrame:
    """The ``top`` nearest of each query found, by inner product, ties to the
    smaller id: ``query_id, rank, vec_id, score``.

    ``queries`` (``vec_id, vector``) meet the vectors of their own length. The
    score is the inner product in double precision.
    """
    blocks = -(-queries.count() // block_rows)
    if not blocks:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = []
        if shard.num_rows and block.num_rows:
            row = shard.to_pylist()[0]
            vectors, graph = _load(row)
            wanted = block["vector"].combine_chunks().flatten().to_numpy().reshape(-1, row["dim"])
            nodes, _ = graph.search(wanted, min(beam, len(vectors)))
            for query_id, key, query, near in zip(
                block["query_id"].to_pylist(), block["query_vector"].to_pylist(), wanted, nodes
            ):
                near = near[near >= 0]
                scores = (vectors[near] * query).sum(axis=1)
                order = np.argsort(-scores, kind="stable")
                last = scores[order[min(top, len(order) - 1)]]
                for at in order[scores[order] >= last]:
                    ids = [i for i in row["ids"][near[at]] if i != query_id][:top]
                    hits += [(query_id, key, i, scores[at]) for i in ids]
        columns = zip(*hits) if hits else [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        arrays = [pa.array(list(c), t) for c, t in zip(columns, types)]
        return pa.table(arrays, names=["query_id", "query_vector", "vec_id", "score"])

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    shards = index.select("*", every_block).groupBy("shard", "dim", "block")
    targets = index.select(F.col("shard").alias("to_shard"), F.col("dim").alias("to_dim"))
    asked = (
        queries.select(F.col("vec_id").alias("query_id"), _vector_key().alias("query_vector"), "vector")
        .withColumn("to_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        .join(F.broadcast(targets), F.size("vector") == F.col("to_dim"))
        .groupBy("to_shard", "to_dim", "to_block")
    )
    order = Window.partitionBy("query_id", "query_vector").orderBy(F.desc("score"), "vec_id")
    return (
        shards.cogroup(asked)
        .applyInArrow(search, _HITS)
        .groupBy("query_id", "query_vector", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def _vector_key() -> Column:
    return F.xxhash64("vector")


def nearest_embeddings(spark: SparkSession, tables_dir: str, top: int = 20, every: int = 20) -> DataFrame:
    """The ``top`` nearest embeddings of those whose id is divisible by ``every``."""
    vectors = usable_vectors(read_text_table(spark, tables_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % every == 0)
    return search_index(build_index(vectors, top), queries, top)
