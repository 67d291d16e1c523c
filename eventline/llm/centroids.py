"""Clustering vectors around centroids, each assigned by a tournament of bisectors.

The points as near to one centroid as to another lie on a plane, their bisector. Its
normal and its threshold are integers, as vectors and centroids are, so the side on which
a vector lies tells exactly which of the two is nearer. The centroids meet in order of
their numbers: the first one stands against the second, the winner against the third, and
so on. After k - 1 tests the last winner is the nearest centroid; only its distance is
computed. A vector on the bisector belongs to the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.llm.tables import read_text_table, stored
from eventline.llm.vectors import SUMS_SCHEMA, Sums, as_integers, finite_vectors, integer_rows, moved_to_means

CLUSTERS_SCHEMA = (
    "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
)


class Tournament:
    """The bisectors of all pairs of ``centroids``."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        squares = (centroids**2).sum(axis=1)
        self.thresholds = squares[None, :] - squares[:, None]

    def winners(self, rows: np.ndarray) -> np.ndarray:
        """The number of each row's nearest centroid."""
        best = np.zeros(len(rows), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", rows, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best


def first_centroids(kept: DataFrame, k: int, seed: int, scale: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(mark, "vector").limit(k).select("vector").collect()
    return as_integers(np.array([row["vector"] for row in rows], dtype=np.float64), scale)


def cluster_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "vector",
    width: int = 64,
    k: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Each vector's ``cluster`` after ``rounds`` of moving centroids to their vectors' means.

    Vectors of exactly ``width`` components take part, none of them null, NaN or
    infinite; other rows are left out. A component x counts as floor(scale * x), within
    2^24 of zero. With fewer than ``k`` vectors there are fewer centroids, without any
    the result is empty. Repeated rows each count; a null ``vec_id`` starts no cluster
    unless others are lacking. ``distance`` is the squared distance to the centroid,
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over all.
    """
    spark = vectors.sparkSession
    kept = finite_vectors(vectors, vec_id, vector).where(F.size("vector") == width)
    named = kept.where(F.col("vec_id").isNotNull())
    centroids = first_centroids(named, k, seed, scale)
    if not len(centroids):
        centroids = first_centroids(kept.withColumn("vec_id", F.lit(0)), k, seed, scale)
    if not len(centroids):
        return spark.createDataFrame([], CLUSTERS_SCHEMA)

    for _ in range(rounds):
        centroids = moved_to_means(centroids, _cluster_sums(kept, centroids, scale))
    assigned = stored(_assigned(kept, centroids, scale), "clusters")

    inertia = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = spark.createDataFrame(
        [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _cluster_sums(kept: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament, total = Tournament(centroids), Sums(*centroids.shape)
        for batch in batches:
            rows = integer_rows(batch.column("vector"), centroids.shape[1], scale)
            total.add(tournament.winners(rows), rows)
        yield from total.batches()

    return kept.select("vector").mapInArrow(sums, SUMS_SCHEMA)


def _assigned(kept: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            rows = integer_rows(batch.column("vector"), centroids.shape[1], scale)
            best = tournament.winners(rows)
            distance = ((rows - centroids[best]) ** 2).sum(axis=1)
            columns = [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    return kept.select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        assign, "vec_id long, cluster int, distance long"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters, after 3 rounds."""
    return cluster_vectors(read_text_table(spark, tables_dir, "embeddings"), vector="embedding")
