"""Compressing vectors: each part of a vector becomes the number of a codebook entry.

Looking for the nearest entry, parts that lie close together need the same few entries.
So space is cut into cells of a grid. For a cell, an entry is of no use if some other one
is nearer to every point of the cell: if its least distance to the cell exceeds the
other's greatest one. The entries that remain are remembered for each cell met, and only
those are compared exactly with the parts in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.llm.tables import read_text_table, stored
from eventline.llm.vectors import SUMS_SCHEMA, Sums, as_integers, finite_vectors, integer_rows, moved_to_means

# Cells remembered for one codebook. When there are more, they are forgotten and worked
# out again, which costs time but changes no code.
CELL_MEMORY = 50_000


class CellSearch:
    """Nearest entries of one ``codebook`` (a matrix of integers) by grid cells with sides
    of 2^``cell_bits``."""

    def __init__(self, codebook: np.ndarray, cell_bits: int = 5):
        self.codebook, self.cell_bits = codebook, cell_bits
        self.known: dict[bytes, np.ndarray] = {}

    def useful(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries may be the nearest one of a point in it."""
        low = (cells << self.cell_bits)[:, None, :]
        high = low + (1 << self.cell_bits) - 1
        outside = np.maximum(np.maximum(low - self.codebook, self.codebook - high), 0)
        across = np.maximum(np.abs(self.codebook - low), np.abs(self.codebook - high))
        least, most = (outside**2).sum(axis=2), (across**2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def _entries_of(self, cells: np.ndarray) -> np.ndarray:
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > CELL_MEMORY:
            self.known.clear()
            new = list(range(len(keys)))
        for start in range(0, len(new), 1024):
            some = new[start : start + 1024]
            self.known.update(zip((keys[i] for i in some), self.useful(cells[some])))
        return np.array([self.known[key] for key in keys])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (ties to the lower number) and squared distance."""
        if not len(parts):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        cells, cell_of = np.unique(parts >> self.cell_bits, axis=0, return_inverse=True)
        row, entry = np.nonzero(self._entries_of(cells)[cell_of.ravel()])
        distance = ((parts[row] - self.codebook[entry]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(distance, starts)
        ties = np.where(distance == least[row], entry, len(self.codebook))
        return np.minimum.reduceat(ties, starts), least


def _coded(codebooks: np.ndarray, rows: np.ndarray, searches: list[CellSearch]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers of all parts of ``rows``, and their distances summed by row."""
    parts = rows.reshape(len(rows), *codebooks.shape[::2])
    found = [search.nearest(parts[:, i]) for i, search in enumerate(searches)]
    return np.stack([entry for entry, _ in found], axis=1), sum(distance for _, distance in found)


def _code_sums(kept: DataFrame, codebooks: np.ndarray, scale: int) -> DataFrame:
    n_parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, total = [CellSearch(book) for book in codebooks], Sums(n_parts * entries, width)
        for batch in batches:
            rows = integer_rows(batch.column("vector"), n_parts * width, scale)
            codes, _ = _coded(codebooks, rows, searches)
            total.add((codes + np.arange(n_parts) * entries).ravel(), rows.reshape(-1, width))
        yield from total.batches()

    return kept.select("vector").mapInArrow(sums, SUMS_SCHEMA)


def encode_vectors(kept: DataFrame, codebooks: np.ndarray, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``others``, ``code`` (a byte for each part) and ``error`` of the rows of
    ``finite_vectors``. Vectors of another length than the codebooks' get nulls."""
    n_parts, _, width = codebooks.shape
    names = ["vec_id", *others]
    schema = kept.select(*names, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    for field in schema:
        field.nullable = True

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(book) for book in codebooks]
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column("vector")), n_parts * width)
            rows = integer_rows(batch.column("vector").filter(fits), n_parts * width, scale)
            codes, errors = _coded(codebooks, rows, searches)
            at = pc.if_else(fits, pc.subtract(pc.cumulative_sum(fits.cast(pa.int64())), 1), None)
            code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()).take(at)
            columns = [*(batch.column(name) for name in names), code, pa.array(errors, pa.int64()).take(at)]
            yield pa.record_batch(columns, [*names, "code", "error"])

    return kept.select(*names, "vector").mapInArrow(encode, schema)


def fit_codebooks(
    kept: DataFrame, n_parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> np.ndarray | None:
    """One codebook for each part: first the parts of the ``entries`` smallest ``vec_id``,
    then ``rounds`` times moved to the means of the parts nearest to them.

    The vectors' length is that of the smallest ``vec_id`` with any components; others take
    no part. None without such a vector."""
    some = kept.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).orderBy("vec_id", "vector")
    first = some.select(F.size("vector")).first()
    if first is None:
        return None
    if first[0] % n_parts:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {n_parts} equal parts")
    same = kept.where(F.size("vector") == first[0])
    rows = some.where(F.size("vector") == first[0]).select("vector").limit(entries).collect()
    start = as_integers(np.array([row[0] for row in rows], dtype=np.float64), scale)
    books = np.ascontiguousarray(start.reshape(len(rows), n_parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        flat = books.reshape(-1, books.shape[2])
        books = moved_to_means(flat, _code_sums(same, books, scale)).reshape(books.shape)
    return books


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", label: str = "label", scale: int = 256
) -> DataFrame:
    """Each vector's ``code``, its squared ``error``, and the errors' sum over its label.

    Rows whose vector is null or holds a null, NaN or infinite component are left out;
    vectors of another length than most get a null code and error. A component x counts as
    floor(scale * x), within 2^24 of zero. Null labels are summed together. Repeated rows
    each count. A table without vectors gives an empty result.
    """
    spark = vectors.sparkSession
    kept = finite_vectors(
        vectors.withColumnsRenamed({label: "label"}) if label != "label" else vectors, vec_id, vector, "label"
    )
    books = fit_codebooks(kept, scale=scale)
    if books is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    coded = stored(encode_vectors(kept, books, scale, "label"), "codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    # A label may hold a large share of the rows, so each label's sum is joined in several copies.
    copies = 32
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    spread = sums.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dealt = coded.withColumn("_copy", F.pmod(F.xxhash64("vec_id", "code"), F.lit(copies)).cast("int"))
    same = F.col("label").eqNullSafe(F.col("_label")) & (dealt["_copy"] == spread["_copy"])
    return dealt.join(spread, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as 16 bytes each."""
    return compress_vectors(read_text_table(spark, tables_dir, "embeddings"), vector="embedding")
