"""Vectors as rows of integers, and exact means of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Larger components count as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 24


def finite_vectors(vectors: DataFrame, vec_id: str, vector: str, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` (as doubles) and ``others`` of the rows whose vector is
    not null and has no null, NaN or infinite component."""
    column = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), column.alias("vector"), *others)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("vector").isNotNull() & finite)


def as_integers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component."""
    return np.clip(np.floor(values * float(scale)), -LARGEST, LARGEST).astype(np.int64)


def integer_rows(column: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """A matrix with one row for each vector of ``column``, all of length ``width``."""
    return as_integers(column.flatten().to_numpy(zero_copy_only=False), scale).reshape(-1, width)


class Sums:
    """Sums and counts of integer rows by group number."""

    def __init__(self, groups: int, width: int):
        self.sums = np.zeros((groups, width), dtype=np.int64)
        self.counts = np.zeros(groups, dtype=np.int64)

    def add(self, groups: np.ndarray, rows: np.ndarray) -> None:
        order = np.argsort(groups, kind="stable")
        found, starts, counts = np.unique(groups[order], return_index=True, return_counts=True)
        if len(found):
            self.sums[found] += np.add.reduceat(rows[order], starts, axis=0)
            self.counts[found] += counts

    def batches(self) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(self.counts)
        arrays = [pa.array(used), pa.array(self.counts[used]), pa.array(list(self.sums[used]), pa.list_(pa.int64()))]
        yield pa.record_batch(arrays, ["group", "count", "sums"])


SUMS_SCHEMA = "group long, count long, sums array<long>"


def moved_to_means(centres: np.ndarray, sums: DataFrame) -> np.ndarray:
    """``centres`` with each one replaced by floor(sum / count) of its rows; one without
    rows stays. ``sums`` holds each task's part of the sums, ``SUMS_SCHEMA``, so only
    one row for each centre comes to the driver."""
    width = centres.shape[1]
    totals = sums.groupBy("group").agg(F.sum("count"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    moved = centres.copy()
    for group, count, *values in totals.collect():
        moved[group] = [value // count for value in values]
    return moved
