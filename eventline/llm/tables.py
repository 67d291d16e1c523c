"""Reading the text tables, and what the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventline.operators.staging import stored

__all__ = ["on_columns", "read_text_table", "small_batches", "stored"]


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(batch: pa.RecordBatch, text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``max_bytes`` of ``text`` each (one row at
    least), so that what a task derives from them stays small. ``text`` may also be
    a list of 32-bit numbers."""
    column = batch.column(text)
    listed = pa.types.is_list(column.type)
    sizes = pc.multiply(pc.list_value_length(column), 4) if listed else pc.binary_length(column)
    lengths = sizes.fill_null(0).to_pylist()
    start = size = 0
    for row, length in enumerate(lengths):
        if size and size + length > max_bytes:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if batch.num_rows > start:
        yield batch.slice(start)


def on_columns(docs: DataFrame, needed: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` done on ``docs``, with all columns of ``docs`` in the result.

    ``work`` sees the columns ``needed`` and one more, ``_others``, which holds the rest: so
    it may name its own columns as it likes."""
    others = {name: f"c{i}" for i, name in enumerate(c for c in docs.columns if c not in needed)}
    packed = F.struct(F.lit(0).alias("c"), *[F.col(f"`{name}`").alias(place) for name, place in others.items()])
    done = work(docs.select(*needed, packed.alias("_others")))
    return done.select(*[F.col(f"_others.{others[c]}").alias(c) if c in others else c for c in docs.columns])
