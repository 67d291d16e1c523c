"""Evaluating costly columns and tables exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventline.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Cuts the lineage: what follows reads files that survive a lost executor, and
    every use sees the same rows, whatever columns it needs.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, computed once per row.

    The optimizer pushes a filter on a derived column below the projection that
    derives it, by copying the expression into the filter; for a JSON parse or
    a set of regular expressions that doubles the work, and copies can pile up
    through later steps. Producing the columns from a one-element ``inline``
    generator keeps them as generator output, which filters cannot be pushed
    below, while the rest of the plan stays in whole-stage code generation.
    """
    if not columns:
        return df
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


# Broadcast a join side only when it is proven small: up to this many rows of
# a few narrow columns stays far below executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows,
    else unchanged (the join then shuffles both sides).

    Counting runs ``df`` once; use it for sides that are cheap to compute
    compared with shuffling the other side.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# Lookup tables up to this estimated size are broadcast to every task.
LOOKUP_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_lookup(df: DataFrame, max_bytes: int = LOOKUP_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when the planner's size estimate (from the
    files it reads, no job is run) is at most ``max_bytes``, else unchanged.

    Used for catalog lookups joined on low-cardinality keys such as the
    platform, where a shuffle join would send every row of a platform to one
    task.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(str(size)) <= max_bytes else df
