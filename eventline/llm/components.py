"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: ``node, root``.

    ``links`` has two columns of one comparable type; nodes without links don't
    appear. Two steps alternate until nothing changes: every node passes the
    smallest node it knows on to its larger neighbours, then to its smaller ones.
    This keeps the number of links and shortens paths fast, so a component of any
    shape ends as a star around its smallest node after a few passes. Smallest
    neighbours are combined before the shuffle, and no node's neighbours are ever
    gathered. Each pass is written to the shared folder.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "components",
    )
    state = None
    while (now := _fingerprint(edges)) != state:
        state = now
        edges = stored(_to_smaller(_to_larger(edges)), "components")
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    mix = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mix), F.sum(F.shiftright(mix, 24))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.union(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.join(least.select("node", F.least("node", "least").alias("least")), "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    passed = edges.join(least, "node").where(F.col("root") > F.col("least"))
    return (
        passed.select(F.col("root").alias("node"), F.col("least").alias("root"))
        .union(least.select("node", F.col("least").alias("root")))
        .distinct()
    )
