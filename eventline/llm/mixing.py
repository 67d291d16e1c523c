"""Mixing sources to target weights by entropy balancing.

Each source is to give a set number of words. Of all ways to repeat and drop
documents that do so, the one nearest to taking every document once (in relative
entropy) gives a document of ``size`` words the rate ``exp(tilt * size)``, up to the
largest number of copies allowed, with one ``tilt`` for each source. The tilts solve
a convex problem, by Newton steps over a table of sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventline.llm.tables import on_columns, read_text_table, stored

WEIGHTS = (5, 2, 1)
_STEEPEST = 60.0  # of all tilts but those of sources that give all they can
_ENDLESS = 1e9
_MICRO = 1_000_000  # rates are whole millionths, so that their sums are exact


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words (0 for a null text)."""
    words = F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.withColumn("size", F.coalesce(words, F.lit(0)).cast("long"))


def source_targets(sizes: DataFrame, most: int = 3, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target``: all words shared out by weight, which repeat
    in the order of the sources' names (null last).

    A source gives at most ``most`` times its size; what is left over is shared by
    weight among the others. Sources that reach their limit are those with the least
    limit for their weight, so one running sum in that order finds them all.
    """
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    number = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), number + 1))
    limit = F.col("source_size") * most
    in_order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    return (
        weighted.withColumn("per_weight", left / F.sum("weight").over(after))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("open", F.when(F.col("per_weight") * F.col("weight") <= limit, F.struct("place", "per_weight")))
        .withColumn("share", F.min("open").over(every)["per_weight"])
        .select(
            "source",
            "source_size",
            F.least(limit.cast("double"), F.col("weight") * F.coalesce("share", F.lit(float("inf")))).alias("target"),
        )
    )


def _rate(tilt: Column, size: Column, most: int) -> Column:
    return F.least(F.exp(tilt * size), F.lit(float(most)))


def balanced_tilts(cells: DataFrame, targets: DataFrame, most: int = 3, steps: int = 40) -> DataFrame:
    """``source, target, unit, tilt`` for which each source's words come to its target.

    ``cells`` has the number ``n`` of documents for each ``source`` and ``size``;
    sizes are measured in ``unit``, the source's mean. A Newton step that leaves the
    interval known to hold the solution is replaced by halving that. Each step is one
    aggregation over the cells; the state is written to the shared folder.
    """
    means = cells.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("unit"))
    full = F.col("target") >= F.col("source_size") * most  # takes all copies of all documents
    state = stored(
        targets.join(means.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "target", "unit", F.when(full, _ENDLESS).otherwise(0.0).alias("tilt"))
        .withColumns({"low": F.lit(-_STEEPEST), "high": F.lit(_STEEPEST), "settled": F.col("tilt") > 0}),
        "mixing",
    )
    for _ in range(steps):
        if state.where(~F.col("settled")).isEmpty():
            break
        state = stored(_newton_step(cells, state, most), "mixing")
    return state.select("source", "target", "unit", "tilt")


def _newton_step(cells: DataFrame, state: DataFrame, most: int) -> DataFrame:
    relative = F.col("size") / F.col("unit")
    rate = _rate(F.col("tilt"), relative, most)
    words = F.col("n") * F.col("size") * rate
    sums = (
        cells.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", "target", "unit", "tilt", "low", "high", "settled")
        .agg(
            F.sum(words).alias("words"),
            F.coalesce(F.sum(F.when(rate < most, words * relative)), F.lit(0.0)).alias("slope"),
        )
    )
    off = F.col("target") - F.col("words")
    short = off > 0
    bounded = sums.withColumns(
        {
            "low": F.when(short, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(short, F.col("high")).otherwise(F.col("tilt")),
            "settled": F.col("settled") | (F.abs(off) <= 1e-9 * F.col("target")) | (F.col("high") - F.col("low") < 1e-12),
            "next": F.col("tilt") + off / F.nullif("slope", F.lit(0.0)),
        }
    )
    inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
    halved = (F.col("low") + F.col("high")) / 2
    tilt = F.when(F.col("settled"), F.col("tilt")).when(inside, F.col("next")).otherwise(halved)
    # A row for each source, which a few tasks can write.
    return bounded.select("source", "target", "unit", tilt.alias("tilt"), "low", "high", "settled").coalesce(8)


def _key() -> Column:
    """Orders the documents of a cell at random, but the same in every run."""
    return F.xxhash64(F.lit("copies"), "doc_id")


def _part() -> Column:
    """Splits a cell, as thousands of copies of one text have one size."""
    return F.shiftrightunsigned(_key(), 58)


def copies_by_cell(sizes: DataFrame, targets: DataFrame, most: int = 3) -> DataFrame:
    """How often to take the documents of each ``source, size, part``: ``copies``,
    and once more those whose key is at most ``last_extra``.

    Rates become whole copies along the running sum of all rates of a source, by
    size: a document rounded down is made up for by the next one of about its size,
    so a source misses its target by no more than its largest document.
    """
    keyed = sizes.select("source", "size", _part().alias("part"), _key().alias("key"))
    cells = stored(keyed.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "mixing")
    whole = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    tilts = balanced_tilts(whole, targets, most).withColumnRenamed("source", "of")
    rate = F.round(_rate(F.col("tilt"), F.col("size") / F.col("unit"), most) * _MICRO).cast("long")
    by_size = Window.partitionBy("source").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("n") * F.col("rate")).over(by_size)
    upto = lambda micro: F.floor((micro + _MICRO // 2) / _MICRO)
    rounded = (
        cells.join(tilts, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", rate)
        .withColumn("total", total)
        .withColumn("all_copies", upto(F.col("total")) - upto(F.col("total") - F.col("n") * F.col("rate")))
        .withColumn("copies", F.floor(F.col("all_copies") / F.col("n")))
        .withColumn("extra", F.col("all_copies") % F.col("n"))
    )
    missing = F.col("target") - F.sum(F.col("all_copies") * F.col("size")).over(Window.partitionBy("source"))
    adjustable = F.when(missing > 0, F.col("copies") + F.signum("extra") < most).otherwise(F.col("copies") > 0)
    words = F.sum(F.when(adjustable, F.col("n") * F.col("size"))).over(by_size)
    adjust = F.when(adjustable & (words <= F.abs(missing)), F.signum(missing)).otherwise(0).cast("long")
    shared_out = rounded.withColumn("adjust", adjust).select(
        "source", "size", "part", (F.col("copies") + F.col("adjust")).alias("copies"), "extra"
    )
    ranked = keyed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("key"))
    )
    return (
        _join_cells(ranked, shared_out)
        .groupBy("source", "size", "part", "copies")
        .agg(F.max(F.when(F.col("rank") <= F.col("extra"), F.col("key"))).alias("last_extra"))
    )


def _join_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` (``source, size, part``) with the other columns of their cell."""
    named = cells.withColumnsRenamed({"source": "_source", "size": "_size", "part": "_part"})
    same = (
        F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("size") == F.col("_size"))
        & (F.col("part") == F.col("_part"))
    )
    return rows.join(named, same).drop("_source", "_size", "_part")


def with_copies(sized: DataFrame, cells: DataFrame) -> DataFrame:
    """``sized`` documents with ``copies``, how often the mix takes each."""
    extra = F.coalesce((_key() <= F.col("last_extra")).cast("long"), F.lit(0))
    found = _join_cells(sized.withColumn("part", _part()), cells.withColumnRenamed("copies", "_copies"))
    return found.withColumn("copies", F.col("_copies") + extra).drop("_copies", "last_extra", "part")


def mix(docs: DataFrame, most: int = 3) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns kept."""
    texts = docs.select("doc_id", "source", "text")
    sizes = stored(with_sizes(texts).select("doc_id", "source", "size"), "mixing")
    cells = copies_by_cell(sizes, source_targets(sizes, most), most)

    def repeated(rows: DataFrame) -> DataFrame:
        taken = with_copies(with_sizes(rows), cells).where("copies > 0")
        return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))

    return on_columns(docs, ["doc_id", "source", "text"], repeated)


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size and its source's, the source's target, and the words
    that the mix takes from the document, repeats included."""
    docs = read_text_table(spark, tables_dir, "documents")
    sizes = stored(with_sizes(docs).select("doc_id", "source", "size"), "mixing")
    targets = stored(source_targets(sizes), "mixing")
    taken = with_copies(sizes, copies_by_cell(sizes, targets))
    of = targets.withColumnRenamed("source", "of")
    return taken.join(of, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
