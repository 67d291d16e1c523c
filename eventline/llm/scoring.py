"""Language-model scores of documents, learned from the other part of the corpus.

Two models are trained on the documents that are not held out: word frequencies,
and a byte model by prediction by partial matching (see ``ppm``). Both are counted
in one pass over all training text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventline.llm.ppm import Answers, ByteModel, counted, grams
from eventline.llm.tables import read_text_table, small_batches, stored

_FLUSH_WORDS = 1_000_000


def tokens(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than ASCII white space, A-Z in lower case, and an empty
    token for the end."""
    return [*(text or b"").lower().split(), b""]


def is_held_out(doc_id: Column, folds: int = 5, fold: int = 1) -> Column:
    """Whether a document is kept from training; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % folds == fold


def corpus_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each token (``word, n``) and each sequence of five bytes
    (``gram, n``) stands in ``text`` (binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        sequences = []
        for whole in batches:
            for batch in small_batches(whole, "text"):
                texts = [(t or b"").lower() for t in batch.column("text").to_pylist()]
                for text in texts:
                    words.update(text.split())
                words[b""] += len(texts)
                keys, _ = grams(texts)
                sequences.append(np.unique(keys, return_counts=True))
                if len(words) > _FLUSH_WORDS:
                    yield _word_rows(words)
                    words.clear()
        if words:
            yield _word_rows(words)
        if sequences:  # there may be some without words since the last flush
            keys, n = counted(*(np.concatenate(x) for x in zip(*sequences)))
            empty = pa.nulls(len(keys), pa.binary())
            yield pa.record_batch([empty, keys.astype(np.int64), n], ["word", "gram", "n"])

    both = stored(
        docs.select("text")
        .mapInArrow(count, "word binary, gram long, n long")
        .groupBy("word", "gram")
        .agg(F.sum("n").alias("n")),
        "scoring",
    )
    return both.where("gram is null").select("word", "n"), both.where("word is null").select("gram", "n")


def _word_rows(words: Counter) -> pa.RecordBatch:
    none = pa.nulls(len(words), pa.int64())
    columns = [pa.array(words.keys(), pa.binary()), none, pa.array(words.values(), pa.int64())]
    return pa.record_batch(columns, ["word", "gram", "n"])


def score_documents(
    docs: DataFrame,
    held_out: Column,
    common_words: int = 100_000,
    model_grams: int = 1_000_000,
) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` scored by models of those not held out.

    Gives ``held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word frequencies, with half an occurrence
    added to each word and one unknown word) and ``score`` (by the byte model).

    The ``common_words`` most frequent words are sent to all tasks; counts of all
    others are joined. So it is with the byte model, which counts every sequence:
    the probabilities of the ``model_grams`` most frequent ones are sent to all
    tasks, all others are worked out where their contexts are, and joined. A null
    text is empty. Without training documents all bytes are equally likely.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), held_out.alias("held_out"))
    words, sequences = corpus_counts(rows.where(~F.col("held_out")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    model = _seen_scores(sequences).orderBy(F.desc("n"), "gram").limit(model_grams).toArrow()
    context = docs.sparkSession.sparkContext
    logs = np.log10(common["n"].to_numpy() + 0.5).tolist()
    shared_words = context.broadcast(dict(zip(common["word"].to_pylist(), logs)))
    shared_model = context.broadcast((model["gram"].to_numpy().astype(np.uint64), model["score"].to_numpy()))
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_common long, common_score double, "
        "others array<binary>, score double, other_grams array<struct<gram: long, times: long>>"
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared_words.value
        answers = Answers(*shared_model.value)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                texts = batch.column("text").to_pylist()
                found = [_by_common_words(tokens(t), known) for t in texts]
                columns = [pa.array(c) for c in list(zip(*found))[:3]]
                others = pa.array([f[3] for f in found], pa.list_(pa.binary()))
                keys, starts = grams([(t or b"").lower() for t in texts])
                logs = answers.look_up(keys)
                scores = pa.array(np.add.reduceat(np.nan_to_num(logs), starts))
                other_grams = _listed_by_text(keys, starts, np.isnan(logs))
                yield pa.record_batch(
                    [batch.column("doc_id"), batch.column("held_out"), *columns, others, scores, other_grams],
                    ["doc_id", "held_out", "n_tokens", "n_common", "common_score", "others", "score", "other_grams"],
                )

    # Numbered once and for all, as the rows are written before they are used twice.
    scored = stored(
        rows.withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInArrow(score, schema)
        .withColumn("row", F.monotonically_increasing_id()),
        "scoring",
    )
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"))
    )
    asked = scored.select("row", F.inline("other_grams"))
    other_bytes = (
        asked.join(_worked_out_scores(sequences, asked.select("gram").distinct()), "gram")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("gram_score")).alias("other_score"))
    )
    mass = F.log10(F.lit(total + 0.5 * (distinct + 1)))
    zero = F.lit(0)
    return scored.join(others, "row", "left").join(other_bytes, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", zero) - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("score") + F.coalesce("other_score", zero)).alias("score"),
    )


def _seen_scores(sequences: DataFrame) -> DataFrame:
    """``gram, n`` with ``score``, the log10 probability of a sequence that was seen:
    its share in its context, which has 256 rows at most."""
    context = Window.partitionBy(F.shiftright("gram", 8))
    whole = F.sum("n").over(context) + F.count("*").over(context)
    return sequences.select("gram", "n", F.log10(F.col("n") / whole).alias("score"))


def _listed_by_text(keys: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> pa.Array:
    """For each text the distinct ``wanted`` keys, with how often it has them."""
    at = np.nonzero(wanted)[0]
    text = np.searchsorted(starts, at, side="right") - 1
    # A key has 40 bits, which leaves 24 for the text.
    both, times = np.unique(text.astype(np.uint64) << np.uint64(40) | keys[at], return_counts=True)
    ends = np.searchsorted(both >> np.uint64(40), np.arange(len(starts) + 1, dtype=np.uint64))
    key = (both & np.uint64((1 << 40) - 1)).astype(np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(key), pa.array(times.astype(np.int64))], ["gram", "times"])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs)


def _worked_out_scores(sequences: DataFrame, asked: DataFrame) -> DataFrame:
    """``gram`` of ``asked`` with ``gram_score``, its log10 probability by the counts
    of all ``sequences``. They meet by the two bytes before the last one; what
    shorter contexts have seen, 65,536 pairs of bytes at most, is sent to all tasks."""
    pair = F.col("gram").bitwiseAND(0xFFFF).alias("pair")
    table = sequences.groupBy(pair).agg(F.sum("n").alias("n")).toArrow()
    pairs = (table["pair"].to_numpy().astype(np.uint64), table["n"].to_numpy())
    shared = sequences.sparkSession.sparkContext.broadcast(pairs)

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("gram").to_numpy(), b.column("n").to_numpy()) for b in batches]
        if not parts:
            return
        keys, n = (np.concatenate(x) for x in zip(*parts))
        keys, seen = keys.astype(np.uint64), n > 0
        if not seen.all():
            model = ByteModel(keys[seen], n[seen], shared.value)
            wanted = keys[~seen]
            yield pa.record_batch([wanted.astype(np.int64), model.log10(wanted)], ["gram", "gram_score"])

    return (
        sequences.select("gram", "n")
        .union(asked.select("gram", F.lit(0).cast("long")))
        .repartition(F.shiftright("gram", 8).bitwiseAND(0xFFFF))
        .mapInArrow(work_out, "gram long, gram_score double")
    )


def _by_common_words(words: list[bytes], known: dict[bytes, float]) -> tuple[int, int, float, list[bytes]]:
    """Number of tokens, of common ones, the sum of their logarithms, and the others."""
    logs = list(map(known.get, words))
    if None not in logs:
        return len(words), len(words), float(sum(logs)), []
    others = [word for word, value in zip(words, logs) if value is None]
    return len(words), len(words) - len(others), float(sum(v for v in logs if v is not None)), others


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by models of four fifths of them."""
    docs = read_text_table(spark, tables_dir, "documents")
    return score_documents(docs, is_held_out(F.col("doc_id")))
