"""Quality filter by importance resampling.

Two generative models over hashed n-grams, one of clean text and one of the raw
corpus, give every document a weight: how much more likely the clean model is to
have written it. Adding Gumbel noise to the logarithms and keeping the k largest
draws k documents without replacement in proportion to their weights.

N-grams are words, runs of other characters, and "the word before, again". A
document weighs as much as its weakest passage, so that a few bad lines aren't
outvoted by the length of the rest. The weakest of many passages is weaker by
chance alone; weights are corrected for that. k is the number of documents that
weigh as much as clean ones do, by a limit learned from labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventline.llm.tables import on_columns, read_text_table, small_batches, stored

BUCKETS = 1 << 18
_REPEATED = BUCKETS  # one more bucket, for a word that follows itself
_TOKENS = re.compile(r"\w+|[^\w\s]+")

_memo: dict[str, bytes] = {}
_MEMO_ENTRIES = 600_000


def _remember(part: str) -> bytes:
    """The buckets of a part between white space, packed."""
    buckets = [zlib.crc32(t.encode()) % BUCKETS for t in _TOKENS.findall(part.lower())]
    packed = np.array(buckets, dtype="<i4").tobytes()
    if len(part) <= 64:
        if len(_memo) >= _MEMO_ENTRIES:
            _memo.clear()
        _memo[part] = packed
    return packed


def _buckets(text: str | None) -> np.ndarray:
    known = _memo.get
    return np.frombuffer(b"".join([known(p) or _remember(p) for p in (text or "").split()]), dtype="<i4")


def clean_examples(labels: DataFrame, max_examples: int = 100_000) -> DataFrame:
    """``doc_id, clean`` of at most ``max_examples`` labelled documents, chosen by a
    hash of their id. Clean means good quality and not toxic; a document with
    several labels is clean if all of them say so."""
    clean = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(clean).alias("clean"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )


def fit_log_ratios(docs: DataFrame, examples: DataFrame, prior: float = 1.0) -> np.ndarray:
    """For each n-gram bucket, the logarithm of its frequency in clean text over
    that in all ``docs``. ``prior``: n-grams added on either side, which draws rare
    buckets towards zero."""
    clean = examples.where("clean").select(F.col("doc_id").alias("_example"))
    rows = docs.select("doc_id", "text").join(F.broadcast(clean), F.col("doc_id") == F.col("_example"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS + 1), dtype=np.int64)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                example = batch.column("_example").is_valid().to_pylist()
                for wanted in (False, True):
                    texts = (t for t, e in zip(batch.column("text").to_pylist(), example) if e == wanted)
                    found = [_buckets(t) for t in texts]
                    again = sum(int((f[1:] == f[:-1]).sum()) for f in found)
                    if found:
                        totals[int(wanted)] += np.bincount(np.concatenate(found), minlength=BUCKETS + 1)
                    totals[int(wanted), _REPEATED] += again
        used = np.nonzero(totals.any(axis=0))[0]
        yield pa.record_batch([used, totals[:, used].sum(axis=0), totals[1, used]], ["bucket", "n", "n_clean"])

    table = (
        rows.select("text", "_example")
        .mapInArrow(count, "bucket long, n long, n_clean long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.sum("n_clean").alias("n_clean"))
        .toArrow()  # a row for each bucket at most
    )
    raw, clean_counts = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    bucket, raw_n, clean_n = (table[c].to_numpy() for c in ("bucket", "n", "n_clean"))
    raw[bucket], clean_counts[bucket] = raw_n, clean_n
    expected = raw * (clean_counts.sum() / max(1.0, raw.sum()))
    return np.log((clean_counts + prior) / (expected + prior)).astype(np.float32)


def log_weight(text: str | None, log_ratios: np.ndarray, window: int = 64) -> float:
    """The least sum of log ratios over ``window`` successive n-grams, or over all
    of a shorter text; 0 for an empty one."""
    buckets = _buckets(text)
    values = log_ratios[buckets].astype(np.float64)
    values[1:][buckets[1:] == buckets[:-1]] += log_ratios[_REPEATED]
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return float((sums[window:] - sums[:-window]).min() if len(values) > window else sums[-1])


class Limit(NamedTuple):
    """What clean documents weigh at least, once ``slope`` times the logarithm of
    their number of passages is taken off."""

    slope: float = 0.0
    least: float = float("-inf")


def with_weights(docs: DataFrame, log_ratios: np.ndarray, window: int = 64) -> DataFrame:
    """``docs`` with ``log_weight`` and ``log_passages``, the logarithm of the number
    of passages that it is the least of."""
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios)
    base = docs.drop("log_weight", "log_passages")
    more = [T.StructField(name, T.DoubleType()) for name in ("log_weight", "log_passages")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text"):
                texts = batch.column("text").to_pylist()
                weights = [log_weight(t, shared.value, window) for t in texts]
                passages = np.log([max(1, len(_buckets(t)) - window + 1) for t in texts])
                batch = batch.append_column("log_weight", pa.array(weights, pa.float64()))
                yield batch.append_column("log_passages", pa.array(passages, pa.float64()))

    return base.mapInArrow(weigh, T.StructType([*base.schema, *more]))


def fit_limit(clean: np.ndarray, log_weight: np.ndarray, log_passages: np.ndarray, clean_share: float) -> Limit:
    """The limit that puts the fewest documents on the wrong side, where clean ones
    count as if they were ``clean_share`` of all."""
    if clean.all() or not clean.any():
        return Limit()
    x, y = log_passages[clean], log_weight[clean]
    spread = ((x - x.mean()) ** 2).sum()
    slope = min(0.0, float(((x - x.mean()) * y).sum() / spread)) if spread else 0.0
    weights = log_weight - slope * log_passages
    order = np.argsort(weights)
    weights, clean = weights[order], clean[order]
    lost = np.concatenate([[0], np.cumsum(clean)]) * (clean_share / clean.sum())
    passed = np.concatenate([[0], np.cumsum(~clean)])
    wrong = lost + (passed[-1] - passed) * ((1 - clean_share) / passed[-1])
    at = int(wrong.argmin())
    ends = np.concatenate([[-np.inf], weights, [np.inf]])
    return Limit(slope, float((ends[at] + ends[at + 1]) / 2))


def with_draws(weighed: DataFrame, limit: Limit) -> DataFrame:
    """``log_weight`` corrected for length, and ``draw``, that with Gumbel noise that
    depends on the id alone, so that a rerun draws the same."""
    uniform = (F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    corrected = F.col("log_weight") - limit.slope * F.col("log_passages")
    return (
        weighed.withColumn("log_weight", corrected)
        .drop("log_passages")
        .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    )


def kth_largest(values: DataFrame, k: int, accuracy: int = 10_000) -> float:
    """The ``k``-th largest of one column of numbers. Quantile sketches bound it from
    both sides; only the few values in between are ordered."""
    (name,) = values.columns
    total = values.count()
    if k >= total:
        return float("-inf")
    if k <= 0:
        return float("inf")
    share, slack = 1 - k / total, 3 / accuracy
    ends = F.array(F.lit(max(0.0, share - slack)), F.lit(min(1.0, share + slack)))
    low, high = values.agg(F.percentile_approx(name, ends, accuracy)).first()[0]
    above = values.where(F.col(name) > high).count()
    between = values.where(F.col(name).between(low, high)).orderBy(F.desc(name))
    return between.limit(k - above).agg(F.min(name)).first()[0]


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that resampling keeps, as many as weigh like clean ones; all
    columns stay. Without clean labelled documents all are kept."""
    log_ratios, limit, _, least = _fit(docs, labels)
    if least == float("-inf"):
        return docs
    draws = lambda rows: with_draws(with_weights(rows, log_ratios), limit)
    return on_columns(docs, ["doc_id", "text"], lambda rows: draws(rows).where(F.col("draw") >= least))


def _fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Limit, DataFrame, float]:
    """Log ratios, the limit, ``doc_id, log_weight, draw`` of all documents, and the
    least draw that is kept.

    A fifth of the clean examples is kept from the ratios: only texts that these
    haven't seen weigh like the unlabelled ones, and so can tell the limit.
    """
    spare = F.pmod(F.xxhash64(F.lit("spare"), "doc_id"), F.lit(5)) == 0
    examples = stored(clean_examples(labels).withColumn("spare", ~F.col("clean") | spare), "resampling")
    share = examples.agg(F.avg(F.col("clean").cast("double"))).first()[0]
    texts = docs.select("doc_id", "text")
    log_ratios = np.zeros(BUCKETS + 1, dtype=np.float32)
    if share:
        log_ratios = fit_log_ratios(docs, examples.where("not spare"))
    weighed = stored(with_weights(texts, log_ratios).drop("text"), "resampling")
    limit = Limit()
    if share:
        told = weighed.join(F.broadcast(examples.where("spare")), "doc_id")
        table = told.select("clean", "log_weight", "log_passages").toArrow()
        limit = fit_limit(*(c.to_numpy() for c in table.columns), share)
    draws = with_draws(weighed, limit)
    k = draws.where(F.col("log_weight") >= limit.least).count()
    return log_ratios, limit, draws, kth_largest(draws.select("draw"), k)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log weight, its draw, and whether it is among those kept."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    _, _, draws, least = _fit(docs, read_text_table(spark, tables_dir, "labels"))
    return draws.withColumn("kept", F.col("draw") >= least)
