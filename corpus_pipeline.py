"""From raw documents to training tokens.

Documents that don't look like clean text go, one of each group of near-duplicates
stays, secrets are masked, sources are mixed to their weights, and what is left is
encoded as byte-level BPE tokens. Each stage takes what the one before has kept,
stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventline.llm import byte_bpe, credentials, mixing, resampling, simhash
from eventline.llm.tables import read_text_table, stored


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return resampling.keep_clean(docs, read_text_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return credentials.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.encode_documents(docs, ranks)


STAGES = [
    ("quality classifier", keep_clean),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = read_text_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
