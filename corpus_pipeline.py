"""From raw documents to token ids of a clean, deduplicated, mixed corpus.

Each stage is a function of (spark, docs, tables_dir); what it returns is
written and read again as the next one's documents. All stages but the last
keep the columns of `documents`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.llm import bpe, exact_dedup, mixing, quality, simhash
from expected_outcomes.llm.queries import LEAST_CLEAN, grades
from expected_outcomes.sources.storage import materialize


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are probably unreadable or toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.fit(docs, grades(labels), levels=3)
    return docs.where(quality.reaches(F.col("text"), model)[1] >= LEAST_CLEAN)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = bpe.encode(docs, tokenizer, F.struct("doc_id", "lang", "source"))
    return coded.select("doc.*", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_clean),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if i < len(STAGES) - 1:
            docs = materialize(docs, "corpus-stage")
    return docs
