"""The corpus operators applied to a folder of tables, with their production settings.

Each job takes (spark, tables_dir) and reads `<tables_dir>/<name>.parquet`.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.llm import (bpe, exact_dedup, html_text, licenses, mixing, periodic_runs, quality, simhash,
                                   token_files, url_filter, vectors, warc)
from expected_outcomes.sources.storage import run_folder

#: Lowest probability of being free of faults with which a text is kept.
LEAST_CLEAN = 0.5


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle=3, distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, by source weight."""
    plan = mixing.plan_copies(_read(spark, tables_dir, "documents"), F.lit(None).cast("string"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    found = exact_dedup.exact_duplicates(_read(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def grades(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 unreadable, 1 readable but toxic, 2 clean."""
    return labels.select(F.col("doc_id").alias("id"), F.when(F.col("quality") == 0, 0).when(
        F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is kept."""
    docs = _read(spark, tables_dir, "documents")
    model = quality.fit(docs, grades(_read(spark, tables_dir, "labels")), levels=3)
    return docs.select("doc_id", quality.reaches(F.col("text"), model).alias("reaches")).select(
        "doc_id", (F.col("reaches")[0] + F.col("reaches")[1]).alias("expected_grade"),
        F.col("reaches")[0].alias("p_readable"), F.col("reaches")[1].alias("p_clean"),
        (F.col("reaches")[1] >= LEAST_CLEAN).alias("kept"))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers, in lower-case hex."""
    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(one.values.to_numpy().astype("<u4").tobytes()).hexdigest() for one in lists])

    return digest(ids)


def _tokenizer() -> str:
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = _tokenizer()
    coded = bpe.encode(_read(spark, tables_dir, "documents"), tokenizer, F.struct("doc_id"))
    return coded.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        ids_digest(F.col("ids")).alias("ids_sha256"),
                        F.sha2(bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest found for every twentieth vector, among all others."""
    return vectors.nearest_neighbours(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and passages in every document."""
    return licenses.summary(*licenses.scan(_read(spark, tables_dir, "documents"))).withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    path = run_folder(spark, "archives")
    warc.write_archives(_read(spark, tables_dir, "pages"), path)
    return warc.read_records(spark, path).select(
        warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), warc.page_id(F.col("refers_to")).alias("refers_to"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.main_text(_read(spark, tables_dir, "pages"), url_filter.host_of(F.col("url")))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_places(spark: SparkSession, tables_dir: str, end: int = 2) -> DataFrame:
    """Write all token ids to files for training, and read back where every document lies in them."""
    tokenizer = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, tables_dir, "documents"), tokenizer, end, path)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) the number of its periodic runs, the longest one, and
    digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
