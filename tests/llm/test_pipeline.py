"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_empty_documents_pass_through(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0
