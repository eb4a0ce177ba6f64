"""The corpus pipeline on the smallest tables and on none."""

from __future__ import annotations

import os

import corpus_pipeline
from quotacast.llm import quality


def test_stages_only_remove_documents_and_encode_the_rest(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small).cache()
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).isEmpty() and 0 < kept.count() <= docs.count(), name
        docs = kept
    encoded = corpus_pipeline.encode(spark, docs, sf_small)
    assert encoded.count() == docs.count() == corpus_pipeline.run(spark, sf_small).count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf_small).isEmpty()


def test_quality_stage_keeps_labelled_good_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    kept = corpus_pipeline.keep_good_documents(spark, docs, sf_mid).select("doc_id")
    unseen = labels.join(quality.outside_fold(labels, 3, 1), "doc_id", "left_anti")
    rates = {q: unseen.where(f"quality = {q}").join(kept, "doc_id", "left_semi").count() / unseen.where(f"quality = {q}").count() for q in (0, 1)}
    assert rates[1] >= 0.97 and rates[0] <= 0.2, rates
