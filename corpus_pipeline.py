"""From a crawl to training tokens: five stages, each reading what the one before it kept.

Low-quality documents go first, then exact copies, near copies and documents that repeat benchmark items. What
is left is encoded to token ids. Every stage is a function of (spark, docs, root): ``docs`` are the documents so
far and ``root`` is the folder with the other tables (labels, benchmark).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotacast.llm import bpe, decontamination, exact_dedup, quality, queries, simhash
from quotacast.llm.text import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on this crawl's labels, scores at 0.5 or more."""
    labels = quality.outside_fold(spark.read.parquet(f"{root}/labels.parquet"), 3, 1)
    model = quality.train_quality_model(quality.outside_fold(docs, 3, 1), labels)
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints of three-word shingles within two bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that overlap no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id and token ids of every document, with the word vocabulary in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY)
    return bpe.encode_documents(docs, bpe.read_vocabulary(path))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; every result is written and read again by the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
