"""The operators applied to a folder of tables, each with production settings over whole tables.

Texts can be long, so most reports return digests of them: SHA-256 in lower-case hexadecimal of the UTF-8 text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotacast.llm import (
    bpe,
    decontamination,
    exact_dedup,
    line_dedup,
    quality,
    simhash,
    source_divergence,
    suffix_dedup,
    suffix_tree_lm,
    token_counts,
    whitening,
)
from quotacast.llm.text import fold

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that stand in ten documents or more: line counts and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of fifty bytes and more that a document with a smaller id holds."""
    cut = suffix_dedup.drop_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the number of equal words."""
    return decontamination.contaminated_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stands for all equal texts, and whether it is that document."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    rows, groups = exact_dedup.equal_text_groups(documents)
    rows = rows.select("doc_id", "row_id", "link", F.sha2(exact_dedup.content_of(F.col("text")), 256).alias("text_sha256"))
    return rows.join(groups, "link").select(
        "doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of all documents is held out from training."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels")
    model = quality.train_quality_model(quality.outside_fold(documents, 3, 1), quality.outside_fold(labels, 3, 1))
    scored = documents.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under the suffix tree and under plain word counts, both learned from
    nine tenths of the documents."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = suffix_tree_lm.train(quality.outside_fold(documents, 10, 0))
    held_out = suffix_tree_lm.score_documents(documents.where(fold(F.col("doc_id"), 10) == 0), model)
    return held_out.unionByName(model.training_scores).select(
        "doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def token_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again: digests of the ids (little-endian unsigned 32-bit
    integers) and of the decoded text. ``vocabulary`` is the path of a ``tokenizers`` JSON file, by default the
    word vocabulary in the folder TOKENIZER_DIR."""
    spec = bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, root, "documents"), spec), spec)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its near-duplicate group."""
    documents = _table(spark, root, "documents")
    prints = documents.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    groups = simhash.near_duplicate_groups(prints)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Up to four whitened components of every usable embedding, one row each, with the share of the variance they
    explain and how far the whitened vectors' covariance is from the identity."""
    vectors = whitening.on_grid(_table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    explained = F.lit((model.variances / (model.trace or 1.0)).tolist())
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens. ``vocabulary`` is
    the path of a byte-level ``tokenizers`` JSON file, by default the one in the folder TOKENIZER_DIR."""
    spec = bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    counted = token_counts.count_tokens(_table(spark, root, "documents"), spec)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far every two sources of a language differ in their terms, and the ten terms that set each source apart."""
    return source_divergence.source_divergence(_table(spark, root, "documents"))
