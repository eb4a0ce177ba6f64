"""Quality classifier trained from trusted documents and unlabelled web text.

Only good documents are labelled reliably; everything else is a mixture of good and bad. The classifier
minimises the non-negative unbiased risk of positive-unlabelled learning: the risk of calling unlabelled text
good, less the part of it that the good documents explain, never below zero. The share of good documents
among all (the class prior) is estimated from the labelled rows.

A text is described by how often each kind of character follows each other kind, and by how its words repeat,
so the score needs no vocabulary and works for any language.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.llm.text import fold

# Training rows taken at most from the good documents and from the unlabelled ones.
SAMPLE_ROWS = 8000

_KINDS = 20


def _character_kinds() -> np.ndarray:
    """Kind of each byte: small, capital, digit, blank, line feed, other control, beyond ASCII, or one of
    several groups of punctuation."""
    kinds = np.full(256, 6)
    kinds[:128] = 5
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n"]
    groups += [".", ",", "!", "?", "|", "'\"`", "-_", ";:", "()[]{}<>", "/\\", "#&$%@", "*+=~^"]
    for kind, characters in enumerate(groups):
        kinds[list(characters.encode())] = kind if kind < 5 else kind + 2
    return kinds


_KIND_OF = _character_kinds()
N_FEATURES = _KINDS * _KINDS + 6


def features(text: bytes) -> np.ndarray:
    """Numbers that describe a whole UTF-8 text; all zero for an empty one."""
    out = np.zeros(N_FEATURES, np.float32)
    words = text.split()
    if not words:
        return out
    kinds = _KIND_OF[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS)
    n = len(words)
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    capitals = sum(map(bytes.isupper, words)) / n
    out[:-6] = np.log1p(1000 * pairs / max(1, len(text) - 1)) / 7
    out[-6:] = np.log1p(100 * again) / 5, np.log1p(100 * capitals) / 5, len(set(words)) / n, np.log1p(n) / 10, len(text) / n / 20, 1
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of a logistic classifier with one small hidden layer."""

    hidden: np.ndarray
    out: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each described text is good."""
        return 1 / (1 + np.exp(-(np.tanh(rows @ self.hidden) @ self.out)))


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, width: int = 16) -> QualityModel:
    """Minimise the non-negative unbiased risk with sigmoid loss by Adam.

    When the estimated risk on bad text falls below zero, the step goes back up that term instead, which
    keeps the model from explaining the unlabelled rows by heart.
    """
    random = np.random.default_rng(7)
    weights = [random.normal(0, 1 / np.sqrt(N_FEATURES), (N_FEATURES, width)), random.normal(0, 1 / np.sqrt(width), width)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    rows = np.concatenate([positives, unlabelled])
    n_good = len(positives)
    for step in range(1, steps + 1):
        middle = np.tanh(rows @ weights[0])
        good = 1 / (1 + np.exp(-np.clip(middle @ weights[1], -30, 30)))
        slope = good * (1 - good)
        bad_risk = good[n_good:].mean() - prior * good[:n_good].mean()
        # d risk / d logit: good rows called bad cost prior * (1 - good); unlabelled rows called good cost good.
        push = np.r_[-prior * slope[:n_good] / n_good, np.zeros(len(unlabelled))]
        on_bad = np.r_[-prior * slope[:n_good] / n_good, slope[n_good:] / len(unlabelled)]
        push = push + on_bad if bad_risk >= 0 else -on_bad
        back = np.outer(push, weights[1]) * (1 - middle**2)
        for weight, moment, gradient in zip(weights, moments, (rows.T @ back, middle.T @ push)):
            gradient = gradient + 1e-5 * weight
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.999 * moment[1] + 0.001 * gradient**2
            weight -= 0.02 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(*weights)


def _described(documents: DataFrame) -> np.ndarray:
    """Features of a bounded set of documents, computed by the tasks."""

    def describe(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            rows = [features(t.as_py() or b"").tobytes() for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["row"])

    rows = [r.row for r in documents.select("text").mapInArrow(describe, "row binary").collect()]
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, N_FEATURES).astype(np.float64)


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn what ``labels.quality`` marks, from ``sample_rows`` good and as many unlabelled documents at most.

    Samples are the documents with the smallest hash of their id, so they do not depend on the order of rows.
    Returns None when there is no good document to learn from.
    """
    marked = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    prior = marked.agg(F.avg(F.col("good").cast("double"))).first()[0]
    first = lambda ids: F.broadcast(ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    positives = _described(documents.join(first(marked.where("good")), "doc_id", "left_semi"))
    unlabelled = _described(documents.join(first(documents), "doc_id", "left_semi"))
    if not len(positives) or not len(unlabelled):
        return None
    return fit(positives, unlabelled, min(0.98, max(0.02, prior)))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Score from 0 to 1 of a text column, higher for good text; 0.5 for all without a model."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array(np.full(len(texts), 0.5))
        parts = []
        for start in range(0, len(texts), 1024):
            rows = [features(t.as_py() or b"") for t in texts.slice(start, 1024).cast(pa.large_binary())]
            parts.append(model.scores(np.stack(rows)))
        return pa.array(np.concatenate(parts))

    return score(text)


def outside_fold(df: DataFrame, folds: int, held_out: int) -> DataFrame:
    """The rows whose document is not in the held-out fold."""
    return df.where(fold(F.col("doc_id"), folds) != held_out)
