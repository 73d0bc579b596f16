"""Training utilities shared by both classifiers: bounded sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in ``doc_id`` hash order, independent of partitioning."""
    return df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents as ``doc_id, label, text`` without shuffling the corpus.

    ``labels_df`` has ``doc_id`` and a ``label`` of 0 or 1. Label rows with a null or no matching
    document are ignored. Conflicting labels resolve to 1, and duplicate ids to the maximum text.
    """
    valid_labels_df = labels_df.filter(F.col("label").isNotNull()).join(
        docs_df.select("doc_id"), "doc_id", "semi"
    )
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sample_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_rows(deduped_labels_df, max_rows)), "doc_id"
    )
    return sample_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the weights that minimise log loss plus a ridge penalty, using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - targets) + ridge * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
