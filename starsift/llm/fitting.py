"""Logistic regression models fitted on bounded samples."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import sample_at_most


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents per label by hash, returning ``doc_id``, ``label`` and ``text``.

    Labels other than 0 and 1 are ignored. For duplicate ids, the maximum label and text are used.
    """
    valid_labels_df = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    matched_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    negative_df, positive_df = (
        sample_at_most(
            matched_df.filter(f"label = {n}"), max_per_class, F.col("doc_id")
        )
        for n in (0, 1)
    )
    sampled_df = docs.select("doc_id", "text").join(
        F.broadcast(negative_df.union(positive_df)), "doc_id"
    )
    return sampled_df.groupBy("doc_id", "label").agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text")
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def base_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1 with add-one smoothing, which keeps the result finite even without data."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_ridge(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float
) -> np.ndarray:
    """Fit logistic regression weights, L2-regularised towards ``prior``, by Newton's method with bounded steps."""
    weights = prior.astype(float)
    for _ in range(200):
        predicted = probability(features @ weights)
        gradient = features.T @ (predicted - labels) + strength * (weights - prior)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularised logistic regression on boolean features by coordinate descent.

    Returns the intercept and sparse weights that minimise the total log loss plus ``penalty`` times the weights' L1 norm.
    """
    # Deduplicate rows with the same features and label, and weight them by their counts.
    rows, counts = np.unique(
        np.column_stack([features, labels.astype(bool)]), axis=0, return_counts=True
    )
    rows_by_feature = [np.arange(len(rows)), *map(np.flatnonzero, rows[:, :-1].T)]
    weights = np.zeros(len(rows_by_feature))
    log_odds = np.zeros(len(rows))
    for _ in range(500):
        previous_weights = weights.copy()
        for index, active_rows in enumerate(rows_by_feature):
            predicted = probability(log_odds[active_rows])
            gradient = counts[active_rows] @ (predicted - rows[active_rows, -1])
            hessian = counts[active_rows] @ (predicted * (1 - predicted)) + 1e-3
            unpenalised = weights[index] - gradient / hessian
            thresholded = (
                np.sign(unpenalised) * max(abs(unpenalised) - penalty / hessian, 0)
                if index
                else unpenalised
            )
            step = np.clip(thresholded - weights[index], -1, 1)
            weights[index] += step
            log_odds[active_rows] += step
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return float(weights[0]), weights[1:]
