"""Shared classifier utilities: train/holdout splitting, bounded training samples and linear model fitting."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from tallymill.functions import ColumnOrName, as_column

# Maps signed margins to the loss values and their first and second derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_TOLERANCE = 1e-7


def is_held_out(doc_id: ColumnOrName) -> Column:
    """Return whether a document is in the one-third holdout set. Documents with a null id are never held out."""
    return (crc32(as_column(doc_id).cast("string").cast("binary")) % 3).eqNullSafe(1)


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id with a 0/1 label. Nulls are dropped, and conflicts resolve to 1."""
    binary_labels = labels.select(
        "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return binary_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_per_label(materialized_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``doc_id`` hashes, or all rows if there are fewer.

    The rows are counted first so that a hash prefilter leaves only about ``2 * n`` rows for the final sort.
    """
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = 2 * (n + 50) / max(materialized_df.count(), 1)
    return (
        materialized_df.where(normalized_hash <= fraction)
        .orderBy(normalized_hash, *materialized_df.columns)
        .limit(n)
    )


def for_each_label(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` separately to the rows with ``label`` 0 and ``label`` 1, and union the results."""
    negative, positive = (
        transform(df.where(col("label") == label)) for label in (0, 1)
    )
    return negative.union(positive)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the logistic loss and its first and second derivatives."""
    error = np.exp(-np.logaddexp(0, margins))
    return np.logaddexp(0, -margins), -error, error * (1 - error)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the squared hinge (SVM) loss and its first and second derivatives."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge, 2.0 * (hinge > 0)


def fit_linear(
    features: np.ndarray, labels: np.ndarray, loss: LossFunction, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the total loss plus a ridge ``penalty``, using Newton's method.

    The bias is also lightly regularized, so a solution exists even for single-class or empty input.
    """
    signed_features = (
        np.column_stack([features, np.ones(len(features))])
        * (2.0 * labels - 1)[:, None]
    )
    ridge = penalty * np.append(np.ones(features.shape[1]), 0.01)

    def compute_cost(weights: np.ndarray) -> float:
        return loss(signed_features @ weights)[0].sum() + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge))
    while True:
        _, gradient, curvature = loss(signed_features @ weights)
        hessian_factor = (
            signed_features[curvature > 0] * np.sqrt(curvature[curvature > 0])[:, None]
        )
        step = np.linalg.solve(
            hessian_factor.T @ hessian_factor + np.diag(ridge),
            signed_features.T @ gradient + ridge * weights,
        )
        previous_cost = compute_cost(weights)
        while (new_cost := compute_cost(weights - step)) > previous_cost:
            step /= 2
        weights -= step
        if previous_cost - new_cost <= _TOLERANCE * previous_cost:
            return weights[:-1], float(weights[-1])
