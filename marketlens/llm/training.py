"""Shared training utilities for the text classifiers: holdout split, sampling and model fitting."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, crc32

from marketlens.operators.sampling import sample_by_id
from marketlens.workspace import materialize

# Default maximum number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 20_000

_NUM_FOLDS = 5
_EXAMPLES_PER_TASK = 2_500
_MAX_ITERATIONS = 40


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier where the log-odds of label 1 are `intercept + weights @ features`."""

    weights: np.ndarray
    intercept: float


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, based on a hash of its `doc_id`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Deterministically sample at most `max_examples` labelled documents.

    The result has `label` in place of `doc_id`. Null labels are dropped, non-zero labels map to 1,
    and conflicting labels for a document resolve to 1. Examples are deduplicated so that a large
    group of duplicates cannot dominate the model.
    """
    doc_labels = materialize(
        labels.groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean")).cast("int").alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    num_labelled = max(doc_labels.count(), 1)
    candidate_labels = sample_by_id(
        doc_labels, "doc_id", min(1.0, 2 * max_examples / num_labelled)
    )
    sampled_labels = candidate_labels.orderBy(F.hash("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.join(broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
    num_partitions = math.ceil(min(num_labelled, max_examples) / _EXAMPLES_PER_TASK)
    return materialize(examples.repartition(num_partitions))


def fit_logistic(
    examples: DataFrame, num_features: int, l2_penalty: float
) -> LinearModel:
    """Fit an L2-regularized logistic regression of `label` on the unstandardized `features` vector.

    With no features or fewer than two classes, return an intercept-only model that predicts the
    smoothed positive rate.
    """
    num_examples, num_positives = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if not num_features or num_positives in (0, num_examples):
        return LinearModel(
            np.zeros(num_features),
            math.log((num_positives + 1) / (num_examples - num_positives + 1)),
        )
    model = LogisticRegression(
        regParam=l2_penalty / num_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-5,
    ).fit(examples)
    return LinearModel(model.coefficients.toArray(), model.intercept)
