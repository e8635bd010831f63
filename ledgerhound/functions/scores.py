"""Column expressions for labels, scores and predictions."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, lit, when

from ledgerhound.functions.values import as_column, category_at

DEFAULT_THRESHOLD = 0.5

# Added to the F1 denominator so that F1 is 0 when precision and recall are both 0.
F1_EPSILON = 1e-12

# Display names of the labels 0 and 1.
CLASS_NAMES = ("Non-Fraud", "Fraud")


def class_name(label: Column | str) -> Column:
    """Return the display name of a label, or null if it has none."""
    return category_at(CLASS_NAMES, as_column(label))


def safe_f1(precision: Column, recall: Column) -> Column:
    """Compute the F1 score used to compare thresholds, avoiding division by zero."""
    return 2 * precision * recall / (precision + recall + F1_EPSILON)


def predict_label(score: Column | str, threshold: Column | float | None) -> Column:
    """Return 1 if the score is at or above the threshold, else 0; null if the score is null.

    A null threshold means no acceptable threshold was found, so no row is flagged.
    """
    score = as_column(score)
    is_flagged = coalesce(score >= lit(threshold), lit(False))
    return when(score.isNotNull(), is_flagged.cast("int"))


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-margin))


def fraud_probability(probabilities: Column | str) -> Column:
    """Extract the fraud class probability from an MLlib probability vector."""
    return vector_to_array(as_column(probabilities))[1]
