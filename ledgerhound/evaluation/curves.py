"""Exact precision-recall and ROC curves and the areas under them.

All metrics derive from a table of *operating points*: one row per group and distinct score, with
the counts flagged by ``score >= threshold``. Spark's built-in evaluator is unsuitable because it
bins the curve, and its ``areaUnderPR`` interpolates, which overstates average precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ledgerhound.functions.values import all_not_null
from ledgerhound.operators.running import (
    group_total,
    next_value,
    cumulative_sum,
    with_running_measures,
)
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import LABEL


def filter_evaluable_rows(scores_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label and score."""
    return scores_df.filter(all_not_null([LABEL, "score"]))


def _class_sum(label: int, value: Column) -> Column:
    return F.sum(when(col(LABEL) == label, value).otherwise(0))


def _descending_threshold_order() -> list[Column]:
    return [-col("threshold")]


def compute_operating_points(
    scores_df: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Return one row per group and distinct score, with the score as ``threshold``.

    ``pos`` and ``neg`` count the fraud and legitimate rows at exactly that score, ``tp`` and ``fp``
    count those at or above it, and ``positives`` and ``negatives`` are the group totals.
    ``next_threshold``, ``next_pos`` and ``next_neg`` describe the next lower score. The optional
    ``weight_col`` names a column holding each input row's frequency weight.
    """
    weight = col(weight_col) if weight_col else lit(1)
    counts_df = (
        filter_evaluable_rows(scores_df)
        .groupBy(*by, col("score").alias("threshold"))
        .agg(_class_sum(1, weight).alias("pos"), _class_sum(0, weight).alias("neg"))
    )
    measures = {
        "tp": cumulative_sum("pos"),
        "fp": cumulative_sum("neg"),
        "positives": group_total("pos"),
        "negatives": group_total("neg"),
        **{f"next_{name}": next_value(name) for name in ("threshold", "pos", "neg")},
    }
    return with_running_measures(
        materialize(counts_df),
        measures,
        by=by,
        order=_descending_threshold_order(),
        sort=True,
    )


def precision() -> Column:
    """Return the precision at an operating point."""
    return col("tp") / (col("tp") + col("fp"))


def recall() -> Column:
    """Return the recall at an operating point, or null if its group has no fraud rows."""
    return try_divide("tp", "positives")


def is_highest_threshold() -> Column:
    """Return a predicate matching the operating point with the highest threshold in each group."""
    return (col("tp") == col("pos")) & (col("fp") == col("neg"))


def _build_curve(
    points_df: DataFrame, by: Sequence[str], **columns: tuple[Column, float]
) -> DataFrame:
    """Select the curve columns and prepend a point with no predicted positives to each group."""
    point = struct(
        "threshold", *(value.alias(name) for name, (value, _) in columns.items())
    )
    start_point = struct(
        lit(None).alias("threshold"),
        *(lit(initial).alias(name) for name, (_, initial) in columns.items()),
    )
    return points_df.select(
        *by,
        inline(
            when(is_highest_threshold(), array(start_point, point)).otherwise(
                array(point)
            )
        ),
    )


def precision_recall_curve(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all operating points plus an endpoint (null threshold, precision 1, recall 0)."""
    return _build_curve(
        points_df,
        by,
        tp=(col("tp"), 0),
        fp=(col("fp"), 0),
        precision=(precision(), 1.0),
        recall=(recall(), 0.0),
    )


def roc_curve(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ROC curve from the origin, dropping intermediate points between equal steps."""
    is_redundant = expr("pos <=> next_pos AND neg <=> next_neg")
    return _build_curve(
        points_df.filter(is_highest_threshold() | ~is_redundant),
        by,
        fpr=(try_divide("fp", "negatives"), 0.0),
        tpr=(recall(), 0.0),
    )


def average_precision() -> Column:
    """Return an aggregate for average precision, which is null if there are no fraud rows."""
    return try_divide(F.sum(col("pos") * precision()), F.sum("pos"))


def roc_auc() -> Column:
    """Return an aggregate for ROC-AUC, counting tied positive-negative pairs as half concordant."""
    concordant_pairs = F.sum(col("neg") * (col("tp") - col("pos") / 2))
    return try_divide(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg"))


def ranking_metrics(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n``, ``frauds``, ``average_precision`` and ``roc_auc`` per group."""
    return points_df.groupBy(*by).agg(
        F.sum(col("pos") + col("neg")).alias("n"),
        F.sum("pos").alias("frauds"),
        average_precision().alias("average_precision"),
        roc_auc().alias("roc_auc"),
    )


def amount_recall_curve(
    scores_df: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Compute the fraudulent and legitimate payment amounts flagged at each threshold."""
    weight = col(weight_col) if weight_col else lit(1)
    weighted_amount = weight * col("amount")
    totals_df = (
        filter_evaluable_rows(scores_df)
        .filter(col("amount").isNotNull())
        .groupBy(*by, col("score").alias("threshold"))
        .agg(
            F.sum(weight).alias("n"),
            _class_sum(1, weighted_amount).alias("fraud"),
            _class_sum(0, weighted_amount).alias("honest"),
        )
    )
    measures = {
        "flagged": cumulative_sum("n"),
        "fraud_amount": cumulative_sum("fraud"),
        "honest_amount": cumulative_sum("honest"),
        "all_fraud": group_total("fraud"),
    }
    curve_df = with_running_measures(
        materialize(totals_df),
        measures,
        by=by,
        order=_descending_threshold_order(),
        sort=True,
    )
    amount_recall = try_divide("fraud_amount", "all_fraud").alias("amount_recall")
    return curve_df.select(
        *by, "threshold", "flagged", "fraud_amount", "honest_amount", amount_recall
    )
