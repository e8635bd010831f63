"""Confusion matrices and classification reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from ledgerhound.evaluation.curves import filter_evaluable_rows
from ledgerhound.functions.scores import DEFAULT_THRESHOLD, predict_label
from ledgerhound.functions.values import ratio_or_zero
from ledgerhound.sources.tables import LABEL

# The (label, prediction) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_METRIC_NAMES = ("precision", "recall", "f1")


def confusion_cells(prediction: Column, weight: Column | int = 1) -> list[Column]:
    """Return aggregates for the four confusion matrix cells, each defaulting to 0."""
    return [
        coalesce(
            F.sum(
                when((col(LABEL) == label) & (prediction == predicted_label), weight)
            ),
            lit(0),
        ).alias(name)
        for name, (label, predicted_label) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float | None = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` per group for the rule ``score >= threshold``."""
    return (
        filter_evaluable_rows(scores_df)
        .groupBy(*by)
        .agg(*confusion_cells(predict_label("score", threshold)))
    )


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> Column:
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return struct(
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        (tp + fn).alias("support"),
    )


def _report_row(name: str, values: Sequence[Column], support: Column) -> Column:
    metric_cols = [
        value.cast("double").alias(metric)
        for metric, value in zip(_METRIC_NAMES, values)
    ]
    return struct(lit(name).alias("row_name"), *metric_cols, support.alias("support"))


def classification_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return five rows per confusion matrix: both classes, accuracy, macro and weighted averages.

    Accuracy is reported in the ``f1`` column. Undefined metrics (0/0) are reported as 0.
    """
    legit, fraud = col("honest"), col("fraud")
    total_support = legit["support"] + fraud["support"]
    accuracy = ratio_or_zero(col("tn") + col("tp"), total_support)
    weighted_averages = [
        ratio_or_zero(
            legit[m] * legit["support"] + fraud[m] * fraud["support"], total_support
        )
        for m in _METRIC_NAMES
    ]
    report_rows = array(
        _report_row("0", [legit[m] for m in _METRIC_NAMES], legit["support"]),
        _report_row("1", [fraud[m] for m in _METRIC_NAMES], fraud["support"]),
        _report_row("accuracy", [lit(None), lit(None), accuracy], total_support),
        _report_row(
            "macro avg",
            [(legit[m] + fraud[m]) / 2 for m in _METRIC_NAMES],
            total_support,
        ),
        _report_row("weighted avg", weighted_averages, total_support),
    )
    metrics_by_class = {
        "honest": _class_metrics("tn", "fn", "fp"),
        "fraud": _class_metrics("tp", "fp", "fn"),
    }
    return confusion_df.withColumns(metrics_by_class).select(*by, inline(report_rows))
