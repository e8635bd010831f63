"""Decision threshold selection from operating points, and evaluation on holdout data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from ledgerhound.evaluation import curves
from ledgerhound.evaluation.decisions import CONFUSION_CELLS, confusion_cells
from ledgerhound.functions.scores import DEFAULT_THRESHOLD, predict_label, safe_f1
from ledgerhound.functions.values import ratio_or_zero
from ledgerhound.operators.joins import lookup_join
from ledgerhound.sources.scratch import materialize

DEFAULT_PRECISION_FLOOR = 0.9

# Returned by the legacy precision-floor selector when the lowest score meets the floor.
_FALLBACK_THRESHOLD = 1.0


def _f1() -> Column:
    return safe_f1(curves.precision(), curves.recall())


def _f1_sort_key() -> Column:
    return struct(_f1(), -col("threshold"))


def _operating_point_struct() -> Column:
    return struct(
        "threshold",
        curves.precision().alias("precision"),
        curves.recall().alias("recall"),
        _f1().alias("f1"),
        "tp",
        "fp",
    )


def _has_frauds() -> Column:
    return col("positives") > 0


def best_f1_point() -> Column:
    """Return an aggregate for the operating point with the highest F1.

    Ties go to the lowest threshold. The result is null if there are no fraud rows.
    """
    return max_by(_operating_point_struct(), when(_has_frauds(), _f1_sort_key()))


def best_f1_or_highest_threshold() -> Column:
    """Return an aggregate for the best-F1 threshold, with a fallback for data without fraud.

    In that case every threshold has an F1 of 0, and the highest gives the fewest false positives.
    """
    return coalesce(best_f1_point()["threshold"], F.max("threshold"))


def precision_floor_point(floor: float = DEFAULT_PRECISION_FLOOR) -> Column:
    """Return an aggregate for the lowest-threshold point with a precision of at least ``floor``.

    This is the qualifying point with the highest recall. The result is null if none qualifies.
    """
    meets_floor = _has_frauds() & (curves.precision() >= floor)
    return min_by(_operating_point_struct(), when(meets_floor, col("threshold")))


def max_f1_thresholds(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's best-F1 threshold with its precision, recall and F1."""
    best_df = points_df.groupBy(*by).agg(best_f1_point().alias("best"))
    return best_df.select(
        *by, "best.threshold", "best.precision", "best.recall", "best.f1"
    )


def precision_floor_thresholds(
    points_df: DataFrame, by: Sequence[str] = (), floor: float = DEFAULT_PRECISION_FLOOR
) -> DataFrame:
    """Return each group's highest-recall threshold with a precision of at least ``floor``."""
    best_df = points_df.groupBy(*by).agg(precision_floor_point(floor).alias("best"))
    is_feasible = col("best").isNotNull().alias("feasible")
    return best_df.select(
        *by, is_feasible, "best.threshold", "best.precision", "best.recall"
    )


def evaluation_summary(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ROC-AUC, average precision, and the best-F1 threshold with its confusion matrix."""
    summary_df = points_df.groupBy(*by).agg(
        curves.roc_auc().alias("roc_auc"),
        curves.average_precision().alias("pr_auc"),
        best_f1_point().alias("best"),
        F.sum("pos").alias("frauds"),
        F.sum("neg").alias("honest"),
    )
    tp = coalesce("best.tp", lit(0))
    fp = coalesce("best.fp", lit(0))
    return summary_df.select(
        *by,
        "roc_auc",
        "pr_auc",
        col("best.threshold").alias("best_threshold"),
        col("best.f1").alias("f1_at_best"),
        (col("honest") - fp).alias("tn"),
        fp.alias("fp"),
        (col("frauds") - tp).alias("fn"),
        tp.alias("tp"),
    )


def holdout_report(
    validation_df: DataFrame,
    test_df: DataFrame,
    by: Sequence[str],
    floor: float = DEFAULT_PRECISION_FLOOR,
) -> DataFrame:
    """Select max-F1 and precision-floor thresholds on validation data and evaluate on test data."""
    criteria = create_map(
        lit("max_f1"),
        best_f1_point()["threshold"],
        lit("min_precision"),
        precision_floor_point(floor)["threshold"],
    )
    points_df = curves.compute_operating_points(validation_df, by)
    thresholds_df = materialize(points_df.groupBy(*by).agg(criteria.alias("criteria")))
    exploded_criteria = explode("criteria").alias("criterion", "threshold")
    confusion_df = (
        lookup_join(curves.filter_evaluable_rows(test_df), thresholds_df, by)
        .select("*", exploded_criteria)
        .groupBy(*by, "criterion")
        .agg(*confusion_cells(predict_label("score", col("threshold"))))
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        thresholds_df.select(*by, exploded_criteria)
        .join(confusion_df, [*by, "criterion"], "left")
        .fillna(0, subset=list(CONFUSION_CELLS))
        .withColumns(
            {
                "precision": ratio_or_zero(tp, tp + fp),
                "recall": ratio_or_zero(tp, tp + fn),
            }
        )
    )


def _decision_rule(threshold: Column, tp: Column, fp: Column) -> Column:
    return struct(threshold.alias("threshold"), tp.alias("tp"), fp.alias("fp"))


def _fixed_threshold_rule(threshold: float) -> Column:
    """Return an aggregate for ``tp`` and ``fp`` at any threshold, not only an observed score."""
    is_flagged = (col("threshold") >= threshold).cast("int")
    return _decision_rule(
        lit(threshold), F.sum(is_flagged * col("pos")), F.sum(is_flagged * col("neg"))
    )


def _legacy_selection(precision: Column, recall: Column, rule: Column) -> Column:
    """Build a struct of a legacy selector's reported metrics and its rule (null on fallback)."""
    return struct(
        precision.alias("precision"), recall.alias("recall"), rule.alias("rule")
    )


def _audit_row(
    selector_name: str, selection: Column, fallback: float = DEFAULT_THRESHOLD
) -> Column:
    rule = coalesce(selection["rule"], _fixed_threshold_rule(fallback))
    return struct(
        lit(selector_name).alias("picker"),
        rule["threshold"].alias("threshold"),
        selection["precision"].alias("reported_precision"),
        selection["recall"].alias("reported_recall"),
        try_divide(rule["tp"], rule["tp"] + rule["fp"]).alias("actual_precision"),
        (rule["tp"] / F.sum("pos")).alias("actual_recall"),
    )


def audit_legacy_thresholds(
    points_df: DataFrame, by: Sequence[str] = (), floor: float = DEFAULT_PRECISION_FLOOR
) -> DataFrame:
    """Reproduce three legacy threshold selectors so that their thresholds can be audited.

    Each has an off-by-one error: it finds the correct point but returns the next lower score, so
    its reported and actual metrics differ. The result includes both. 'f1_baseline' also ignores
    the lowest score, and the other two return a constant when the lowest score is selected.
    """
    threshold = col("threshold")
    tp = col("tp")
    fp = col("fp")
    has_lower = col("next_threshold").isNotNull()
    next_lower_rule = _decision_rule(
        col("next_threshold"), tp + col("next_pos"), fp + col("next_neg")
    )
    point = _legacy_selection(
        curves.precision(), curves.recall(), when(has_lower, next_lower_rule)
    )
    # The curve's endpoint above all scores (precision 1, recall 0) is selected as a last resort.
    highest_rule = max_by(_decision_rule(threshold, tp, fp), threshold)
    endpoint = _legacy_selection(lit(1.0), lit(0.0), highest_rule)
    endpoint_if_feasible = endpoint.withField(
        "rule", when(lit(floor <= 1), highest_rule)
    )

    best_f1 = max_by(point, _f1_sort_key())
    best_f1_above_lowest = max_by(point, when(has_lower, _f1_sort_key()))
    lowest_feasible = min_by(point, when(curves.precision() >= floor, threshold))
    audit_rows = array(
        _audit_row("f1_chrono", best_f1),
        _audit_row("f1_baseline", coalesce(best_f1_above_lowest, endpoint)),
        _audit_row(
            "precision_floor",
            coalesce(lowest_feasible, endpoint_if_feasible),
            _FALLBACK_THRESHOLD,
        ),
    )
    audit_df = (
        points_df.filter(_has_frauds()).groupBy(*by).agg(audit_rows.alias("pickers"))
    )
    return audit_df.select(*by, inline("pickers"))
