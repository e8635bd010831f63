"""Approximate evaluation of very large score logs, with bounded error and no global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from ledgerhound.evaluation import curves
from ledgerhound.evaluation.thresholds import best_f1_point
from ledgerhound.functions.values import literal
from ledgerhound.operators.balance import count_frauds, count_honest
from ledgerhound.operators.cards import filter_fraud_rows
from ledgerhound.operators.joins import lookup_join
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import LABEL

DEFAULT_TOLERANCE = 0.005

# Equal-width log-odds bins give finer resolution near 0 and 1. A group has at most 20,481 bins.
_BINS_PER_UNIT = 256
_MAX_LOG_ODDS = 40.0

_RECALL_STEPS = 100


def _score_bin() -> Column:
    score = col("score")
    log_odds = when(score >= 1, _MAX_LOG_ODDS).when(score > 0, log(score / (1 - score)))
    return floor(_BINS_PER_UNIT * greatest(log_odds, lit(-_MAX_LOG_ODDS)))


def _bins_to_operating_points(
    bins_df: DataFrame, by: Sequence[str], order: Column
) -> DataFrame:
    """Convert a bounded number of bins per group into operating points."""
    group_window = Window.partitionBy(*by)
    return bins_df.withColumns(
        {
            "tp": F.sum("pos").over(group_window.orderBy(order)),
            "fp": F.sum("neg").over(group_window.orderBy(order)),
            "positives": F.sum("pos").over(group_window),
        }
    )


def _metric_aggregates() -> list[Column]:
    return [
        F.sum(col("pos") + col("neg")).alias("n"),
        F.sum("pos").alias("frauds"),
        curves.average_precision().alias("average_precision"),
        curves.roc_auc().alias("roc_auc"),
        best_f1_point()["threshold"].alias("threshold"),
    ]


def _max_error_bound() -> Column:
    """Return an aggregate bounding the metric error over all score orderings within the bins."""
    pos = col("pos")
    neg = col("neg")
    tp = col("tp")
    fp = col("fp")
    is_ambiguous = (col("threshold") < col("highest")) & (pos > 0)

    def f1(false_positives: Column) -> Column:
        return try_divide(2 * tp, col("positives") + tp + false_positives)

    best_precision = tp / (tp + fp - neg)
    worst_precision = (tp - pos + 1) / (tp - pos + 1 + fp)
    precision_error = F.sum(
        when(is_ambiguous, pos * (best_precision - worst_precision))
    )
    pair_error = F.sum(when(is_ambiguous, pos / 2 * neg))
    return greatest(
        try_divide(precision_error, F.sum(pos)),
        try_divide(pair_error, F.sum(pos).cast("double") * F.sum(neg)),
        F.max(when(is_ambiguous, f1(fp - neg))) - F.max(f1(fp)),
        lit(0.0),
    )


def approximate_metrics(
    scores_df: DataFrame, by: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Estimate ranking metrics and a best-F1 threshold, each guaranteed to within ``tolerance``.

    A single pass builds a score histogram, whose counts also bound the binning error. Groups
    whose scores are too concentrated to meet the tolerance fall back to exact evaluation.
    """
    bins_df = (
        curves.filter_evaluable_rows(scores_df)
        .groupBy(*by, _score_bin().alias("bin"))
        .agg(
            count_frauds().alias("pos"),
            count_honest().alias("neg"),
            F.min("score").alias("threshold"),
            F.max("score").alias("highest"),
        )
    )
    points_df = _bins_to_operating_points(bins_df, by, desc("bin"))
    estimates_df = materialize(
        points_df.groupBy(*by).agg(
            *_metric_aggregates(), (_max_error_bound() < tolerance).alias("certain")
        )
    )
    within_tolerance_df = estimates_df.filter("certain").drop("certain")
    fallback_groups_df = estimates_df.filter("NOT certain").select(
        struct(*by).alias("_group")
    )
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    keyed_df = scores_df.withColumn("_group", struct(*by))
    exact_points_df = curves.compute_operating_points(
        lookup_join(keyed_df, fallback_groups_df, ["_group"], "left_semi"), by
    )
    return within_tolerance_df.unionByName(
        exact_points_df.groupBy(*by).agg(*_metric_aggregates())
    )


def _with_threshold_step(df: DataFrame) -> DataFrame:
    """Add ``step``, the number of descending ``thresholds`` above the score, by binary search."""
    step = col("step")
    df = df.withColumn("step", lit(0))
    for bit in reversed(range(_RECALL_STEPS.bit_length())):
        stride = 1 << bit
        is_above_score = get("thresholds", step + (stride - 1)) > col("score")
        df = df.withColumn("step", step + when(is_above_score, stride).otherwise(0))
    return df


def approximate_precision_recall_curve(
    scores_df: DataFrame, by: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return an exact curve point near each 1% recall step, for groups that contain fraud.

    A quantile sketch of the fraud scores selects thresholds within ``rank_error`` of each target
    recall, and a second pass computes their exact counts. The ``by`` columns must not be null.
    """
    scores_df = curves.filter_evaluable_rows(scores_df).select(*by, LABEL, "score")
    target_recalls = [
        percent / _RECALL_STEPS for percent in range(1, _RECALL_STEPS + 1)
    ]
    quantile_levels = literal(target_recalls, "array<double>")
    negated_quantiles = percentile_approx(
        -col("score"), quantile_levels, round(1 / rank_error)
    )
    thresholds_df = materialize(
        filter_fraud_rows(scores_df)
        .groupBy(*by)
        .agg(transform(negated_quantiles, lambda value: -value).alias("thresholds"))
    )
    counts_df = (
        _with_threshold_step(lookup_join(scores_df, thresholds_df, by))
        .groupBy(*by, "step")
        .agg(count_frauds().alias("pos"), count_honest().alias("neg"))
    )
    steps_df = thresholds_df.select(
        *by, posexplode("thresholds").alias("step", "threshold")
    )
    points_df = _bins_to_operating_points(
        steps_df.unionByName(counts_df, allowMissingColumns=True), by, col("step")
    )
    return points_df.filter(col("threshold").isNotNull()).select(
        *by,
        (col("step") + 1).alias("recall_pct"),
        "threshold",
        "tp",
        "fp",
        curves.precision().alias("precision"),
        curves.recall().alias("recall"),
    )
