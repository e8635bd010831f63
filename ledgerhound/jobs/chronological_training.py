"""Chronological training job: train, validate and test on consecutive time-based splits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from ledgerhound.evaluation import curves, thresholds
from ledgerhound.evaluation.decisions import classification_report, confusion_matrix
from ledgerhound.functions.scores import predict_label
from ledgerhound.models.payment_model import PaymentModel
from ledgerhound.models.trees import (
    SAMPLED_TREES,
    BoostedTrees,
    TreeSettings,
    fit_boosted_trees,
)
from ledgerhound.models.vectors import build_split_examples, compute_training_median
from ledgerhound.operators.quantiles import exact_median
from ledgerhound.operators.splits import DEFAULT_SEED, filter_split
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import LABEL, PAYMENTS


class ChronologicalRun(NamedTuple):
    """Results of a chronological training run."""

    model: BoostedTrees
    model_path: str
    """Path of the saved model and its threshold, used by the payment scoring job."""
    validation: Row
    """The model name, its average precision, and the threshold with its precision and recall."""
    test_confusion: DataFrame
    test_report: DataFrame
    scored: DataFrame
    """Every timestamped, labelled payment with its split, score and prediction."""


def _validation_summary(
    points: DataFrame, model_name: str, min_precision: float | None
) -> DataFrame:
    if min_precision is None:
        criterion = "max F1"
        point = thresholds.best_f1_point()
        threshold = thresholds.best_f1_or_highest_threshold()
    else:
        criterion = f"max recall at precision >= {min_precision}"
        point = thresholds.precision_floor_point(min_precision)
        threshold = point["threshold"]
    return points.agg(
        lit(model_name).alias("model"),
        curves.average_precision().alias("average_precision"),
        lit(criterion).alias("criterion"),
        threshold.isNotNull().alias("feasible"),
        threshold.alias("threshold"),
        point["precision"].alias("precision"),
        point["recall"].alias("recall"),
    )


def run_chronological_training(
    spark: SparkSession,
    payments_path: str,
    output_dir: str,
    min_precision: float | None = None,
    seed: int = DEFAULT_SEED,
    trees: TreeSettings = SAMPLED_TREES,
    leak_free: bool = False,
) -> ChronologicalRun:
    """Fit boosted trees on the earliest 60% of payments and tune a threshold on the next 20%.

    The threshold maximizes F1 or, given ``min_precision``, recall subject to that precision
    floor; if the floor cannot be met, the threshold is null and no payment is flagged. Writes
    ``model``, ``scores``, ``validation``, ``validation_pr_curve``, ``test_confusion`` and
    ``test_report``.

    The prior average for a user's first payment is imputed with the median of all amounts or, with
    ``leak_free``, the median of the training split only.
    """
    payments = PAYMENTS.read(spark, payments_path)
    median = (
        compute_training_median(payments)
        if leak_free
        else exact_median(payments, "amount")
    )
    examples = build_split_examples(payments, median)
    model = fit_boosted_trees(filter_split(examples, "train"), trees, seed=seed)

    output = JobOutputDirectory(spark, output_dir)
    scores = output.table(
        "scores", model.score(examples).select("tx_id", "split", LABEL, "score")
    )
    points = curves.compute_operating_points(filter_split(scores, "val"))
    output.table("validation_pr_curve", curves.precision_recall_curve(points))
    summary = _validation_summary(points, trees.name, min_precision)
    validation = output.csv("validation", summary).first()
    model_path = output.publish(
        "model", PaymentModel(model, median, validation.threshold).save
    )

    matrix = confusion_matrix(
        filter_split(scores, "test"), threshold=validation.threshold
    )
    test_confusion = output.csv("test_confusion", matrix)
    test_report = output.csv("test_report", classification_report(test_confusion))
    threshold = lit(validation.threshold).cast("double")
    scored = scores.withColumns(
        {"threshold": threshold, "pred": predict_label("score", threshold)}
    )
    return ChronologicalRun(
        model, model_path, validation, test_confusion, test_report, scored
    )
