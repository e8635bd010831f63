"""Monitoring jobs for production models: review queues, calibration and feature drift."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhound.evaluation import calibration
from ledgerhound.evaluation.review import QUEUE_LENGTH, build_review_queues
from ledgerhound.models.vectors import CATEGORICAL_FEATURES
from ledgerhound.operators.drift import weekly_drift
from ledgerhound.sources.scratch import workspace
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import LABEL, MODEL_SCORES, PAYMENTS, RISK_SIGNALS


class CalibrationResult(NamedTuple):
    """Results of a calibration run."""

    mapping_path: str
    scores: DataFrame
    errors: DataFrame
    """Each model's Brier score on labelled test rows, before and after calibration."""


def run_review_queue(
    spark: SparkSession,
    scores_path: str,
    payments_path: str,
    output_dir: str,
    queue_length: int = QUEUE_LENGTH,
) -> DataFrame:
    """Write each model's daily queue of the highest-risk accounts as ``queues`` and return it."""
    scores = MODEL_SCORES.read(spark, scores_path)
    payments = PAYMENTS.read(spark, payments_path)
    return JobOutputDirectory(spark, output_dir).table(
        "queues", build_review_queues(scores, payments, queue_length)
    )


def run_score_calibration(
    spark: SparkSession,
    scores_path: str,
    output_dir: str,
    mapping_path: str | None = None,
) -> CalibrationResult:
    """Calibrate logged scores to fraud probabilities; write ``scores`` and ``errors``.

    Unless ``mapping_path`` is given, an isotonic mapping is fitted on the validation rows and
    saved as ``mapping``. Input rows are deduplicated first.
    """
    output = JobOutputDirectory(spark, output_dir)
    holdout = col("holdout")
    score_log = MODEL_SCORES.read(spark, scores_path).filter(col("score").isNotNull())
    with workspace(spark) as materialize:
        scores = materialize(
            score_log.select(
                "model_name", "tx_id", "holdout", LABEL, "score"
            ).distinct()
        )
        if mapping_path is None:
            mapping = calibration.fit_isotonic_mapping(scores.filter(holdout == "val"))
            mapping_path = output.publish("mapping", mapping.write.parquet)
        calibrated = calibration.with_probability(
            scores, spark.read.parquet(mapping_path)
        )
        calibrated = output.table("scores", calibrated)
    brier_scores = calibration.compute_brier_scores(
        calibrated.filter(holdout == "test")
    )
    return CalibrationResult(
        mapping_path,
        calibrated,
        output.csv("errors", brier_scores.orderBy("model_name")),
    )


def run_feature_drift(
    spark: SparkSession, payments_path: str, output_dir: str
) -> DataFrame:
    """Compute the weekly drift of each payment feature and write it as the CSV ``drift``."""
    payments = PAYMENTS.read(spark, payments_path)
    drift = weekly_drift(payments, ("amount", *RISK_SIGNALS), CATEGORICAL_FEATURES)
    return JobOutputDirectory(spark, output_dir).csv(
        "drift", drift.orderBy("week_start", "feature")
    )
