"""Evaluation job: measure how well each model's test scores separate fraud from non-fraud."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhound.evaluation import curves
from ledgerhound.evaluation.thresholds import evaluation_summary
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import MODEL_SCORES


def write_evaluation(
    scored: DataFrame, output: JobOutputDirectory, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``roc_curve``, ``pr_curve`` and ``metrics`` using a single sort; return the metrics."""
    points = materialize(curves.compute_operating_points(scored, group_cols))
    results = output.write_all(
        tables={
            "roc_curve": lambda: curves.roc_curve(points, group_cols),
            "pr_curve": lambda: curves.precision_recall_curve(points, group_cols),
        },
        csv={"metrics": lambda: evaluation_summary(points, group_cols)},
    )
    return results["metrics"]


def run_model_evaluation(
    spark: SparkSession, scores_path: str, output_dir: str, holdout: str = "test"
) -> DataFrame:
    """Evaluate every model in a score log on one holdout set, and return one row per model."""
    scores = MODEL_SCORES.read(spark, scores_path).filter(col("holdout") == holdout)
    return write_evaluation(
        scores, JobOutputDirectory(spark, output_dir), ["model_name"]
    )
