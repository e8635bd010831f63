"""Backtest jobs that evaluate the logistic regression baseline out of sample."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.evaluation.curves import compute_operating_points, ranking_metrics
from ledgerhound.models.validation import cross_validated_scores, walk_forward_scores
from ledgerhound.operators.splits import DEFAULT_SEED
from ledgerhound.sources.csv_files import read_cards
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import PAYMENTS


class BacktestResult(NamedTuple):
    """Out-of-sample scores, and their average precision and ROC-AUC per fold or week."""

    scored: DataFrame
    metrics: DataFrame


def _write_results(
    output: JobOutputDirectory, scored: DataFrame, group_col: str
) -> BacktestResult:
    scored = output.table("scores", scored)
    metrics = ranking_metrics(
        compute_operating_points(scored, [group_col]), [group_col]
    )
    return BacktestResult(scored, output.csv("metrics", metrics.orderBy(group_col)))


def run_cross_validation(
    spark: SparkSession,
    cards_path: str,
    output_dir: str,
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> BacktestResult:
    """Cross-validate on a card table or CSV; write ``scores`` and ``metrics`` per fold."""
    scored = cross_validated_scores(read_cards(spark, cards_path), num_folds, seed)
    return _write_results(JobOutputDirectory(spark, output_dir), scored, "fold")


def run_walk_forward(
    spark: SparkSession, payments_path: str, output_dir: str
) -> BacktestResult:
    """Refit the model before scoring each week; write ``scores`` and ``metrics`` per week."""
    scored = walk_forward_scores(PAYMENTS.read(spark, payments_path))
    return _write_results(JobOutputDirectory(spark, output_dir), scored, "week_start")
