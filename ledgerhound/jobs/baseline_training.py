"""Baseline training job: compare logistic regression with a small MLP on card payments."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from ledgerhound.evaluation.comparison import select_model
from ledgerhound.evaluation.curves import compute_operating_points
from ledgerhound.evaluation.thresholds import best_f1_or_highest_threshold
from ledgerhound.functions.scores import predict_label
from ledgerhound.jobs.model_evaluation import write_evaluation
from ledgerhound.models.bundles import Bundle
from ledgerhound.models.logistic import fit_logistic
from ledgerhound.models.network import NetworkSettings, fit_network
from ledgerhound.operators.cards import get_feature_columns, materialize_training_rows
from ledgerhound.operators.splits import DEFAULT_SEED, filter_split, stratified_split
from ledgerhound.session import run_concurrently
from ledgerhound.sources.csv_files import read_cards
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import CARD_CSV_NAMES, LABEL

BUNDLE_NAME = "best_model"


class BaselineRun(NamedTuple):
    """Results of a baseline training run."""

    chosen: str
    bundle: Bundle
    bundle_path: str
    selection: DataFrame
    """Each candidate's average precision on the validation split."""
    test_metrics: Row
    scored: DataFrame
    """Every row used, with its split, both candidates' scores and the best model's prediction."""


def run_baseline_training(
    spark: SparkSession,
    cards_path: str,
    output_dir: str,
    test_share: float = 0.2,
    val_share: float = 0.2,
    threshold_on: str = "val",
    seed: int = DEFAULT_SEED,
    network: NetworkSettings = NetworkSettings(),
) -> BaselineRun:
    """Fit both models on a card table or CSV and save the better one as ``best_model``.

    The model with the higher validation average precision is selected and is not refitted. Its
    threshold maximizes F1 on the ``threshold_on`` split; tuning on 'test' gives optimistically
    biased test results. Also writes ``scores``, ``selection``, and the selected model's test
    ``metrics``, ``roc_curve`` and ``pr_curve``.
    """
    if threshold_on not in ("val", "test"):
        raise ValueError(f"threshold_on must be 'val' or 'test', not {threshold_on!r}")
    cards = read_cards(spark, cards_path)
    features = get_feature_columns(cards)
    split_df = stratified_split(
        materialize_training_rows(cards), test_share, val_share, seed=seed
    )
    train_df = filter_split(split_df, "train")
    candidates = run_concurrently(
        spark,
        {
            "lr": lambda: fit_logistic(train_df, features),
            "mlp": lambda: fit_network(train_df, features, network, seed=seed).bundle,
        },
    )

    output = JobOutputDirectory(spark, output_dir)
    probabilities = [
        model.probability(features).alias(name) for name, model in candidates.items()
    ]
    scores = output.table(
        "scores", split_df.select("row_id", LABEL, "split", *probabilities)
    )
    val_scores = filter_split(scores, "val").unpivot(
        LABEL, list(candidates), "model_name", "score"
    )
    selection = output.csv("selection", select_model(val_scores, preferred="lr"))
    best_name = next(
        (row.model_name for row in selection.collect() if row.chosen), "lr"
    )

    best_scores = scores.withColumn("score", col(best_name))
    test_metrics = write_evaluation(filter_split(best_scores, "test"), output).first()
    threshold = test_metrics.best_threshold if threshold_on == "test" else None
    if threshold is None:
        points = compute_operating_points(filter_split(best_scores, threshold_on))
        threshold = points.agg(best_f1_or_highest_threshold()).first()[0]

    best_model = candidates[best_name].renamed(
        CARD_CSV_NAMES.get(name, name) for name in features
    )
    bundle = replace(best_model, name=BUNDLE_NAME, threshold=threshold)
    output.table(BUNDLE_NAME, bundle.to_table(spark))

    scored = scores.withColumns(
        {
            "chosen": lit(best_name),
            "threshold": lit(bundle.cut),
            "pred": predict_label(best_name, bundle.cut),
        }
    ).withColumnsRenamed({name: f"{name}_score" for name in candidates})
    return BaselineRun(
        best_name,
        bundle,
        f"{output_dir}/{BUNDLE_NAME}",
        selection,
        test_metrics,
        scored,
    )
