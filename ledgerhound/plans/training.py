"""Model training and scoring queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerhound.evaluation.thresholds import DEFAULT_PRECISION_FLOOR
from ledgerhound.functions.values import all_not_null
from ledgerhound.jobs.backtests import run_cross_validation, run_walk_forward
from ledgerhound.jobs.baseline_training import run_baseline_training
from ledgerhound.jobs.card_scoring import run_card_scoring
from ledgerhound.jobs.chronological_training import run_chronological_training
from ledgerhound.jobs.payment_scoring import run_payment_scoring
from ledgerhound.models import scoring
from ledgerhound.models.logistic import fit_logistic, build_parameter_table
from ledgerhound.models.network import fit_network
from ledgerhound.models.trees import EARLY_STOPPED_TREES, fit_boosted_trees
from ledgerhound.models.vectors import build_split_examples
from ledgerhound.operators.cards import filter_complete_rows, materialize_training_rows
from ledgerhound.operators.history import PRIOR_COUNT
from ledgerhound.operators.splits import (
    chronological_split,
    filter_split,
    stratified_split,
)
from ledgerhound.plans.fragments import (
    BUNDLE_ROWS,
    CARD_ROWS,
    bundle_score_sql,
    ranking_metrics_sql,
)
from ledgerhound.sources.csv_files import write_card_csv
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.tables import (
    CARD_FEATURES,
    CARD_PAYMENTS,
    LABEL,
    MODEL_BUNDLES,
    PAYMENTS,
)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on complete card rows and return its parameters."""
    model = fit_logistic(
        filter_complete_rows(CARD_PAYMENTS.load(spark, data_dir)), CARD_FEATURES
    )
    return build_parameter_table(spark, model)


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small MLP on the training split and score all complete card rows."""
    examples = stratified_split(
        materialize_training_rows(CARD_PAYMENTS.load(spark, data_dir))
    )
    network = fit_network(filter_split(examples, "train"), CARD_FEATURES)
    epoch_count = lit(len(network.losses)).alias("passes")
    return network.bundle.score(examples).select(
        "row_id", LABEL, "split", "score", epoch_count
    )


def train_boosted_trees_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with early stopping on the earliest 60% and score all labelled payments."""
    examples = build_split_examples(PAYMENTS.load(spark, data_dir))
    model = fit_boosted_trees(filter_split(examples, "train"), EARLY_STOPPED_TREES)
    tree_count = lit(model.tree_count).alias("n_trees")
    return model.score(examples).select("tx_id", "split", LABEL, "score", tree_count)


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold logistic regression scores for all complete card rows."""
    output_dir = scratch_path(spark, "cross-validation")
    return run_cross_validation(spark, CARD_PAYMENTS.path(data_dir), output_dir).scored


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's labelled payments with a model fitted on all earlier weeks."""
    return run_walk_forward(
        spark, PAYMENTS.path(data_dir), scratch_path(spark, "backtest")
    ).scored


def chrono_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chronological training with the max-F1 threshold and return all predictions."""
    output_dir = scratch_path(spark, "chronological-training")
    return run_chronological_training(spark, PAYMENTS.path(data_dir), output_dir).scored


def chrono_precision_floor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chronological training with a precision floor of 0.90 and return all predictions."""
    output_dir = scratch_path(spark, "chronological-training")
    return run_chronological_training(
        spark,
        PAYMENTS.path(data_dir),
        output_dir,
        min_precision=DEFAULT_PRECISION_FLOOR,
    ).scored


def payment_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the chronological model, then reload it and classify every payment."""
    root = scratch_path(spark, "payment-scoring")
    payments_path = PAYMENTS.path(data_dir)
    training = run_chronological_training(spark, payments_path, f"{root}/training")
    predictions = run_payment_scoring(
        spark, training.model_path, payments_path, f"{root}/scoring"
    )
    is_example = all_not_null(["ts", LABEL])
    examples = chronological_split(predictions.filter(is_example), ties=[PRIOR_COUNT])
    return examples.unionByName(
        predictions.filter(~is_example), allowMissingColumns=True
    ).select("tx_id", "split", LABEL, "score", "threshold", "pred")


def baseline_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run baseline training with the threshold tuned on the test set and return all predictions."""
    output_dir = scratch_path(spark, "baseline-training")
    return run_baseline_training(
        spark, CARD_PAYMENTS.path(data_dir), output_dir, threshold_on="test"
    ).scored


def train_then_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quick start: train on a card CSV, then score the whole file with the saved bundle."""
    cards = CARD_PAYMENTS.load(spark, data_dir)
    root = scratch_path(spark, "quick-start")
    write_card_csv(cards, f"{root}/cards.csv")
    training = run_baseline_training(spark, f"{root}/cards.csv", f"{root}/training")
    predictions = run_card_scoring(
        spark, training.bundle_path, f"{root}/cards.csv", f"{root}/scoring"
    )
    return (
        cards.select("row_id", LABEL)
        .join(training.scored.select("row_id", "split"), "row_id", "left")
        .join(predictions, "row_id")
    )


def score_with_all_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all card payments with every compatible model bundle."""
    score = partial(
        scoring.score_with_bundles, CARD_PAYMENTS.load(spark, data_dir), keep=["row_id"]
    )
    return scoring.map_compatible_bundles(
        MODEL_BUNDLES.load(spark, data_dir), CARD_FEATURES, score
    )


_FITTING = f"""(
  SELECT *, list_transform(features, lambda f: list_position({list(CARD_FEATURES)}, lower(f)))
              AS places
  FROM {BUNDLE_ROWS} WHERE list_count(places) = len(places))"""
_CARD_VALUES = f"[{', '.join(CARD_FEATURES)}]"
SCORE_WITH_ALL_BUNDLES_SQL = f"""
SELECT bundle_name, row_id, {bundle_score_sql("list_select(card, places)")} AS score,
       (score >= coalesce(threshold, 0.5))::INT AS pred
FROM (SELECT row_id, {_CARD_VALUES} AS card, unnest((SELECT list(bundle_name) FROM {_FITTING}))
        AS bundle_name FROM {CARD_ROWS})
JOIN {_FITTING} USING (bundle_name)
"""


def bundle_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the compatible model bundles on the same labelled card payments."""
    compare = partial(scoring.build_leaderboard, CARD_PAYMENTS.load(spark, data_dir))
    return scoring.map_compatible_bundles(
        MODEL_BUNDLES.load(spark, data_dir), CARD_FEATURES, compare
    )


BUNDLE_LEADERBOARD_SQL = f"""
WITH scored AS MATERIALIZED (
  SELECT bundle_name, is_fraud, score, pred
  FROM ({SCORE_WITH_ALL_BUNDLES_SQL}) JOIN {CARD_ROWS} USING (row_id)
  WHERE is_fraud IS NOT NULL AND list_count({_CARD_VALUES}) = {len(CARD_FEATURES)})
SELECT bundle_name, count(score) AS n, average_precision, roc_auc,
       count(*) FILTER (pred = 1 AND is_fraud = 1) AS tp,
       count(*) FILTER (pred = 1 AND is_fraud = 0) AS fp
FROM (SELECT bundle_name FROM {_FITTING})
LEFT JOIN {ranking_metrics_sql("scored", "bundle_name")} USING (bundle_name)
LEFT JOIN scored USING (bundle_name)
GROUP BY ALL
"""
