"""Out-of-sample scoring with k-fold cross-validation and a weekly walk-forward backtest."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit

from ledgerhound.functions.scores import sigmoid
from ledgerhound.functions.times import week_start
from ledgerhound.functions.values import (
    all_not_null,
    create_literal_df,
    quote_identifier,
)
from ledgerhound.models.bundles import Bundle
from ledgerhound.models.logistic import fit_logistic
from ledgerhound.models.scaling import Scaler
from ledgerhound.models.sharding import choose_fit_parallelism
from ledgerhound.operators.balance import ClassCounts, count_frauds, count_honest
from ledgerhound.operators.cards import get_feature_columns, materialize_training_rows
from ledgerhound.operators.history import with_time_features
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.splits import DEFAULT_SEED, stratified_folds
from ledgerhound.session import K, run_concurrently
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import LABEL, RISK_SIGNALS

BACKTEST_FEATURES = ("amount", "hour", "dow", *RISK_SIGNALS)

_LINEAR_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, weights array<double>, bias double"
)


def _extract_parameters(linear_model: Bundle) -> dict:
    [(weights, biases)] = linear_model.layers
    return {
        **vars(linear_model.scaler),
        "weights": weights[0].tolist(),
        "bias": biases[0],
    }


def _fit_concurrently(
    df: DataFrame, fit_fns: Mapping[K, Callable[[], Bundle]]
) -> dict[K, Bundle]:
    """Fit models on subsets of ``df`` concurrently, with parallelism based on its row count."""
    spark = df.sparkSession
    return run_concurrently(spark, fit_fns, choose_fit_parallelism(spark, df.count()))


def _score_by_key(
    df: DataFrame, models_df: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Score each row with the linear model for its ``key``, using a single scan for all models."""

    def weighted_term(index: int, name: str) -> Column:
        value = col(quote_identifier(name)).cast("double")
        standardized = (value - get("means", index)) / get("scales", index)
        return get("weights", index) * coalesce(standardized, lit(0.0))

    margin = sum(starmap(weighted_term, enumerate(features)), col("bias"))
    return lookup_join(df, models_df, [key]).withColumn("score", sigmoid(margin))


def cross_validated_scores(
    cards: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score each complete card payment with a logistic regression fitted on the other folds."""
    features = get_feature_columns(cards)
    df = stratified_folds(materialize_training_rows(cards), folds, seed=seed)
    fit_fns = {
        fold: partial(fit_logistic, df.filter(col("fold") != fold), features)
        for fold in range(folds)
    }
    models_by_fold = _fit_concurrently(df, fit_fns)
    models_df = create_literal_df(
        cards.sparkSession,
        [
            {"fold": fold, **_extract_parameters(model)}
            for fold, model in models_by_fold.items()
        ],
        f"fold int, {_LINEAR_MODEL_SCHEMA}",
    )
    return _score_by_key(df, models_df, "fold", features).select(
        "row_id", LABEL, "fold", "score"
    )


def _find_testable_weeks(df: DataFrame) -> dict[date, ClassCounts]:
    """Map each week to the class counts of all prior weeks, if those contain both classes."""
    weekly_counts = (
        df.groupBy("week_start").agg(count_honest(), count_frauds()).collect()
    )
    testable_weeks = {}
    prior_counts = ClassCounts(0, 0)
    for week, n_legit, n_fraud in sorted(weekly_counts):
        if prior_counts.honest and prior_counts.frauds:
            testable_weeks[week] = prior_counts
        prior_counts = ClassCounts(
            prior_counts.honest + n_legit, prior_counts.frauds + n_fraud
        )
    return testable_weeks


def walk_forward_scores(payments: DataFrame) -> DataFrame:
    """Score each week's labelled payments with a logistic regression fitted on all prior weeks.

    The examples are partitioned by week, so partition pruning limits each fit to its training
    data. Class counts and scalers for each training window are merged from weekly aggregates.
    """
    df = with_time_features(payments.filter(all_not_null(["ts", LABEL])))
    df = df.select(
        "tx_id", LABEL, *BACKTEST_FEATURES, week_start("ts").alias("week_start")
    )
    df = materialize(df, partition_by=["week_start"])
    train_counts = _find_testable_weeks(df)
    scalers = Scaler.fit_before_each(df, BACKTEST_FEATURES, "week_start")

    def fit_before(week: date) -> Bundle:
        train_df = df.filter(col("week_start") < week)
        return fit_logistic(
            train_df, BACKTEST_FEATURES, counts=train_counts[week], scaler=scalers[week]
        )

    models_by_week = _fit_concurrently(
        df, {week: partial(fit_before, week) for week in train_counts}
    )
    models_df = create_literal_df(
        payments.sparkSession,
        [
            {
                "week_start": week.isoformat(),
                "n_train": train_counts[week].total,
                **_extract_parameters(model),
            }
            for week, model in models_by_week.items()
        ],
        f"week_start date, n_train bigint, {_LINEAR_MODEL_SCHEMA}",
    )
    scored_df = _score_by_key(df, models_df, "week_start", BACKTEST_FEATURES)
    return scored_df.select("tx_id", "week_start", LABEL, "n_train", "score")
