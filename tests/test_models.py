"""Tests for preprocessing and models, using exact results where possible, else holdout metrics."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhound.jobs.backtests import run_cross_validation
from ledgerhound.models import layers
from ledgerhound.models.bundles import Bundle, MissingFeaturesError, load_bundle
from ledgerhound.models.encoding import CategoryEncoder
from ledgerhound.models.logistic import fit_logistic
from ledgerhound.models.network import NetworkSettings, fit_network
from ledgerhound.models.scaling import Scaler
from ledgerhound.models.sharding import choose_shard_count
from ledgerhound.models.trees import (
    EARLY_STOPPED_TREES,
    SAMPLED_TREES,
    TreePreprocessor,
    fit_boosted_trees,
    stopping_point,
)
from ledgerhound.models.validation import walk_forward_scores
from ledgerhound.models.vectors import NUMERIC_FEATURES, build_split_examples
from ledgerhound.operators.cards import materialize_training_rows
from ledgerhound.operators.splits import filter_split, stratified_split
from ledgerhound.plans import deliveries, histories, training
from ledgerhound.sources.sinks import read_csv
from ledgerhound.sources.tables import (
    CARD_CSV_LINES,
    CARD_FEATURES,
    CARD_PAYMENTS,
    MODEL_BUNDLES,
    PAYMENTS,
)
from tests import brute_force
from tests.building import column, make_payment, table, collect_tuples, write_table


def test_scaler_uses_population_stddev_and_round_trips(spark, tmp_path):
    df = table(
        spark, [(x, 0.1, None) for x in (1.0, 2.0, 3.0)], "a double, b double, c double"
    )
    scaler = Scaler.fit(df, ["a", "b", "c"])
    scaler.save(spark, f"{tmp_path}/scaler")
    assert Scaler.load(spark, f"{tmp_path}/scaler") == scaler
    expected = [(pytest.approx(z), 0, None) for z in (-(1.5**0.5), 0, 1.5**0.5)]
    assert collect_tuples(scaler.transform(df)) == expected


def test_reloaded_encoder_maps_unseen_and_null_categories_to_zeros(spark, tmp_path):
    train_df = table(
        spark, [("web",), ("android",), ("ios",), (None,)], "device string"
    )
    CategoryEncoder.fit(train_df, ["device"]).save(str(tmp_path))
    encoder = CategoryEncoder.load(spark, str(tmp_path))
    encoded_df = encoder.transform(
        table(spark, [(None,), ("tv",), ("web",)], "device string")
    )
    assert column(encoded_df, "device_flags", "device") == [
        [0, 0, 0],
        [0, 0, 0],
        [0, 0, 1],
    ]
    feature_names = column(encoder.flag_names(), "name", "position")
    assert feature_names == ["device=android", "device=ios", "device=web"]


def test_tree_preprocessor_encodes_high_cardinality_column_as_sparse_vectors(spark):
    numeric_exprs = (f"0.5D AS {name}" for name in NUMERIC_FEATURES)
    categorical_exprs = "lpad(id, 5, '0') AS device", "'DE' AS country"
    df = spark.range(100_000).selectExpr(*categorical_exprs, *numeric_exprs)
    features_df = TreePreprocessor.fit(df).transform(df)
    assert features_df.where("features IS NOT NULL").count() == 100_000
    vector = features_df.where("device = '04711'").first().features
    assert vector.size == 100_015 and list(vector.indices) == [
        4_711,
        *range(100_000, 100_015),
    ]


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_logistic_regression_converges_to_optimum(spark, request, data):
    data_dir = request.getfixturevalue(data)
    coefficients = {
        row.term: row.coefficient
        for row in training.train_logistic(spark, data_dir).collect()
    }
    cards_pdf = (
        pd.read_parquet(f"{data_dir}/card_payments.parquet")
        .drop(columns="elapsed_s")
        .dropna()
    )
    features = cards_pdf[list(CARD_FEATURES)].to_numpy()
    labels = cards_pdf.is_fraud.to_numpy()
    scales = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1)
    inputs = np.column_stack(
        [(features - features.mean(axis=0)) / scales, np.ones(len(cards_pdf))]
    )
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    penalty = np.diag([1.0] * len(CARD_FEATURES) + [0.0])

    def objective(beta):
        margins = inputs @ beta
        return beta @ penalty @ beta / 2 + weights @ (
            np.logaddexp(0, margins) - labels * margins
        )

    optimal_beta = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(inputs @ optimal_beta / 2)
        hessian = penalty + inputs.T * (weights * p * (1 - p)) @ inputs
        optimal_beta -= np.linalg.solve(
            hessian, penalty @ optimal_beta + inputs.T @ (weights * (p - labels))
        )
    fitted_beta = np.array(
        [coefficients[name] for name in (*CARD_FEATURES, "intercept")]
    )
    assert objective(fitted_beta) <= 1.0001 * objective(optimal_beta)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = (3, 4, 2, 1)
    parameters = rng.normal(size=29)
    inputs = rng.normal(size=(20, 3))
    labels = rng.integers(0, 2, 20)

    def loss(params):
        return (
            layers.total_log_loss(layers.as_layers(params, layer_sizes), inputs, labels)
            / 20
        )

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(29)
    ]
    gradient = layers.loss_gradient(
        layers.as_layers(parameters, layer_sizes), inputs, labels
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_log_odds_are_independent_of_batch_size_and_row_position():
    rng = np.random.default_rng(0)
    network = layers.as_layers(rng.normal(size=4033), (29, 64, 32, 1))
    row = rng.normal(size=29)
    batches = [np.tile(row, (batch_size, 1)) for batch_size in (1, 2, 7, 1001)]
    assert (
        len(
            {
                margin
                for batch in batches
                for margin in layers.predict_log_odds(network, batch)
            }
        )
        == 1
    )


def test_network_beats_random_baseline_on_test_split(spark, medium_data):
    scored_pdf = training.train_mlp(spark, medium_data).toPandas()
    assert scored_pdf.score.between(0, 1).all() and 6 <= scored_pdf.passes[0] <= 30
    assert brute_force.beats_chance_tenfold(scored_pdf[scored_pdf.split == "test"])


def test_network_learns_nonlinear_boundary_and_stops_early(spark, monkeypatch):
    monkeypatch.setattr("ledgerhound.models.network.MAX_SHARDS_SUMMED_DIRECTLY", 1)
    df = spark.range(2_000).selectExpr(
        "id AS row_id",
        "sin(id) AS a",
        "cos(3 * id + 1) AS b",
        "int(a * b > 0) AS is_fraud",
    )
    settings = NetworkSettings(patience=3, min_improvement=1.0, batch_size=9)
    result = fit_network(df, ["a", "b"], settings)
    assert len(result.losses) == 4
    assert result.bundle.score(df).where("pred = is_fraud").count() > 1_800


def score_across_core_counts(monkeypatch, fit_and_score) -> list:
    """Return the results of `fit_and_score` with `defaultParallelism` patched to 2 and then 7."""
    results = []
    for num_cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        results.append(fit_and_score())
    return results


def test_network_on_32_shards_is_accurate_and_independent_of_parallelism(
    spark, large_data, monkeypatch
):
    split_df = stratified_split(
        materialize_training_rows(CARD_PAYMENTS.load(spark, large_data))
    )
    train_df = filter_split(split_df, "train")
    test_df = filter_split(split_df, "test")
    settings = NetworkSettings(rows_per_shard=train_df.count() // 32, max_passes=8)
    assert choose_shard_count(train_df.count(), settings.rows_per_shard) == 32

    def fit_and_score() -> pd.DataFrame:
        network = fit_network(train_df, CARD_FEATURES, settings).bundle
        return (
            network.score(test_df)
            .orderBy("row_id")
            .select("is_fraud", "score")
            .toPandas()
        )

    small_cluster_pdf, large_cluster_pdf = score_across_core_counts(
        monkeypatch, fit_and_score
    )
    assert np.allclose(
        small_cluster_pdf.score, large_cluster_pdf.score, rtol=0, atol=1e-6
    )
    assert brute_force.beats_chance_tenfold(small_cluster_pdf)


def test_tree_scores_are_independent_of_parallelism(spark, small_data, monkeypatch):
    def fit_and_score() -> list[float]:
        examples_df = build_split_examples(PAYMENTS.load(spark, small_data))
        settings = replace(SAMPLED_TREES, trees=3, rows_per_shard=200)
        model = fit_boosted_trees(filter_split(examples_df, "train"), settings)
        return column(model.score(examples_df), "score", "sort_pos")

    small_cluster_scores, large_cluster_scores = score_across_core_counts(
        monkeypatch, fit_and_score
    )
    assert small_cluster_scores == pytest.approx(large_cluster_scores, abs=1e-9)


def test_tree_preset_hyperparameters():
    for preset in (SAMPLED_TREES, EARLY_STOPPED_TREES):
        assert (preset.trees, preset.depth, preset.learning_rate) == (500, 6, 0.05)
    assert (SAMPLED_TREES.row_share, SAMPLED_TREES.feature_share) == (0.8, 0.8)
    assert (EARLY_STOPPED_TREES.row_share, EARLY_STOPPED_TREES.feature_share) == (1, 1)
    assert (EARLY_STOPPED_TREES.stop_early_above, EARLY_STOPPED_TREES.patience) == (
        10_000,
        10,
    )


def test_early_stopping_requires_consecutive_rounds_without_improvement():
    assert stopping_point([5, 4, 4, 4, 3, 3.5, 3], patience=3) is None
    assert stopping_point([5, 4, 4, 4, 3, 3.5, 3, 3 - 1e-8, 1], patience=3) == 7
    assert stopping_point([5, 6, 6, 6], patience=3) == 3


def test_trees_stop_early_and_beat_random_baseline_on_test_split(
    spark, medium_data, monkeypatch
):
    settings = replace(EARLY_STOPPED_TREES, learning_rate=0.5, patience=3)
    monkeypatch.setattr(training, "EARLY_STOPPED_TREES", settings)
    scored_pdf = training.train_boosted_trees_early_stop(spark, medium_data).toPandas()
    assert settings.patience < scored_pdf.n_trees[0] < settings.trees
    assert brute_force.beats_chance_tenfold(scored_pdf[scored_pdf.split == "test"])


def test_small_training_set_skips_early_stopping(spark, small_data):
    examples_df = build_split_examples(PAYMENTS.load(spark, small_data))
    settings = replace(EARLY_STOPPED_TREES, trees=6, learning_rate=1.0, patience=1)
    assert (
        fit_boosted_trees(filter_split(examples_df, "train"), settings).tree_count == 6
    )


def test_cross_validation_produces_out_of_fold_scores(spark, medium_data, tmp_path):
    run = run_cross_validation(spark, CARD_PAYMENTS.path(medium_data), str(tmp_path))
    scored_pdf = run.scored.toPandas()
    cards_pdf = pd.read_parquet(f"{medium_data}/card_payments.parquet").drop(
        columns="elapsed_s"
    )
    assert sorted(scored_pdf.row_id) == sorted(cards_pdf.dropna().row_id)
    assert brute_force.beats_chance_tenfold(scored_pdf)

    folds_df = CARD_PAYMENTS.load(spark, medium_data).join(
        run.scored["row_id", "fold"], "row_id"
    )
    expected_df = fit_logistic(folds_df.where("fold != 2"), CARD_FEATURES).score(
        folds_df.where("fold = 2")
    )
    actual_scores = column(run.scored.where("fold = 2"), "score", "row_id")
    assert actual_scores == pytest.approx(
        column(expected_df, "score", "row_id"), abs=1e-4
    )
    for metrics in run.metrics.collect():
        fold_pdf = scored_pdf[scored_pdf.fold == metrics.fold]
        assert metrics.average_precision == pytest.approx(
            brute_force.average_precision(fold_pdf)
        )
        assert metrics.roc_auc == pytest.approx(brute_force.roc_auc(fold_pdf))


def test_backtest_reports_weekly_average_precision(
    spark, medium_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "scratch_path", lambda *_: str(tmp_path))
    scored_pdf = training.walk_forward_backtest(spark, medium_data).toPandas()
    weekly_pdfs = [pdf for _, pdf in scored_pdf.groupby("week_start")]
    assert brute_force.beats_chance_tenfold(weekly_pdfs[-1])
    reported_ap = column(
        read_csv(spark, f"{tmp_path}/metrics"), "average_precision", "week_start"
    )
    assert reported_ap == pytest.approx(
        [brute_force.average_precision(pdf) for pdf in weekly_pdfs]
    )


def test_backtest_does_not_leak_labels_from_scored_week(spark):
    week_minutes = 7 * 24 * 60
    rows = [
        make_payment(0, 0),
        make_payment(1, None, is_fraud=1),
        make_payment(2, week_minutes, is_fraud=None),
    ]
    rows += [
        make_payment(10 + i, week_minutes + i, amount=float(i), is_fraud=int(i > 6))
        for i in range(9)
    ]
    rows += [
        make_payment(30, 2 * week_minutes, amount=None),
        make_payment(31, 2 * week_minutes, amount=9.0, is_fraud=1),
    ]
    payments_df = table(spark, rows, PAYMENTS.schema)
    flipped_df = payments_df.withColumn(
        "is_fraud", F.expr("if(tx_id < 30, is_fraud, 1 - is_fraud)")
    )
    scored_df = walk_forward_scores(payments_df)
    assert collect_tuples(scored_df.select("tx_id", "n_train")) == [(30, 10), (31, 10)]
    expected = column(scored_df, "score", "tx_id")
    assert column(walk_forward_scores(flipped_df), "score", "tx_id") == pytest.approx(
        expected
    )


def test_pooled_scalers_match_direct_fits_on_prior_periods(spark):
    column_exprs = {
        "offset": "1e6 + id * id",
        "stepped": "double(id div 8)",
        "late": "if(id > 5, sin(id), NULL)",
        "constant": "0.1D",
    }
    df = spark.range(16, numPartitions=1).selectExpr(
        "id div 4 AS period",
        *(f"{expr} AS `{name}`" for name, expr in column_exprs.items()),
    )
    scalers = Scaler.fit_before_each(df, list(column_exprs), "period")
    assert list(scalers) == [0, 1, 2, 3]
    for period, pooled_scaler in scalers.items():
        direct_scaler = Scaler.fit(df.where(col("period") < period), list(column_exprs))
        means = (
            np.array(scaler.means, float) for scaler in (pooled_scaler, direct_scaler)
        )
        np.testing.assert_allclose(*means, rtol=1e-9)
        assert pooled_scaler.scales == pytest.approx(direct_scaler.scales, rel=1e-9)


def test_backtest_does_not_rescan_training_windows_for_statistics(spark, monkeypatch):
    def fail_on_rescan(*_):
        raise AssertionError(
            "A past was scanned for statistics that the weekly summaries hold"
        )

    monkeypatch.setattr(Scaler, "fit", fail_on_rescan)
    monkeypatch.setattr("ledgerhound.models.logistic.class_counts", fail_on_rescan)
    rows = [
        make_payment(i, i // 2 * 7 * 24 * 60, amount=float(i), is_fraud=i % 2)
        for i in range(6)
    ]
    scored_df = walk_forward_scores(table(spark, rows, PAYMENTS.schema))
    assert column(scored_df.where("score BETWEEN 0 AND 1"), "n_train") == [2, 2, 4, 4]


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: fit_logistic(df, ["x"]),
        lambda df: fit_network(df, ["x"]),
        fit_boosted_trees,
    ],
    ids=["logistic", "network", "trees"],
)
def test_training_raises_on_single_class_input(spark, fit):
    with pytest.raises(ValueError, match="5 honest and 0 fraudulent"):
        fit(
            spark.range(5).selectExpr(
                "id AS row_id", "double(id) AS x", "0 AS is_fraud"
            )
        )


@pytest.fixture(scope="module")
def bundle():
    scaler = Scaler(("V1", "Amount"), (1.0, 0.1), (2.0, 1.0))
    return Bundle("tiny", scaler, [(np.array([[1 / 3, -1.0]]), np.array([0.0]))])


def test_reloaded_bundle_reproduces_scores_and_uses_default_threshold(
    spark, tmp_path, bundle
):
    bundle.to_table(spark).write.parquet(str(tmp_path / "model"))
    rows = [(0.1, "extra", 1.0), (9.0, "", 1.0), (None, "", 1.0)]
    df = table(spark, rows, "amount double, x string, v1 double")
    scored_df = load_bundle(spark, str(tmp_path / "model")).score(df)
    assert collect_tuples(scored_df) == collect_tuples(bundle.score(df))
    assert column(scored_df, "pred", "amount") == [None, 1, 0]
    with pytest.raises(LookupError, match="No bundle named 'other'"):
        load_bundle(spark, str(tmp_path / "model"), "other")


def test_bundle_reports_all_missing_features_in_one_error(spark, bundle):
    with pytest.raises(MissingFeaturesError, match="V1, Amount"):
        bundle.score(spark.range(1))


def test_registry_supports_many_bundles(spark, tmp_path, bundle):
    data_dir = str(tmp_path)
    bundle_row = bundle.to_table(spark).first().asDict(recursive=True)
    registry = [{**bundle_row, "bundle_name": f"model {i}"} for i in range(1_001)]
    cards = [
        {"row_id": i, "is_fraud": i, **dict.fromkeys(CARD_FEATURES, -i)} for i in (0, 1)
    ]
    rows_by_table = {
        MODEL_BUNDLES: registry,
        CARD_PAYMENTS: cards,
        CARD_CSV_LINES: [(1, 1, "V1")],
    }
    for source_table, rows in rows_by_table.items():
        write_table(source_table.path(data_dir), rows, source_table.schema)
    assert (
        column(deliveries.required_columns_check(spark, data_dir), "missing")
        == ["Amount"] * 1_001
    )
    assert training.score_with_all_bundles(spark, data_dir).distinct().count() == 2_002
    assert (
        column(training.bundle_leaderboard(spark, data_dir), "roc_auc") == [1] * 1_001
    )


def test_imputation_does_not_leak_future_amounts_when_training_amounts_are_null(
    spark, tmp_path
):
    rows = [
        make_payment(i, i, user_id=i, amount=None if i < 6 else 999.0)
        for i in range(10)
    ]
    write_table(PAYMENTS.path(str(tmp_path)), rows, PAYMENTS.schema)
    features_df = histories.leak_free_feature_table(spark, str(tmp_path))
    assert column(features_df, "user_prior_avg_amount") == [None] * 10
