"""Test curves, metrics and thresholds against hand-computed results for a small set of scores."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from ledgerhound.evaluation import comparison, curves, decisions, thresholds
from ledgerhound.sources.tables import MODEL_SCORES
from tests.building import column, table, collect_tuples

SCHEMA = "score double, is_fraud int"


@pytest.fixture(scope="module")
def scored(spark):
    scores = [0.1, 0.2, 0.3, 0.4, 0.4, 0.6, 0.6, 0.8, 0.9, None, 0.7]
    labels = [0, 0, 1, 0, 0, 1, 0, 1, 1, 1, None]
    return table(spark, list(zip(scores, labels)), SCHEMA)


@pytest.fixture(scope="module")
def points(scored):
    return curves.compute_operating_points(scored)


def get_legacy_thresholds(points_df, precision_floor=0.9) -> dict:
    audit_df = thresholds.audit_legacy_thresholds(points_df, floor=precision_floor)
    return {row.picker: row.threshold for row in audit_df.collect()}


def test_ranking_metrics(points):
    assert curves.ranking_metrics(points).first() == pytest.approx(
        (9, 4, 93 / 112, 0.825)
    )


def test_roc_auc_matches_mllib(spark, small_data):
    scores_df = curves.filter_evaluable_rows(MODEL_SCORES.load(spark, small_data))
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_fraud", numBins=0
    ).evaluate(scores_df)
    metrics_df = curves.ranking_metrics(curves.compute_operating_points(scores_df))
    assert metrics_df.first().roc_auc == pytest.approx(expected)


def test_roc_curve_drops_redundant_intermediate_point(points):
    assert column(curves.roc_curve(points), "threshold") == [
        None,
        0.1,
        0.3,
        0.4,
        0.6,
        0.8,
        0.9,
    ]


def test_best_threshold_reproduces_reported_metrics(scored, points):
    summary = thresholds.evaluation_summary(points).first()
    assert (summary.best_threshold, summary.f1_at_best) == pytest.approx((0.6, 0.75))
    assert (
        summary[-4:]
        == (4, 1, 1, 3)
        == decisions.confusion_matrix(scored, threshold=0.6).first()
    )


@pytest.mark.parametrize(
    ("floor", "expected"), [(0.9, 0.8), (0.55, 0.3), (0.4, 0.1), (1.1, None)]
)
def test_precision_floor_handles_non_monotonic_precision(points, floor, expected):
    actual = thresholds.precision_floor_thresholds(points, floor=floor).first()
    assert (actual.feasible, actual.threshold) == (expected is not None, expected)


def test_legacy_thresholds_are_one_score_too_low(points):
    assert get_legacy_thresholds(points) == {
        "f1_chrono": 0.4,
        "f1_baseline": 0.4,
        "precision_floor": 0.6,
    }


@pytest.mark.parametrize("floor", [0.4, 1.1])
def test_legacy_precision_floor_threshold_falls_back_to_one(points, floor):
    assert get_legacy_thresholds(points, floor)["precision_floor"] == 1.0


def test_legacy_thresholds_when_lowest_score_is_optimal(spark):
    points_df = curves.compute_operating_points(
        table(spark, [(0.2, 1), (0.7, 0), (0.9, 1)], SCHEMA)
    )
    assert get_legacy_thresholds(points_df) == {
        "f1_chrono": 0.5,
        "f1_baseline": 0.7,
        "precision_floor": 0.7,
    }


def test_null_threshold_predicts_no_positives(scored):
    assert decisions.confusion_matrix(scored, threshold=None).first() == (5, 0, 4, 0)


def test_classification_report(scored):
    report_df = decisions.classification_report(
        decisions.confusion_matrix(scored, threshold=0.6)
    )
    expected = {
        "0": 0.8,
        "1": 0.75,
        "accuracy": 7 / 9,
        "macro avg": 0.775,
        "weighted avg": 7 / 9,
    }
    assert {row.row_name: row.f1 for row in report_df.collect()} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("label", "winners"), [(1, ["lr"]), (0, [])])
def test_selects_logistic_regression_on_tie_and_no_model_without_positives(
    spark, label, winners
):
    rows = [(name, 0.5, label) for name in ("gbt", "lr", "mlp")]
    selection_df = comparison.select_model(
        table(spark, rows, f"model_name string, {SCHEMA}")
    )
    assert [row[0] for row in collect_tuples(selection_df) if row[-1]] == winners
