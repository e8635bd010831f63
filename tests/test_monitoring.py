"""Tests for calibration, review queues, drift and rolling features against known results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerhound.evaluation import calibration
from ledgerhound.evaluation.review import build_review_queues
from ledgerhound.jobs.monitoring import run_score_calibration
from ledgerhound.operators.drift import weekly_drift
from ledgerhound.operators.rolling import compute_rolling_features
from ledgerhound.sources.tables import MODEL_SCORES, PAYMENTS
from tests.building import column, make_payment, table, collect_tuples, write_table


def fit_reference_isotonic(calibration_pdf: pd.DataFrame) -> pd.Series:
    """Compute the isotonic regression fit at each distinct score using the max-min formula."""
    counts = calibration_pdf.groupby("score").is_fraud.agg(["sum", "count"])
    cum_frauds, cum_rows = (np.append(0, counts[name].cumsum()) for name in counts)
    num_scores = len(counts)

    def min_interval_mean(start: int, min_end: int) -> float:
        return (
            (cum_frauds[min_end + 1 :] - cum_frauds[start])
            / (cum_rows[min_end + 1 :] - cum_rows[start])
        ).min()

    fitted = [
        max(min_interval_mean(start, i) for start in range(i + 1))
        for i in range(num_scores)
    ]
    return pd.Series(fitted, counts.index)


@pytest.mark.usefixtures("tiny_slices")
def test_calibration_matches_reference_isotonic_fit(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(calibration, "SLICES_PER_MERGE", 6)
    run = run_score_calibration(spark, MODEL_SCORES.path(odd_data), str(tmp_path))
    calibrated_pdf = run.scores.toPandas()
    errors_pdf = run.errors.toPandas().set_index("model_name")
    raw_scores_pdf = pd.read_parquet(MODEL_SCORES.path(odd_data)).dropna(subset="score")
    assert len(calibrated_pdf) == len(
        raw_scores_pdf.drop_duplicates(["model_name", "tx_id"])
    )
    for model_name, model_pdf in calibrated_pdf.groupby("model_name"):
        fitted = fit_reference_isotonic(
            model_pdf[model_pdf.holdout == "val"].dropna(subset="is_fraud")
        )
        assert model_pdf.probability.tolist() == pytest.approx(
            np.interp(model_pdf.score, fitted.index, fitted)
        )
        if model_name in errors_pdf.index:
            test_pdf = model_pdf[model_pdf.holdout == "test"]
            brier_score = ((test_pdf.is_fraud - test_pdf.probability) ** 2).mean()
            assert errors_pdf.error_after[model_name] == pytest.approx(brier_score)


def test_saved_mapping_calibrates_new_scores(spark, tmp_path):
    def write_scores(name: str, rows: list[tuple]) -> str:
        rows_with_ids = [(tx_id, *row) for tx_id, row in enumerate(rows)]
        return write_table(tmp_path / name, rows_with_ids, MODEL_SCORES.schema)

    old_path = write_scores("old", [("lr", "val", 0, 0.2), ("lr", "val", 1, 0.6)])
    new_path = write_scores(
        "new",
        [*(("lr", "val", 0, s) for s in (0.1, 0.3, 0.9)), ("other", None, None, 0.5)],
    )
    fit_run = run_score_calibration(spark, old_path, f"{tmp_path}/first")
    apply_run = run_score_calibration(
        spark, new_path, f"{tmp_path}/second", fit_run.mapping_path
    )
    assert column(apply_run.scores, "probability", "tx_id") == [
        0,
        pytest.approx(0.25),
        1,
        None,
    ]


def test_review_queue_is_truncated_and_breaks_ties_by_lowest_user_id(spark):
    payments_df = table(
        spark, [make_payment(i, user_id=i // 2) for i in range(8)] * 2, PAYMENTS.schema
    )
    score_rows = [(0, 0, 0.1), (1, 1, 0.8), (2, None, 0.9), (4, 0, 0.8), (6, 1, 0.7)]
    scores_df = table(
        spark, [(i, "lr", None, *rest) for i, *rest in score_rows], MODEL_SCORES.schema
    )
    assert [
        row[2:]
        for row in collect_tuples(build_review_queues(scores_df, payments_df, length=3))
    ] == [
        (1, 1, 0.9, 1, None, None),
        (2, 0, 0.8, 2, 1, 1),
        (3, 2, 0.8, 1, 0, 0.5),
    ]


def test_drift_is_null_without_baseline(spark):
    drift_df = weekly_drift(
        table(spark, [make_payment(1)], PAYMENTS.schema), ["amount"], ["device"]
    )
    assert [row[1:] for row in collect_tuples(drift_df)] == [
        ("amount", 1, None),
        ("device", 1, None),
    ]


def test_rolling_average_keeps_precision_after_large_earlier_amount(spark):
    rows = [
        make_payment(1, 0, amount=1e15),
        make_payment(2, 100, amount=0.01),
        make_payment(3, 130),
    ]
    features = (
        compute_rolling_features(table(spark, rows, PAYMENTS.schema))
        .where("tx_id = 3")
        .first()
    )
    assert (features.n_30m, features.n_1d) == (1, 2)
    assert features.avg_amount_30m == pytest.approx(0.01, rel=1e-12)
