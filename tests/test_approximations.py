"""Test the documented error bounds of approximate queries against brute-force results."""

from __future__ import annotations

import pandas as pd
import pytest

from ledgerhound.plans import cards, payments, preparation, scores
from tests import brute_force


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def scores_by_model(data_dir: str) -> dict[str, pd.DataFrame]:
    pdf = pd.read_parquet(f"{data_dir}/model_scores.parquet").dropna(
        subset=["is_fraud", "score"]
    )
    return dict(list(pdf.groupby("model_name")))


def test_approx_metrics_are_within_half_a_percent(spark, data):
    model_scores = scores_by_model(data)
    estimates = scores.approx_model_evaluation(spark, data).collect()
    assert sorted(row.model_name for row in estimates) == sorted(model_scores)
    for row in estimates:
        pdf = model_scores[row.model_name]
        assert (row.n, row.frauds) == (len(pdf), pdf.is_fraud.sum())
        if not row.frauds:
            assert row.average_precision is row.roc_auc is row.threshold is None
            continue
        assert row.average_precision == pytest.approx(
            brute_force.average_precision(pdf), abs=0.005
        )
        assert brute_force.f1_at(pdf, row.threshold) >= brute_force.best_f1(pdf) - 0.005
        if row.frauds < row.n:
            assert row.roc_auc == pytest.approx(brute_force.roc_auc(pdf), abs=0.005)


def test_approx_pr_curve_has_exact_points_near_each_recall_percent(spark, data):
    model_scores = {
        name: pdf for name, pdf in scores_by_model(data).items() if pdf.is_fraud.any()
    }
    points = scores.approx_pr_curve(spark, data).collect()
    assert sorted(row[:2] for row in points) == [
        (m, p) for m in sorted(model_scores) for p in range(1, 101)
    ]
    for row in points:
        pdf = model_scores[row.model_name]
        fraud_scores = pdf.score[pdf.is_fraud == 1]
        flagged = pdf.is_fraud[pdf.score >= row.threshold]
        assert (fraud_scores == row.threshold).any()
        assert (
            (fraud_scores > row.threshold).mean() - 0.002
            <= row.recall_pct / 100
            <= row.recall + 0.002
        )
        expected = (
            flagged.sum(),
            (1 - flagged).sum(),
            flagged.mean(),
            flagged.sum() / len(fraud_scores),
        )
        assert row[3:] == pytest.approx(expected)


def test_approx_quartiles_are_within_rank_error_bound(spark, data):
    pdf = pd.read_parquet(f"{data}/card_payments.parquet")
    estimates = cards.approx_feature_quartiles(spark, data).collect()
    assert len(estimates) == 2 * 29
    for row in estimates:
        values = pdf[row.feature][pdf.is_fraud == row.is_fraud].dropna()
        assert row.n == len(values)
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row["median"]),
            (0.75, row.q3),
        ):
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approx_distinct_users_are_within_five_percent(spark, data):
    pdf = pd.read_parquet(f"{data}/payments.parquet").dropna(subset=["device", "ts"])
    groups = dict(list(pdf.groupby(["device", pdf.ts.dt.date])))
    groups |= {(device, None): group for device, group in pdf.groupby("device")}
    estimates = payments.approx_distinct_users(spark, data).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.device, row.day]
        assert (row.n, row.fraud_cnt) == (len(group), group.is_fraud.sum())
        assert row.users == pytest.approx(group.user_id.nunique(), rel=0.05)


def test_approx_chrono_split_is_within_tolerance_with_disjoint_time_ranges(spark, data):
    split_df = preparation.approx_chrono_split(spark, data)
    pdf = split_df.toArrow().to_pandas()
    split_ts = {name: group.ts for name, group in pdf.groupby("split")}
    assert (
        split_ts["train"].max() < split_ts["val"].min()
        and split_ts["val"].max() < split_ts["test"].min()
    )
    assert (
        pd.Timestamp(split_df.schema["split"].metadata["train_end"])
        == split_ts["train"].max()
    )
    tolerance = 0.001 * len(pdf) + 1 + pdf.ts.value_counts().max()
    assert len(split_ts["train"]) == pytest.approx(0.6 * len(pdf), abs=tolerance)
    assert len(split_ts["test"]) == pytest.approx(0.2 * len(pdf), abs=tolerance)
