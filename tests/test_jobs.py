"""End-to-end tests for the batch jobs: written outputs and rerun behavior."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ledgerhound import cli
from ledgerhound.jobs.baseline_training import run_baseline_training
from ledgerhound.jobs.card_load import run_card_load
from ledgerhound.jobs.card_profile import run_card_profile
from ledgerhound.jobs.card_scoring import run_card_scoring, run_delivery_scoring
from ledgerhound.jobs.chronological_training import (
    ChronologicalRun,
    run_chronological_training,
)
from ledgerhound.jobs.payment_scoring import run_payment_scoring
from ledgerhound.jobs.sql_report import PRIOR_AVERAGE_REPORT, run_sql_report
from ledgerhound.models.bundles import MissingFeaturesError
from ledgerhound.models.network import NetworkSettings
from ledgerhound.models.trees import SAMPLED_TREES
from ledgerhound.plans import histories, training
from ledgerhound.sources.tables import (
    CARD_CSV_LINES,
    CARD_CSV_NAMES,
    CARD_PAYMENTS,
    MODEL_BUNDLES,
    PAYMENTS,
)
from tests import brute_force
from tests.building import column, collect_tuples, write_table
from tests.comparing import assert_matches_sql, assert_same_rows


def read_csv_output(directory: Path) -> pd.DataFrame:
    """Read and concatenate CSV part files in filename order, as an external consumer would."""
    return pd.concat(map(pd.read_csv, sorted(directory.glob("*.csv"))))


def make_card_csv_df(data_dir: str) -> pd.DataFrame:
    cards_pdf = pd.read_parquet(CARD_PAYMENTS.path(data_dir))
    return cards_pdf.drop(columns="row_id").rename(columns=CARD_CSV_NAMES)


def test_cli_reports_are_sorted_and_overwritten_on_rerun(spark, tmp_path):
    payments_path = str(tmp_path / "payments")
    output_dir = tmp_path / "reports"
    cli.main(
        [
            "generate",
            payments_path,
            "--rows=5000",
            "--fraud-share=0.1",
            "--population=reporting",
        ]
    )
    for _ in range(2):
        cli.main(["report", payments_path, str(output_dir)])
    countries_pdf = read_csv_output(output_dir / "fraud_rate_by_country")
    assert len(countries_pdf) == 9 and countries_pdf.fraud_rate.is_monotonic_decreasing
    assert read_csv_output(
        output_dir / "top_devices_by_fraud"
    ).fraud_cnt.is_monotonic_decreasing
    assert read_csv_output(output_dir / "daily_fraud_rate").day.is_monotonic_increasing
    assert pd.read_parquet(output_dir / "sessions").n_events.sum() == 5_000
    history_pdf = pd.read_parquet(output_dir / "payment_history")
    assert history_pdf[["user_prior_avg_amount", "session_id"]].count().tolist() == [
        5_000,
        5_000,
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_sliced_sql_window_matches_native_window(spark, odd_data, tmp_path):
    reports = run_sql_report(spark, PAYMENTS.path(odd_data), str(tmp_path))
    assert_matches_sql(
        reports[PRIOR_AVERAGE_REPORT], histories.USER_PRIOR_AVG_SQL, odd_data
    )
    assert (
        read_csv_output(tmp_path / PRIOR_AVERAGE_REPORT)
        .user_id.dropna()
        .is_monotonic_increasing
    )


@pytest.mark.usefixtures("tiny_slices")
def test_csv_profile_writes_running_totals_in_time_order(spark, small_data, tmp_path):
    make_card_csv_df(small_data).to_csv(tmp_path / "cards.csv", index=False)
    profile = run_card_profile(
        spark, str(tmp_path / "cards.csv"), str(tmp_path / "profile")
    )
    assert profile["correlations"].count() == 31 * 31
    assert column(profile["preview"], "row_id") == [
        1,
        2,
        3,
        4,
        5,
        496,
        497,
        498,
        499,
        500,
    ]
    totals_pdf = pd.read_parquet(tmp_path / "profile" / "running_amount")
    assert totals_pdf.elapsed_s.is_monotonic_increasing


@pytest.fixture
def delivery(tmp_path) -> Path:
    """Create two CSV files: one with a valid and a malformed line, and one missing two features."""
    delivery_dir = tmp_path / "delivery"
    column_names = list(CARD_CSV_NAMES.values())
    delivery_dir.mkdir()
    (delivery_dir / "a.csv").write_text(
        f"{','.join(column_names)}\n{'1,' * 30}0\n1,oops{',1' * 29}\n"
    )
    (delivery_dir / "b.csv").write_text(f"{','.join(column_names[3:])}\n{'1,' * 27}0\n")
    return delivery_dir


def test_incremental_load_adds_only_new_files(spark, tmp_path, delivery):
    run_card_load(spark, str(delivery), str(tmp_path / "cards"))
    (delivery / "c.csv").write_text(
        f"{','.join(CARD_CSV_NAMES.values())}\n{'2,' * 30}1\n"
    )
    result = run_card_load(spark, str(delivery), str(tmp_path / "cards"))
    assert collect_tuples(result.loaded.select("line_no", "amount", "is_fraud")) == [
        (2, 1, 0),
        (2, 2, 1),
    ]
    assert column(result.quarantine, "reason") == ["bad_number", "missing_columns"]
    assert "oops" in column(result.quarantine, "line_text", "reason")[0]


def test_line_is_removed_from_quarantine_once_parsed(spark, tmp_path):
    def load_delivery(name: str, lines: dict[int, str]):
        rows = [(1, line_no, text) for line_no, text in lines.items()]
        delivery_path = write_table(tmp_path / name, rows, CARD_CSV_LINES.schema)
        result = run_card_load(spark, delivery_path, str(tmp_path / "cards"))
        return column(result.loaded, "line_no"), collect_tuples(
            result.quarantine["line_no", "reason"]
        )

    header = ",".join(CARD_CSV_NAMES.values())
    valid_line = "1," * 30 + "0"
    assert load_delivery("a", {2: valid_line, 3: "1,2"}) == (
        [],
        [(2, "missing_columns"), (3, "missing_columns")],
    )
    assert load_delivery("b", {1: header, 2: valid_line, 3: "1,2"}) == (
        [2],
        [(3, "field_count")],
    )
    assert load_delivery("c", {1: header, 2: "1,2", 3: valid_line}) == ([2, 3], [])


def test_rejected_file_is_reported_with_all_missing_features(
    spark, small_data, tmp_path, delivery
):
    scores_df = run_delivery_scoring(
        spark, MODEL_BUNDLES.path(small_data), str(delivery), str(tmp_path), "network"
    )
    assert column(scores_df, "status") == ["bad_line", "missing_columns", "scored"]
    rejected_pdf = read_csv_output(tmp_path / "refused_files").merge(
        pd.read_parquet(tmp_path / "files")
    )
    assert rejected_pdf.missing.tolist() == ["V1,V2"] and rejected_pdf.file_path[
        0
    ].endswith("/b.csv")


@pytest.fixture(scope="module")
def baseline(spark, medium_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("baseline"))
    return run_baseline_training(
        spark, CARD_PAYMENTS.path(medium_data), output_dir, threshold_on="test"
    )


def test_baseline_selects_best_model_and_threshold(baseline):
    scored_pdf = baseline.scored.toPandas()
    val_pdf = scored_pdf[scored_pdf.split == "val"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    ap_by_model = {
        name: brute_force.average_precision(val_pdf, f"{name}_score")
        for name in ("lr", "mlp")
    }
    assert baseline.chosen == max(ap_by_model, key=ap_by_model.get)
    assert all(
        brute_force.beats_chance_tenfold(test_pdf, f"{name}_score")
        for name in ap_by_model
    )

    score_col = f"{baseline.chosen}_score"
    threshold = baseline.bundle.threshold
    assert brute_force.f1_at(test_pdf, threshold, score_col) == brute_force.best_f1(
        test_pdf, score_col
    )
    assert (scored_pdf.pred == (scored_pdf[score_col] >= threshold)).all()


def test_saved_bundle_reproduces_training_scores(
    spark, medium_data, tmp_path, baseline
):
    scores_df = run_card_scoring(
        spark, baseline.bundle_path, CARD_PAYMENTS.path(medium_data), str(tmp_path)
    )
    joined_pdf = scores_df.join(baseline.scored, "row_id").toPandas()
    assert (joined_pdf.score == joined_pdf[f"{baseline.chosen}_score"]).all()


def test_csv_scoring_requires_all_features_in_any_order(
    spark, small_data, tmp_path, baseline
):
    cards_pdf = make_card_csv_df(small_data)
    csv_path = str(tmp_path / "cards.csv")
    cards_pdf.iloc[:, ::-1].assign(Note="a, b").drop(columns="Class").to_csv(
        csv_path, index=False
    )
    scores_df = run_card_scoring(
        spark, baseline.bundle_path, csv_path, str(tmp_path / "out"), head=3
    )
    assert column(scores_df.dropna(), "row_id") == [1, 2, 3]

    cards_pdf.drop(columns=["V7", "Amount"]).to_csv(csv_path, index=False)
    with pytest.raises(MissingFeaturesError, match="V7, Amount"):
        run_card_scoring(spark, baseline.bundle_path, csv_path, str(tmp_path / "out"))


def test_parquet_scoring_reports_all_missing_features(
    spark, small_data, tmp_path, baseline
):
    CARD_PAYMENTS.load(spark, small_data).drop("v7", "amount").write.parquet(
        f"{tmp_path}/cards"
    )
    with pytest.raises(MissingFeaturesError, match="V7, Amount"):
        run_card_scoring(
            spark, baseline.bundle_path, f"{tmp_path}/cards", f"{tmp_path}/out"
        )


def test_baseline_infers_features_in_input_schema_order(spark, small_data, tmp_path):
    columns = ["amount", "v3 * v4 AS v29", "row_id", "is_fraud", "v1", "elapsed_s"]
    CARD_PAYMENTS.load(spark, small_data).selectExpr(*columns).write.parquet(
        f"{tmp_path}/cards"
    )
    settings = NetworkSettings(max_passes=1)
    run = run_baseline_training(
        spark, f"{tmp_path}/cards", f"{tmp_path}/out", network=settings
    )
    assert run.bundle.features == ("Amount", "v29", "V1")


def test_train_then_score_job_scores_rows_with_complete_features(spark, odd_data):
    scored_df = training.train_then_score_job(spark, odd_data)
    scored_pdf = scored_df.toPandas().set_index("row_id").sort_index()
    cards_pdf = (
        pd.read_parquet(CARD_PAYMENTS.path(odd_data)).set_index("row_id").sort_index()
    )
    has_features = cards_pdf.drop(columns=["elapsed_s", "is_fraud"]).notna().all(axis=1)
    assert scored_pdf.score.notna().equals(
        has_features
    ) and scored_pdf.pred.notna().equals(has_features)
    assert scored_pdf.split.notna().equals(has_features & cards_pdf.is_fraud.notna())
    val_pdf = scored_pdf[scored_pdf.split == "val"]
    assert brute_force.f1_at(
        val_pdf, scored_pdf.threshold.iloc[0]
    ) == brute_force.best_f1(val_pdf)


SMALL_ENSEMBLE_SETTINGS = replace(SAMPLED_TREES, trees=8)


@pytest.fixture
def runs(monkeypatch) -> list[ChronologicalRun]:
    """Patch the named queries to train a small ensemble, and record their training runs."""
    recorded_runs = []

    def train_and_record(*args, **kwargs) -> ChronologicalRun:
        recorded_runs.append(
            run_chronological_training(*args, **kwargs, trees=SMALL_ENSEMBLE_SETTINGS)
        )
        return recorded_runs[-1]

    monkeypatch.setattr(training, "run_chronological_training", train_and_record)
    return recorded_runs


def test_chronological_training_threshold_maximizes_validation_f1(
    spark, medium_data, runs
):
    scored_pdf, [run] = (
        training.chrono_training_job(spark, medium_data).toPandas(),
        runs,
    )
    val_pdf = scored_pdf[scored_pdf.split == "val"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert brute_force.f1_at(val_pdf, run.validation.threshold) == brute_force.best_f1(
        val_pdf
    )
    assert run.validation.average_precision == pytest.approx(
        brute_force.average_precision(val_pdf)
    )
    assert brute_force.beats_chance_tenfold(test_pdf)
    assert run.test_confusion.first().tp == (test_pdf.pred & test_pdf.is_fraud).sum()
    pr_curve_pdf = pd.read_parquet(
        Path(run.model_path).with_name("validation_pr_curve")
    )
    assert len(pr_curve_pdf) == val_pdf.score.nunique() + 1


@pytest.mark.usefixtures("runs")
def test_precision_floor_selects_lowest_qualifying_threshold(
    spark, medium_data, tmp_path
):
    # Leak the label into f0 for most fraud rows so a small ensemble can reach the precision floor.
    leaky_feature = expr("if(is_fraud = 1 AND tx_id % 4 > 0, f0 + 50, f0)")
    payments_df = PAYMENTS.load(spark, medium_data).withColumn("f0", leaky_feature)
    payments_df.where("is_fraud = 1 OR tx_id % 5 = 0").write.parquet(
        PAYMENTS.path(str(tmp_path))
    )
    scored_pdf = training.chrono_precision_floor_job(spark, str(tmp_path)).toPandas()
    val_pdf = scored_pdf[scored_pdf.split == "val"]
    min_threshold = min(
        t
        for t in set(val_pdf.score)
        if val_pdf.is_fraud[val_pdf.score >= t].mean() >= 0.9
    )
    assert (
        set(scored_pdf.threshold) == {min_threshold}
        and (scored_pdf.pred == (scored_pdf.score >= min_threshold)).all()
    )


def test_reloaded_tree_model_reproduces_predictions(spark, odd_data, tmp_path, runs):
    predictions_df, [run] = training.payment_scoring_job(spark, odd_data), runs
    payments_df = PAYMENTS.load(spark, odd_data)
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == payments_df.count()
    assert_same_rows(predictions_df.where("split IS NOT NULL"), run.scored)

    payments_df.drop("is_fraud").write.parquet(f"{tmp_path}/unlabelled")
    unlabelled_df = run_payment_scoring(
        spark, run.model_path, f"{tmp_path}/unlabelled", str(tmp_path)
    )
    assert_same_rows(
        unlabelled_df["tx_id", "pred", "score"],
        predictions_df["tx_id", "pred", "score"],
    )
    payments_df.drop("device", "f3").write.parquet(f"{tmp_path}/lacking")
    with pytest.raises(MissingFeaturesError, match="device, f3"):
        run_payment_scoring(spark, run.model_path, f"{tmp_path}/lacking", str(tmp_path))


def test_unreachable_precision_floor_predicts_no_fraud(spark, odd_data, tmp_path):
    run = run_chronological_training(
        spark,
        PAYMENTS.path(odd_data),
        str(tmp_path),
        min_precision=1.1,
        trees=SMALL_ENSEMBLE_SETTINGS,
    )
    assert (run.validation.feasible, run.validation.threshold) == (False, None)
    assert set(column(run.scored, "pred")) == {0}
