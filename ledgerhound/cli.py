"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.evaluation.review import QUEUE_LENGTH
from ledgerhound.jobs.backtests import run_cross_validation, run_walk_forward
from ledgerhound.jobs.baseline_training import run_baseline_training
from ledgerhound.jobs.card_load import run_card_load
from ledgerhound.jobs.card_profile import summarize_profile, run_card_profile
from ledgerhound.jobs.card_scoring import run_card_scoring, run_delivery_scoring
from ledgerhound.jobs.chronological_training import run_chronological_training
from ledgerhound.jobs.fraud_report import run_fraud_report, union_reports
from ledgerhound.jobs.model_evaluation import run_model_evaluation
from ledgerhound.jobs.monitoring import (
    run_feature_drift,
    run_review_queue,
    run_score_calibration,
)
from ledgerhound.jobs.payment_scoring import run_payment_scoring
from ledgerhound.jobs.sql_report import run_sql_report
from ledgerhound.models.trees import EARLY_STOPPED_TREES, SAMPLED_TREES
from ledgerhound.operators.rates import table_summary
from ledgerhound.operators.splits import DEFAULT_SEED
from ledgerhound.session import get_session
from ledgerhound.sources.synthetic import POPULATIONS, generate_payments
from ledgerhound.sources.tables import PAYMENTS
from ledgerhound.streaming.feature_refresh import HistoryFeatures
from ledgerhound.streaming.feeds import read_feed
from ledgerhound.streaming.ingest import PaymentIngest
from ledgerhound.streaming.prior_average import LivePriorAverage
from ledgerhound.streaming.reports import CountryFraudRate, DailyFraudRate, DeviceTotals
from ledgerhound.streaming.sessions import SessionTracker

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 40
_TREE_PRESETS = {"sampled": SAMPLED_TREES, "early-stopping": EARLY_STOPPED_TREES}
_PAYMENT_STREAMS = {
    "ingest": PaymentIngest,
    "daily-rate": DailyFraudRate,
    "country-rate": CountryFraudRate,
    "device-totals": DeviceTotals,
    "sessions": SessionTracker,
    "prior-average": LivePriorAverage,
}


def _generate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a new table of synthetic payments."""
    population = POPULATIONS[args.population]
    payments_df = generate_payments(
        spark, args.rows, population, args.fraud_share, args.seed
    )
    payments_df.write.parquet(args.output)
    return table_summary(spark.read.parquet(args.output))


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the fraud reports for a payments table."""
    run_report = run_sql_report if args.sql else run_fraud_report
    return union_reports(run_report(spark, args.input, args.output))


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile a card table or CSV."""
    return summarize_profile(run_card_profile(spark, args.input, args.output))


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load delivered card CSV files and count quarantined records by reason."""
    return (
        run_card_load(spark, args.input, args.output)
        .quarantine.groupBy("reason")
        .count()
    )


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train both baselines on a card table or CSV and save the better one."""
    result = run_baseline_training(
        spark,
        args.input,
        args.output,
        test_share=args.test_share,
        val_share=args.val_share,
        threshold_on=args.threshold_on,
        seed=args.seed,
    )
    print(
        f"Saved {result.chosen} with threshold {result.bundle.cut} to {result.bundle_path}"
    )
    print(f"On the test rows: {result.test_metrics.asDict()}")
    return result.selection


def _train_trees(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and test boosted trees on a chronological split of the payments."""
    result = run_chronological_training(
        spark,
        args.input,
        args.output,
        min_precision=args.min_precision,
        seed=args.seed,
        trees=_TREE_PRESETS[args.trees],
        leak_free=args.leak_free,
    )
    print(f"Saved the model to {result.model_path}")
    print(f"On the validation rows: {result.validation.asDict()}")
    print(f"On the test rows: {result.test_confusion.first().asDict()}")
    return result.test_report


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a card table or CSV with a saved bundle."""
    return run_card_scoring(
        spark, args.bundle, args.input, args.output, args.name, args.head
    )


def _score_payments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify every payment with the model saved by train-trees."""
    return run_payment_scoring(spark, args.model, args.input, args.output)


def _score_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score delivered CSV files, parsing each with its own header."""
    scores_df = run_delivery_scoring(
        spark, args.bundle, args.input, args.output, args.name
    )
    return scores_df.groupBy("status").count()


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate every model in a score log."""
    return run_model_evaluation(spark, args.input, args.output, args.holdout)


def _calibrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Calibrate the scores in a score log to fraud probabilities."""
    return run_score_calibration(spark, args.input, args.output, args.mapping).errors


def _review_queue(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the highest-risk accounts per model and day from a score log."""
    return run_review_queue(spark, args.input, args.payments, args.output, args.length)


def _drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report each payment feature's drift relative to the training period."""
    return run_feature_drift(spark, args.input, args.output)


def _cross_validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cross-validate the logistic baseline on a card table or CSV."""
    return run_cross_validation(
        spark, args.input, args.output, args.folds, args.seed
    ).metrics


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a weekly walk-forward backtest of the logistic baseline on payments."""
    return run_walk_forward(spark, args.input, args.output).metrics


def _refresh_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the stored history features from a payments table."""
    features = HistoryFeatures(spark, args.output)
    features.apply_weekly(PAYMENTS.read(spark, args.input))
    return features.result()


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the payment files that arrive in a folder."""
    job = _PAYMENT_STREAMS[args.job](spark, args.output, args.interval)
    job.start(read_feed(spark, PAYMENTS, args.input)).awaitTermination()
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="ledgerhound", description="Fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, has_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if has_input:
            subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="folder to write to")
        return subparser

    generate = add_command("generate", _generate, has_input=False)
    generate.add_argument("--rows", type=int, default=120_000)
    generate.add_argument("--fraud-share", type=float, default=0.005)
    generate.add_argument("--population", choices=POPULATIONS, default="training")

    add_command("report", _report).add_argument(
        "--sql", action="store_true", help="run the SQL form"
    )
    add_command("profile", _profile)
    add_command("load", _load)

    train = add_command("train", _train)
    train.add_argument("--test-share", type=float, default=0.2)
    train.add_argument(
        "--val-share", type=float, default=0.2, help="of the rows not in test"
    )
    train.add_argument("--threshold-on", choices=("val", "test"), default="val")

    train_trees = add_command("train-trees", _train_trees)
    train_trees.add_argument("--min-precision", type=float, help="default: the best F1")
    train_trees.add_argument("--trees", choices=_TREE_PRESETS, default="sampled")
    train_trees.add_argument(
        "--leak-free",
        action="store_true",
        help="fill first payments from training rows only",
    )

    score = add_command("score", _score)
    score.add_argument("--head", type=int, default=0, help="score only the first rows")
    for scoring_parser in (score, add_command("score-delivery", _score_delivery)):
        scoring_parser.add_argument(
            "--bundle", required=True, help="a saved bundle or a table of them"
        )
        scoring_parser.add_argument("--name", help="which bundle of the table to use")

    score_payments = add_command("score-payments", _score_payments)
    score_payments.add_argument(
        "--model", required=True, help="the model folder of train-trees"
    )

    calibrate = add_command("calibrate", _calibrate)
    calibrate.add_argument(
        "--mapping", help="apply this saved mapping instead of learning one"
    )
    review_queue = add_command("review-queue", _review_queue)
    review_queue.add_argument(
        "--payments", required=True, help="the payments that were scored"
    )
    review_queue.add_argument("--length", type=int, default=QUEUE_LENGTH)
    add_command("drift", _drift)

    add_command("evaluate", _evaluate).add_argument("--holdout", default="test")
    cross_validate = add_command("cross-validate", _cross_validate)
    cross_validate.add_argument("--folds", type=int, default=5)
    add_command("backtest", _backtest)
    add_command("refresh-features", _refresh_features)

    stream = add_command("stream", _stream)
    stream.add_argument("--job", choices=_PAYMENT_STREAMS, required=True)
    stream.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and end"
    )

    for seeded_parser in (generate, train, train_trees, cross_validate):
        seeded_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its main result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("ledgerhound").setLevel(logging.INFO)
    args.run(get_session(), args).show(_MAX_DISPLAY_ROWS, truncate=40)


if __name__ == "__main__":
    main()
