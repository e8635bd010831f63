"""Tests for streaming jobs across incremental deliveries, restarts and micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ledgerhound.models.bundles import MissingFeaturesError, load_bundle
from ledgerhound.plans.streams import STREAM_SESSIONS_SQL
from ledgerhound.sources.tables import (
    CARD_PAYMENTS,
    MODEL_BUNDLES,
    MODEL_SCORES,
    PAYMENTS,
    Table,
)
from ledgerhound.streaming import feature_refresh, results
from ledgerhound.streaming.base import StreamJob
from ledgerhound.streaming.feature_refresh import HistoryFeatures
from ledgerhound.streaming.feeds import read_feed, replay
from ledgerhound.streaming.ingest import PaymentIngest
from ledgerhound.streaming.prior_average import LivePriorAverage
from ledgerhound.streaming.reports import CountryFraudRate, DailyFraudRate, DeviceTotals
from ledgerhound.streaming.scoring import CardScoring, DailyConfusionMatrix
from ledgerhound.streaming.sessions import SessionTracker
from tests.building import (
    START,
    column,
    make_payment,
    table,
    collect_tuples,
    write_table,
)
from tests.comparing import assert_matches_sql

MINUTES_PER_DAY = 24 * 60


class StreamJobHarness:
    """Writes input rows for a job and runs it from its checkpoint once per delivery."""

    def __init__(self, job: StreamJob, *tables: Table):
        self.job = job
        self.tables = tables or (PAYMENTS,)
        self.deliveries = 0

    def deliver(self, *rows_per_table: list[dict], crash: bool = False) -> None:
        """Run the job on new rows. With ``crash``, fail once between batch write and commit."""
        self.deliveries += 1
        streams = []
        for source_table, rows in zip(self.tables, rows_per_table):
            input_dir = Path(self.job.folder, "inbox", source_table.name)
            write_table(
                input_dir / f"{self.deliveries}.parquet", rows, source_table.schema
            )
            streams.append(read_feed(self.job.spark, source_table, str(input_dir)))
        if crash:
            self._run_and_crash(streams)
        self.job.start(*streams).awaitTermination()

    def _run_and_crash(self, streams: list) -> None:
        original_for_each_batch = self.job._for_each_batch

        def failing_for_each_batch(stream, write_batch, *mode):
            def write_then_fail(batch_id, batch_df):
                write_batch(batch_id, batch_df)
                raise RuntimeError("a crash made up for the test")

            return original_for_each_batch(stream, write_then_fail, *mode)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(self.job, "_for_each_batch", failing_for_each_batch)
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                self.job.start(*streams).awaitTermination()


def test_ingest_deduplicates_payments(spark, tmp_path):
    harness = StreamJobHarness(PaymentIngest(spark, str(tmp_path)))
    harness.deliver(
        [
            make_payment(1),
            make_payment(1),
            make_payment(2, None),
            make_payment(3, 40 * MINUTES_PER_DAY),
        ]
    )
    harness.deliver(
        [make_payment(1), make_payment(2, None), make_payment(4, 5)], crash=True
    )
    assert collect_tuples(harness.job.result().select("tx_id", "day", "status")) == [
        (1, date(2024, 1, 1), "stored"),
        (2, None, "quarantined"),
        (3, date(2024, 2, 10), "stored"),
        (4, date(2024, 1, 1), "stored"),
    ]
    assert (tmp_path / "payments" / "day=2024-02-10").is_dir()


def test_late_payment_updates_daily_fraud_rate(spark, tmp_path):
    harness = StreamJobHarness(DailyFraudRate(spark, str(tmp_path)))
    harness.deliver(
        [make_payment(1), make_payment(2, 90 * MINUTES_PER_DAY, is_fraud=None)]
    )
    harness.deliver([make_payment(3, 1, is_fraud=1)], crash=True)
    expected = [(date(2024, 1, 1), 2, 2, 1, 0.5), (date(2024, 3, 31), 1, 0, 0, None)]
    assert collect_tuples(harness.job.result()) == expected


def test_device_totals_count_distinct_users_across_batches(spark, tmp_path):
    harness = StreamJobHarness(DeviceTotals(spark, str(tmp_path)))
    harness.deliver([make_payment(1), make_payment(2, user_id=None)])
    harness.deliver(
        [make_payment(3, is_fraud=1), make_payment(4, user_id=2)], crash=True
    )
    assert collect_tuples(harness.job.result()) == [("ios", 1, 2, 4)]


def test_country_is_dropped_from_report_as_window_advances(spark, tmp_path):
    harness = StreamJobHarness(CountryFraudRate(spark, str(tmp_path), min_payments=2))
    harness.deliver(
        [
            make_payment(1, 0, country="FR"),
            make_payment(2, 1, country="FR"),
            make_payment(3, 1, is_fraud=1),
        ]
    )
    assert collect_tuples(harness.job.result()) == [("FR", 0, 2)]
    harness.deliver(
        [
            make_payment(4, 30 * MINUTES_PER_DAY + 1, country=None),
            make_payment(5, 9 * MINUTES_PER_DAY),
        ],
        crash=True,
    )
    assert collect_tuples(harness.job.result()) == [("DE", 0.5, 2)]


def test_late_payment_merges_two_sessions(spark, tmp_path):
    harness = StreamJobHarness(SessionTracker(spark, str(tmp_path)))
    harness.deliver([make_payment(1, 10), make_payment(2, 70), make_payment(3, 200)])
    assert harness.job.result().count() == 3
    harness.deliver([make_payment(4, 40, amount=None), make_payment(5, 0)], crash=True)
    harness.deliver([make_payment(6, 71)])
    assert [row[2:] for row in collect_tuples(harness.job.result())] == [
        (START, START + timedelta(minutes=71), 5, 40),
        (START + timedelta(minutes=200), START + timedelta(minutes=200), 1, 10),
    ]


def test_prior_averages_survive_restarts_and_ignore_late_duplicates(spark, tmp_path):
    harness = StreamJobHarness(LivePriorAverage(spark, str(tmp_path)))
    harness.deliver([make_payment(1, 0), make_payment(2, 1, amount=30.0)])
    harness.deliver([make_payment(1, 0), make_payment(3, 2, amount=50.0)], crash=True)
    harness.deliver(
        [
            make_payment(4, 3),
            make_payment(5, 4, user_id=None),
            make_payment(6, 5, user_id=None),
        ]
    )
    prior_stats = [row[-2:] for row in collect_tuples(harness.job.result())]
    assert prior_stats == [(0, None), (1, 10), (2, 20), (3, 30), (0, None), (0, None)]


def test_scores_and_payments_are_joined_across_batches(spark, tmp_path):
    def make_score(tx_id: int, label: int, score: float) -> dict:
        return {"tx_id": tx_id, "model_name": "lr", "is_fraud": label, "score": score}

    harness = StreamJobHarness(
        DailyConfusionMatrix(spark, str(tmp_path)), MODEL_SCORES, PAYMENTS
    )
    harness.deliver([make_score(1, 1, 0.5), make_score(9, 1, 0.9)], [make_payment(2)])
    harness.deliver(
        [make_score(1, 1, 0.5), make_score(2, 0, 0.1)],
        [make_payment(2), make_payment(3)],
        crash=True,
    )
    harness.deliver([], [make_payment(1), make_payment(1)])
    assert collect_tuples(harness.job.result()) == [
        ("lr", date(2024, 1, 1), 1, 0, 0, 2)
    ]


def test_replay_streams_unordered_multi_file_table_in_place(spark, odd_data, tmp_path):
    PAYMENTS.load(spark, odd_data).repartition(6).write.parquet(
        PAYMENTS.path(str(tmp_path))
    )
    sessions_df = replay(
        SessionTracker(spark, str(tmp_path / "job")), str(tmp_path), PAYMENTS
    )
    assert_matches_sql(sessions_df, STREAM_SESSIONS_SQL, odd_data)
    assert len(list((tmp_path / "job" / "sessions" / "changes").iterdir())) == 3


def test_scoring_is_idempotent_after_lost_checkpoint_commit(
    spark, small_data, tmp_path
):
    bundle = load_bundle(spark, MODEL_BUNDLES.path(small_data), "network")
    harness = StreamJobHarness(
        CardScoring(spark, str(tmp_path), bundle=bundle), CARD_PAYMENTS
    )
    harness.deliver([{"row_id": 1}])
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    harness.deliver([{"row_id": 2}])
    assert column(harness.job.result(), "row_id") == [1, 2]


def test_scoring_rejects_stream_with_missing_features(spark, small_data, tmp_path):
    bundle = load_bundle(spark, MODEL_BUNDLES.path(small_data), "network")
    CARD_PAYMENTS.load(spark, small_data).drop("v7", "amount").write.parquet(
        f"{tmp_path}/inbox"
    )
    cards_stream = read_feed(spark, CARD_PAYMENTS, f"{tmp_path}/inbox")
    with pytest.raises(MissingFeaturesError, match="V7, Amount"):
        CardScoring(spark, str(tmp_path), bundle=bundle).start(cards_stream)


def test_late_load_recomputes_later_features_idempotently(spark, tmp_path):
    features = HistoryFeatures(spark, str(tmp_path))
    initial_payments = [
        make_payment(0, -100),
        make_payment(1, 0, amount=20.0),
        make_payment(2, 60),
        make_payment(3, 200),
    ]
    late_df = table(
        spark,
        [make_payment(4, 30, amount=60.0, received_at=START + timedelta(9))],
        PAYMENTS.schema,
    )
    features.apply(table(spark, initial_payments, PAYMENTS.schema))
    assert column(features.result(), "session_id", "ts") == [0, 1, 2, 3]

    for _ in range(2):
        features.apply_weekly(late_df)
    features.apply(late_df)
    assert [row[-2:] for row in collect_tuples(features.result(), "ts")] == [
        (None, 0),
        (10, 1),
        (15, 1),
        (30, 1),
        (25, 2),
    ]
    change_dirs = sorted((tmp_path / "features" / "changes").iterdir())
    assert [len(pd.read_parquet(change_dir)) for change_dir in change_dirs] == [4, 3, 0]


def make_weekly_payments(weeks: int) -> list[dict]:
    """Build two payments per week for the given number of weeks before `START`."""
    return [
        make_payment(-i, -3.5 * MINUTES_PER_DAY * i, user_id=i % 2)
        for i in range(1, 2 * weeks + 1)
    ]


# One on-time payment, one two days late, and a duplicate of a stored payment.
SMALL_BATCH = [
    make_payment(1, 5),
    make_payment(2, -2 * MINUTES_PER_DAY),
    make_weekly_payments(1)[0],
]


def count_rows_read(spark, action: Callable[[], None]) -> int:
    """Return the number of rows Spark reads from files and caches while running ``action``."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    stage_ids = filter(
        get_stage_info, range(first_stage_id, context.dagScheduler().nextStageId())
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "job",
    [
        PaymentIngest,
        CountryFraudRate,
        SessionTracker,
        LivePriorAverage,
        DailyConfusionMatrix,
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, job):
    def measure_rows_read(weeks: int) -> int:
        tables = (
            (MODEL_SCORES, PAYMENTS) if job is DailyConfusionMatrix else (PAYMENTS,)
        )
        harness = StreamJobHarness(job(spark, str(tmp_path / str(weeks))), *tables)

        def deliver(rows: list[dict]) -> None:
            scored_rows = [{**row, "model_name": "lr", "score": 0.5} for row in rows]
            harness.deliver(*[scored_rows] * len(tables))

        deliver(make_weekly_payments(weeks))
        return count_rows_read(spark, lambda: deliver(SMALL_BATCH))

    assert 0 < measure_rows_read(50) <= measure_rows_read(5)


def test_rows_read_per_feature_refresh_do_not_grow_with_history(spark, tmp_path):
    def measure_rows_read(weeks: int) -> int:
        features = HistoryFeatures(spark, str(tmp_path / str(weeks)))
        features.apply(table(spark, make_weekly_payments(weeks), PAYMENTS.schema))
        return count_rows_read(
            spark, lambda: features.apply(table(spark, SMALL_BATCH, PAYMENTS.schema))
        )

    assert 0 < measure_rows_read(50) <= measure_rows_read(5)


def test_history_lookup_includes_only_users_with_late_payments(
    spark, tmp_path, monkeypatch
):
    features = HistoryFeatures(spark, str(tmp_path))
    stored_payments = [make_payment(10 + i, 60, user_id=i) for i in range(3)]
    features.apply(table(spark, stored_payments, PAYMENTS.schema))
    lookup_user_ids = []
    original_lookup_join = feature_refresh.lookup_join

    def spy_lookup_join(df, lookup_df, *args):
        if any("/features/" in path for path in df.inputFiles()):
            lookup_user_ids.extend(column(lookup_df, "user_id"))
        return original_lookup_join(df, lookup_df, *args)

    monkeypatch.setattr(feature_refresh, "lookup_join", spy_lookup_join)
    # Before the stored payment, at the same timestamp with a lower ID, after it, and a new user.
    new_payments = [
        make_payment(i, minute, user_id=i, amount=30.0)
        for i, minute in enumerate([0, 60, 120, 0])
    ]
    features.apply(table(spark, new_payments, PAYMENTS.schema))
    assert lookup_user_ids == [0, 1]
    assert collect_tuples(
        features.result()["tx_id", "user_prior_avg_amount", "session_id"]
    ) == [
        (0, None, 0),
        (1, None, 0),
        (2, 10, 1),
        (3, None, 0),
        (10, 30, 1),
        (11, 30, 0),
        (12, None, 0),
    ]


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "BATCHES_PER_SNAPSHOT", 1)
    schema = "key string, day int"
    upsert_table = results.UpsertTable(
        spark, str(tmp_path), schema, ["key"], col("day")
    )
    upsert_table.upsert(0, table(spark, [("a", 1), ("b", 2), ("c", 2)], schema))
    upsert_table.upsert(1, table(spark, [("b", 3)], schema))
    upsert_table.upsert(
        2, table(spark, [("b", 3, True)], f"{schema}, {results.REMOVED} boolean")
    )
    assert collect_tuples(upsert_table.read(before=2)) == [("a", 1), ("b", 3), ("c", 2)]
    assert collect_tuples(upsert_table.read()) == [("a", 1), ("c", 2)]
    assert len(list(tmp_path.glob("snapshots/*/part=2"))) == 1


def test_upsert_table_reads_are_consistent_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(results, "BATCHES_PER_SNAPSHOT", 2)
    counts = results.UpsertTable(spark, str(tmp_path), "key string, n bigint", ["key"])
    for batch_id, key in [(0, "a"), (1, None), (1, None), (2, "a"), (3, None)]:
        counts.add(batch_id, table(spark, [(key, 1)], "key string, n bigint"))
    assert collect_tuples(counts.read()) == [(None, 2), ("a", 2)]
    assert collect_tuples(counts.read(before=3)) == [(None, 1), ("a", 2)]

    counts.upsert(
        4,
        table(
            spark, [("a", 2, True)], f"key string, n bigint, {results.REMOVED} boolean"
        ),
    )
    uncommitted_dir = tmp_path / "changes" / "0000000005-attempt"
    write_table(uncommitted_dir / "part.parquet", [("b", 1)], "key string, n bigint")
    assert collect_tuples(counts.read()) == [(None, 2)]
