"""Queries that replay stored tables through a streaming job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.models.bundles import load_bundle
from ledgerhound.plans.fragments import PAYMENT_ROWS, SCORE_ROWS
from ledgerhound.plans.histories import SESSION_ROLLUP_SQL
from ledgerhound.plans.payments import (
    FRAUD_RATE_BY_COUNTRY_SQL,
    TOP_DEVICES_BY_FRAUD_SQL,
)
from ledgerhound.plans.scores import confusion_cells_sql
from ledgerhound.plans.training import SCORE_WITH_ALL_BUNDLES_SQL
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.tables import (
    CARD_PAYMENTS,
    MODEL_BUNDLES,
    MODEL_SCORES,
    PAYMENTS,
)
from ledgerhound.streaming.feeds import replay
from ledgerhound.streaming.ingest import PaymentIngest
from ledgerhound.streaming.prior_average import LivePriorAverage
from ledgerhound.streaming.reports import CountryFraudRate, DailyFraudRate, DeviceTotals
from ledgerhound.streaming.scoring import CardScoring, DailyConfusionMatrix
from ledgerhound.streaming.sessions import SessionTracker


def stream_payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated payments partitioned by day, quarantining those without a timestamp."""
    return replay(
        PaymentIngest(spark, scratch_path(spark, "ingest")), data_dir, PAYMENTS
    )


STREAM_PAYMENT_INGEST_SQL = f"""
SELECT DISTINCT *, ts::DATE AS day, if(ts IS NULL, 'quarantined', 'stored') AS status
FROM {PAYMENT_ROWS}
"""


def stream_daily_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraud rate incrementally, updating past days for late-arriving payments."""
    return replay(
        DailyFraudRate(spark, scratch_path(spark, "daily-rate")), data_dir, PAYMENTS
    )


STREAM_DAILY_FRAUD_RATE_SQL = """
SELECT ts::DATE AS day, count(*) AS n, count(is_fraud) AS labelled,
       count(*) FILTER (is_fraud = 1) AS frauds, avg(is_fraud) AS daily_fraud_rate
FROM payments WHERE ts IS NOT NULL GROUP BY ALL
"""


def stream_country_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published report of 30-day fraud rates by country."""
    return replay(
        CountryFraudRate(spark, scratch_path(spark, "country-rate")), data_dir, PAYMENTS
    )


STREAM_COUNTRY_FRAUD_RATE_SQL = (
    f"SELECT * EXCLUDE (place) FROM ({FRAUD_RATE_BY_COUNTRY_SQL})"
)


def stream_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud, exact distinct user and payment counts per device incrementally."""
    return replay(
        DeviceTotals(spark, scratch_path(spark, "device-totals")), data_dir, PAYMENTS
    )


STREAM_DEVICE_TOTALS_SQL = f"SELECT * EXCLUDE (place) FROM ({TOP_DEVICES_BY_FRAUD_SQL})"


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize payments by user and device, extending or merging sessions on late arrivals."""
    return replay(
        SessionTracker(spark, scratch_path(spark, "sessions")), data_dir, PAYMENTS
    )


STREAM_SESSIONS_SQL = f"""
SELECT user_id, device, start_ts, end_ts, n_events, total_amt FROM ({SESSION_ROLLUP_SQL})
"""


def stream_user_prior_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the user's prior average amount as of its arrival time."""
    return replay(
        LivePriorAverage(spark, scratch_path(spark, "prior-average")),
        data_dir,
        PAYMENTS,
    )


STREAM_USER_PRIOR_AVG_SQL = f"""
SELECT *, count(amount) FILTER (user_id IS NOT NULL) OVER earlier AS n_prior,
       avg(amount) FILTER (user_id IS NOT NULL) OVER earlier AS user_prior_avg_amount
FROM (SELECT DISTINCT tx_id, user_id, received_at, amount FROM {PAYMENT_ROWS})
WINDOW earlier AS (PARTITION BY user_id ORDER BY received_at, tx_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def stream_card_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify card payments on arrival using the stored 'network' bundle."""
    bundle = load_bundle(spark, MODEL_BUNDLES.path(data_dir), "network")
    job = CardScoring(spark, scratch_path(spark, "card-scoring"), bundle=bundle)
    return replay(job, data_dir, CARD_PAYMENTS)


STREAM_CARD_SCORING_SQL = f"""
SELECT row_id, score, pred FROM ({SCORE_WITH_ALL_BUNDLES_SQL}) WHERE bundle_name = 'network'
"""


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and payment streams to build a confusion matrix per model and payment day."""
    job = DailyConfusionMatrix(spark, scratch_path(spark, "daily-confusion"))
    return replay(job, data_dir, MODEL_SCORES, PAYMENTS)


STREAM_DAILY_CONFUSION_SQL = f"""
SELECT model_name, day, {confusion_cells_sql("score >= 0.5")}
FROM {SCORE_ROWS}
JOIN (SELECT DISTINCT tx_id, ts::DATE AS day FROM payments WHERE ts IS NOT NULL) USING (tx_id)
GROUP BY ALL
"""
