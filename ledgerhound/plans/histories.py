"""Queries on per-user payment history: prior averages and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs import sql_report
from ledgerhound.models.vectors import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    compute_training_median,
)
from ledgerhound.operators import history, rolling, sessions
from ledgerhound.plans.fragments import PAYMENT_ROWS
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import LABEL, PAYMENTS
from ledgerhound.streaming.feature_refresh import HistoryFeatures


def payment_history_sql(
    payments: str = PAYMENT_ROWS, fill_from: str = PAYMENT_ROWS
) -> str:
    """Build a subquery for each payment's position, time features, prior average and session ID."""
    return f"""(
  SELECT *, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS dow,
         coalesce(if(user_id IS NULL, NULL, prior_avg), (SELECT median(amount) FROM {fill_from}))
           AS user_prior_avg_amount,
         if(user_id IS NULL OR device IS NULL OR ts IS NULL, NULL,
            count(*) FILTER (gap_us > 1800000000)
              OVER (PARTITION BY user_id, device ORDER BY user_pos)) AS session_id
  FROM (
    SELECT *, avg(amount) OVER (PARTITION BY user_id ORDER BY user_pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id, device ORDER BY user_pos)
             AS gap_us
    FROM (SELECT *, row_number() OVER (ORDER BY user_id, ts, tx_id) AS user_pos
          FROM {payments})))"""


_IN_SESSIONS = f"{payment_history_sql()} WHERE session_id IS NOT NULL"


def user_prior_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's prior average amount, without look-ahead leakage."""
    payments = PAYMENTS.load(spark, data_dir).select("tx_id", "user_id", "ts", "amount")
    return history.with_prior_average(payments).drop(history.PRIOR_COUNT)


USER_PRIOR_AVG_SQL = f"""
SELECT tx_id, user_id, ts, amount, prior_avg AS user_prior_avg_amount FROM {payment_history_sql()}
"""


def sql_user_prior_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior averages with the analyst-facing Spark SQL query, sorted by user and time."""
    sql_report.register_transactions(PAYMENTS.load(spark, data_dir))
    return spark.sql(sql_report.PRIOR_AVERAGE_QUERY)


SQL_USER_PRIOR_AVG_SQL = USER_PRIOR_AVG_SQL


_FEATURE_COLUMNS = (
    "tx_id",
    "ts",
    "user_id",
    *NUMERIC_FEATURES,
    *CATEGORICAL_FEATURES,
    LABEL,
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and label for each payment."""
    return history.with_model_features(PAYMENTS.load(spark, data_dir)).select(
        *_FEATURE_COLUMNS
    )


FEATURE_TABLE_SQL = f"SELECT {', '.join(_FEATURE_COLUMNS)} FROM {payment_history_sql()}"


def leak_free_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, imputing missing prior averages with the training median to avoid leakage."""
    payments = PAYMENTS.load(spark, data_dir)
    features = history.with_model_features(
        payments, fill=compute_training_median(payments)
    )
    return features.select(*_FEATURE_COLUMNS)


_TRAINING_ROWS = f"""(
  FROM {PAYMENT_ROWS} WHERE ts IS NOT NULL AND is_fraud IS NOT NULL
  QUALIFY 10 * row_number() OVER (ORDER BY ts, tx_id) <= 6 * count(*) OVER ())"""
LEAK_FREE_FEATURE_TABLE_SQL = f"""
SELECT {", ".join(_FEATURE_COLUMNS)} FROM {payment_history_sql(fill_from=_TRAINING_ROWS)}
"""


def user_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user counts and mean amounts for the half hour, day and month before each payment."""
    return rolling.compute_rolling_features(PAYMENTS.load(spark, data_dir))


_SPAN_FRAMES = {
    name: f"(PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL {duration.total_seconds():.0f} "
    "SECOND PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"
    for name, duration in rolling.SPANS.items()
}
_PACE = ", ".join(
    f"if(user_id IS NULL OR ts IS NULL, NULL, {aggregate} OVER {frame}) AS {prefix}_{name}"
    for prefix, aggregate in (("n", "count(*)"), ("avg_amount", "avg(amount)"))
    for name, frame in _SPAN_FRAMES.items()
)
USER_ROLLING_FEATURES_SQL = f"""
SELECT tx_id, user_id, ts, {_PACE}
FROM (SELECT DISTINCT tx_id, user_id, ts, amount FROM {PAYMENT_ROWS})
"""


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by user and device, returning each payment's inactivity gap and session ID."""
    payments = PAYMENTS.load(spark, data_dir).select("tx_id", "user_id", "device", "ts")
    sessionized = sessions.with_session_ids(
        payments.filter(sessions.has_session_fields())
    )
    return sessionized.select(*payments.columns, "gap_us", "session_id")


SESSION_IDS_SQL = (
    f"SELECT tx_id, user_id, device, ts, gap_us, session_id FROM {_IN_SESSIONS}"
)


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total amount, start and end time of each user-device session."""
    return sessions.aggregate_sessions(PAYMENTS.load(spark, data_dir))


SESSION_ROLLUP_SQL = f"""
SELECT user_id, device, session_id, count(*) AS n_events, coalesce(sum(amount), 0) AS total_amt,
       min(ts) AS start_ts, max(ts) AS end_ts
FROM {_IN_SESSIONS} GROUP BY ALL
"""


def fraud_rate_by_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by session payment count to show whether bursts are riskier."""
    return sessions.session_length_rates(PAYMENTS.load(spark, data_dir))


FRAUD_RATE_BY_SESSION_LENGTH_SQL = f"""
SELECT n_events, count(*) AS sessions, count(*) FILTER (frauds > 0) AS fraud_sessions,
       sum(frauds) / sum(labelled) AS fraud_rate
FROM (SELECT count(*) AS n_events, sum(is_fraud) AS frauds, count(is_fraud) AS labelled
      FROM {_IN_SESSIONS} GROUP BY user_id, device, session_id)
GROUP BY n_events
"""


def user_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments with prior average and session ID by user and time, then read them back."""
    payments = PAYMENTS.load(spark, data_dir).select(
        "tx_id", "user_id", "ts", "device", "amount"
    )
    output = JobOutputDirectory(spark, scratch_path(spark, "export"))
    return output.table("user_histories", history.user_histories(payments))


USER_HISTORY_EXPORT_SQL = f"""
SELECT user_pos AS sort_pos, tx_id, user_id, ts, device, amount, user_prior_avg_amount, session_id
FROM {payment_history_sql()}
"""


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all payments in weekly incremental loads and return the stored history features."""
    features = HistoryFeatures(spark, scratch_path(spark, "history-features"))
    features.apply_weekly(PAYMENTS.load(spark, data_dir))
    return features.result()


_LOADABLE = f"(SELECT DISTINCT * FROM {PAYMENT_ROWS} WHERE user_id IS NOT NULL AND ts IS NOT NULL)"
INCREMENTAL_FEATURE_REFRESH_SQL = f"""
SELECT tx_id, user_id, ts, device, amount, prior_avg AS user_prior_avg_amount, session_id
FROM {payment_history_sql(_LOADABLE)}
"""
