"""Sessionization of payments by user and device, based on an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ledgerhound.functions.times import MICROSECOND, time_bucket, count_whole_steps
from ledgerhound.functions.values import all_not_null
from ledgerhound.operators.rates import (
    rollup_count_aggregates,
    fraud_rate_from_counts,
    count_aggregates,
)
from ledgerhound.operators.running import (
    previous_key,
    cumulative_sum,
    with_running_measures,
)

SESSION_KEYS = ("user_id", "device")
# A gap of exactly this length continues the session; only a longer gap starts a new one.
SESSION_GAP = timedelta(minutes=30)


def has_session_fields() -> Column:
    """Return a predicate matching payments with a non-null user, device and timestamp."""
    return all_not_null([*SESSION_KEYS, "ts"])


def with_session_ids(payments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``gap_us``, the time since the previous payment, and a 0-based ``session_id``.

    Both are null for payments with a null user, device or timestamp.
    """
    elapsed = col("ts") - col("_previous_ts")
    sessionized = with_running_measures(
        payments,
        {"_previous_ts": previous_key("ts")},
        {"session_id": cumulative_sum((elapsed > lit(gap)).cast("int"))},
        by=SESSION_KEYS,
        order=["ts", "tx_id"],
    )
    return sessionized.withColumns(
        {
            "gap_us": when(
                has_session_fields(), count_whole_steps(elapsed, MICROSECOND)
            ),
            "session_id": when(has_session_fields(), col("session_id")),
        }
    ).drop("_previous_ts")


def session_aggregates() -> list[Column]:
    """Return aggregates for the payment count and total amount."""
    return [
        count("*").alias("n_events"),
        coalesce(F.sum("amount"), lit(0.0)).alias("total_amt"),
    ]


def aggregate_payment_spans(
    payments: DataFrame, aggregates: list[Column], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate payments into spans from ``start_ts`` to ``end_ts``, each within one session.

    Payments in the same time bucket of width ``gap`` always share a session. Aggregating them
    before the shuffle reduces even a high-volume account to one row per bucket.
    """
    return (
        payments.filter(has_session_fields())
        .groupBy(*SESSION_KEYS, time_bucket("ts", gap).alias("_slot"))
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *aggregates)
        .drop("_slot")
    )


def sessionize_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``session_id`` to spans, which may overlap or contain each other."""
    window = Window.partitionBy(*SESSION_KEYS).orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", col("start_ts") - max_previous_end > lit(gap))
        .withColumn("session_id", count_if("_opens").over(window))
        .drop("_opens")
    )


def _sessions(
    payments: DataFrame, aggregates: list[Column], gap: timedelta
) -> DataFrame:
    spans = aggregate_payment_spans(payments, aggregates, gap)
    aggregate_names = spans.columns[-len(aggregates) :]
    return (
        sessionize_spans(spans, gap)
        .groupBy(*SESSION_KEYS, "session_id")
        .agg(
            *(F.sum(name).alias(name) for name in aggregate_names),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
        )
    )


def aggregate_sessions(payments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its payment count, total amount, start time and end time."""
    return _sessions(payments, session_aggregates(), gap)


def session_length_rates(
    payments: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the fraud rate by payments per session, to show whether bursts are riskier."""
    return (
        _sessions(payments, count_aggregates(), gap)
        .groupBy(col("n").alias("n_events"))
        .agg(
            count("*").alias("sessions"),
            count_if(col("frauds") > 0).alias("fraud_sessions"),
            *rollup_count_aggregates(),
        )
        .select(
            "n_events",
            "sessions",
            "fraud_sessions",
            fraud_rate_from_counts().alias("fraud_rate"),
        )
    )
