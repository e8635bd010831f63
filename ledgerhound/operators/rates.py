"""Fraud rates and counts by country, device, day and hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_diff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    sequence,
    try_divide,
)

from ledgerhound.functions.times import day_of, timestamp_literal, weekday
from ledgerhound.functions.values import all_not_null
from ledgerhound.operators.balance import count_frauds
from ledgerhound.sources.tables import LABEL

# The country report's lookback period and minimum number of payments per country.
REPORT_DAYS = 30
MIN_COUNTRY_PAYMENTS = 200

COUNT_COLUMNS = ("n", "labelled", "frauds")

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14


def count_aggregates() -> list[Column]:
    """Return total, labelled and fraud count aggregates, which unlike rates are additive."""
    return [
        count("*").alias("n"),
        count(LABEL).alias("labelled"),
        count_frauds().alias("frauds"),
    ]


def rollup_count_aggregates() -> list[Column]:
    """Return aggregates that roll up the `count_aggregates` columns to a coarser grain."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def fraud_rate_from_counts() -> Column:
    """Return the fraud rate among labelled rows from `count_aggregates`; null if there are none."""
    return try_divide("frauds", "labelled")


def _null_to_zero(name: str) -> Column:
    return coalesce(name, lit(0)).alias(name)


def table_summary(payments: DataFrame) -> DataFrame:
    """Return a single row with the table's row count, column count, fraud rate and time range."""
    return payments.agg(
        count("*").alias("n_rows"),
        lit(len(payments.columns)).alias("n_cols"),
        avg(LABEL).alias("pos_rate"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def filter_trailing_period(
    payments: DataFrame, days: int = REPORT_DAYS, as_of: datetime | None = None
) -> DataFrame:
    """Filter payments to the last ``days`` * 24 hours and add the inclusive ``cutoff`` column.

    By default the period ends at the latest payment rather than the current time, so reruns are
    deterministic. Passing the end as ``as_of`` avoids the scan for the latest timestamp.
    """
    if as_of is None:
        end_ts = payments.agg(F.max("ts")).scalar()
    else:
        end_ts = timestamp_literal(as_of)
        payments = payments.filter(col("ts") <= end_ts)
    cutoff = end_ts - lit(timedelta(days=days))
    return payments.filter(col("ts") >= cutoff).withColumn("cutoff", cutoff)


def country_rates(
    payments: DataFrame,
    days: int = REPORT_DAYS,
    min_payments: int = MIN_COUNTRY_PAYMENTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the trailing fraud rate for each country with at least ``min_payments`` payments."""
    return (
        filter_trailing_period(payments, days, as_of)
        .filter(col("country").isNotNull())
        .groupBy("country")
        .agg(avg(LABEL).alias("fraud_rate"), count("*").alias("n"))
        .filter(col("n") >= min_payments)
    )


def country_rate_history(
    payments: DataFrame,
    days: int = REPORT_DAYS,
    min_payments: int = MIN_COUNTRY_PAYMENTS,
) -> DataFrame:
    """Return the country report as of each day, over a rolling window of ``days`` calendar days.

    Payments are pre-aggregated by day and country, so only the daily counts are exploded across
    the report days they contribute to.
    """
    daily_counts = (
        payments.filter(all_not_null(["ts", "country"]))
        .groupBy(day_of("ts").alias("paid_on"), "country")
        .agg(*count_aggregates())
    )
    last_day = payments.agg(day_of(F.max("ts"))).scalar()
    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("day", date_add("paid_on", "age"))
        .filter(col("day") <= last_day)
        .groupBy("day", "country")
        .agg(*rollup_count_aggregates())
        .filter(col("n") >= min_payments)
        .select("day", "country", fraud_rate_from_counts().alias("fraud_rate"), "n")
    )


def device_totals(payments: DataFrame) -> DataFrame:
    """Return the fraud count, exact distinct user count and payment count for each device."""
    return (
        payments.filter(col("device").isNotNull())
        .groupBy("device")
        .agg(
            count_frauds().alias("fraud_cnt"),
            count_distinct("user_id").alias("users"),
            count("*").alias("n"),
        )
    )


def approximate_device_totals(payments: DataFrame) -> DataFrame:
    """Return daily and overall (null ``day``) device totals with approximate distinct user counts.

    The overall count merges the daily HyperLogLog sketches, so payments are scanned once and no
    user IDs are shuffled.
    """
    daily_totals = (
        payments.filter(all_not_null(["device", "ts"]))
        .groupBy("device", day_of("ts").alias("paid_on"))
        .agg(
            *count_aggregates(),
            hll_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )
    return (
        daily_totals.withColumn("day", explode(array("paid_on", lit(None))))
        .groupBy("device", "day")
        .agg(
            F.sum("n").alias("n"),
            F.sum("frauds").alias("fraud_cnt"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def observed_daily_rates(payments: DataFrame) -> DataFrame:
    """Return known frauds as a fraction of all payments per observed day, including a null day."""
    return payments.groupBy(day_of("ts").alias("day")).agg(
        (count_frauds() / count("*")).alias("daily_fraud_rate"), count("*").alias("n")
    )


def calendar_daily_rates(payments: DataFrame) -> DataFrame:
    """Return the fraud rate among labelled payments for every day in the data's date range.

    Days without labelled payments have a null rate, so they appear as gaps in charts.
    """
    timestamped = payments.filter(col("ts").isNotNull())
    daily_counts = timestamped.groupBy(day_of("ts").alias("day")).agg(
        *count_aggregates()
    )
    calendar = (
        timestamped.agg(
            day_of(F.min("ts")).alias("first"), day_of(F.max("ts")).alias("last")
        )
        .select(
            "first", explode(sequence(lit(0), date_diff("last", "first"))).alias("i")
        )
        .select(date_add("first", "i").alias("day"))
    )
    return calendar.join(daily_counts, "day", "left").select(
        "day", fraud_rate_from_counts().alias("daily_fraud_rate"), _null_to_zero("n")
    )


def hour_of_week_rates(payments: DataFrame) -> DataFrame:
    """Return the payment count, fraud count and fraud rate for all 168 hours of the week."""
    hourly_counts = (
        payments.filter(col("ts").isNotNull())
        .groupBy(weekday("ts").alias("dow"), hour("ts").alias("hour"))
        .agg(*count_aggregates())
    )
    all_hours = payments.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS dow", "int(id % 24) AS hour"
    )
    return all_hours.join(hourly_counts, ["dow", "hour"], "left").select(
        "dow",
        "hour",
        _null_to_zero("n"),
        _null_to_zero("frauds"),
        fraud_rate_from_counts().alias("fraud_rate"),
    )
