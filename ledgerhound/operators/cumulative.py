"""Running totals of card payments over time, and the chart series derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from ledgerhound.operators.cards import filter_fraud_rows
from ledgerhound.operators.running import cumulative_sum, with_running_measures
from ledgerhound.sources.tables import LABEL


def running_totals(cards: DataFrame) -> DataFrame:
    """Sort payments with a non-null time and add overall and fraud-only running totals.

    All series in this module reuse this one sort. Null amounts count as 0.
    """
    is_fraud = col(LABEL) == 1
    measures = {
        "cum_time": cumulative_sum("elapsed_s"),
        "cum_amount": cumulative_sum("amount"),
        "cum_frauds": cumulative_sum(is_fraud.cast("int")),
        "cum_fraud_time": cumulative_sum(when(is_fraud, col("elapsed_s"))),
        "cum_fraud_amount": cumulative_sum(when(is_fraud, col("amount"))),
    }
    valid_df = cards.filter("elapsed_s IS NOT NULL").select(
        "row_id", "elapsed_s", "amount", LABEL
    )
    return with_running_measures(
        valid_df, measures, order=["elapsed_s", "row_id"], sort=True
    )


def amount_series(totals_df: DataFrame) -> DataFrame:
    """Return each payment with the cumulative amount and cumulative elapsed seconds."""
    return totals_df.select("row_id", "elapsed_s", "cum_time", "cum_amount")


def fraud_series(totals_df: DataFrame) -> DataFrame:
    """Return each fraud row with the fraud-only cumulative count, amount and elapsed seconds."""
    return filter_fraud_rows(totals_df).selectExpr(
        "row_id",
        "elapsed_s",
        "cum_fraud_time AS cum_time",
        "cum_frauds",
        "cum_fraud_amount",
    )


def _series_point(series_name: str, time_col: str, value_col: str) -> Column:
    return struct(
        lit(series_name).alias("series"),
        "row_id",
        "elapsed_s",
        col(time_col).alias("cum_time"),
        col(value_col).cast("double").alias("cum_value"),
    )


def overlay_series(totals_df: DataFrame) -> DataFrame:
    """Return the cumulative amount and fraud count in long format, identified by ``series``."""
    amount_point = _series_point("amount", "cum_time", "cum_amount")
    fraud_point = _series_point("frauds", "cum_fraud_time", "cum_frauds")
    points = when(col(LABEL) == 1, array(amount_point, fraud_point)).otherwise(
        array(amount_point)
    )
    return totals_df.select(inline(points))
