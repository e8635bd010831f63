"""Features derived from a user's payment history and from the payment timestamp."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, hour, lit, try_divide, when

from ledgerhound.functions.times import weekday
from ledgerhound.operators.quantiles import exact_median
from ledgerhound.operators.running import (
    WindowMeasure,
    exclusive_cumulative_sum,
    with_running_measures,
)
from ledgerhound.operators.sessions import with_session_ids
from ledgerhound.operators.slicing import Keys, nulls_last

PRIOR_AVERAGE = "user_prior_avg_amount"
PRIOR_COUNT = "n_prior"

TABLE_MEDIAN = "table median"
FillStrategy = float | Literal["table median"] | None


def history_order() -> Keys:
    """Return the sort keys for a user's payments: timestamp (nulls last), then transaction id."""
    return [*nulls_last("ts"), "tx_id"]


def _prior_sum_measures() -> dict[str, WindowMeasure]:
    has_amount = col("amount").isNotNull().cast("int")
    return {
        PRIOR_COUNT: exclusive_cumulative_sum(has_amount),
        "_prior_total": exclusive_cumulative_sum("amount"),
    }


def _with_average_from_sums(sums_df: DataFrame) -> DataFrame:
    average = try_divide("_prior_total", PRIOR_COUNT)
    return sums_df.withColumn(PRIOR_AVERAGE, average).drop("_prior_total")


def _fill_prior_average(df: DataFrame, fill: float | None) -> DataFrame:
    user_average = when(col("user_id").isNotNull(), col(PRIOR_AVERAGE))
    return df.withColumn(PRIOR_AVERAGE, coalesce(user_average, lit(fill)))


def with_prior_average(payments: DataFrame) -> DataFrame:
    """Add the count and mean of the user's prior amounts; the mean is null if there are none.

    The current and all later payments are excluded to prevent data leakage. Payments with a null
    ``user_id`` are treated as a single group.
    """
    return _with_average_from_sums(
        with_running_measures(
            payments, _prior_sum_measures(), by=["user_id"], order=history_order()
        )
    )


def with_filled_prior_average(
    payments: DataFrame, fill: FillStrategy = TABLE_MEDIAN
) -> DataFrame:
    """Apply `with_prior_average`, imputing ``fill`` for payments with no user or no history.

    The default is the median amount of the whole table, including later payments. Pass the
    training median to avoid that leakage in a backtest, or None to skip imputation.
    """
    if fill == TABLE_MEDIAN:
        fill = exact_median(payments, "amount")
    return _fill_prior_average(with_prior_average(payments), fill)


def with_time_features(payments: DataFrame) -> DataFrame:
    """Add ``hour`` (0 to 23) and ``dow`` (Monday 0 to Sunday 6)."""
    return payments.withColumns({"hour": hour("ts"), "dow": weekday("ts")})


def with_model_features(
    payments: DataFrame, fill: FillStrategy = TABLE_MEDIAN
) -> DataFrame:
    """Add all derived features of the payment models: prior average, hour and weekday."""
    return with_time_features(with_filled_prior_average(payments, fill))


def user_histories(payments: DataFrame) -> DataFrame:
    """Return payments sorted by user and time, with ``sort_pos``, prior average and session id."""
    sums_df = with_running_measures(
        with_session_ids(payments).withColumn("_no_user", col("user_id").isNull()),
        _prior_sum_measures(),
        by=["_no_user", "user_id"],
        order=history_order(),
        sort=True,
        number="sort_pos",
    )
    features_df = _fill_prior_average(
        _with_average_from_sums(sums_df), exact_median(payments, "amount")
    )
    return features_df.select(
        "sort_pos", *payments.columns, PRIOR_AVERAGE, "session_id"
    )
