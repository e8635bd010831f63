"""Per-user velocity features: payment count and average amount over trailing time windows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, rint, try_divide, when

from ledgerhound.functions.times import MICROSECOND, time_bucket
from ledgerhound.functions.values import all_not_null
from ledgerhound.operators.running import (
    exclusive_cumulative_sum,
    with_running_measures,
)
from ledgerhound.sources.scratch import materialize

SPANS = {
    "30m": timedelta(minutes=30),
    "1d": timedelta(days=1),
    "30d": timedelta(days=30),
}

_FRACTION_STEPS = 2**20


def _running_sum_terms() -> dict[str, Column]:
    """Return the terms each payment contributes to its user's running sums.

    The amount is split into three components. The first two sum without floating-point error and
    the remainder is tiny, so a short window stays precise when computed as the difference of two
    running sums over a very long history.
    """
    amount = col("amount")
    whole = rint(amount)
    fraction = rint((amount - whole) * _FRACTION_STEPS) / _FRACTION_STEPS
    return {
        "payments": lit(1),
        "amounts": amount.isNotNull().cast("int"),
        "whole": whole,
        "fraction": fraction,
        "rest": amount - whole - fraction,
    }


def compute_rolling_features(
    payments: DataFrame, spans: Mapping[str, timedelta] = SPANS
) -> DataFrame:
    """Deduplicate payments and compute ``n_<span>`` and ``avg_amount_<span>`` for each span.

    Each window covers ``[ts - span, ts)``, so payments with the same timestamp never count toward
    each other. The features are null for payments with a null user or timestamp.

    A sliding window would send a high-volume account to a single task and re-aggregate its frame
    for every row. Instead, each payment looks up its user's running sums at its own timestamp and
    at the start of each window, and takes the difference.
    """
    deduplicated = materialize(
        payments.select("tx_id", "user_id", "ts", "amount").distinct()
    )
    has_user_and_ts = all_not_null(["user_id", "ts"])
    key_cols = ["tx_id", "user_id", "ts"]
    spans_us = {name: span // MICROSECOND for name, span in spans.items()}

    # A null lookback marks the payment itself; lookup rows at the same timestamp sort before it.
    lookback = col("lookback")
    lookbacks = lit([None, 0, *spans_us.values()])
    events = deduplicated.filter(has_user_and_ts).withColumn(
        "lookback", explode(lookbacks)
    )
    events = events.withColumn(
        "at", time_bucket("ts", MICROSECOND) - coalesce(lookback, lit(0))
    )
    measures = {
        name: exclusive_cumulative_sum(when(lookback.isNull(), x))
        for name, x in _running_sum_terms().items()
    }
    running_sums = with_running_measures(
        events, measures, by=["user_id"], order=["at", lookback.isNull(), "tx_id"]
    )

    def window_sum(span_us: int, name: str) -> Column:
        end_sum, start_sum = (
            F.max(when(lookback == offset, col(name))) for offset in (0, span_us)
        )
        return end_sum - start_sum

    def window_avg(span_us: int) -> Column:
        total = (
            window_sum(span_us, "whole")
            + window_sum(span_us, "fraction")
            + window_sum(span_us, "rest")
        )
        return try_divide(total, window_sum(span_us, "amounts"))

    features = running_sums.groupBy(*key_cols).agg(
        *(
            window_sum(span_us, "payments").alias(f"n_{name}")
            for name, span_us in spans_us.items()
        ),
        *(
            window_avg(span_us).alias(f"avg_amount_{name}")
            for name, span_us in spans_us.items()
        ),
    )
    return features.unionByName(
        deduplicated.filter(~has_user_and_ts).select(key_cols), allowMissingColumns=True
    )
