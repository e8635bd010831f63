"""Tests for rate, history and session operators on eight payments with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ledgerhound.operators import balance, history, quantiles, rates, sessions
from ledgerhound.operators.histograms import compute_histograms
from tests.building import column, table, collect_tuples
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        (0, "2024-01-01 23:59:00", 1, "ios", "DE", 10.0, 0),
        (1, "2024-01-02 00:00:00", 2, "web", "FR", 20.0, 1),
        (2, "2024-01-02 00:29:00", 1, "ios", "DE", 30.0, 0),
        (3, "2024-01-02 00:40:00", 1, "web", "DE", 50.0, 1),
        (4, "2024-01-02 00:59:01", 1, "ios", "DE", 70.0, 0),
        (5, "2024-01-04 12:00:00", 2, "web", "FR", 40.0, 0),
        (6, "2024-01-04 12:10:00", 2, "web", "FR", 60.0, 1),
        (7, "2024-02-01 00:00:00", 3, "android", "IT", 1000.0, 0),
    ]
    return table(
        spark,
        [(tx_id, datetime.fromisoformat(ts), *rest) for tx_id, ts, *rest in rows],
        "tx_id bigint, ts timestamp_ntz, user_id bigint, device string, country string, "
        "amount double, is_fraud int",
    )


def test_trailing_period_includes_payment_at_cutoff(payments):
    assert column(rates.filter_trailing_period(payments), "tx_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_as_of_overrides_latest_payment_timestamp(payments):
    recent_df = rates.filter_trailing_period(
        payments, days=1, as_of=datetime(2024, 1, 4, 12)
    )
    assert column(recent_df, "tx_id") == [5]


def test_country_rates_exclude_countries_below_min_payments(payments):
    assert collect_tuples(rates.country_rates(payments, min_payments=3)) == [
        ("DE", 1 / 3, 3),
        ("FR", 2 / 3, 3),
    ]


def test_device_totals(payments):
    expected = [("android", 0, 1, 1), ("ios", 0, 1, 3), ("web", 3, 2, 4)]
    assert collect_tuples(rates.device_totals(payments)) == expected


def test_calendar_daily_rates_are_null_for_empty_days(payments):
    daily_rates = collect_tuples(rates.calendar_daily_rates(payments))
    assert len(daily_rates) == 32
    assert daily_rates[1:3] == [(date(2024, 1, 2), 0.5, 4), (date(2024, 1, 3), None, 0)]


def test_prior_average_excludes_current_payment(payments):
    averages = column(
        history.with_prior_average(payments), history.PRIOR_AVERAGE, "tx_id"
    )
    assert averages == [None, None, 10, 20, 30, 20, 30, None]


@pytest.mark.parametrize(
    ("fill", "first"), [(history.TABLE_MEDIAN, 45), (1.5, 1.5), (None, None)]
)
def test_first_payment_prior_average_is_imputed_with_median_or_fill_value(
    payments, fill, first
):
    filled_df = history.with_filled_prior_average(payments, fill)
    expected = [first, first, 10, 20, 30, 20, 30, first]
    assert column(filled_df, history.PRIOR_AVERAGE, "tx_id") == expected


def test_day_of_week_starts_on_monday(payments):
    assert column(history.with_time_features(payments), "dow", "tx_id") == [
        0,
        1,
        1,
        1,
        1,
        3,
        3,
        3,
    ]


def test_new_session_starts_only_when_inactivity_gap_is_exceeded(payments):
    sessionized_df = sessions.with_session_ids(payments)
    assert column(sessionized_df, "session_id", "tx_id") == [0, 0, 0, 0, 1, 1, 1, 0]
    assert [
        row[:5] for row in collect_tuples(sessions.aggregate_sessions(payments))
    ] == [
        (1, "ios", 0, 2, 40),
        (1, "ios", 1, 1, 70),
        (1, "web", 0, 1, 50),
        (2, "web", 0, 1, 20),
        (2, "web", 1, 2, 100),
        (3, "android", 0, 1, 1000),
    ]


def test_class_weights(payments):
    weighted_df = balance.with_class_weights(payments).select(
        "is_fraud", "balanced_weight", "positive_weight"
    )
    assert collect_tuples(weighted_df.distinct()) == [(0, 0.8, 1), (1, 4 / 3, 5 / 3)]


def test_histograms_keep_empty_bins_and_include_max_in_last_bin(payments):
    histograms_df = compute_histograms(payments, {"amount": 3, "is_fraud": 3})
    assert column(histograms_df, "n", "col_name", "bin") == [7, 0, 1, 5, 0, 3]


def test_histograms_use_unit_range_for_constant_column_and_skip_all_null_column(spark):
    histograms_df = compute_histograms(
        table(spark, [(4.0, None)], "a double, b double"), {"a": 2, "b": 2}
    )
    assert collect_tuples(histograms_df) == [
        ("a", 0, 3.5, 4.0, 0),
        ("a", 1, 4.0, 4.5, 1),
    ]


def test_box_plot_statistics(payments):
    assert collect_tuples(quantiles.box_stats(payments, "amount", ["is_fraud"])) == [
        (0, 5, 30, 40, 70, 10, 70, 1),
        (1, 3, 35, 50, 55, 20, 60, 0),
    ]


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("by", [[], ["g"]])
def test_distributed_quantiles_match_single_task_quantiles(spark, monkeypatch, by):
    df = spark.range(1, 502).selectExpr(
        "int(log(id)) AS g", "if(id % 3 = 0, 0.5D, sin(id)) AS x"
    )
    probabilities = {
        "lowest": 0.0,
        "third": 1 / 3,
        **quantiles.QUARTILES,
        "highest": 1.0,
    }
    single_task_df = quantiles.exact_quantiles(df, "x", probabilities, by)
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", 1)
    assert_same_rows(
        quantiles.exact_quantiles(df, "x", probabilities, by), single_task_df
    )
