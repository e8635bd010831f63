"""Reports and extracts from the payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.fraud_report import run_fraud_report, union_reports
from ledgerhound.jobs.sql_report import run_sql_report
from ledgerhound.operators import rates
from ledgerhound.operators.quantiles import exact_quantiles
from ledgerhound.operators.running import with_rank
from ledgerhound.plans.fragments import PAYMENT_ROWS
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import PAYMENTS

_CUTOFF = "(SELECT max(ts) - INTERVAL 720 HOUR FROM payments)"
_CALENDAR = """(
  SELECT CAST(unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM payments)"""


def payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts, fraud rate and time range of the raw payments table."""
    return rates.table_summary(spark.read.parquet(PAYMENTS.path(data_dir)))


PAYMENTS_SUMMARY_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE payments))::INT AS n_cols,
       avg(is_fraud) AS pos_rate, min(ts) AS min_ts, max(ts) AS max_ts
FROM payments
"""


def amount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median amount, used as the fill value for users without history."""
    return exact_quantiles(
        PAYMENTS.load(spark, data_dir), "amount", {"median_amount": 0.5}
    )


AMOUNT_MEDIAN_SQL = f"""
SELECT count(amount) AS n, median(amount) AS median_amount FROM {PAYMENT_ROWS}
"""


def trailing_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments in the 30-day window ending at the latest payment."""
    recent = rates.filter_trailing_period(PAYMENTS.load(spark, data_dir))
    return recent.select(
        "tx_id", "ts", "user_id", "amount", "device", "country", "is_fraud", "cutoff"
    )


TRAILING_PERIOD_ROWS_SQL = f"""
SELECT tx_id, ts, user_id, amount, device, country, is_fraud, {_CUTOFF} AS cutoff
FROM {PAYMENT_ROWS} WHERE ts >= {_CUTOFF}
"""


def fraud_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries with at least 200 payments in the last 30 days by fraud rate."""
    return with_rank(
        rates.country_rates(PAYMENTS.load(spark, data_dir)), "fraud_rate", "country"
    )


FRAUD_RATE_BY_COUNTRY_SQL = f"""
SELECT country, avg(is_fraud) AS fraud_rate, count(*) AS n,
       (rank() OVER (ORDER BY avg(is_fraud) DESC NULLS LAST))::INT AS place
FROM payments WHERE ts >= {_CUTOFF} AND country IS NOT NULL
GROUP BY country HAVING count(*) >= 200
"""


def country_rate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30-day country report for every day of history."""
    return rates.country_rate_history(PAYMENTS.load(spark, data_dir))


COUNTRY_RATE_BACKFILL_SQL = f"""
SELECT day, country, avg(is_fraud) AS fraud_rate, count(*) AS n
FROM {_CALENDAR} JOIN payments ON ts::DATE BETWEEN day - 29 AND day
WHERE country IS NOT NULL GROUP BY ALL HAVING count(*) >= 200
"""


def top_devices_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by fraud count, with exact counts of distinct users and payments."""
    return with_rank(
        rates.device_totals(PAYMENTS.load(spark, data_dir)), "fraud_cnt", "device"
    )


TOP_DEVICES_BY_FRAUD_SQL = """
SELECT *, (rank() OVER (ORDER BY fraud_cnt DESC))::INT AS place
FROM (SELECT device, count(*) FILTER (is_fraud = 1) AS fraud_cnt,
             count(DISTINCT user_id) AS users, count(*) AS n
      FROM payments WHERE device IS NOT NULL GROUP BY device)
"""


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and overall device totals with approximate distinct user counts."""
    return rates.approximate_device_totals(PAYMENTS.load(spark, data_dir))


def daily_fraud_rate_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each day with payments, treating null labels as non-fraud."""
    return rates.observed_daily_rates(PAYMENTS.load(spark, data_dir))


DAILY_FRAUD_RATE_OBSERVED_SQL = """
SELECT ts::DATE AS day, avg(coalesce(is_fraud, 0)) AS daily_fraud_rate, count(*) AS n
FROM payments GROUP BY ALL
"""


def daily_fraud_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate of labelled payments per calendar day, with null for empty days."""
    return rates.calendar_daily_rates(PAYMENTS.load(spark, data_dir))


DAILY_FRAUD_RATE_CALENDAR_SQL = f"""
SELECT day, avg(is_fraud) AS daily_fraud_rate, count(ts) AS n
FROM {_CALENDAR} LEFT JOIN payments ON ts::DATE = day GROUP BY day
"""


def fraud_rate_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by weekday and hour to evaluate the models' two time features."""
    return rates.hour_of_week_rates(PAYMENTS.load(spark, data_dir))


FRAUD_RATE_BY_HOUR_AND_WEEKDAY_SQL = """
SELECT (cell // 24)::INT AS dow, (cell % 24)::INT AS hour, count(ts) AS n,
       count(*) FILTER (is_fraud = 1) AS frauds, avg(is_fraud) AS fraud_rate
FROM range(168) AS week(cell) LEFT JOIN payments ON cell = (isodow(ts) - 1) * 24 + hour(ts)
GROUP BY cell
"""


def payments_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all payments to CSV and read them back; the round trip is lossless."""
    output = JobOutputDirectory(spark, scratch_path(spark, "export"))
    return output.csv("payments", PAYMENTS.load(spark, data_dir))


PAYMENTS_CSV_ROUNDTRIP_SQL = f"SELECT * FROM {PAYMENT_ROWS}"


def fraud_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fraud report job and return the union of its country, device and daily reports."""
    output_dir = scratch_path(spark, "fraud-report")
    return union_reports(run_fraud_report(spark, PAYMENTS.path(data_dir), output_dir))


FRAUD_REPORT_JOB_SQL = f"""
SELECT 'country' AS report, country AS item, fraud_rate,
       NULL::BIGINT AS fraud_cnt, NULL::BIGINT AS users, n
FROM ({FRAUD_RATE_BY_COUNTRY_SQL})
UNION ALL SELECT 'device', device, NULL, fraud_cnt, users, n FROM ({TOP_DEVICES_BY_FRAUD_SQL})
UNION ALL SELECT 'daily', day::VARCHAR, daily_fraud_rate, NULL, NULL, NULL
FROM ({DAILY_FRAUD_RATE_CALENDAR_SQL})
"""


def sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report job and return the union of its country, device and daily reports."""
    output_dir = scratch_path(spark, "sql-report")
    return union_reports(run_sql_report(spark, PAYMENTS.path(data_dir), output_dir))


SQL_REPORT_JOB_SQL = f"""
SELECT 'country' AS report, country AS item, avg(coalesce(is_fraud, 0)) AS fraud_rate,
       NULL::BIGINT AS fraud_cnt, NULL::BIGINT AS users, count(*) AS n
FROM payments WHERE ts >= {_CUTOFF} GROUP BY country HAVING count(*) >= 200
UNION ALL SELECT 'device', device, NULL, sum(is_fraud)::BIGINT, count(DISTINCT user_id), count(*)
FROM payments GROUP BY device
UNION ALL SELECT 'daily', day::VARCHAR, daily_fraud_rate, NULL, NULL, NULL
FROM ({DAILY_FRAUD_RATE_OBSERVED_SQL})
"""
