"""Spark SQL version of the fraud report job, for analysts who query a named table.

Unlike the DataFrame version, it follows SQL conventions: a null country, device or day forms its
own group, and an unlabelled payment counts as non-fraud.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.fraud_report import COUNTRY_REPORT, DAILY_REPORT, DEVICE_REPORT
from ledgerhound.operators.history import history_order
from ledgerhound.operators.rates import MIN_COUNTRY_PAYMENTS, REPORT_DAYS
from ledgerhound.operators.slicing import slice_evenly, with_slice_ids
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import PAYMENTS

PRIOR_AVERAGE_REPORT = "user_prior_avg_amount"

COUNTRY_QUERY = f"""
SELECT country, count_if(is_fraud = 1) / count(*) AS fraud_rate, count(*) AS n
FROM transactions
WHERE ts >= (SELECT max(ts) - INTERVAL {REPORT_DAYS} DAYS FROM transactions)
GROUP BY country
HAVING n >= {MIN_COUNTRY_PAYMENTS}
ORDER BY fraud_rate DESC, country
"""

DEVICE_QUERY = """
SELECT device, sum(is_fraud) AS fraud_cnt, count(DISTINCT user_id) AS users, count(*) AS n
FROM transactions
GROUP BY device
ORDER BY fraud_cnt DESC, device
"""

DAILY_QUERY = """
SELECT date(ts) AS day, count_if(is_fraud = 1) / count(*) AS daily_fraud_rate
FROM transactions
GROUP BY day
ORDER BY day NULLS LAST
"""

# Partitioning by user alone would skew the busiest account onto one task. This window partitions by
# user and slice, and each slice starts with a carry-over row totalling the user's earlier slices.
PRIOR_AVERAGE_QUERY = """
WITH carried AS (
  SELECT user_id, slice_no,
         sum(sum(amount)) OVER earlier AS amount, sum(count(amount)) OVER earlier AS n
  FROM cut_transactions
  GROUP BY user_id, slice_no
  WINDOW earlier AS (
    PARTITION BY user_id ORDER BY slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), entries AS (
  SELECT user_id, slice_no, false AS is_payment, NULL AS ts, NULL AS tx_id, amount, n
  FROM carried WHERE n > 0
  UNION ALL
  SELECT user_id, slice_no, true, ts, tx_id, amount, int(amount IS NOT NULL)
  FROM sliced_transactions
), averaged AS (
  SELECT *, try_divide(sum(amount) OVER earlier, sum(n) OVER earlier) AS user_prior_avg_amount
  FROM entries
  WINDOW earlier AS (
    PARTITION BY user_id, slice_no ORDER BY is_payment, ts NULLS LAST, tx_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT tx_id, user_id, ts, amount, user_prior_avg_amount
FROM averaged
WHERE is_payment
ORDER BY user_id NULLS LAST, ts NULLS LAST, tx_id, slice_no
"""

REPORT_QUERIES = {
    PRIOR_AVERAGE_REPORT: PRIOR_AVERAGE_QUERY,
    COUNTRY_REPORT: COUNTRY_QUERY,
    DEVICE_REPORT: DEVICE_QUERY,
    DAILY_REPORT: DAILY_QUERY,
}


def register_transactions(payments: DataFrame) -> None:
    """Register payments as the temp views ``transactions`` and ``sliced_transactions``.

    The latter adds ``slice_no``, which splits long user histories into task-sized slices. A third
    view, ``cut_transactions``, contains only the few users at a slice boundary.
    """
    payments.createOrReplaceTempView("transactions")
    sliced_df, slicing = slice_evenly(payments, ["user_id", *history_order()])
    boundary_df = slicing.rows_sharing_a_prefix(sliced_df, 1)
    for name, df in (
        ("sliced_transactions", sliced_df),
        ("cut_transactions", boundary_df),
    ):
        with_slice_ids(df, slicing, "slice_no").createOrReplaceTempView(name)


def run_sql_report(
    spark: SparkSession, payments_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the query results as sorted CSV, then read them back and return them by name."""
    register_transactions(PAYMENTS.read(spark, payments_path))
    reports = {
        name: partial(spark.sql, query) for name, query in REPORT_QUERIES.items()
    }
    return JobOutputDirectory(spark, output_dir).write_all(csv=reports)
