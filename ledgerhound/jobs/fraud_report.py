"""Fraud report job: run five fraud analyses over all payments."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgerhound.operators import rates
from ledgerhound.operators.history import with_filled_prior_average
from ledgerhound.operators.sessions import aggregate_sessions, with_session_ids
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import PAYMENTS, RISK_SIGNALS

COUNTRY_REPORT = "fraud_rate_by_country"
DEVICE_REPORT = "top_devices_by_fraud"
DAILY_REPORT = "daily_fraud_rate"


def run_fraud_report(
    spark: SparkSession, payments_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the reports, then read them back and return them by name.

    The country, device and daily reports are sorted CSV. The two results that scale with payment
    volume, ``payment_history`` and ``sessions``, are Parquet tables.
    """
    payments = PAYMENTS.read(spark, payments_path)
    output = JobOutputDirectory(spark, output_dir)
    reports = {
        COUNTRY_REPORT: lambda: rates.country_rates(payments).orderBy(
            desc("fraud_rate"), "country"
        ),
        DEVICE_REPORT: lambda: rates.device_totals(payments).orderBy(
            desc("fraud_cnt"), "device"
        ),
        DAILY_REPORT: lambda: rates.calendar_daily_rates(payments)
        .drop("n")
        .orderBy("day"),
    }
    facts = payments.drop(*RISK_SIGNALS, "received_at")
    tables = {
        "payment_history": lambda: with_filled_prior_average(with_session_ids(facts)),
        "sessions": lambda: aggregate_sessions(payments),
    }
    return output.write_all(tables=tables, csv=reports)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the country, device and daily reports, keyed by ``report`` and ``item``."""
    report_dfs = [
        reports[COUNTRY_REPORT].selectExpr(
            "'country' AS report", "country AS item", "fraud_rate", "n"
        ),
        reports[DEVICE_REPORT].selectExpr(
            "'device' AS report", "device AS item", "fraud_cnt", "users", "n"
        ),
        reports[DAILY_REPORT].selectExpr(
            "'daily' AS report", "string(day) AS item", "daily_fraud_rate AS fraud_rate"
        ),
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), report_dfs
    )
    return combined.select("report", "item", "fraud_rate", "fraud_cnt", "users", "n")
