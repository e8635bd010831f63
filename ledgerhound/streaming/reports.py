"""Daily, device and country reports, updated incrementally as payments arrive.

None of them uses a watermark, so a payment that arrives weeks late still updates its day's totals.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.functions.times import day_of, timestamp_literal
from ledgerhound.operators import rates
from ledgerhound.operators.balance import count_frauds
from ledgerhound.streaming.base import StreamJob, deduplicate_stream
from ledgerhound.streaming.results import BatchLog, UpsertTable

_COUNTS_SCHEMA = "n bigint, labelled bigint, frauds bigint"


class DailyFraudRate(StreamJob):
    """Computes the fraud rate for each day with payments. Keeps one state row per day."""

    @property
    def _days(self) -> UpsertTable:
        schema = f"day date, {_COUNTS_SCHEMA}, daily_fraud_rate double"
        return UpsertTable(self.spark, f"{self.folder}/days", schema, ["day"])

    def start(self, payments: DataFrame) -> StreamingQuery:
        daily_df = (
            payments.filter(col("ts").isNotNull())
            .groupBy(day_of("ts").alias("day"))
            .agg(*rates.count_aggregates())
            .withColumn("daily_fraud_rate", rates.fraud_rate_from_counts())
        )
        return self._for_each_batch(daily_df, self._days.upsert, "update")

    def result(self) -> DataFrame:
        return self._days.read()


class DeviceTotals(StreamJob):
    """Computes fraud, payment and exact distinct user counts per device.

    Keeps one state key per (device, user) pair.
    """

    @property
    def _devices(self) -> UpsertTable:
        schema = "device string, fraud_cnt bigint, users bigint, n bigint"
        return UpsertTable(self.spark, f"{self.folder}/devices", schema, ["device"])

    def start(self, payments: DataFrame) -> StreamingQuery:
        payments = payments.filter(col("device").isNotNull())
        device_users_df = payments.filter(col("user_id").isNotNull()).select(
            "device", "user_id"
        )
        new_users_df = deduplicate_stream(device_users_df).select(
            "device", lit(True).alias("is_new_user")
        )
        totals_df = (
            payments.select("device", "is_fraud", lit(False).alias("is_new_user"))
            .unionByName(new_users_df, allowMissingColumns=True)
            .groupBy("device")
            .agg(
                count_frauds().alias("fraud_cnt"),
                count_if("is_new_user").alias("users"),
                count_if(~col("is_new_user")).alias("n"),
            )
        )
        return self._for_each_batch(totals_df, self._devices.upsert, "update")

    def result(self) -> DataFrame:
        return self._devices.read()


@dataclass(kw_only=True)
class CountryFraudRate(StreamJob):
    """Computes the fraud rate per country over a trailing window, republished after every batch.

    Full days in the window are read from running daily aggregates. Only the window's first day
    needs per-timestamp counts. These are partitioned by day, so a batch reads just that partition.
    """

    period: timedelta = timedelta(days=rates.REPORT_DAYS)
    min_payments: int = rates.MIN_COUNTRY_PAYMENTS

    @property
    def _moments(self) -> BatchLog:
        schema = f"day date, ts timestamp_ntz, country string, {_COUNTS_SCHEMA}"
        return BatchLog(self.spark, f"{self.folder}/moments", schema, col("day"))

    @property
    def _days(self) -> UpsertTable:
        schema = f"day date, country string, {_COUNTS_SCHEMA}"
        return UpsertTable(
            self.spark, f"{self.folder}/days", schema, ["day", "country"]
        )

    @property
    def _reports(self) -> BatchLog:
        schema = "country string, fraud_rate double, n bigint"
        return BatchLog(self.spark, f"{self.folder}/reports", schema)

    @property
    def _ends(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/period_ends", "ts timestamp_ntz")

    def start(self, payments: DataFrame) -> StreamingQuery:
        valid_df = payments.filter(col("ts").isNotNull()).select(
            "ts", "country", "is_fraud"
        )
        return self._for_each_batch(valid_df, self._update)

    def result(self) -> DataFrame:
        return self._reports.newest()

    def _update(self, batch_id: int, batch_df: DataFrame) -> None:
        timestamps_df = self._ends.read(
            lambda stored_id: stored_id == batch_id - 1
        ).union(batch_df.select("ts"))
        self._ends.append(batch_id, timestamps_df.selectExpr("max(ts) AS ts"))
        window_end = self._ends.newest().first()[0]
        if window_end is None:
            return
        cutoff = window_end - self.period
        in_window = col("ts") >= timestamp_literal(cutoff)

        incoming_df = batch_df.filter(in_window).withColumn("day", day_of("ts"))
        ts_counts_df = incoming_df.groupBy("day", "ts", "country").agg(
            *rates.count_aggregates()
        )
        self._moments.append(batch_id, ts_counts_df)
        self._days.add(
            batch_id,
            incoming_df.groupBy("day", "country").agg(*rates.count_aggregates()),
        )

        first_day_df = self._moments.read(
            within=lambda day: day == cutoff.date().isoformat()
        )
        report_df = (
            self._days.read()
            .filter(col("day") > cutoff.date())
            .unionByName(first_day_df.filter(in_window).drop("ts"))
            .filter(col("country").isNotNull())
            .groupBy("country")
            .agg(*rates.rollup_count_aggregates())
            .filter(col("n") >= self.min_payments)
            .select("country", rates.fraud_rate_from_counts().alias("fraud_rate"), "n")
        )
        self._reports.append(batch_id, report_df)
