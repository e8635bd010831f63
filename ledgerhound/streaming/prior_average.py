"""Enrich each incoming payment with the user's prior average amount as of its arrival."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.functions.times import day_of
from ledgerhound.operators.history import PRIOR_AVERAGE, PRIOR_COUNT
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import (
    exclusive_cumulative_sum,
    with_running_measures,
)
from ledgerhound.sources.scratch import cached
from ledgerhound.streaming.base import USER_BUCKETS, StreamJob, user_bucket
from ledgerhound.streaming.results import BatchLog, UpsertTable, build_partition_filter

_COLUMNS = ("tx_id", "user_id", "received_at", "amount")


@dataclass(kw_only=True)
class LivePriorAverage(StreamJob):
    """Emits each payment once, with the mean amount of the user's previously received payments.

    Within a batch, payments are ordered by ``received_at`` and ``tx_id``. Emitted rows are never
    updated. The state consists of the output itself plus a count and total per user. A batch reads
    only its own ``received_at`` date partitions, for deduplication, and its own users' buckets.
    """

    user_buckets: int = USER_BUCKETS

    needs_arrival_order = True

    @property
    def _emitted(self) -> BatchLog:
        schema = (
            "tx_id bigint, user_id bigint, received_at timestamp_ntz, amount double, "
            f"{PRIOR_COUNT} bigint, {PRIOR_AVERAGE} double"
        )
        return BatchLog(
            self.spark, f"{self.folder}/payments", schema, day_of("received_at")
        )

    @property
    def _users(self) -> UpsertTable:
        schema = "user_id bigint, n bigint, total double"
        bucket = user_bucket(self.user_buckets)
        return UpsertTable(
            self.spark, f"{self.folder}/users", schema, ["user_id"], bucket
        )

    def start(self, payments: DataFrame) -> StreamingQuery:
        return self._for_each_batch(payments.select(*_COLUMNS), self._emit)

    def result(self) -> DataFrame:
        return self._emitted.read()

    def _emit(self, batch_id: int, batch_df: DataFrame) -> None:
        with cached(self._ledger(batch_id, batch_df)) as combined_df:
            measures = {
                PRIOR_COUNT: exclusive_cumulative_sum("n"),
                "prior_total": exclusive_cumulative_sum("total"),
            }
            running_df = with_running_measures(
                combined_df, measures, by=["user_id"], order=["received_at", "tx_id"]
            )
            prior_average = try_divide("prior_total", PRIOR_COUNT).alias(PRIOR_AVERAGE)
            payments = running_df.filter(col("tx_id").isNotNull())
            self._emitted.append(
                batch_id, payments.select(*_COLUMNS, PRIOR_COUNT, prior_average)
            )

            sum_exprs = [F.sum(name).alias(name) for name in ("n", "total")]
            self._users.upsert(
                batch_id, combined_df.filter("n > 0").groupBy("user_id").agg(*sum_exprs)
            )

    def _ledger(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Union the batch's new payments with one row of stored totals per returning user.

        The totals rows have a null ``received_at`` and ``tx_id``, so they sort first.
        """
        day_filter = build_partition_filter(batch_df, self._emitted.partition)
        emitted_df = self._emitted.read(
            lambda stored_id: stored_id < batch_id, day_filter
        )
        user_amount = when(col("user_id").isNotNull(), col("amount"))
        new_payments_df = (
            batch_df.distinct()
            .join(emitted_df, "tx_id", "left_anti")
            .withColumns(
                {"n": user_amount.isNotNull().cast("long"), "total": user_amount}
            )
        )
        users_df = batch_df.select("user_id").distinct()
        versions_df = self._users.versions(
            batch_id, build_partition_filter(batch_df, user_bucket(self.user_buckets))
        )
        user_state_df = lookup_join(versions_df, users_df, ["user_id"], "left_semi")
        return self._users.current(user_state_df).unionByName(
            new_payments_df, allowMissingColumns=True
        )
