"""Ingest the payment feed into a table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.functions.times import day_of
from ledgerhound.sources.scratch import cached
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import PAYMENTS
from ledgerhound.streaming.base import StreamJob


class PaymentIngest(StreamJob):
    """Writes each payment once: to ``payments`` by day, or to ``quarantine`` if ``ts`` is null.

    The stored IDs are the only state, so duplicates are detected however late they arrive, and a
    retried batch inserts only the rows that are still missing. Duplicates fall in the same date
    partition, so deduplication scans only the partitions that a batch touches.
    """

    def start(self, payments: DataFrame) -> StreamingQuery:
        return self._for_each_batch(payments, self._merge)

    def result(self) -> DataFrame:
        output = JobOutputDirectory(self.spark, self.folder)
        stored_df = output.existing("payments", f"{PAYMENTS.schema}, day date")
        quarantined_df = output.existing(
            "quarantine", f"{PAYMENTS.schema}, received_on date"
        )
        return stored_df.withColumn("status", lit("stored")).unionByName(
            quarantined_df.drop("received_on").withColumn("status", lit("quarantined")),
            allowMissingColumns=True,
        )

    def _merge(self, _batch_id: int, batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as payments:
            self._add("payments", payments.filter("ts IS NOT NULL"), "day", "ts")
            self._add(
                "quarantine",
                payments.filter("ts IS NULL"),
                "received_on",
                "received_at",
            )

    def _add(
        self, table_name: str, payments: DataFrame, partition_col: str, ts_col: str
    ) -> None:
        dated_df = payments.withColumn(partition_col, day_of(ts_col))
        days = [day for (day,) in dated_df.select(partition_col).distinct().collect()]
        output = JobOutputDirectory(self.spark, self.folder)
        output.add_new(
            table_name,
            dated_df,
            ["tx_id"],
            [partition_col],
            among=col(partition_col).isin(days),
        )
