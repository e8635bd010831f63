"""Streaming jobs that score card payments and monitor model performance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.evaluation.comparison import DUPLICATE_COUNT
from ledgerhound.evaluation.curves import filter_evaluable_rows
from ledgerhound.evaluation.decisions import confusion_cells
from ledgerhound.functions.scores import DEFAULT_THRESHOLD, predict_label
from ledgerhound.functions.times import day_of, week_start
from ledgerhound.models.bundles import Bundle
from ledgerhound.sources.scratch import workspace
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import LABEL
from ledgerhound.streaming.base import (
    StreamJob,
    deduplicate_stream,
    pre_aggregate_duplicates,
)
from ledgerhound.streaming.results import UpsertTable, build_partition_filter

_DECISION_COLUMNS = ("tx_id", "model_name", LABEL, "pred")


@dataclass(kw_only=True)
class CardScoring(StreamJob):
    """Appends each card payment's score and decision to ``decisions``, exactly once.

    Fails at startup if the stream is missing any of the bundle's features.
    """

    bundle: Bundle

    def start(self, cards: DataFrame) -> StreamingQuery:
        decisions = self.bundle.score(cards).select("row_id", "score", "pred")
        writer = decisions.writeStream.format("parquet").option(
            "path", f"{self.folder}/decisions"
        )
        return self._launch(writer)

    def result(self) -> DataFrame:
        schema = "row_id bigint, score double, pred int"
        return JobOutputDirectory(self.spark, self.folder).existing("decisions", schema)


@dataclass(kw_only=True)
class DailyConfusionMatrix(StreamJob):
    """Maintains a confusion matrix per model and payment day from the score and payment streams.

    The stream-stream join has no watermark, so either side may arrive arbitrarily late. Both are
    kept in Spark's state store by ``tx_id``, so a batch looks up its ids without scanning history.
    """

    threshold: float = DEFAULT_THRESHOLD

    @property
    def _matrices(self) -> UpsertTable:
        schema = (
            "model_name string, day date, tn bigint, fp bigint, fn bigint, tp bigint"
        )
        key = ["model_name", "day"]
        return UpsertTable(
            self.spark, f"{self.folder}/matrices", schema, key, week_start("day")
        )

    def start(self, scores: DataFrame, payments: DataFrame) -> StreamingQuery:
        decisions = filter_evaluable_rows(scores).withColumn(
            "pred", predict_label("score", self.threshold)
        )
        payment_days = payments.filter(col("ts").isNotNull()).select(
            "tx_id", day_of("ts").alias("day")
        )
        decision_counts = pre_aggregate_duplicates(
            decisions.select(*_DECISION_COLUMNS), DUPLICATE_COUNT
        )
        return self._for_each_batch(
            decision_counts.join(deduplicate_stream(payment_days), "tx_id"), self._count
        )

    def result(self) -> DataFrame:
        return self._matrices.read()

    def _count(self, batch_id: int, batch_df: DataFrame) -> None:
        cells = confusion_cells(col("pred"), col(DUPLICATE_COUNT))
        with workspace(self.spark) as store:
            increments = store(batch_df.groupBy("model_name", "day").agg(*cells))
            self._matrices.add(
                batch_id,
                increments,
                build_partition_filter(increments, week_start("day")),
            )
