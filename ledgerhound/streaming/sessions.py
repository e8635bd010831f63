"""Incremental sessionization of the payment stream."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.functions.times import week_start
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.sessions import (
    SESSION_GAP,
    SESSION_KEYS,
    sessionize_spans,
    aggregate_payment_spans,
    session_aggregates,
)
from ledgerhound.sources.scratch import cached
from ledgerhound.streaming.base import StreamJob
from ledgerhound.streaming.results import REMOVED, UpsertTable


def _build_change_record(start_ts: Column, is_removed: bool) -> Column:
    return struct(start_ts.alias("start_ts"), lit(is_removed).alias(REMOVED))


@dataclass(kw_only=True)
class SessionTracker(StreamJob):
    """Maintains one row per session; a late payment may extend a session or merge two.

    Spark's session windows need a watermark and would drop late payments. Instead, each batch is
    aggregated into spans and merged with only the stored sessions within one gap of them. Sessions
    are partitioned by end week, and partitions too old for a batch to affect are pruned.
    """

    gap: timedelta = SESSION_GAP

    @property
    def _sessions(self) -> UpsertTable:
        schema = (
            "user_id bigint, device string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
            "n_events bigint, total_amt double"
        )
        key = [*SESSION_KEYS, "start_ts"]
        return UpsertTable(
            self.spark, f"{self.folder}/sessions", schema, key, week_start("end_ts")
        )

    def start(self, payments: DataFrame) -> StreamingQuery:
        return self._for_each_batch(
            payments.select(*SESSION_KEYS, "ts", "amount"), self._update
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _update(self, batch_id: int, batch_df: DataFrame) -> None:
        with cached(
            aggregate_payment_spans(batch_df, session_aggregates(), self.gap)
        ) as spans:
            stored_sessions = self._sessions_near(spans, batch_id).withColumn(
                "is_stored", lit(True)
            )
            all_spans = stored_sessions.unionByName(
                spans.withColumn("is_stored", lit(False))
            )
            self._sessions.upsert(batch_id, self._changes(all_spans))

    def _sessions_near(self, spans: DataFrame, batch_id: int) -> DataFrame:
        time_bounds = spans.groupBy(*SESSION_KEYS).agg(
            (F.min("start_ts") - lit(self.gap)).alias("since"),
            (F.max("end_ts") + lit(self.gap)).alias("until"),
        )
        first_week = (
            time_bounds.agg(week_start(F.min("since"))).first()[0] or date.max
        ).isoformat()
        # end_ts never decreases, so any session that survives pruning includes its latest version.
        recent_versions = self._sessions.versions(
            batch_id, lambda week: week >= first_week
        )
        overlapping = lookup_join(recent_versions, time_bounds, SESSION_KEYS).filter(
            (col("end_ts") >= col("since")) & (col("start_ts") <= col("until"))
        )
        return self._sessions.current(overlapping.drop("since", "until"))

    def _changes(self, spans: DataFrame) -> DataFrame:
        """Merge spans into session upserts, with tombstones for stored rows whose start changed."""
        span_start = col("start_ts")
        session_start = col("session_start")
        upsert = _build_change_record(session_start, False)
        tombstone = _build_change_record(span_start, True)
        is_superseded = col("is_stored") & (span_start != session_start)
        changes = when(is_superseded, array(upsert, tombstone)).otherwise(array(upsert))
        session_window = Window.partitionBy(*SESSION_KEYS, "session_id")
        return (
            sessionize_spans(spans, self.gap)
            .withColumn("session_start", F.min(span_start).over(session_window))
            .select(
                *SESSION_KEYS,
                "end_ts",
                "n_events",
                "total_amt",
                "is_stored",
                inline(changes),
            )
            .groupBy(*SESSION_KEYS, "start_ts", REMOVED)
            .agg(
                F.max("end_ts").alias("end_ts"),
                F.sum("n_events").alias("n_events"),
                F.sum("total_amt").alias("total_amt"),
                bool_and("is_stored").alias("is_stored"),
            )
            .filter(col(REMOVED) | ~col("is_stored"))
            .drop("is_stored")
        )
