"""Incremental refresh of the history feature table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    grouping,
    isnull,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from ledgerhound.functions.times import week_start
from ledgerhound.functions.values import all_not_null
from ledgerhound.operators.history import PRIOR_AVERAGE, PRIOR_COUNT
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import (
    previous_key,
    exclusive_cumulative_sum,
    with_running_measures,
)
from ledgerhound.operators.sessions import SESSION_GAP, SESSION_KEYS
from ledgerhound.sources import folders
from ledgerhound.sources.scratch import materialize, workspace
from ledgerhound.streaming.base import USER_BUCKETS, user_bucket
from ledgerhound.streaming.results import UpsertTable

_PAYMENT = ("tx_id", "user_id", "ts", "device", "amount")

# Each row stores the running state just before it, so computation can resume from any row: the
# user's payment count, non-null amount count and total amount, plus the timestamp and session of
# the previous payment on the same device.
_SCHEMA = (
    "tx_id bigint, user_id bigint, ts timestamp_ntz, device string, amount double, "
    f"history_no bigint, {PRIOR_COUNT} bigint, prior_total double, "
    "previous_ts timestamp_ntz, previous_session bigint"
)
_HISTORY = ("history_no", PRIOR_COUNT, "prior_total", "previous_ts", "previous_session")
_BEYOND_ALL_ROWS = 2**62


class HistoryFeatures:
    """A feature table with the user's prior average amount and the session ID for each payment.

    Each load recomputes a user's rows only from that user's earliest timestamp in the load, and
    writes only new or changed rows. The table is partitioned by week, and partitions before the
    load's oldest payment are pruned. A small state table holds the latest state per user and
    device, so only users with late-arriving payments are looked up in the feature table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = SESSION_GAP,
        user_buckets: int = USER_BUCKETS,
    ):
        self.spark = spark
        self.folder = folder
        self.gap = gap
        self._bucket = user_bucket(user_buckets)
        self._table = UpsertTable(
            spark, f"{folder}/features", _SCHEMA, ["tx_id"], week_start("ts")
        )
        self._ends = UpsertTable(
            spark, f"{folder}/ends", _SCHEMA, SESSION_KEYS, self._bucket
        )

    def result(self) -> DataFrame:
        """Return the features for all payments loaded so far."""
        return self._table.read().select(
            *_PAYMENT,
            try_divide("prior_total", PRIOR_COUNT).alias(PRIOR_AVERAGE),
            when(col("device").isNotNull(), self._session()).alias("session_id"),
        )

    def apply_weekly(self, payments: DataFrame) -> None:
        """Apply one load per ``received_at`` week, oldest first, skipping completed loads.

        A load is identified by its week and row count, so a week that has grown is reprocessed.
        """
        weekly_df = payments.select(*_PAYMENT, week_start("received_at").alias("week"))
        markers = {
            week: f"{self.folder}/loads/{week}-{row_count}"
            for week, row_count in weekly_df.groupBy("week").count().collect()
        }
        pending_weeks = sorted(
            week for week in markers if not folders.exists(self.spark, markers[week])
        )
        pending_df = materialize(
            weekly_df.filter(col("week").isin(pending_weeks)), partition_by=["week"]
        )
        for week in pending_weeks:
            self.apply(pending_df.filter(col("week") == week))
            folders.create(self.spark, markers[week])

    def apply(self, load_df: DataFrame) -> None:
        """Upsert a load of payments. Idempotent: payments already loaded have no effect."""
        incoming_df = load_df.filter(all_not_null(["user_id", "ts"])).select(*_PAYMENT)
        min_week, buckets = incoming_df.agg(
            week_start(F.min("ts")), collect_set(self._bucket.cast("string"))
        ).first()
        first_week = (min_week or date.max).isoformat()
        batch_id = self._table.next_batch_id()

        recent_df = self._table.versions(batch_id, lambda week: week >= first_week)
        state_df = self._ends.versions(batch_id, buckets.__contains__)
        with workspace(self.spark) as stage:
            users_df = stage(_find_returning_users(incoming_df, state_df))
            late_history_df = lookup_join(
                recent_df, users_df.filter("is_late").drop("is_late"), ["user_id"]
            )
            affected_df = late_history_df.filter(col("ts") >= col("since"))
            user_state_df = lookup_join(
                state_df, users_df.select("user_id"), ["user_id"], "left_semi"
            )
            latest_df = stage(
                _get_latest_versions(affected_df, user_state_df, incoming_df)
            )
            initial_state_df = stage(
                _build_opening_balances(latest_df.filter(col("history_no").isNotNull()))
            )
            changed_df = stage(
                self._changed_rows(_build_pending_entries(latest_df), initial_state_df)
            )
            # The state takes effect only once the feature rows with the same batch ID are written.
            self._ends.upsert(batch_id, self._ends_of(changed_df))
            self._table.upsert(batch_id, changed_df)

    def _opens_session(self) -> Column:
        exceeds_gap = col("ts") - col("previous_ts") > lit(self.gap)
        return when(exceeds_gap, 1).otherwise(0)

    def _session(self) -> Column:
        return col("previous_session") + self._opens_session()

    def _changed_rows(
        self, payments: DataFrame, initial_state_df: DataFrame
    ) -> DataFrame:
        """Recompute running values from the initial state and return the new or changed rows."""
        session_increment = coalesce("sessions", self._opens_session())
        device_state_df = initial_state_df.filter("NOT per_user").select(
            *SESSION_KEYS, "ts", "sessions"
        )
        sessionized_df = with_running_measures(
            payments.unionByName(device_state_df, allowMissingColumns=True),
            {"previous_ts": previous_key("ts")},
            {"previous_session": exclusive_cumulative_sum(session_increment)},
            by=SESSION_KEYS,
            order=["ts", "tx_id"],
        ).filter(col("tx_id").isNotNull())
        increments = {
            "history_no": coalesce("payments", lit(1)),
            PRIOR_COUNT: coalesce("n", col("amount").isNotNull().cast("long")),
            "prior_total": coalesce("total", "amount", lit(0.0)),
        }
        user_state_df = initial_state_df.filter("per_user").select(
            "user_id", "payments", "n", "total"
        )
        recomputed_df = with_running_measures(
            sessionized_df.unionByName(user_state_df, allowMissingColumns=True),
            {
                name: exclusive_cumulative_sum(value)
                for name, value in increments.items()
            },
            by=["user_id"],
            order=["ts", "tx_id"],
        )
        # Payments are insert-only, so a row changes if and only if its history_no changes.
        is_changed = col("tx_id").isNotNull() & ~col("history_no").eqNullSafe(
            col("stored_no")
        )
        return recomputed_df.filter(is_changed).select(*_PAYMENT, *_HISTORY)

    def _ends_of(self, changed_df: DataFrame) -> DataFrame:
        """Return the running state after the last payment for each user and device."""
        next_state = [
            col("history_no") + 1,
            col(PRIOR_COUNT) + col("amount").isNotNull().cast("long"),
            col("prior_total") + coalesce("amount", lit(0.0)),
            col("ts"),
            self._session(),
        ]
        agg_exprs = (
            max_by(value, "history_no").alias(name)
            for value, name in zip(next_state, _HISTORY)
        )
        return changed_df.groupBy(*SESSION_KEYS).agg(*agg_exprs)


def _find_returning_users(incoming_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return incoming users that have stored state, with their earliest incoming ts as ``since``.

    ``is_late`` is true when ``since`` is at or before the user's latest stored payment.
    """
    timestamps_df = incoming_df.select("user_id", "ts").unionByName(
        state_df.select("user_id", "previous_ts"), allowMissingColumns=True
    )
    min_ts = F.min("ts")
    users_df = timestamps_df.groupBy("user_id").agg(
        min_ts.alias("since"), (min_ts <= F.max("previous_ts")).alias("is_late")
    )
    return users_df.filter(col("is_late").isNotNull())


def _get_latest_versions(
    affected_df: DataFrame, state_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Deduplicate payment and state rows, keeping the latest stored history values, if any.

    Each new version of a row has a higher ``history_no``. Including ``device`` in the grouping
    keys keeps all aggregates fixed-width, which avoids a sort-based aggregation.
    """
    columns = [*_PAYMENT, *_HISTORY]
    return (
        affected_df.select(columns)
        .union(state_df.select(columns))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*_PAYMENT)
        .agg(*(max_by(name, "history_no").alias(name) for name in _HISTORY))
    )


def _build_opening_balances(stored_df: DataFrame) -> DataFrame:
    """Build initial state rows that summarize the history that is not being recomputed.

    One row per user holds the payment count (``payments``), the non-null amount count (``n``) and
    the ``total`` amount. One row per user and device holds the last timestamp and the session
    counter (``sessions``). Values come from the first stored row being recomputed or, if there is
    none, from the latest state row.
    """
    is_user_level = grouping("device") == 1
    is_state_row = isnull("tx_id")
    history_no = col("history_no")
    sort_key = when(is_state_row, _BEYOND_ALL_ROWS - history_no).otherwise(history_no)

    def initial_value(name: str) -> Column:
        return min_by(name, sort_key)

    return stored_df.groupingSets([["user_id"], list(SESSION_KEYS)], *SESSION_KEYS).agg(
        is_user_level.alias("per_user"),
        when(is_user_level, initial_value("history_no")).alias("payments"),
        when(is_user_level, initial_value(PRIOR_COUNT)).alias("n"),
        when(is_user_level, initial_value("prior_total")).alias("total"),
        when(~is_user_level, initial_value("previous_ts")).alias("ts"),
        when(~is_user_level, initial_value("previous_session")).alias("sessions"),
    )


def _build_pending_entries(rows: DataFrame) -> DataFrame:
    """Return the payments to compute, with any stored ``history_no`` as ``stored_no``."""
    payments = rows.filter(col("tx_id").isNotNull())
    return payments.select(*_PAYMENT, col("history_no").alias("stored_no"))
