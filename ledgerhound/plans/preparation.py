"""Queries that prepare training data: splits, weights, scaling and encoding."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhound.functions.values import all_not_null
from ledgerhound.jobs.preparation import run_encoding, run_scaling, run_vectorizing
from ledgerhound.models import vectors
from ledgerhound.operators import balance, splits
from ledgerhound.plans.fragments import CARD_ROWS
from ledgerhound.plans.histories import payment_history_sql
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.tables import CARD_FEATURES, CARD_PAYMENTS, LABEL, PAYMENTS

logger = logging.getLogger(__name__)


def _chronological_split_sql(rows: str, order: str = "ts, tx_id") -> str:
    return f"""(
  SELECT *, CASE WHEN 10 * sort_pos <= 6 * n THEN 'train'
                 WHEN 10 * sort_pos <= 8 * n THEN 'val' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS sort_pos, count(*) OVER () AS n
        FROM {rows}))"""


def _flags(column: str) -> str:
    categories = (
        f"(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), []) FROM divided "
        f"WHERE split = 'train' AND {column} IS NOT NULL)"
    )
    return f"list_transform({categories}, lambda c: coalesce(c = {column}, false)::INT)"


_TIMED = "WHERE ts IS NOT NULL"
_LABELLED = f"{_TIMED} AND is_fraud IS NOT NULL"


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number timestamped payments chronologically and split them 60/20/20 with exact sizes."""
    timestamped = (
        PAYMENTS.load(spark, data_dir)
        .filter(col("ts").isNotNull())
        .select("tx_id", "ts")
    )
    return splits.numbered_chronological_split(timestamped).select(
        "sort_pos", "tx_id", "ts", "split"
    )


CHRONO_SPLIT_SQL = f"SELECT sort_pos, tx_id, ts, split FROM {_chronological_split_sql(f'payments {_TIMED}')}"


def approx_chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split timestamped payments about 60/20/20, storing both cutoffs in the ``split`` metadata."""
    payments = PAYMENTS.load(spark, data_dir).select("tx_id", "ts")
    cutoffs = splits.approximate_cutoff_times(payments)
    logger.info("Training rows end at %s and validation rows at %s", *cutoffs)
    metadata = {name: str(cutoff) for name, cutoff in cutoffs._asdict().items()}
    return splits.split_at_times(payments, cutoffs).withMetadata("split", metadata)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts, imbalance and time range per chronological split as a training check."""
    labelled = PAYMENTS.load(spark, data_dir).filter(all_not_null(["ts", LABEL]))
    split_payments = splits.chronological_split(labelled.select("tx_id", "ts", LABEL))
    return balance.class_balance(split_payments, ["split"])


SPLIT_CLASS_BALANCE_SQL = f"""
SELECT split, count(*) FILTER (is_fraud = 0) AS neg, count(*) FILTER (is_fraud = 1) AS pos,
       neg / greatest(pos, 1) AS ratio, min(ts) AS min_ts, max(ts) AS max_ts
FROM {_chronological_split_sql(f"payments {_LABELLED}")} GROUP BY split
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split labelled card payments 64/16/20, stratified by label."""
    return splits.stratified_split(
        CARD_PAYMENTS.load(spark, data_dir).select("row_id", LABEL)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class training weights for each labelled card payment."""
    return balance.with_class_weights(
        CARD_PAYMENTS.load(spark, data_dir).select("row_id", LABEL)
    )


CLASS_WEIGHTS_SQL = """
SELECT row_id, is_fraud, n / (2 * in_class) AS balanced_weight,
       if(is_fraud = 1, (n - in_class) / in_class, 1) AS positive_weight
FROM (SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY is_fraud) AS in_class
      FROM card_payments WHERE is_fraud IS NOT NULL)
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all card features using stored statistics fitted on the labelled rows."""
    return run_scaling(
        spark, CARD_PAYMENTS.path(data_dir), scratch_path(spark, "scaling")
    )


_SCALED = ", ".join(
    f"({name} - avg({name}) FILTER (labelled) OVER ()) / "
    f"coalesce(nullif(stddev_pop({name}) FILTER (labelled) OVER (), 0), 1) AS {name}"
    for name in CARD_FEATURES
)
STANDARD_SCALE_SQL = f"""
SELECT row_id, {_SCALED} FROM (SELECT *, is_fraud IS NOT NULL AS labelled FROM {CARD_ROWS})
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode device and country using categories from the earliest 60% of payments."""
    return run_encoding(spark, PAYMENTS.path(data_dir), scratch_path(spark, "encoding"))


ONE_HOT_ENCODE_SQL = f"""
WITH divided AS {_chronological_split_sql(f"payments {_TIMED}")}
SELECT tx_id, {_flags("device")} AS device_flags, {_flags("country")} AS country_flags FROM payments
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors with label and split; the job also writes the feature names."""
    return run_vectorizing(
        spark, PAYMENTS.path(data_dir), scratch_path(spark, "vectors")
    ).vectors


FEATURE_VECTORS_SQL = f"""
WITH divided AS {_chronological_split_sql(f"{payment_history_sql()} {_LABELLED}", "ts, tx_id, user_pos")}
SELECT sort_pos, tx_id, split, is_fraud,
       ({_flags("device")} || {_flags("country")})::DOUBLE[]
         || [{", ".join(vectors.NUMERIC_FEATURES)}] AS features
FROM divided
"""
