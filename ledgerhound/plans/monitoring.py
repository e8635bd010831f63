"""Monitoring queries for production models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.monitoring import (
    run_feature_drift,
    run_review_queue,
    run_score_calibration,
)
from ledgerhound.plans.fragments import PAYMENT_ROWS
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.tables import MODEL_SCORES, PAYMENTS, RISK_SIGNALS


def daily_review_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk accounts per model and day, with precision at each rank."""
    output_dir = scratch_path(spark, "review-queue")
    return run_review_queue(
        spark, MODEL_SCORES.path(data_dir), PAYMENTS.path(data_dir), output_dir
    )


DAILY_REVIEW_QUEUE_JOB_SQL = """
SELECT model_name, day, (row_number() OVER queue)::INT AS place, user_id, top_score, n_payments,
       is_fraud, avg(is_fraud) OVER queue AS precision_so_far
FROM (
  SELECT model_name, day, user_id, max(score) AS top_score, count(*) AS n_payments,
         max(is_fraud) AS is_fraud
  FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(score))
  JOIN (SELECT DISTINCT tx_id, user_id, ts::DATE AS day FROM payments) USING (tx_id)
  WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
WINDOW queue AS (PARTITION BY model_name, day ORDER BY top_score DESC, user_id)
QUALIFY place <= 100
"""


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each logged score to a fraud probability using its model's validation set."""
    output_dir = scratch_path(spark, "calibration")
    return run_score_calibration(spark, MODEL_SCORES.path(data_dir), output_dir).scores


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift (PSI) per feature, using the earliest 60% of payments as baseline."""
    return run_feature_drift(
        spark, PAYMENTS.path(data_dir), scratch_path(spark, "drift")
    )


FEATURE_DRIFT_JOB_SQL = f"""
WITH divided AS (
  SELECT *, if(10 * row_number() OVER (ORDER BY ts, tx_id) <= 6 * count(*) OVER (), NULL,
               date_trunc('week', ts)::DATE) AS week_start
  FROM {PAYMENT_ROWS} WHERE ts IS NOT NULL),
numbers AS (
  SELECT week_start, feature, x
  FROM divided UNPIVOT INCLUDE NULLS (x FOR feature IN (amount, {", ".join(RISK_SIGNALS)}))),
texts AS (
  SELECT week_start, feature, x
  FROM divided UNPIVOT INCLUDE NULLS (x FOR feature IN (device, country))),
cuts AS (
  SELECT feature, list_transform(range(1, 10), lambda k: xs[(k * len(xs) + 9) // 10]) AS cuts
  FROM (SELECT feature, list(x ORDER BY x) AS xs
        FROM numbers WHERE week_start IS NULL AND x IS NOT NULL GROUP BY feature)),
binned AS (
  SELECT week_start, feature,
         if(x IS NULL, 'null', len(list_filter(coalesce(cuts, []), lambda c: c < x))::TEXT) AS bin
  FROM numbers LEFT JOIN cuts USING (feature)
  UNION ALL
  SELECT week_start, feature,
         CASE WHEN x IS NULL THEN 'null'
              WHEN bool_or(week_start IS NULL) OVER (PARTITION BY feature, x) THEN '=' || x
              ELSE 'unseen' END
  FROM texts),
shares AS (
  SELECT week_start, feature, bin, count(*) AS n,
         (sum(count(*)) OVER (PARTITION BY week_start, feature))::BIGINT AS n_rows
  FROM binned GROUP BY week_start, feature, bin),
compared AS (
  SELECT week_start, feature, n_rows, greatest(w, 0.0001) AS w, greatest(b, 0.0001) AS b
  FROM (SELECT DISTINCT week_start, feature, n_rows FROM shares WHERE week_start IS NOT NULL)
  JOIN (SELECT DISTINCT feature, bin FROM shares) USING (feature)
  LEFT JOIN (SELECT week_start, feature, bin, n / n_rows AS w FROM shares)
    USING (week_start, feature, bin)
  LEFT JOIN (SELECT feature, bin, n / n_rows AS b FROM shares WHERE week_start IS NULL)
    USING (feature, bin))
SELECT week_start, feature, n_rows,
       if(EXISTS (FROM divided WHERE week_start IS NULL), sum((w - b) * ln(w / b)), NULL) AS psi
FROM compared GROUP BY week_start, feature, n_rows
"""
