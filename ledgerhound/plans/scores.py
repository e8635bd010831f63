"""Model evaluation queries over the model scores table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhound.evaluation import (
    approximate,
    comparison,
    curves,
    decisions,
    thresholds,
)
from ledgerhound.jobs.model_evaluation import run_model_evaluation
from ledgerhound.plans.fragments import (
    PAYMENT_ROWS,
    SCORE_ROWS,
    operating_points_sql,
    ranking_metrics_sql,
)
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.tables import MODEL_SCORES, PAYMENTS

_PER_MODEL = ("model_name",)
_PER_HOLDOUT = ("model_name", "holdout")

_VAL_ROWS = f"(FROM {SCORE_ROWS} WHERE holdout = 'val')"
_TEST_ROWS = f"(FROM {SCORE_ROWS} WHERE holdout = 'test')"
_ALL_POINTS = operating_points_sql(SCORE_ROWS, "model_name")
_VAL_POINTS = operating_points_sql(_VAL_ROWS, "model_name")
_BEST_F1_FIRST = (
    "row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold)"
)


def confusion_cells_sql(flagged: str) -> str:
    """Build the SQL aggregates for the four confusion matrix cells."""
    prediction_sql = f"coalesce({flagged}, false)::INT"
    return ", ".join(
        f"count(*) FILTER (is_fraud = {label} AND {prediction_sql} = {pred}) AS {name}"
        for name, (label, pred) in decisions.CONFUSION_CELLS.items()
    )


def _load_holdout(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return MODEL_SCORES.load(spark, data_dir).filter(col("holdout") == name)


def _validation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_operating_points(
        _load_holdout(spark, data_dir, "val"), _PER_MODEL
    )


def _holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    points = curves.compute_operating_points(
        MODEL_SCORES.load(spark, data_dir), _PER_HOLDOUT
    )
    return curves.ranking_metrics(points, _PER_HOLDOUT)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve, with one point per distinct score."""
    points = curves.compute_operating_points(
        MODEL_SCORES.load(spark, data_dir), _PER_MODEL
    )
    return curves.precision_recall_curve(points, _PER_MODEL)


PR_CURVE_SQL = f"""
SELECT model_name, threshold, tp, fp, p AS precision, r AS recall FROM {_ALL_POINTS}
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 1, 0 FROM {SCORE_ROWS}
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve, dropping redundant intermediate points."""
    points = curves.compute_operating_points(
        MODEL_SCORES.load(spark, data_dir), _PER_MODEL
    )
    return curves.roc_curve(points, _PER_MODEL)


ROC_CURVE_SQL = f"""
SELECT model_name, threshold, fp / nullif(negatives, 0) AS fpr, r AS tpr FROM {_ALL_POINTS}
WINDOW rising AS (PARTITION BY model_name ORDER BY threshold)
QUALIFY lead(threshold) OVER rising IS NULL
     OR lag([pos, neg]) OVER rising IS DISTINCT FROM [pos, neg]
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM {SCORE_ROWS}
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact average precision, the primary metric for rare fraud, per model and holdout."""
    return _holdout_metrics(spark, data_dir).drop("roc_auc")


AVERAGE_PRECISION_SQL = f"""
SELECT * EXCLUDE (roc_auc) FROM {ranking_metrics_sql(SCORE_ROWS, "model_name, holdout")}
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC per model and holdout."""
    metrics = _holdout_metrics(spark, data_dir)
    return metrics.selectExpr(
        *_PER_HOLDOUT, "frauds AS pos", "n - frauds AS neg", "roc_auc"
    )


ROC_AUC_SQL = f"""
SELECT model_name, holdout, frauds AS pos, n - frauds AS neg, roc_auc
FROM {ranking_metrics_sql(SCORE_ROWS, "model_name, holdout")}
"""


def threshold_max_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes validation F1 for each model."""
    return thresholds.max_f1_thresholds(_validation_points(spark, data_dir), _PER_MODEL)


THRESHOLD_MAX_F1_SQL = f"""
SELECT model_name, if(positives > 0, threshold, NULL) AS threshold,
       if(positives > 0, p, NULL) AS precision, r AS recall, f1
FROM (FROM {_VAL_POINTS} QUALIFY {_BEST_F1_FIRST} = 1)
"""


def threshold_min_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's highest-recall threshold with validation precision of at least 0.90."""
    return thresholds.precision_floor_thresholds(
        _validation_points(spark, data_dir), _PER_MODEL
    )


THRESHOLD_MIN_PRECISION_SQL = f"""
SELECT model_name, bool_or(p >= 0.9) AS feasible, min(threshold) FILTER (p >= 0.9) AS threshold,
       arg_min(p, threshold) FILTER (p >= 0.9) AS precision, max(r) FILTER (p >= 0.9) AS recall
FROM {_VAL_POINTS} GROUP BY model_name
"""


def threshold_legacy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and actual metrics for three legacy rules that pick one score too low."""
    return thresholds.audit_legacy_thresholds(
        _validation_points(spark, data_dir), _PER_MODEL
    )


THRESHOLD_LEGACY_RULES_SQL = f"""
WITH points AS (
  SELECT *, lag(threshold) OVER (PARTITION BY model_name ORDER BY threshold) AS previous
  FROM (SELECT model_name, threshold, p, r, f1 FROM {_VAL_POINTS} WHERE positives > 0
        UNION ALL
        SELECT DISTINCT model_name, 'Infinity'::DOUBLE, 1, 0, 0
        FROM {_VAL_ROWS} WHERE is_fraud = 1)),
picks AS (
  SELECT model_name, 'f1_chrono' AS picker, coalesce(previous, 0.5) AS answer, p, r FROM points
  QUALIFY {_BEST_F1_FIRST} = 1
  UNION ALL SELECT model_name, 'f1_baseline', previous, p, r FROM points
  WHERE previous IS NOT NULL QUALIFY {_BEST_F1_FIRST} = 1
  UNION ALL SELECT model_name, 'precision_floor', coalesce(previous, 1), p, r FROM points
  WHERE p >= 0.9 QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY threshold) = 1)
SELECT model_name, picker, answer AS threshold, p AS reported_precision, r AS reported_recall,
       avg(is_fraud) FILTER (score >= answer) AS actual_precision,
       avg((score >= answer)::INT) FILTER (is_fraud = 1) AS actual_recall
FROM picks JOIN {_VAL_ROWS} USING (model_name) GROUP BY ALL
"""


def threshold_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's max-F1 and precision-floor validation thresholds on the test set."""
    validation = _load_holdout(spark, data_dir, "val")
    test = _load_holdout(spark, data_dir, "test")
    return thresholds.holdout_report(validation, test, _PER_MODEL)


THRESHOLD_HOLDOUT_REPORT_SQL = f"""
SELECT model_name, criterion, threshold, {confusion_cells_sql("score >= threshold")},
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall
FROM (SELECT model_name, 'max_f1' AS criterion, threshold FROM ({THRESHOLD_MAX_F1_SQL})
      UNION ALL SELECT model_name, 'min_precision', threshold FROM ({THRESHOLD_MIN_PRECISION_SQL}))
LEFT JOIN {_TEST_ROWS} USING (model_name) GROUP BY model_name, criterion, threshold
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix per model and holdout at the default threshold."""
    return decisions.confusion_matrix(MODEL_SCORES.load(spark, data_dir), _PER_HOLDOUT)


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, holdout, {confusion_cells_sql("score >= 0.5")} FROM {SCORE_ROWS} GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test precision, recall, F1 and support per class, with averages."""
    matrices = decisions.confusion_matrix(
        _load_holdout(spark, data_dir, "test"), _PER_MODEL
    )
    return decisions.classification_report(matrices, _PER_MODEL)


CLASSIFICATION_REPORT_SQL = f"""
WITH decided AS (SELECT model_name, is_fraud, (score >= 0.5)::INT AS pred FROM {_TEST_ROWS}),
classes AS (
  SELECT model_name, class::VARCHAR AS row_name,
         coalesce(avg((is_fraud = pred)::INT) FILTER (pred = class), 0) AS precision,
         coalesce(avg((is_fraud = pred)::INT) FILTER (is_fraud = class), 0) AS recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
         count(*) FILTER (is_fraud = class) AS support
  FROM (SELECT *, unnest([0, 1]) AS class FROM decided) GROUP BY model_name, class)
FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, avg((is_fraud = pred)::INT), count(*)
FROM decided GROUP BY model_name
UNION ALL SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's validation average precision and flag the best model as chosen."""
    return comparison.select_model(_load_holdout(spark, data_dir, "val"))


MODEL_SELECTION_SQL = f"""
SELECT model_name, n, average_precision,
       tied AND row_number() OVER (ORDER BY NOT tied, model_name != 'lr', model_name) = 1 AS chosen
FROM (SELECT *, coalesce(average_precision >= max(average_precision) OVER () - 1e-12, false) AS tied
      FROM {ranking_metrics_sql(_VAL_ROWS, "model_name")})
"""


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ranking metrics by country and by device."""
    scores = MODEL_SCORES.load(spark, data_dir)
    payments = PAYMENTS.load(spark, data_dir)
    return comparison.evaluate_by_segment(scores, payments)


_SEGMENTED = f"""(
  SELECT *, unnest(['country', 'device']) AS dimension, unnest([country, device]) AS segment
  FROM {SCORE_ROWS}
  LEFT JOIN (SELECT DISTINCT tx_id, country, device FROM payments) USING (tx_id))"""
MODEL_QUALITY_BY_SEGMENT_SQL = f"""
SELECT * FROM {ranking_metrics_sql(_SEGMENTED, "model_name, dimension, segment")}
"""


def fraud_amount_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraudulent and legitimate amounts each model flags at every threshold."""
    scores = MODEL_SCORES.load(spark, data_dir)
    payments = PAYMENTS.load(spark, data_dir)
    scores_with_amount = comparison.with_payment_columns(scores, payments, ["amount"])
    return curves.amount_recall_curve(
        scores_with_amount, _PER_MODEL, comparison.DUPLICATE_COUNT
    )


FRAUD_AMOUNT_RECALL_CURVE_SQL = f"""
SELECT model_name, score AS threshold, (sum(count(*)) OVER down)::BIGINT AS flagged,
       sum(sum(amount * is_fraud)) OVER down AS fraud_amount,
       sum(sum(amount * (1 - is_fraud))) OVER down AS honest_amount,
       fraud_amount / nullif(sum(sum(amount * is_fraud)) OVER (PARTITION BY model_name), 0)
         AS amount_recall
FROM {SCORE_ROWS}
JOIN (SELECT DISTINCT tx_id, amount FROM {PAYMENT_ROWS} WHERE amount IS NOT NULL) USING (tx_id)
GROUP BY model_name, score WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
"""


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job on the test scores and return the per-model metrics it writes."""
    output_dir = scratch_path(spark, "model-evaluation")
    return run_model_evaluation(spark, MODEL_SCORES.path(data_dir), output_dir)


MODEL_EVALUATION_JOB_SQL = f"""
SELECT model_name, roc_auc, average_precision AS pr_auc, threshold AS best_threshold,
       f1 AS f1_at_best, {confusion_cells_sql("score >= threshold")}
FROM {ranking_metrics_sql(_TEST_ROWS, "model_name")}
LEFT JOIN (SELECT model_name, threshold, f1 FROM {operating_points_sql(_TEST_ROWS, "model_name")}
           WHERE positives > 0 QUALIFY {_BEST_F1_FIRST} = 1) USING (model_name)
JOIN {_TEST_ROWS} USING (model_name) GROUP BY ALL
"""


def approx_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ranking metrics and near-optimal threshold (0.005 tolerance, no sort)."""
    return approximate.approximate_metrics(
        MODEL_SCORES.load(spark, data_dir), _PER_MODEL
    )


def approx_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 exact points of each model's precision-recall curve, one per percent of recall."""
    scores = MODEL_SCORES.load(spark, data_dir)
    return approximate.approximate_precision_recall_curve(scores, _PER_MODEL)
