"""Extract and profiling queries on the card payments table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.evaluation.comparison import rank_features
from ledgerhound.jobs.card_profile import (
    HISTOGRAM_BINS,
    summarize_profile,
    run_card_profile,
)
from ledgerhound.operators import cards, correlation, cumulative, quantiles
from ledgerhound.operators.histograms import compute_histograms
from ledgerhound.plans.fragments import CARD_ROWS, ranking_metrics_sql
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.tables import (
    CARD_COMPONENTS,
    CARD_FEATURES,
    CARD_PAYMENTS,
    CARD_VALUE_COLUMNS,
    LABEL,
)


def _unpivot_sql(columns: Sequence[str]) -> str:
    return f"""(
  SELECT * FROM (SELECT row_id, is_fraud, unnest({list(columns)}) AS feature,
                        unnest([{", ".join(columns)}]::DOUBLE[]) AS x FROM {CARD_ROWS})
  WHERE x IS NOT NULL)"""


def _outlier_fences_sql(columns: Sequence[str]) -> str:
    return f"""(
  SELECT *, CASE WHEN x < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                 WHEN x > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
  FROM {_unpivot_sql(columns)} JOIN (
    SELECT feature, is_fraud, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM {_unpivot_sql(columns)} GROUP BY ALL) USING (feature, is_fraud))"""


def _box_stats_sql(columns: Sequence[str]) -> str:
    return f"""
SELECT feature, is_fraud, count(*) AS n, q1, median, q3,
       least(min(x) FILTER (side IS NULL), q1) AS whisker_lo,
       greatest(max(x) FILTER (side IS NULL), q3) AS whisker_hi, count(side) AS n_outliers
FROM {_outlier_fences_sql(columns)} GROUP BY feature, is_fraud, q1, median, q3
"""


def card_feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card payments as model input, with feature names in the ``features`` metadata."""
    return cards.as_model_input(CARD_PAYMENTS.load(spark, data_dir))


CARD_FEATURE_PROJECTION_SQL = f"""
SELECT row_id, [{", ".join(CARD_FEATURES)}] AS features, is_fraud AS label,
       is_fraud IS NOT NULL AND list_count(features) = len(features) AS complete
FROM {CARD_ROWS}
"""


def fraud_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraudulent card payments for inspection."""
    return cards.filter_fraud_rows(CARD_PAYMENTS.load(spark, data_dir))


FRAUD_CARD_ROWS_SQL = f"SELECT * FROM {CARD_ROWS} WHERE is_fraud = 1"


def first_and_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five card payments in file order."""
    return cards.preview(CARD_PAYMENTS.load(spark, data_dir))


FIRST_AND_LAST_ROWS_SQL = f"""
SELECT 'head' AS side, (row_number() OVER (ORDER BY row_id))::INT AS place, *
FROM (FROM {CARD_ROWS} ORDER BY row_id LIMIT 5)
UNION ALL SELECT 'tail', (row_number() OVER (ORDER BY row_id))::INT, *
FROM (FROM {CARD_ROWS} ORDER BY row_id DESC LIMIT 5)
"""


def card_calendar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive timestamps, amounts rounded to cents and class names for daily card analyses."""
    return cards.with_calendar_time(CARD_PAYMENTS.load(spark, data_dir))


CARD_CALENDAR_TIME_SQL = f"""
SELECT row_id,
       if(elapsed_s >= -63839664000 AND elapsed_s < 251698233600,
          TIMESTAMP '2024-01-01' + to_seconds(floor(elapsed_s)), NULL) AS ts,
       if(abs(cents % 1) = 0.5, 2 * round(cents * 0.5), round(cents))::DOUBLE / 100 AS amount,
       ['Non-Fraud', 'Fraud'][is_fraud + 1] AS class_name
FROM (SELECT *, amount::VARCHAR::DECIMAL(34, 18) * 100 AS cents FROM {CARD_ROWS})
"""


def card_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the card label and amount columns."""
    return compute_histograms(CARD_PAYMENTS.load(spark, data_dir), HISTOGRAM_BINS)


CARD_HISTOGRAMS_SQL = f"""
WITH charted AS {_unpivot_sql(list(HISTOGRAM_BINS))},
spans AS (
  SELECT feature, if(feature = 'amount', 30, 3) AS bins, if(min(x) = max(x), 0.5, 0) AS margin,
         min(x) - margin AS low, max(x) + margin AS high
  FROM charted GROUP BY feature),
edges AS (
  SELECT feature, bin::INT AS bin, bin = bins - 1 AS is_last,
         low + bin * ((high - low) / bins) AS lo,
         if(is_last, high, low + (bin + 1) * ((high - low) / bins)) AS hi
  FROM (SELECT *, unnest(range(bins)) AS bin FROM spans))
SELECT edges.feature AS col_name, bin, lo, hi,
       count(*) FILTER (x >= lo AND (x < hi OR is_last)) AS n
FROM edges JOIN charted USING (feature) GROUP BY ALL
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the card columns, including the label."""
    return correlation.correlation_matrix(
        CARD_PAYMENTS.load(spark, data_dir), CARD_VALUE_COLUMNS
    )


CORRELATION_MATRIX_SQL = f"""
WITH cells AS {_unpivot_sql(CARD_VALUE_COLUMNS)},
observed AS (
  SELECT a.feature AS col_a, b.feature AS col_b, count(*) AS n,
         if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS corr
  FROM cells a JOIN cells b USING (row_id) GROUP BY ALL)
SELECT col_a, col_b, corr, coalesce(n, 0) AS n
FROM (SELECT col_a, unnest({list(CARD_VALUE_COLUMNS)}) AS col_b FROM unnest({list(CARD_VALUE_COLUMNS)}) t(col_a))
LEFT JOIN observed USING (col_a, col_b)
"""


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the amount for legitimate and fraudulent card payments."""
    return quantiles.box_stats(CARD_PAYMENTS.load(spark, data_dir), "amount", [LABEL])


AMOUNT_BOX_STATS_SQL = f"SELECT * EXCLUDE (feature) FROM ({_box_stats_sql(['amount'])})"


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card payments whose amount is outside the 1.5 * IQR fences of their class."""
    amounts = CARD_PAYMENTS.load(spark, data_dir).select("row_id", LABEL, "amount")
    return quantiles.find_outliers(amounts, "amount", [LABEL])


AMOUNT_OUTLIERS_SQL = f"""
SELECT row_id, is_fraud, x AS amount, side FROM {_outlier_fences_sql(["amount"])} WHERE side IS NOT NULL
"""


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per card component and class to show where fraud differs."""
    unpivoted = cards.unpivot_features(
        CARD_PAYMENTS.load(spark, data_dir), CARD_COMPONENTS
    )
    return quantiles.box_stats(unpivoted, "value", ["feature", LABEL])


FEATURE_BOX_STATS_SQL = _box_stats_sql(CARD_COMPONENTS)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per card feature and class in a single pass."""
    unpivoted = cards.unpivot_features(
        CARD_PAYMENTS.load(spark, data_dir), CARD_FEATURES
    )
    return quantiles.approximate_quantiles(
        unpivoted, "value", quantiles.QUARTILES, ["feature", LABEL]
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank card features by univariate class separation (distance of ROC-AUC from 0.5)."""
    return rank_features(CARD_PAYMENTS.load(spark, data_dir), CARD_FEATURES)


_AS_SCORES = f"(SELECT *, x AS score FROM {_unpivot_sql(CARD_FEATURES)} WHERE is_fraud IS NOT NULL)"
FEATURE_RANKING_SQL = f"""
WITH areas AS {ranking_metrics_sql(_AS_SCORES, "feature")}
SELECT feature, coalesce(n, 0) AS n, roc_auc,
       if(roc_auc IS NULL, NULL, 1 + (
         SELECT count(*) FROM areas other
         WHERE abs(other.roc_auc - 0.5) - abs(areas.roc_auc - 0.5) > 1e-12))::INT AS place
FROM unnest({list(CARD_FEATURES)}) listed(feature) LEFT JOIN areas USING (feature)
"""


def cumulative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of card amounts over time."""
    return cumulative.amount_series(
        cumulative.running_totals(CARD_PAYMENTS.load(spark, data_dir))
    )


CUMULATIVE_AMOUNT_SQL = f"""
SELECT row_id, elapsed_s, sum(elapsed_s) OVER so_far AS cum_time,
       sum(coalesce(amount, 0)) OVER so_far AS cum_amount
FROM {CARD_ROWS} WHERE elapsed_s IS NOT NULL WINDOW so_far AS (ORDER BY elapsed_s, row_id)
"""


def cumulative_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count and amount of fraudulent card payments over time."""
    frauds = cards.filter_fraud_rows(CARD_PAYMENTS.load(spark, data_dir))
    return cumulative.fraud_series(cumulative.running_totals(frauds))


CUMULATIVE_FRAUD_SQL = f"""
SELECT row_id, elapsed_s, sum(elapsed_s) OVER so_far AS cum_time,
       count(*) OVER so_far AS cum_frauds, sum(coalesce(amount, 0)) OVER so_far AS cum_fraud_amount
FROM {CARD_ROWS} WHERE elapsed_s IS NOT NULL AND is_fraud = 1
WINDOW so_far AS (ORDER BY elapsed_s, row_id)
"""


def cumulative_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative amount and fraud count as two series for an overlay chart."""
    return cumulative.overlay_series(
        cumulative.running_totals(CARD_PAYMENTS.load(spark, data_dir))
    )


CUMULATIVE_OVERLAY_SQL = f"""
SELECT 'amount' AS series, row_id, elapsed_s, cum_time, cum_amount AS cum_value
FROM ({CUMULATIVE_AMOUNT_SQL})
UNION ALL SELECT 'frauds', row_id, elapsed_s, cum_time, cum_frauds FROM ({CUMULATIVE_FRAUD_SQL})
"""


def card_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the card profiling job and return summary metrics of its output."""
    output_dir = scratch_path(spark, "card-profile")
    return summarize_profile(
        run_card_profile(spark, CARD_PAYMENTS.path(data_dir), output_dir)
    )


CARD_PROFILE_JOB_SQL = f"""
SELECT 'rows' AS section, unnest(['all', 'fraud']) AS item,
       unnest([count(*), count(*) FILTER (is_fraud = 1)])::DOUBLE AS figure
FROM card_payments
UNION ALL SELECT if(col_name = 'amount', 'amount_histogram', 'class_histogram'), bin::VARCHAR, n
FROM ({CARD_HISTOGRAMS_SQL})
UNION ALL SELECT 'running_end', unnest(['amount', 'fraud_amount', 'fraud_count']),
       unnest([coalesce(sum(amount), 0), coalesce(sum(amount * is_fraud), 0),
               count(*) FILTER (is_fraud = 1)])
FROM {CARD_ROWS} WHERE elapsed_s IS NOT NULL
UNION ALL SELECT 'label_correlation', col_a, corr
FROM ({CORRELATION_MATRIX_SQL}) WHERE col_b = 'is_fraud' AND col_a != 'is_fraud'
UNION ALL SELECT 'median_amount', unnest(['0', '1']),
       unnest([median(amount) FILTER (is_fraud = 0), median(amount) FILTER (is_fraud = 1)])
FROM {CARD_ROWS}
"""
