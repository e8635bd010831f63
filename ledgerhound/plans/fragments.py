"""SQL fragments shared by multiple query specifications."""

from __future__ import annotations

from collections.abc import Iterable

from ledgerhound.sources.tables import CARD_FEATURES, RISK_SIGNALS


def _nan_to_null_sql(table: str, double_columns: Iterable[str]) -> str:
    replacements = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


PAYMENT_ROWS = _nan_to_null_sql("payments", ["amount", *RISK_SIGNALS])
CARD_ROWS = _nan_to_null_sql("card_payments", ["elapsed_s", *CARD_FEATURES])
BUNDLE_ROWS = _nan_to_null_sql("model_bundles", ["threshold"])
SCORE_ROWS = (
    "(SELECT * FROM model_scores WHERE is_fraud IS NOT NULL AND isfinite(score))"
)


def operating_points_sql(scores_sql: str, group_by: str) -> str:
    """Build a subquery for counts, precision ``p``, recall ``r`` and F1 at each distinct score."""
    return f"""(
  SELECT *, tp / (tp + fp) AS p, tp / nullif(positives, 0) AS r, 2 * p * r / (p + r + 1e-12) AS f1
  FROM (
    SELECT *, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
           (sum(pos) OVER whole)::BIGINT AS positives, (sum(neg) OVER whole)::BIGINT AS negatives
    FROM (SELECT {group_by}, score AS threshold, count(*) FILTER (is_fraud = 1) AS pos,
                 count(*) FILTER (is_fraud = 0) AS neg
          FROM {scores_sql} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {group_by}), down AS (PARTITION BY {group_by} ORDER BY threshold DESC)))"""


def ranking_metrics_sql(scores_sql: str, group_by: str) -> str:
    """Build a subquery for row count, fraud count, average precision and ROC-AUC per group."""
    return f"""(
  SELECT {group_by}, sum(pos + neg)::BIGINT AS n, sum(pos)::BIGINT AS frauds,
         sum(pos * p) / nullif(sum(pos), 0) AS average_precision,
         sum(pos * (negatives - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
  FROM {operating_points_sql(scores_sql, group_by)} GROUP BY ALL)"""


def bundle_score_sql(features_sql: str) -> str:
    """Build SQL that scores a feature list with the current bundle row (up to three layers)."""
    outputs = (
        f"[list_transform({features_sql}, lambda x, i: (x - means[i]) / scales[i])]"
    )
    for depth in (1, 2, 3):
        inputs = "u" if depth == 1 else "list_transform(u, lambda x: greatest(x, 0))"
        layer = (
            f"list_transform(layers[{depth}].weights, "
            f"lambda w, k: layers[{depth}].biases[k] + list_dot_product(w, {inputs}))"
        )
        outputs = f"list_transform({outputs}, lambda u: if(len(layers) < {depth}, u, {layer}))"
    return f"if(list_count({features_sql}) = len(means), 1 / (1 + exp(-{outputs}[1][1])), NULL)"
