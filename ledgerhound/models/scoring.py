"""Score a DataFrame with multiple bundles at once and compare their metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, posexplode

from ledgerhound.evaluation import curves
from ledgerhound.functions.scores import predict_label, sigmoid
from ledgerhound.functions.values import create_literal_df, literal
from ledgerhound.models.bundles import (
    Bundle,
    map_bundle_groups,
    predict_log_odds_per_bundle,
)
from ledgerhound.operators.cards import filter_complete_rows
from ledgerhound.sources.tables import LABEL

logger = logging.getLogger(__name__)

_THRESHOLD_SCHEMA = "bundle_name string, cut double"


def _get_thresholds(bundles: Sequence[Bundle]) -> list[dict]:
    return [{"bundle_name": bundle.name, "cut": bundle.cut} for bundle in bundles]


def filter_compatible_bundles(
    bundles: Sequence[Bundle], features: Sequence[str]
) -> list[Bundle]:
    """Return the bundles whose features are all available; log missing features for the rest."""
    compatible_bundles = []
    for bundle in bundles:
        if missing := bundle.missing_from(features):
            logger.warning(
                "Bundle '%s' does not fit; it needs %s", bundle.name, ", ".join(missing)
            )
        else:
            compatible_bundles.append(bundle)
    return compatible_bundles


def map_compatible_bundles(
    bundles_df: DataFrame,
    features: Sequence[str],
    func: Callable[[list[Bundle]], DataFrame],
) -> DataFrame:
    """Apply ``func`` to a bundle table's compatible bundles in groups and union the results."""
    return map_bundle_groups(
        bundles_df,
        lambda group: func(
            filter_compatible_bundles(list(map(Bundle.from_row, group)), features)
        ),
    )


def score_with_bundles(
    rows: DataFrame, bundles: Sequence[Bundle], keep: Sequence[str]
) -> DataFrame:
    """Return ``score`` and ``pred`` for each (bundle, input row) pair, using a single scan."""
    exploded_log_odds = posexplode(
        predict_log_odds_per_bundle(bundles, rows.columns)
    ).alias("pos", "log_odds")
    bundle = get(
        literal(_get_thresholds(bundles), f"array<struct<{_THRESHOLD_SCHEMA}>>"), "pos"
    )
    score = sigmoid(col("log_odds"))
    return rows.select(*keep, exploded_log_odds).select(
        bundle["bundle_name"].alias("bundle_name"),
        *keep,
        score.alias("score"),
        predict_label(score, bundle["cut"]).alias("pred"),
    )


def build_leaderboard(cards: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Compute each bundle's ranking metrics and TP/FP counts on the same complete card payments."""
    group_cols = ["bundle_name"]
    points_df = curves.compute_operating_points(
        score_with_bundles(filter_complete_rows(cards), bundles, [LABEL]), group_cols
    )
    thresholds_df = create_literal_df(
        cards.sparkSession, _get_thresholds(bundles), _THRESHOLD_SCHEMA
    )
    prediction = predict_label("threshold", col("cut"))
    metrics_df = (
        points_df.join(broadcast(thresholds_df), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(col("pos") + col("neg")).alias("n"),
            curves.average_precision().alias("average_precision"),
            curves.roc_auc().alias("roc_auc"),
            F.sum(prediction * col("pos")).alias("tp"),
            F.sum(prediction * col("neg")).alias("fp"),
        )
    )
    return (
        thresholds_df.select(*group_cols)
        .join(metrics_df, group_cols, "left")
        .fillna(0, subset=["n", "tp", "fp"])
    )
