"""Model selection, per-segment evaluation and univariate feature ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
)

from ledgerhound.evaluation.curves import (
    filter_evaluable_rows,
    compute_operating_points,
    ranking_metrics,
)
from ledgerhound.functions.values import create_literal_df
from ledgerhound.operators.cards import unpivot_features
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import LABEL

# Treat metrics this close as tied so that floating-point summation order cannot affect rankings.
TIE_TOLERANCE = 1e-12
DUPLICATE_COUNT = "copies"


def select_model(scores_df: DataFrame, preferred: str = "lr") -> DataFrame:
    """Return each model's average precision, with ``chosen`` set to true for the best model.

    Ties are broken in favour of the ``preferred`` model, then by name. No model is chosen if
    there are no fraud rows.
    """
    by = ["model_name"]
    metrics_df = ranking_metrics(compute_operating_points(scores_df, by), by)
    candidates_df = materialize(metrics_df.select(*by, "n", "average_precision"))
    name = col("model_name")
    avg_precision = col("average_precision")
    tied_df = candidates_df.filter(
        avg_precision
        >= candidates_df.agg(F.max(avg_precision)).scalar() - TIE_TOLERANCE
    )
    best_model = tied_df.agg(min_by(name, struct(name != preferred, name))).scalar()
    return candidates_df.withColumn("chosen", name.eqNullSafe(best_model))


def with_payment_columns(
    scores_df: DataFrame, payments_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Enrich each distinct labelled score with payment columns and its `DUPLICATE_COUNT`.

    Both sides are deduplicated before the join, so replayed records cause neither fan-out nor
    join key skew. The payment columns are null for scores with no matching payment.
    """
    distinct_scores_df = (
        filter_evaluable_rows(scores_df)
        .groupBy("tx_id", "model_name", LABEL, "score")
        .agg(count("*").alias(DUPLICATE_COUNT))
    )
    distinct_payments_df = payments_df.select("tx_id", *columns).dropDuplicates(
        ["tx_id"]
    )
    return distinct_scores_df.join(distinct_payments_df, "tx_id", "left")


def evaluate_by_segment(
    scores_df: DataFrame,
    payments_df: DataFrame,
    dimensions: Sequence[str] = ("country", "device"),
) -> DataFrame:
    """Compute per-model ranking metrics for each value of the payment columns in ``dimensions``."""
    segmented_df = with_payment_columns(scores_df, payments_df, dimensions).unpivot(
        ["model_name", LABEL, "score", DUPLICATE_COUNT],
        list(dimensions),
        "dimension",
        "segment",
    )
    by = ["model_name", "dimension", "segment"]
    return ranking_metrics(
        compute_operating_points(segmented_df, by, DUPLICATE_COUNT), by
    )


def rank_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's univariate ROC-AUC and its rank (``place``) by distance from 0.5."""
    feature_scores_df = unpivot_features(df, features).withColumnRenamed(
        "value", "score"
    )
    metrics_df = ranking_metrics(
        compute_operating_points(feature_scores_df, ["feature"]), ["feature"]
    )
    feature_names_df = create_literal_df(
        df.sparkSession, [{"feature": f} for f in features], "feature string"
    )
    entry = struct(
        "feature",
        coalesce("n", lit(0)).alias("n"),
        "roc_auc",
        F.abs(col("roc_auc") - 0.5).alias("strength"),
    )
    # The array has one entry per feature, so its length is bounded by the input's column count.
    entries_df = feature_names_df.join(metrics_df, "feature", "left").agg(
        collect_list(entry).alias("entries")
    )
    higher_strengths = F.filter(
        "entries.strength", lambda other: other - col("strength") > TIE_TOLERANCE
    )
    rank = when(col("roc_auc").isNotNull(), 1 + size(higher_strengths))
    return entries_df.select("entries", inline("entries")).select(
        "feature", "n", "roc_auc", rank.alias("place")
    )
