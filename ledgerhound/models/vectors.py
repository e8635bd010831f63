"""Feature vectors for the payment models: one-hot device and country, then 14 numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat

from ledgerhound.functions.values import all_not_null, create_literal_df, double_array
from ledgerhound.models.encoding import CategoryEncoder
from ledgerhound.operators.history import (
    PRIOR_AVERAGE,
    PRIOR_COUNT,
    TABLE_MEDIAN,
    FillStrategy,
    with_model_features,
)
from ledgerhound.operators.quantiles import exact_median
from ledgerhound.operators.splits import (
    chronological_split,
    filter_split,
    numbered_chronological_split,
)
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import LABEL, RISK_SIGNALS

CATEGORICAL_FEATURES = ("device", "country")
NUMERIC_FEATURES = ("amount", PRIOR_AVERAGE, "hour", "dow", *RISK_SIGNALS)


def compute_training_median(payments: DataFrame) -> float | None:
    """Return the training split's median amount, a leakage-free fill value for first payments."""
    split_df = chronological_split(payments.filter(all_not_null(["ts", LABEL])))
    return exact_median(filter_split(split_df, "train"), "amount")


def build_split_examples(
    payments: DataFrame, fill: FillStrategy = TABLE_MEDIAN
) -> DataFrame:
    """Return timestamped, labelled payments with features, ``sort_pos`` and a time-based ``split``.

    History features are computed before filtering, so they include unlabelled payments. The
    result is materialized because both fitting and scoring read it.
    """
    examples_df = with_model_features(payments, fill).filter(
        all_not_null(["ts", LABEL])
    )
    split_df = numbered_chronological_split(examples_df, ties=[PRIOR_COUNT])
    return materialize(
        split_df.select(
            "sort_pos",
            "tx_id",
            "split",
            LABEL,
            *CATEGORICAL_FEATURES,
            *NUMERIC_FEATURES,
        )
    )


def with_feature_vector(examples_df: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Add an unscaled ``features`` array column, preserving nulls."""
    vector = concat(*encoder.flag_columns(), double_array(NUMERIC_FEATURES))
    return encoder.transform(examples_df).select(
        *examples_df.columns, vector.alias("features")
    )


def feature_names(encoder: CategoryEncoder) -> DataFrame:
    """Return the feature ``name`` for each zero-based ``position`` in the feature vector."""
    indexed_numeric = enumerate(NUMERIC_FEATURES, start=sum(encoder.widths.values()))
    rows = [{"position": position, "name": name} for position, name in indexed_numeric]
    spark = encoder.categories.sparkSession
    return encoder.flag_names().union(
        create_literal_df(spark, rows, "position bigint, name string")
    )
