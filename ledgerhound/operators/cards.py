"""Row-level transformations of the card table: model input, timestamps and previews."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode

from ledgerhound.functions.scores import class_name
from ledgerhound.functions.times import add_seconds
from ledgerhound.functions.values import (
    all_not_null,
    category_at,
    double_array,
    round_to_cents,
)
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import LABEL

NON_FEATURE_COLUMNS = ("row_id", "elapsed_s", LABEL)
# Column metadata key that holds the element names of a feature array.
FEATURE_NAMES_KEY = "feature_names"
DEFAULT_START = datetime(2024, 1, 1)


def get_feature_columns(cards: DataFrame) -> list[str]:
    """Return all column names except the id, time and label, in schema order."""
    return [name for name in cards.columns if name not in NON_FEATURE_COLUMNS]


def filter_complete_rows(cards: DataFrame) -> DataFrame:
    """Keep rows usable for training, where the label and all features are non-null."""
    return cards.filter(all_not_null([LABEL, *get_feature_columns(cards)]))


def materialize_training_rows(cards: DataFrame) -> DataFrame:
    """Materialize `filter_complete_rows` so splitting and counting avoid rescanning features."""
    return materialize(
        filter_complete_rows(cards).select("row_id", LABEL, *get_feature_columns(cards))
    )


def filter_fraud_rows(df: DataFrame) -> DataFrame:
    """Keep rows labelled as fraud."""
    return df.filter(col(LABEL) == 1)


def as_model_input(cards: DataFrame) -> DataFrame:
    """Convert rows to a ``features`` array (names in metadata), ``label`` and ``complete`` flag."""
    feature_cols = get_feature_columns(cards)
    return cards.select(
        "row_id",
        double_array(feature_cols).alias(
            "features", metadata={FEATURE_NAMES_KEY: feature_cols}
        ),
        col(LABEL).cast("int").alias("label"),
        all_not_null([LABEL, *feature_cols]).alias("complete"),
    )


def unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot labelled rows to long format, with ``feature`` and ``value`` columns."""
    labelled_df = df.filter(col(LABEL).isNotNull())
    return labelled_df.select(LABEL, posexplode(double_array(features))).select(
        category_at(features, col("pos")).alias("feature"),
        LABEL,
        col("col").alias("value"),
    )


def with_calendar_time(cards: DataFrame, start: datetime = DEFAULT_START) -> DataFrame:
    """Return each row's timestamp (offset from ``start``), amount rounded to cents and class name."""
    return cards.select(
        "row_id",
        add_seconds(start, col("elapsed_s")).alias("ts"),
        round_to_cents("amount").alias("amount"),
        class_name(LABEL).alias("class_name"),
    )


def first_rows(df: DataFrame, n: int = 5, key: str = "row_id") -> DataFrame:
    """Return the ``n`` rows with the lowest keys.

    Only the key column is fully scanned; the resulting cutoff then filters the rows.
    """
    lowest_keys_df = df.select(key).orderBy(key).limit(n)
    return (
        df.filter(col(key) <= lowest_keys_df.agg(F.max(key)).scalar())
        .orderBy(key)
        .limit(n)
    )


def last_rows(df: DataFrame, n: int = 5, key: str = "row_id") -> DataFrame:
    """Return the ``n`` rows with the highest keys, in ascending order."""
    highest_keys_df = df.select(key).orderBy(desc(key)).limit(n)
    tail_df = df.filter(col(key) >= highest_keys_df.agg(F.min(key)).scalar())
    return tail_df.orderBy(desc(key)).limit(n).orderBy(key)


def preview(df: DataFrame, n: int = 5, key: str = "row_id") -> DataFrame:
    """Return the first and last ``n`` rows with ``side`` ('head' or 'tail') and 1-based ``place``."""
    head_df = first_rows(df, n, key).withColumn("side", lit("head"))
    tail_df = last_rows(df, n, key).withColumn("side", lit("tail"))
    row_number = F.row_number().over(Window.partitionBy("side").orderBy(key))
    return head_df.unionByName(tail_df).select(
        "side", row_number.alias("place"), *df.columns
    )
