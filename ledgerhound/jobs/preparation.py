"""Preprocessing jobs that fit, save and apply feature transformers."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhound.models import vectors
from ledgerhound.models.encoding import CategoryEncoder
from ledgerhound.models.scaling import Scaler
from ledgerhound.operators.cards import get_feature_columns
from ledgerhound.operators.splits import chronological_split, filter_split
from ledgerhound.sources.csv_files import read_cards
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import LABEL, PAYMENTS


class FeatureVectors(NamedTuple):
    """Assembled feature vectors, and the feature name at each vector index."""

    vectors: DataFrame
    names: DataFrame


def run_scaling(spark: SparkSession, cards_path: str, output_dir: str) -> DataFrame:
    """Standardize all card features with a scaler fitted on the labelled rows.

    The scaler is saved as ``scaler`` and can be reused on other data via `Scaler.load`.
    """
    cards = read_cards(spark, cards_path)
    scaler = Scaler.fit(
        cards.filter(col(LABEL).isNotNull()), get_feature_columns(cards)
    )
    JobOutputDirectory(spark, output_dir).publish("scaler", partial(scaler.save, spark))
    return scaler.transform(cards.select("row_id", *scaler.features))


def _fit_and_save_encoder(
    split_df: DataFrame, output: JobOutputDirectory
) -> CategoryEncoder:
    encoder = CategoryEncoder.fit(
        filter_split(split_df, "train"), vectors.CATEGORICAL_FEATURES
    )
    output.publish("encoder", encoder.save)
    return encoder


def run_encoding(spark: SparkSession, payments_path: str, output_dir: str) -> DataFrame:
    """One-hot encode device and country with an encoder fitted on the earliest 60% of payments.

    The encoder is saved as ``encoder`` and can be reused on other data via `CategoryEncoder.load`.
    """
    columns = ["tx_id", "ts", *vectors.CATEGORICAL_FEATURES]
    payments = PAYMENTS.read(spark, payments_path).select(columns)
    split_df = chronological_split(payments.filter(col("ts").isNotNull()))
    encoder = _fit_and_save_encoder(split_df, JobOutputDirectory(spark, output_dir))
    return encoder.transform(payments).select("tx_id", *encoder.flag_columns())


def run_vectorizing(
    spark: SparkSession, payments_path: str, output_dir: str
) -> FeatureVectors:
    """Assemble feature vectors for labelled payments; save ``encoder`` and ``feature_names``."""
    output = JobOutputDirectory(spark, output_dir)
    examples = vectors.build_split_examples(PAYMENTS.read(spark, payments_path))
    encoder = _fit_and_save_encoder(examples, output)
    assembled = vectors.with_feature_vector(examples, encoder)
    return FeatureVectors(
        assembled.select("sort_pos", "tx_id", "split", LABEL, "features"),
        output.table(
            "feature_names", vectors.feature_names(encoder).orderBy("position")
        ),
    )
