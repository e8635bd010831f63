"""Gradient-boosted trees on payment features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from ledgerhound.functions.values import create_literal_df
from ledgerhound.models.boosting import (
    TreeSettings,
    ensemble_score,
    train_ensemble,
    compute_bin_edges,
    row_sampling_value,
)
from ledgerhound.models.branching import Binning, Tree
from ledgerhound.models.encoding import CategoryEncoder
from ledgerhound.models.vectors import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ledgerhound.operators.balance import class_counts
from ledgerhound.operators.splits import DEFAULT_SEED, stratified_split
from ledgerhound.sources.tables import LABEL

_VALIDATION_FRACTION = 0.1
_MIN_IMPROVEMENT = 1e-7

SAMPLED_TREES = TreeSettings("boosted trees, sampled", row_share=0.8, feature_share=0.8)
EARLY_STOPPED_TREES = TreeSettings(
    "boosted trees, early stopping",
    max_bins=255,
    min_rows_per_leaf=20,
    stop_early_above=10_000,
)


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse MLlib vector from ``index`` and ``value`` entries.

    Round-trips through JSON because only a parser can construct a vector in Spark SQL.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]


@dataclass(frozen=True)
class TreePreprocessor:
    """Encodes and imputes payment features to produce the non-null inputs the trees require."""

    encoder: CategoryEncoder
    fills: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame) -> TreePreprocessor:
        """Fit the category encoder and compute the means used to impute numeric features."""
        means = train.agg(*(avg(name).alias(name) for name in NUMERIC_FEATURES)).first()
        fill_values = {name: mean or 0.0 for name, mean in means.asDict().items()}
        return cls(CategoryEncoder.fit(train, CATEGORICAL_FEATURES), fill_values)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``inputs`` array: category indices, then the numeric features in `fills`.

        A null or unseen category gets the index after the last known one. The sparse ``features``
        vector holds the same data for MLlib estimators, with the categories one-hot encoded.

        Numeric values are rounded to single precision so that floating-point summation order
        cannot move a row across a split.
        """
        cardinalities = self.encoder.widths
        one_hot_size = sum(cardinalities.values())
        category_indices = [
            coalesce(f"{name}_slot", lit(size)) for name, size in cardinalities.items()
        ]
        numeric_cols = [
            coalesce(name, lit(fill_value)).cast("float").cast("double")
            for name, fill_value in self.fills.items()
        ]
        entries = [
            (col(f"{name}_slot") + offset, lit(1.0))
            for name, offset in self.encoder.offsets.items()
        ] + [
            (lit(index), column)
            for index, column in enumerate(numeric_cols, start=one_hot_size)
        ]
        entry_array = array(
            *(struct(i.alias("index"), value.alias("value")) for i, value in entries)
        )
        encoded_df = self.encoder.with_slots(df).withColumn(
            "_entries", F.filter(entry_array, lambda entry: entry["index"].isNotNull())
        )
        vector = _sparse_vector(one_hot_size + len(self.fills), col("_entries"))
        inputs = array(*category_indices, *numeric_cols)
        return encoded_df.select(
            *df.columns, inputs.alias("inputs"), vector.alias("features")
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble with its preprocessing and binning."""

    inputs: TreePreprocessor
    binning: Binning
    trees: Sequence[Tree]

    @property
    def tree_count(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.trees)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability as ``score``."""
        score = ensemble_score(self.trees, self.binning, "inputs")
        return self.inputs.transform(df).select(*df.columns, score.alias("score"))

    def save(self, path: str) -> None:
        """Write the trees, encoder, and numeric fill values and bin edges to a new directory."""
        encoder = self.inputs.encoder
        fill_values = self.inputs.fills
        edges = self.binning.edges
        spark = encoder.categories.sparkSession
        levels, leaves = zip(*self.trees)
        trees_table = pa.table(
            {"tree": range(self.tree_count), "levels": levels, "leaves": leaves}
        )
        spark.createDataFrame(trees_table).coalesce(1).write.parquet(f"{path}/trees")
        encoder.save(f"{path}/encoder")
        create_literal_df(
            spark,
            [
                {
                    "features": list(fill_values),
                    "fills": list(fill_values.values()),
                    "edges": edges,
                }
            ],
            "features array<string>, fills array<double>, edges array<array<double>>",
        ).write.parquet(f"{path}/numbers")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load an ensemble written by `save`."""
        numeric_metadata = spark.read.parquet(f"{path}/numbers").first()
        if "edges" not in numeric_metadata:
            raise ValueError(
                f"The trees in {path} are in MLlib's format; train them again"
            )
        encoder = CategoryEncoder.load(spark, f"{path}/encoder")
        tree_rows = sorted(spark.read.parquet(f"{path}/trees").collect())
        return cls(
            TreePreprocessor(
                encoder, dict(zip(numeric_metadata.features, numeric_metadata.fills))
            ),
            Binning(list(encoder.widths.values()), numeric_metadata.edges),
            [
                ([list(map(tuple, level)) for level in row.levels], row.leaves)
                for row in tree_rows
            ],
        )


def stopping_point(losses: Sequence[float], patience: int) -> int | None:
    """Return the tree count at which early stopping first triggers, or None.

    It triggers when none of the last ``patience`` trees improves on the loss just before them.
    ``losses[n]`` is the validation loss with n trees.
    """
    for num_trees in range(patience, len(losses)):
        baseline_loss, *recent_losses = losses[num_trees - patience : num_trees + 1]
        if min(recent_losses) >= baseline_loss - _MIN_IMPROVEMENT:
            return num_trees
    return None


def fit_boosted_trees(
    train: DataFrame,
    settings: TreeSettings = SAMPLED_TREES,
    key: str = "sort_pos",
    seed: int = DEFAULT_SEED,
) -> BoostedTrees:
    """Fit on labelled payments with a unique ``key``, weighting fraud to offset class imbalance."""
    counts = class_counts(train).require_both()
    preprocessor = TreePreprocessor.fit(train)
    is_validation = lit(False)
    if (
        settings.stop_early_above is not None
        and counts.total > settings.stop_early_above
    ):
        train = stratified_split(train, _VALIDATION_FRACTION, 0, key, seed)
        is_validation = col("split") != "train"

    def should_stop(losses: Sequence[float]) -> bool:
        return stopping_point(losses, settings.patience) is not None

    examples_df = preprocessor.transform(train).select(
        "inputs",
        LABEL,
        row_sampling_value(key, seed).alias("draw"),
        is_validation.alias("held_back"),
    )
    edges = compute_bin_edges(
        examples_df, len(preprocessor.fills), counts, settings.max_bins
    )
    binning = Binning(list(preprocessor.encoder.widths.values()), edges)
    trees = train_ensemble(examples_df, binning, counts, settings, seed, should_stop)
    return BoostedTrees(preprocessor, binning, trees)
