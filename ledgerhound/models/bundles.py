"""Model bundles: a fitted model with its feature order, scaler and threshold, stored as one row.

Linear models and neural networks share the format. It contains only numbers and names, so loading
a bundle never executes serialized code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, octet_length, struct, to_json

from ledgerhound.functions.scores import DEFAULT_THRESHOLD, predict_label, sigmoid
from ledgerhound.functions.values import create_literal_df, double_array, sql_double
from ledgerhound.models.layers import Layer, as_matrix, predict_log_odds
from ledgerhound.models.scaling import Scaler
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import MODEL_BUNDLES

# Models are serialized into the query plan, so process a registry in groups of about this size.
MAX_GROUP_BYTES = 8 * 1024 * 1024
MAX_BUNDLES_PER_GROUP = 256


class MissingFeaturesError(ValueError):
    """Raised when the scoring input is missing columns required by the model."""

    def __init__(self, bundle_name: str, missing: Sequence[str]):
        super().__init__(
            f"Model '{bundle_name}' needs the missing columns {', '.join(missing)}"
        )
        self.missing = list(missing)


@dataclass(frozen=True, eq=False)
class Bundle:
    """Dense layers over standardized features, with ReLU activations and a sigmoid output."""

    name: str
    scaler: Scaler
    layers: Sequence[Layer]
    threshold: float | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names in input order."""
        return self.scaler.features

    @property
    def cut(self) -> float:
        """The minimum score that flags a row: the stored threshold, or 0.5 if unset."""
        return DEFAULT_THRESHOLD if self.threshold is None else self.threshold

    def renamed(self, features: Iterable[str]) -> Bundle:
        """Return a copy of the bundle with the given feature names."""
        return replace(self, scaler=replace(self.scaler, features=tuple(features)))

    def missing_from(self, columns: Sequence[str]) -> list[str]:
        """Return the features not found in ``columns`` by exact or lowercased name."""
        return [
            name
            for name in self.features
            if name not in columns and name.lower() not in columns
        ]

    def bound_to(self, columns: Sequence[str]) -> Bundle:
        """Return a copy of the bundle with its feature names resolved against ``columns``."""
        if missing := self.missing_from(columns):
            raise MissingFeaturesError(self.name, missing)
        return self.renamed(
            name if name in columns else name.lower() for name in self.features
        )

    def probability(self, columns: Sequence[str]) -> Column:
        """Build the fraud probability expression over ``columns``; null if any feature is null."""
        if len(self.layers) > 1:
            return sigmoid(predict_log_odds_per_bundle([self], columns)[0])
        [(weights, biases)] = self.layers
        feature_exprs = self.bound_to(columns).scaler.expressions()
        terms = [
            f"{sql_double(weight)} * {expr}"
            for weight, expr in zip(weights[0], feature_exprs)
        ]
        return sigmoid(F.expr(" + ".join([sql_double(biases[0]), *terms])))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and the predicted label ``pred``. Needs no shuffle; supports streaming."""
        scored_df = df.withColumn("score", self.probability(df.columns))
        return scored_df.withColumn("pred", predict_label("score", self.cut))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the bundle to a single-row DataFrame with the bundle table schema."""
        row = {
            "bundle_name": self.name,
            **vars(self.scaler),
            "layers": [
                {"weights": w.tolist(), "biases": b.tolist()} for w, b in self.layers
            ],
            "threshold": self.threshold,
        }
        return create_literal_df(spark, [row], MODEL_BUNDLES.schema)

    @classmethod
    def from_row(cls, row: Row) -> Bundle:
        """Deserialize a bundle from a bundle table row."""
        scaler = Scaler(tuple(row.features), tuple(row.means), tuple(row.scales))
        layers = [
            (np.array(layer.weights), np.array(layer.biases)) for layer in row.layers
        ]
        return cls(row.bundle_name, scaler, layers, row.asDict().get("threshold"))


def predict_log_odds_per_bundle(
    bundles: Sequence[Bundle], columns: Sequence[str]
) -> Column:
    """Return an array column of each bundle's log odds, null where a feature value is missing.

    Uses a vectorized UDF because, as SQL expressions, a network or several linear models would
    generate a method too large for the JVM to compile. Features are converted to NumPy once and
    shared by all bundles.
    """
    if not bundles:
        return array().cast("array<double>")
    resolved_bundles = [bundle.bound_to(columns) for bundle in bundles]
    feature_cols = sorted(
        {name for bundle in resolved_bundles for name in bundle.features}
    )
    models = [
        (
            [feature_cols.index(name) for name in b.features],
            b.scaler.means,
            b.scaler.scales,
            b.layers,
        )
        for b in resolved_bundles
    ]

    @arrow_udf("array<double>")
    def log_odds(features: pa.Array) -> pa.Array:
        matrix = as_matrix(features, len(feature_cols))
        bundle_log_odds = [
            predict_log_odds(layers, (matrix.take(indices, axis=1) - means) / scales)
            for indices, means, scales, layers in models
        ]
        values = np.column_stack(bundle_log_odds).ravel()
        offsets = np.arange(0, len(values) + 1, len(models), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(values, mask=np.isnan(values))
        )

    return log_odds(double_array(feature_cols))


def map_bundle_groups(
    bundles_df: DataFrame, func: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    """Apply ``func`` to a bundle table of any size in groups of rows and union the results.

    Each full group's result is materialized before the next group is fetched, so the driver holds
    only one group at a time.
    """
    row_struct = struct("*")
    results, group, group_bytes = [], [], 0
    for row, row_bytes in bundles_df.select(
        row_struct, octet_length(to_json(row_struct))
    ).toLocalIterator():
        if group and (
            group_bytes + row_bytes > MAX_GROUP_BYTES
            or len(group) == MAX_BUNDLES_PER_GROUP
        ):
            results.append(materialize(func(group)))
            group, group_bytes = [], 0
        group.append(row)
        group_bytes += row_bytes
    return reduce(DataFrame.union, results, func(group))


def load_bundle(spark: SparkSession, path: str, name: str | None = None) -> Bundle:
    """Load a saved bundle. ``name`` is optional if the path contains only one."""
    bundles_df = MODEL_BUNDLES.read(spark, path)
    matches = (
        bundles_df if name is None else bundles_df.filter(col("bundle_name") == name)
    ).take(2)
    if not matches:
        raise LookupError(f"No bundle{f' named {name!r}' if name else ''} in {path}")
    if len(matches) > 1:
        raise LookupError(f"{path} holds several bundles; name the one to use")
    return Bundle.from_row(matches[0])
