"""Class-balanced logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhound.functions.values import create_literal_df
from ledgerhound.models.bundles import Bundle
from ledgerhound.models.scaling import Scaler
from ledgerhound.models.sharding import repartition_if_small
from ledgerhound.operators.balance import ClassCounts, class_counts
from ledgerhound.sources.tables import LABEL


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    inverse_penalty: float = 1.0,
    max_iterations: int = 2000,
    counts: ClassCounts | None = None,
    scaler: Scaler | None = None,
) -> Bundle:
    """Fit a logistic regression on standardized features with balanced class weights.

    Minimizes half the sum of squared coefficients plus ``inverse_penalty`` (often called C) times
    the weighted log loss; the intercept is not regularized. Missing values are mean-imputed for
    training. Precomputed ``counts`` and ``scaler`` for the labelled rows each save a scan.
    """
    train = train.filter(col(LABEL).isNotNull())
    counts = (counts or class_counts(train)).require_both()
    scaler = scaler or Scaler.fit(train, features)
    features_sql = ", ".join(f"coalesce({expr}, 0D)" for expr in scaler.expressions())
    columns = [
        F.expr(f"array({features_sql}) AS inputs"),
        counts.balanced_weight().alias("weight"),
    ]
    examples_df = repartition_if_small(train.select(LABEL, *columns), counts.total)
    # MLlib averages the loss over the total weight, which here equals the number of rows.
    estimator = LogisticRegression(
        regParam=1 / (inverse_penalty * counts.total),
        standardization=False,
        maxIter=max_iterations,
        labelCol=LABEL,
        weightCol="weight",
    )
    model = estimator.fit(
        examples_df.withColumn("features", array_to_vector(col("inputs")))
    )
    layer = (model.coefficients.toArray()[None, :], np.array([model.intercept]))
    return Bundle("lr", scaler, [layer])


def build_parameter_table(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Return a linear model's intercept and per-term ``mean``, ``scale`` and ``coefficient``."""
    [(weights, biases)] = bundle.layers
    terms = [
        {"term": name, "mean": mean, "scale": scale, "coefficient": weight}
        for name, mean, scale, weight in zip(
            bundle.features, bundle.scaler.means, bundle.scaler.scales, weights[0]
        )
    ]
    terms.append({"term": "intercept", "coefficient": biases[0]})
    return create_literal_df(
        spark, terms, "term string, mean double, scale double, coefficient double"
    )
