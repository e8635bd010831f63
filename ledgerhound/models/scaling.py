"""Feature standardization using statistics computed from the training data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    posexplode,
    stddev_pop,
    var_pop,
    when,
)

from ledgerhound.functions.values import (
    create_literal_df,
    double_array,
    quote_identifier,
    sql_double,
)


class _FeatureStats(NamedTuple):
    """Mergeable summary statistics for one feature."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    def pooled(self, other: _FeatureStats) -> _FeatureStats:
        if not self.n or not other.n:
            return self if self.n else other
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        return _FeatureStats(
            self.n + other.n,
            self.mean + weight * delta,
            (1 - weight) * (self.variance + weight * delta * delta)
            + weight * other.variance,
            min(self.low, other.low),
            max(self.high, other.high),
        )

    def mean_and_scale(self) -> tuple[float | None, float]:
        if self.low == self.high:
            return self.low, 1.0
        return self.mean, math.sqrt(self.variance) or 1.0


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales. The mean is None for a feature with no training values.

    MLlib's StandardScaler is unsuitable here: it divides by the sample standard deviation and
    cannot skip missing values.
    """

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute each feature's mean and population standard deviation (scale 1 if constant)."""
        # Compare min and max, since rounding can give a constant column a tiny nonzero stddev.
        is_non_constant = F.min("col") < F.max("col")
        stats_df = (
            train.select(posexplode(double_array(features)))
            .groupBy("pos")
            .agg(
                when(is_non_constant, avg("col")).otherwise(F.min("col")),
                when(is_non_constant, stddev_pop("col")),
            )
        )
        stats = {index: (mean, scale) for index, mean, scale in stats_df.collect()}
        means, scales = zip(
            *(stats.get(index, (None, None)) for index in range(len(features)))
        )
        return cls(tuple(features), means, tuple(scale or 1.0 for scale in scales))

    @classmethod
    def fit_before_each(
        cls, df: DataFrame, features: Sequence[str], period_col: str
    ) -> dict[Any, Scaler]:
        """Fit a scaler per period on all earlier rows, in one scan. Periods must be non-null."""
        agg_exprs = (
            agg_func("col") for agg_func in (count, avg, var_pop, F.min, F.max)
        )
        exploded_df = df.select(period_col, posexplode(double_array(features)))
        stats_rows = exploded_df.groupBy(period_col, "pos").agg(*agg_exprs).collect()
        scalers = {}
        running_stats = [_FeatureStats()] * len(features)
        for period, period_rows in groupby(
            sorted(stats_rows, key=itemgetter(0)), itemgetter(0)
        ):
            scalers[period] = cls(
                tuple(features), *zip(*map(_FeatureStats.mean_and_scale, running_stats))
            )
            for _, index, *stats in period_rows:
                running_stats[index] = running_stats[index].pooled(
                    _FeatureStats(*stats)
                )
        return scalers

    def expressions(self) -> list[str]:
        """Return a SQL expression for each standardized feature."""
        return [
            f"(({quote_identifier(name)} - {sql_double(mean)}) / {sql_double(scale)})"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardized value, preserving nulls."""
        return df.withColumns(dict(zip(self.features, map(expr, self.expressions()))))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the statistics to a single-row DataFrame readable by `from_table`."""
        schema = "features array<string>, means array<double>, scales array<double>"
        return create_literal_df(spark, [vars(self)], schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> Scaler:
        """Deserialize a scaler from the output of `to_table`."""
        return cls(*map(tuple, df.select("features", "means", "scales").first()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to a new directory."""
        self.to_table(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler written by `save`."""
        return cls.from_table(spark.read.parquet(path))
