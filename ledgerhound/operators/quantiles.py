"""Exact and approximate quantiles, and the box-plot statistics built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile,
    spark_partition_id,
    when,
)

from ledgerhound.functions.values import all_not_null
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import (
    group_total,
    exclusive_cumulative_sum,
    with_running_measures,
)
from ledgerhound.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey fences lie this many interquartile ranges beyond the quartiles.
WHISKER_REACH = 1.5
# Values within this tolerance of a fence are inliers, so rounding errors cannot create outliers.
FENCE_TOLERANCE = 1e-9
# Maximum number of distinct values per group to aggregate in a single task.
MAX_VALUES_PER_TASK = 250_000

# At this size a KLL sketch's rank error has a standard deviation of about 0.014%.
_SKETCH_SIZE = 8_192
_SKETCH_MERGERS = 256


def _count_values(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    non_null_df = rows.filter(all_not_null([*by, value]))
    return materialize(
        non_null_df.groupBy(*by, col(value).cast("double").alias("value")).count()
    )


def _quantile(probability: float) -> Column:
    def value_at(rank: Column) -> Column:
        return F.max(when(col("below") <= rank, col("value")))

    def fractional_rank(n: Column) -> Column:
        return probability * (n - 1)

    low = value_at(floor(fractional_rank(col("total"))))
    high = value_at(ceil(fractional_rank(col("total"))))
    return low + (high - low) * (fractional_rank(F.sum("count")) % 1)


def _quantiles_from_counts(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    n = coalesce(F.sum("count"), lit(0)).alias("n")
    if counts.groupBy(*by).count().filter(col("count") > MAX_VALUES_PER_TASK).isEmpty():
        quantiles = percentile("value", list(probabilities.values()), col("count"))
        return counts.groupBy(*by).agg(
            n, *(quantiles[i].alias(name) for i, name in enumerate(probabilities))
        )
    rank_measures = {
        "below": exclusive_cumulative_sum("count"),
        "total": group_total("count"),
    }
    ranked_df = with_running_measures(counts, rank_measures, by=by, order=["value"])
    return ranked_df.groupBy(*by).agg(
        n, *(_quantile(q).alias(name) for name, q in probabilities.items())
    )


def exact_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null count ``n`` and one quantile column per named probability, by group.

    Quantiles are linearly interpolated at position ``probability * (n - 1)``. Duplicate values are
    pre-aggregated into counts before the shuffle. Spark's exact percentile is used when all groups
    have low cardinality; otherwise the values are ranked across the cluster.
    """
    return _quantiles_from_counts(_count_values(rows, value, by), probabilities, by)


def exact_median(rows: DataFrame, value: str) -> float | None:
    """Return the median of a column, or None if it has no non-null values."""
    return exact_quantiles(rows, value, {"median": 0.5}).first()["median"]


def _outlier_side(value: str) -> Column:
    fence_offset = WHISKER_REACH * (col("q3") - col("q1"))
    return when(col(value) < col("q1") - fence_offset - FENCE_TOLERANCE, "low").when(
        col(value) > col("q3") + fence_offset + FENCE_TOLERANCE, "high"
    )


def box_stats(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each group with a non-null key.

    Each whisker extends to the most extreme value within its fence, but never ends inside the box.
    """
    counts = _count_values(rows, value, by)
    quartiles_df = materialize(_quantiles_from_counts(counts, QUARTILES, by))
    is_inlier = _outlier_side("value").isNull()
    inlier_value = when(is_inlier, col("value"))
    return (
        lookup_join(counts, quartiles_df, by)
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            least(F.min(inlier_value), "q1").alias("whisker_lo"),
            greatest(F.max(inlier_value), "q3").alias("whisker_hi"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("n_outliers"),
        )
    )


def find_outliers(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return rows outside their group's Tukey fences, with ``side`` set to 'low' or 'high'."""
    quartiles_df = materialize(exact_quantiles(rows, value, QUARTILES, by).drop("n"))
    flagged_df = lookup_join(rows, quartiles_df, by).select(
        *rows.columns, _outlier_side(value).alias("side")
    )
    return flagged_df.filter(col("side").isNotNull())


def approximate_quantiles(
    rows: DataFrame, value: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass, with a rank error within 0.1% of ``n``.

    Only KLL sketches are shuffled. They are merged in two stages, so no single task receives a
    sketch from every partition of a large scan.
    """
    sketches_df = (
        rows.filter(all_not_null([*by, value]))
        .withColumn("_merger", spark_partition_id() % _SKETCH_MERGERS)
        .groupBy(*by, "_merger")
        .agg(
            kll_sketch_agg_double(col(value).cast("double"), _SKETCH_SIZE).alias(
                "sketch"
            )
        )
        .groupBy(*by)
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    return sketches_df.select(
        *by,
        kll_sketch_get_n_double("sketch").alias("n"),
        *(
            kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
            for name, probability in probabilities.items()
        ),
    )
