"""Isotonic calibration of model scores to fraud probabilities.

The pool adjacent violators algorithm (PAVA) merges neighbouring scores until the fraud rate is
strictly increasing. Merge order does not affect the result, so range slices are pooled in parallel
and only their few pools are merged. MLlib's isotonic regression would collect a model's pools in
one process and fits only one model at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from ledgerhound.evaluation.curves import filter_evaluable_rows
from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import cumulative_sum, with_running_measures
from ledgerhound.operators.slicing import SLICE, RangeSlicing
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.tables import LABEL

register_pickle_by_value(__name__)

SLICES_PER_MERGE = 128


def _pool_adjacent_violators(runs: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent violators among one model's consecutive score ranges."""
    pools = []
    columns = ["low", "high", "n", "frauds"]
    for low, high, n, frauds in runs.sort_values("low")[columns].itertuples(
        index=False
    ):
        while pools and pools[-1][3] * n >= frauds * pools[-1][2]:
            low, _, prev_n, prev_frauds = pools.pop()
            n, frauds = n + prev_n, frauds + prev_frauds
        pools.append((low, high, n, frauds))
    group_keys = {name: runs[name].iloc[0] for name in runs.columns.difference(columns)}
    return pd.DataFrame(pools, columns=columns).assign(**group_keys)


def fit_isotonic_mapping(scores_df: DataFrame) -> DataFrame:
    """Fit a per-model mapping from score ranges (``low`` to ``high``) to ``probability``.

    The result is the non-decreasing mapping with the lowest squared error on the labelled rows.
    """
    counts_df = (
        filter_evaluable_rows(scores_df)
        .groupBy("model_name", col("score").alias("low"), col("score").alias("high"))
        .agg(count("*").alias("n"), F.sum(LABEL).alias("frauds"))
    )
    counts_df = materialize(counts_df)
    slicing = RangeSlicing.learn(counts_df, ["model_name", "low"])

    def pool_by_slice(runs: DataFrame) -> DataFrame:
        return runs.groupBy("model_name", SLICE).applyInPandas(
            _pool_adjacent_violators, runs.schema
        )

    pools_df = pool_by_slice(slicing.assign(counts_df))
    max_slice_id = slicing.size - 1
    while max_slice_id:
        pools_df = pool_by_slice(
            pools_df.withColumn(SLICE, expr(f"{SLICE} div {SLICES_PER_MERGE}"))
        )
        max_slice_id //= SLICES_PER_MERGE
    return pools_df.selectExpr(
        "model_name", "low", "high", "n", "frauds / n AS probability"
    )


def with_probability(scores_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add a calibrated ``probability`` column from a stored mapping.

    Values are linearly interpolated between pools and clamped outside the fitted range. The
    probability is null if the score is null or the model is missing from the mapping.
    """
    pool_starts_df = mapping.selectExpr(
        "model_name", "low AS score", "1 AS _starts_pool"
    )
    merged_df = with_running_measures(
        scores_df.unionByName(pool_starts_df, allowMissingColumns=True),
        {"_pool": cumulative_sum("_starts_pool")},
        by=["model_name"],
        order=["score", isnull("_starts_pool")],
    )
    # Assign scores below the fitted range to the first pool.
    assigned_df = merged_df.where("_starts_pool IS NULL").withColumn(
        "_pool", greatest("_pool", lit(1))
    )

    # The window stays small: n rows form at most about n ** (2 / 3) pools, and usually far fewer.
    over_clause = "OVER (PARTITION BY model_name ORDER BY low)"
    segments_df = mapping.selectExpr(
        "model_name",
        f"bigint(row_number() {over_clause}) AS _pool",
        "high AS _high",
        "probability AS _level",
        f"lead(low) {over_clause} - high AS _run",
        f"lead(probability) {over_clause} - probability AS _rise",
    )
    interpolation_weight = greatest(
        (col("score") - col("_high")) / col("_run"), lit(0.0)
    )
    probability = col("_level") + interpolation_weight * coalesce("_rise", lit(0.0))
    return lookup_join(
        assigned_df, segments_df, ["model_name", "_pool"], "left"
    ).select(
        *scores_df.columns,
        when(col("score").isNotNull(), probability).alias("probability"),
    )


def compute_brier_scores(calibrated_df: DataFrame) -> DataFrame:
    """Compute each model's Brier score on the labelled rows, before and after calibration."""
    return (
        filter_evaluable_rows(calibrated_df)
        .groupBy("model_name")
        .agg(
            count("*").alias("n"),
            avg((col(LABEL) - col("score")) ** 2).alias("error_before"),
            avg((col(LABEL) - col("probability")) ** 2).alias("error_after"),
        )
    )
