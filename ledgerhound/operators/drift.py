"""Feature drift: the weekly population stability index (PSI) against the training period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from ledgerhound.functions.times import week_start
from ledgerhound.functions.values import double_array, quote_identifier, sql_double
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import (
    group_total,
    cumulative_sum,
    with_running_measures,
)
from ledgerhound.operators.splits import chronological_split
from ledgerhound.sources.scratch import materialize

BINS = 10
# Lower bound on bin fractions, so that the PSI term of an empty bin stays finite.
MIN_BIN_FRACTION = 0.0001

_WEEK = "week_start"


def _compute_quantile_edges(
    baseline_df: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Return each feature's decile edges: the smallest values whose CDF reaches 0.1, ..., 0.9."""
    values_df = baseline_df.select(posexplode(double_array(features))).filter(
        "col IS NOT NULL"
    )
    rank_measures = {"through": cumulative_sum("count"), "total": group_total("count")}
    counts_df = materialize(values_df.groupBy("pos", "col").count())
    edge_exprs = [
        f"min(if({BINS} * through >= {k} * total, col, NULL))" for k in range(1, BINS)
    ]
    ranked_df = with_running_measures(
        counts_df, rank_measures, by=["pos"], order=["col"]
    )
    edges_by_index = dict(
        ranked_df.groupBy("pos").agg(expr(f"array({', '.join(edge_exprs)})")).collect()
    )
    return {name: edges_by_index.get(index, []) for index, name in enumerate(features)}


def _assign_bin(name: str, edges: Sequence[float]) -> Column:
    bin_sql = " + ".join(
        [
            "0",
            *(f"int({sql_double(edge)} < {quote_identifier(name)})" for edge in edges),
        ]
    )
    return expr(f"if({quote_identifier(name)} IS NULL, NULL, string({bin_sql}))")


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (
        greatest(fraction, lit(MIN_BIN_FRACTION)) for fraction in (actual, expected)
    )
    return (actual - expected) * log(actual / expected)


def weekly_drift(
    payments: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    baseline_fraction: float = 0.6,
) -> DataFrame:
    """Compute ``n_rows`` and ``psi`` for each feature and each week after the baseline.

    The baseline is the earliest ``baseline_fraction`` of timestamped payments. Numeric features
    are binned by exact baseline deciles. Each baseline category gets a bin, unseen categories
    share one, and nulls get their own. ``psi`` is null if the baseline is empty. As a rule of
    thumb, a value above 0.25 calls for retraining.
    """
    valid_df = payments.filter(col("ts").isNotNull()).select(
        "tx_id", "ts", *numeric_cols, *categorical_cols
    )
    split_df = chronological_split(valid_df, baseline_fraction, val_share=0)
    is_baseline = col("split") == "train"
    bin_keys = ["feature", "bin"]
    edges = _compute_quantile_edges(split_df.filter(is_baseline), numeric_cols)
    counts_df = materialize(
        split_df.withColumns(
            {name: _assign_bin(name, edges[name]) for name in numeric_cols}
        )
        .withColumn(_WEEK, when(~is_baseline, week_start("ts")))
        .unpivot(_WEEK, [*numeric_cols, *categorical_cols], "feature", "value")
        .groupBy(_WEEK, "feature", struct("value").alias("bin"))
        .count()
    )
    totals_df = counts_df.groupBy(_WEEK, "feature").agg(F.sum("count").alias("n_rows"))
    baseline_count = totals_df.filter(isnull(_WEEK)).agg(F.max("n_rows")).first()[0]
    expected = (col("count") / lit(baseline_count)).alias("expected")
    baseline_df = counts_df.filter(isnull(_WEEK)).select(*bin_keys, expected)

    is_category = col("feature").isin(*categorical_cols) & col("bin.value").isNotNull()
    merged_bin = when(~(is_category & isnull("expected")), col("bin"))
    weekly_df = (
        counts_df.filter(isnotnull(_WEEK))
        .join(baseline_df, bin_keys, "left")
        .groupBy(_WEEK, "feature", merged_bin.alias("bin"), "expected")
        .agg(F.sum("count").alias("count"))
    )
    # Start from the PSI of an empty week to avoid cross joining weeks with baseline bins.
    empty_bin_psi = _psi_term(lit(0.0), col("expected"))
    psi_delta = _psi_term(col("count") / col("n_rows"), col("expected")) - empty_bin_psi
    initial_psi_df = baseline_df.groupBy("feature").agg(
        F.sum(empty_bin_psi).alias("start")
    )
    return (
        lookup_join(weekly_df, totals_df, [_WEEK, "feature"])
        .groupBy(_WEEK, "feature", "n_rows")
        .agg(F.sum(psi_delta).alias("change"))
        .join(initial_psi_df, "feature", "left")
        .selectExpr(_WEEK, "feature", "n_rows", "abs(start + change) AS psi")
    )
