"""Pearson correlations over pairwise-complete observations (rows where both values are present).

MLlib's correlation requires complete rows, and one SQL aggregate per pair is too wide for code
generation. Instead, each task reduces its partition to per-pair moments with a few matrix
products, one small block at a time, and Spark merges the partial results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, sqrt, try_divide, when

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.functions.values import category_at, quote_identifier

register_pickle_by_value(__name__)

_ROWS_PER_BLOCK = 10_000
_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n double, product double, mean_a double, mean_b double, "
    "square_a double, square_b double, low_a double, low_b double, high_a double, high_b double"
)


class _Moments(NamedTuple):
    """Pairwise statistics: entry (a, b) summarizes column a over rows where a and b are non-null."""

    n: np.ndarray
    product: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield matrices of at most `_ROWS_PER_BLOCK` rows, with nulls converted to NaN."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BLOCK):
            block = batch.slice(start, _ROWS_PER_BLOCK)
            yield np.column_stack(
                [c.to_numpy(zero_copy_only=False) for c in block.columns]
            )


def _compute_pairwise_extreme(
    reducer: np.ufunc, initial: float, values: np.ndarray, not_null: np.ndarray
) -> np.ndarray:
    """Return a matrix whose entry (a, b) is the min or max of column a where b is non-null."""
    is_complete = not_null.all(axis=1)
    complete_extremes = reducer.reduce(values[is_complete], axis=0, initial=initial)
    incomplete_rows = values[~is_complete]
    incomplete_not_null = not_null[~is_complete]
    incomplete_extremes = [
        reducer.reduce(incomplete_rows[has_b], axis=0, initial=initial)
        for has_b in incomplete_not_null.T
    ]
    return reducer(complete_extremes[:, None], np.column_stack(incomplete_extremes))


def _compute_block_moments(values: np.ndarray) -> _Moments:
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    # Center on a sample median to avoid catastrophic cancellation when values have a large offset.
    center = np.array(
        [
            np.median(v[mask][:101]) if mask.any() else 0.0
            for v, mask in zip(values.T, not_null.T)
        ]
    )
    centered = np.where(not_null, values - center, 0.0)

    n = weights.T @ weights
    sums = centered.T @ weights
    means = sums / np.maximum(n, 1)
    return _Moments(
        n=n,
        product=centered.T @ centered - sums * means.T,
        mean=means + center[:, None],
        square=np.square(centered).T @ weights - sums * means,
        low=_compute_pairwise_extreme(np.fmin, np.inf, values, not_null),
        high=_compute_pairwise_extreme(np.fmax, -np.inf, values, not_null),
    )


def _merge_moments(one: _Moments, other: _Moments) -> _Moments:
    """Merge the moments of two disjoint sets of rows (Chan et al., 1979)."""
    n = one.n + other.n
    other_fraction = other.n / np.maximum(n, 1)
    delta = other.mean - one.mean
    return _Moments(
        n=n,
        product=one.product
        + other.product
        + one.n * other_fraction * (delta * delta.T),
        mean=np.where(one.n > 0, one.mean + other_fraction * delta, other.mean),
        square=one.square + other.square + one.n * other_fraction * np.square(delta),
        low=np.fmin(one.low, other.low),
        high=np.fmax(one.high, other.high),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_moments = map(_compute_block_moments, _iter_blocks(batches))
    if (first := next(block_moments, None)) is None:
        return
    merged = reduce(_merge_moments, block_moments, first)
    a, b = np.indices(merged.n.shape)
    moments = {"a": a, "b": b, "n": merged.n, "product": merged.product}
    for name in ("mean", "square", "low", "high"):
        matrix = getattr(merged, name)
        moments |= {f"{name}_a": matrix, f"{name}_b": matrix.T}
    yield pa.record_batch(
        {name: matrix[merged.n > 0] for name, matrix in moments.items()}
    )


def _mean_offset(side: str) -> Column:
    """Return the difference between a partition's mean and the global mean."""
    pair_window = Window.partitionBy("a", "b")
    mean = col(f"mean_{side}")
    return mean - F.sum(col("n") * mean).over(pair_window) / F.sum("n").over(
        pair_window
    )


def _aggregate_moment(moment: str, left: str, right: str) -> Column:
    return F.sum(
        col(moment) + col("n") * (col(f"offset_{left}") * col(f"offset_{right}"))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, with ``corr`` and the observation count ``n``.

    ``corr`` is null if either column is constant over the pair's rows.
    """
    n_cols = len(columns)
    values_df = df.selectExpr(
        *(
            f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in columns
        )
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    denominator = sqrt(_aggregate_moment("square_a", "a", "a")) * sqrt(
        _aggregate_moment("square_b", "b", "b")
    )
    corr = try_divide(_aggregate_moment("product", "a", "b"), denominator)
    is_perfect_corr = (col("a") == col("b")) | (F.abs(corr) > 1)
    corr_df = (
        values_df.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
        .withColumns({"offset_a": _mean_offset("a"), "offset_b": _mean_offset("b")})
        .groupBy("a", "b")
        .agg(
            when(both_vary, when(is_perfect_corr, signum(corr)).otherwise(corr)).alias(
                "corr"
            ),
            F.sum("n").cast("long").alias("n"),
        )
    )
    pairs_df = df.sparkSession.range(n_cols * n_cols, numPartitions=1).selectExpr(
        f"id div {n_cols} AS a", f"id % {n_cols} AS b"
    )
    return pairs_df.join(corr_df, ["a", "b"], "left").select(
        category_at(columns, col("a").cast("int")).alias("col_a"),
        category_at(columns, col("b").cast("int")).alias("col_b"),
        "corr",
        coalesce("n", lit(0)).alias("n"),
    )
