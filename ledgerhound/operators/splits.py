"""Train, validation and test splits and cross-validation folds, with exact sizes.

An exact split needs only its boundary keys, not the rank of every row. These are found in a few
passes over the key columns. Rows are then assigned by comparison, without shuffling the table.
"""

from __future__ import annotations

import json
import math
import operator
from bisect import bisect_left
from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when, xxhash64

from ledgerhound.functions.times import timestamp_literal
from ledgerhound.functions.values import category_at, to_lossless_json
from ledgerhound.operators.balance import class_counts
from ledgerhound.operators.running import group_row_number, with_running_measures
from ledgerhound.operators.slicing import Keys, RangeSlicing
from ledgerhound.sources.tables import LABEL

SPLITS = ("train", "val", "test")
TIME_ORDER = ("ts", "tx_id")
DEFAULT_SEED = 42

_PART = "_part"


class _SplitBoundary(NamedTuple):
    """Rank and key of a split's last row. Rows with this key span ranks ``(below, through]``."""

    rank: int
    key: dict
    below: int
    through: int


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split_name)


def _to_exact_fraction(share: float) -> Fraction:
    """Convert a share to an exact fraction, so 0.07 of 100 rows is 7, not 7.000000000000001."""
    return Fraction(str(share))


def _case_when(branches: Sequence[tuple[Column, int]]) -> Column:
    return coalesce(*(when(condition, value) for condition, value in branches))


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _locate_boundaries(
    df: DataFrame, slicing: RangeSlicing, ranks: Sequence[int]
) -> list[_SplitBoundary]:
    """Find the boundaries at the given 1-based ranks, sorting only the slices that contain them."""
    if not ranks:
        return []
    offsets = slicing.starts(df)
    slice_ids = sorted({bisect_left(offsets, rank) - 1 for rank in ranks})
    slice_offset = _case_when(
        [(slicing.holds(index), offsets[index]) for index in slice_ids]
    )
    slice_window = Window.partitionBy("start").orderBy("key")
    ranked = (
        df.filter(slice_offset.isNotNull())
        .groupBy(slice_offset.alias("start"), slicing.key.alias("key"))
        .count()
        .withColumn("through", col("start") + F.sum("count").over(slice_window))
        .withColumn("below", col("through") - col("count"))
    )
    boundary_filter = " OR ".join(
        f"(below < {rank} AND through >= {rank})" for rank in ranks
    )
    boundary_rows = (
        ranked.filter(boundary_filter)
        .select(to_lossless_json("key"), "below", "through")
        .collect()
    )
    return [
        _SplitBoundary(rank, json.loads(key), below, through)
        for rank in ranks
        for key, below, through in boundary_rows
        if below < rank <= through
    ]


def _with_part_ids(
    df: DataFrame, slicing: RangeSlicing, ranks: Sequence[int], ties: Keys = ()
) -> DataFrame:
    """Add a 0-based part ID in key order, starting a new part after each of the given ranks."""
    boundaries = _locate_boundaries(
        df, slicing, [rank for rank in ranks if 0 < rank < slicing.row_count]
    )
    boundaries_passed = _count_true(
        [slicing.key > slicing.constant(b.key) for b in boundaries]
    )
    assigned = df.withColumn(_PART, boundaries_passed + list(ranks).count(0))

    # Comparison cannot resolve a boundary within tied keys, so only those rows get row numbers.
    tie_groups = [
        (slicing.key == slicing.constant(b.key), b.below)
        for b in boundaries
        if b.rank < b.through
    ]
    if not tie_groups:
        return assigned
    is_tied = reduce(operator.or_, (condition for condition, _ in tie_groups))
    numbered = with_running_measures(
        df.filter(is_tied).withColumn("_below", _case_when(tie_groups)),
        {"_in_run": group_row_number()},
        by=["_below"],
        order=slicing.keys,
        ties=ties,
    )
    part_id = _count_true([col("_below") + col("_in_run") > rank for rank in ranks])
    return assigned.filter(~is_tied).unionByName(
        numbered.withColumn(_PART, part_id).drop("_below", "_in_run")
    )


def _chronological_boundary_ranks(
    row_count: int, train_share: float, val_share: float
) -> list[int]:
    train = _to_exact_fraction(train_share)
    val = _to_exact_fraction(val_share)
    if train <= 0 or val < 0 or train + val > 1:
        raise ValueError(
            "The training share must be positive, and both shares at most 1 together"
        )
    return [math.floor(row_count * train), math.floor(row_count * (train + val))]


def chronological_split(
    df: DataFrame,
    train_share: float = 0.6,
    val_share: float = 0.2,
    order: Keys = TIME_ORDER,
    ties: Keys = (),
) -> DataFrame:
    """Add a ``split`` column assigning rows to train, validation and test in chronological order.

    Boundaries are based on row counts, rounded down, so rows with the same timestamp may end up in
    different splits.
    """
    slicing = RangeSlicing.learn(df, order)
    ranks = _chronological_boundary_ranks(slicing.row_count, train_share, val_share)
    assigned = _with_part_ids(df, slicing, ranks, ties)
    return assigned.withColumn("split", category_at(SPLITS, col(_PART))).drop(_PART)


def numbered_chronological_split(
    df: DataFrame,
    train_share: float = 0.6,
    val_share: float = 0.2,
    order: Keys = TIME_ORDER,
    ties: Keys = (),
) -> DataFrame:
    """Split like `chronological_split` and add the row number ``sort_pos``. Costs one shuffle."""
    ranks = _chronological_boundary_ranks(df.count(), train_share, val_share)
    numbered = with_running_measures(
        df, {"sort_pos": group_row_number()}, order=order, ties=ties, sort=True
    )
    part_id = _count_true([col("sort_pos") > rank for rank in ranks])
    return numbered.withColumn("split", category_at(SPLITS, part_id))


class CutoffTimes(NamedTuple):
    """Inclusive end times of the train and validation splits; None if there are no timestamps."""

    train_end: datetime | None
    val_end: datetime | None


def approximate_cutoff_times(
    df: DataFrame,
    train_share: float = 0.6,
    val_share: float = 0.2,
    rank_error: float = 0.0005,
) -> CutoffTimes:
    """Estimate the split cutoff times in one pass, accurate to within ``rank_error * n`` rows."""
    percentiles = [train_share, train_share + val_share]
    cutoffs = df.agg(
        percentile_approx("ts", percentiles, round(1 / rank_error))
    ).first()[0]
    return CutoffTimes(*(cutoffs or (None, None)))


def split_at_times(df: DataFrame, cutoffs: CutoffTimes) -> DataFrame:
    """Add a ``split`` column based only on the timestamp, dropping rows where it is null."""
    part_id = _count_true(
        [
            col("ts") > timestamp_literal(cutoff)
            for cutoff in cutoffs
            if cutoff is not None
        ]
    )
    return df.filter(col("ts").isNotNull()).withColumn(
        "split", category_at(SPLITS, part_id)
    )


def _assign_stratified_parts(
    labelled: DataFrame, sizes: Sequence[Sequence[int]], key: str, seed: int
) -> DataFrame:
    """Randomly assign each class's rows to parts of the given sizes, non-fraud class first."""
    slicing = RangeSlicing.learn(labelled, [LABEL, xxhash64(lit(seed), key), key])
    ranks = list(accumulate(size for class_sizes in sizes for size in class_sizes))
    assigned = _with_part_ids(labelled, slicing, ranks)
    return assigned.withColumn(_PART, col(_PART) % len(sizes[0]))


def _stratified_sample_sizes(
    non_frauds: int, frauds: int, share: float
) -> tuple[int, int]:
    """Return (non-fraud, fraud) sample sizes; the total rounds up, frauds to the nearest row."""
    if not 0 <= share < 1:
        raise ValueError(
            f"A held-out share must be at least 0 and below 1, not {share}"
        )
    size = math.ceil((non_frauds + frauds) * _to_exact_fraction(share))
    sampled_frauds = round(Fraction(size * frauds, non_frauds + frauds)) if size else 0
    return size - sampled_frauds, sampled_frauds


def stratified_split(
    df: DataFrame,
    test_share: float = 0.2,
    val_share: float = 0.2,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign labelled rows to a random ``split``, preserving the fraud rate in each split.

    The test set is sampled first, and ``val_share`` applies to the remaining rows. Sampling orders
    rows by a hash of the seed and their unique ``key``, so it is independent of physical layout.
    """
    labelled = df.filter(col(LABEL).isNotNull())
    counts = class_counts(labelled)
    test_sizes = _stratified_sample_sizes(*counts, test_share)
    remaining = [total - sampled for total, sampled in zip(counts, test_sizes)]
    val_sizes = _stratified_sample_sizes(*remaining, val_share)
    train_sizes = [total - sampled for total, sampled in zip(remaining, val_sizes)]
    assigned = _assign_stratified_parts(
        labelled, list(zip(train_sizes, val_sizes, test_sizes)), key, seed
    )
    return assigned.withColumn("split", category_at(SPLITS, col(_PART))).drop(_PART)


def stratified_folds(
    df: DataFrame, num_folds: int = 5, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign labelled rows to a random ``fold``; within a class, fold sizes differ by at most 1."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {num_folds}")
    labelled = df.filter(col(LABEL).isNotNull())
    sizes = [
        [(n + fold) // num_folds for fold in range(num_folds)]
        for n in class_counts(labelled)
    ]
    return _assign_stratified_parts(labelled, sizes, key, seed).withColumnRenamed(
        _PART, "fold"
    )
