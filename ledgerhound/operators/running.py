"""Skew-tolerant window functions over groups of any size, including the whole table.

A standard window processes each group in a single task. Here rows are range-partitioned into
slices and the window runs on each segment, meaning one group's rows within one slice. For a group
that crosses a slice boundary, the results are combined using one small summary per segment. Only
the first and last group of a slice can cross a boundary, so there are at most two summaries per
slice, regardless of the number of rows and groups.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from ledgerhound.functions.values import as_column, to_lossless_json, literal
from ledgerhound.operators.slicing import (
    SLICE,
    SLICES_PER_CORE,
    TIE,
    Keys,
    RangeSlicing,
    fits_one_slice,
    nulls_last,
    slice_evenly,
)
from ledgerhound.sources.scratch import materialize

# Segment ID: 2 * slice for rows of a group that continues from the previous slice, 2 * slice + 1
# for rows of a group that starts in this slice and continues into the next, and null otherwise.
_SEGMENT = "_piece"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per segment."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value, treating the segment as the whole group."""
    summary: Callable[[Column], Column]
    """Builds the aggregate that summarizes a segment, given the sort key."""
    carry: Callable[[list], list]
    """Maps a group's ordered segment summaries to one carry value per segment."""
    combine: Callable[[Column, Column], Column]
    """Combines the local value and the carry value into the final result."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _exclusive_prefix_sums(sums: list) -> list:
    # A sum that overflowed is serialized as a string in JSON.
    numbers = [float(value) if isinstance(value, str) else value or 0 for value in sums]
    return list(accumulate(numbers[:-1], initial=0))


def _leave_one_out_sums(sums: list) -> list:
    return list(
        map(
            operator.add,
            _exclusive_prefix_sums(sums),
            reversed(_exclusive_prefix_sums(sums[::-1])),
        )
    )


def _sum_measure(
    value: Column | str, frame: Callable, carry: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: F.sum(value).over(frame(window)),
        summary=lambda _: F.sum(value),
        carry=carry,
        combine=lambda local_sum, offset: coalesce(offset, lit(0))
        + coalesce(local_sum, lit(0)),
    )


def cumulative_sum(value: Column | str) -> WindowMeasure:
    """Sum an integer or double column up to and including the current row; nulls count as 0."""
    return _sum_measure(value, _cumulative_frame, _exclusive_prefix_sums)


def exclusive_cumulative_sum(value: Column | str) -> WindowMeasure:
    """Sum over the preceding rows only; the first row gets 0."""
    return _sum_measure(value, _preceding_frame, _exclusive_prefix_sums)


def group_total(value: Column | str) -> WindowMeasure:
    """Sum over all rows in the group."""
    return _sum_measure(value, _unbounded_frame, _leave_one_out_sums)


def group_row_number() -> WindowMeasure:
    """Number the rows within each group, starting at 1."""
    return cumulative_sum(lit(1))


def previous_key(key: Column | str) -> WindowMeasure:
    """Return the previous row's value of the leading sort key, or null for the first row."""
    return WindowMeasure(
        within=lambda window: lag(key).over(window),
        summary=lambda _: F.max(key),
        carry=lambda last_keys: [None, *last_keys[:-1]],
        combine=coalesce,
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Return the next row's value, or null for the last row. ``value`` must not contain nulls."""
    return WindowMeasure(
        within=lambda window: lead(value).over(window),
        summary=lambda order: min_by(value, order),
        carry=lambda first_values: [*first_values[1:], None],
        combine=coalesce,
    )


def with_running_measures(
    df: DataFrame,
    *stages: Mapping[str, WindowMeasure],
    order: Keys,
    by: Sequence[str] = (),
    ties: Keys = (),
    sort: bool = False,
    number: str | None = None,
) -> DataFrame:
    """Add one column per measure, computed within each ``by`` group in ascending ``order``.

    Each stage maps new column names to measures and may reference columns from earlier stages; all
    stages share one shuffle. ``ties`` lists tiebreakers for ``order``. They are not evaluated in
    the initial sampling of slice boundaries, so they may be expensive, such as the result of
    another window. With ``sort``, the output partitions are ordered and can be written without
    another shuffle. ``number`` names an extra column with a 1-based row number across all groups.

    The key and value columns of ``df`` are scanned several times, so materialize an expensive or
    non-deterministic input first.
    """
    per_core = 1 if sort else SLICES_PER_CORE
    df, slicing = slice_evenly(df, [*by, *order], ties, per_core)
    # Windows share a sort only if they reference the same columns in the same order.
    sort_cols = {f"_order_{i}": as_column(key) for i, key in enumerate([*order, *ties])}
    window = Window.partitionBy([SLICE, *by] if number else [*by, SLICE]).orderBy(
        *sort_cols
    )
    segment_id = _segment_id(slicing, len(by))
    result = boundary_df = slicing.assign(df).withColumn(_SEGMENT, segment_id)
    if by:
        boundary_group_rows = slicing.rows_sharing_a_prefix(df, len(by))
        boundary_df = slicing.assign(boundary_group_rows).withColumn(
            _SEGMENT, segment_id
        )
    if sort:
        result = result.repartitionById(slicing.size, SLICE)
    result = result.withColumns(sort_cols)
    boundary_df = boundary_df.withColumns(sort_cols)

    for measures in stages:
        carry_values = _compute_carry_values(boundary_df, measures, slicing, len(by))
        columns = {
            name: measure.combine(measure.within(window), carry_values[name])
            for name, measure in measures.items()
        }
        result = result.withColumns(columns)
        boundary_df = boundary_df.withColumns(columns)

    if number:
        slice_offset = get(literal(slicing.starts(df), "array<bigint>"), SLICE)
        slice_row_number = row_number().over(
            Window.partitionBy(SLICE).orderBy(*by, *sort_cols)
        )
        result = result.withColumn(number, slice_offset + slice_row_number)
    return result.drop(SLICE, TIE, _SEGMENT, *sort_cols)


def _segment_id(slicing: RangeSlicing, num_group_keys: int) -> Column:
    slice_id = col(SLICE)
    if not num_group_keys:
        return 2 * slice_id
    return when(slicing.shares_prefix(num_group_keys, slice_id - 1), 2 * slice_id).when(
        slicing.shares_prefix(num_group_keys, slice_id), 2 * slice_id + 1
    )


def _compute_carry_values(
    df: DataFrame,
    measures: Mapping[str, WindowMeasure],
    slicing: RangeSlicing,
    num_group_keys: int,
) -> dict[str, Column]:
    """Aggregate the segments in one pass and return a carry value column for each measure."""
    if not slicing.cuts:
        return {name: lit(None) for name in measures}

    order = [as_column(key) for key in slicing.keys[num_group_keys:]]
    order_key = order[0] if len(order) == 1 else struct(*order)
    aggregates = [
        measure.summary(order_key).alias(name) for name, measure in measures.items()
    ]
    segments = df.groupBy(_SEGMENT).agg(struct(*aggregates).alias("summary"))
    summaries = {
        segment_id: json.loads(summary)
        for segment_id, summary in segments.select(
            _SEGMENT, to_lossless_json("summary")
        ).collect()
        if segment_id is not None
    }

    # A segment's group key is the key prefix of its adjacent slice boundary.
    group_keys = slicing.prefixes(num_group_keys)
    carry_by_segment = [{} for _ in range(2 * slicing.size)]
    for _, group in groupby(
        sorted(summaries), key=lambda segment_id: group_keys[(segment_id - 1) // 2]
    ):
        segment_ids = list(group)
        for name, measure in measures.items():
            values = measure.carry(
                [summaries[segment_id][name] for segment_id in segment_ids]
            )
            for segment_id, value in zip(segment_ids, values, strict=True):
                carry_by_segment[segment_id][name] = value

    row_carry = get(
        literal(carry_by_segment, ArrayType(segments.schema["summary"].dataType)),
        _SEGMENT,
    )
    return {name: row_carry[name] for name in measures}


def with_rank(
    df: DataFrame, metric: str, key: str, output_col: str = "place"
) -> DataFrame:
    """Rank rows by descending ``metric``, nulls last. Ties share a rank; ``key`` must be unique.

    An input too small to benefit from slicing is ranked in a single partition.
    """
    materialized = materialize(df)
    if fits_one_slice(materialized):
        rank = F.rank().over(Window.orderBy(desc(metric)))
        return (
            materialized.coalesce(1)
            .withColumn(output_col, rank)
            .sortWithinPartitions(output_col, key)
        )

    sort_cols = dict(zip(("_unranked", "_negated"), nulls_last(-col(metric))))
    keyed = materialized.withColumns(sort_cols)
    ranked = with_running_measures(
        keyed,
        {"_in_tie": group_row_number()},
        by=list(sort_cols),
        order=[key],
        sort=True,
        number="_overall",
    )
    rank = (col("_overall") - col("_in_tie") + 1).cast("int")
    return ranked.select(*df.columns, rank.alias(output_col))
