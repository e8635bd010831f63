"""Deterministic range partitioning of a table into slices of roughly equal size.

Running totals, row numbers and exact splits all need an ordering over more rows than fit in one
task. Slice boundaries are computed once from a sample of keys and embedded in the plan as
literals. A row's slice therefore depends only on its own values, and is stable across scans and
task retries. The sample affects only load balancing, never the results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from ledgerhound.functions.values import (
    as_column,
    to_lossless_json,
    literal,
    literal_sql,
)
from ledgerhound.sources.scratch import materialize

SLICE = "_slice"
TIE = "_tie"

MIN_ROWS_PER_SLICE = 2_000
# A task buffers a slice in memory once for its sort and once more for each window over it.
TARGET_ROWS_PER_SLICE = 250_000
# Caps the key sample and the literals in the plan. Beyond it, slices grow and their sorts spill.
MAX_SLICES = 16_384
# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
SLICES_PER_CORE = 4
_SAMPLED_KEYS_PER_SLICE = 32
_MIN_SAMPLED_KEYS = 4_096

Keys = Sequence[Column | str]


def nulls_last(key: Column | str) -> list[Column]:
    """Return sort keys for ascending order with nulls last. By default, nulls sort first."""
    return [as_column(key).isNull(), as_column(key)]


def fits_one_slice(rows: DataFrame) -> bool:
    """Return whether the table has at most `MIN_ROWS_PER_SLICE` rows, stopping the scan early."""
    return (
        len(rows.select().coalesce(1).take(MIN_ROWS_PER_SLICE + 1))
        <= MIN_ROWS_PER_SLICE
    )


def _as_struct(keys: Keys) -> Column:
    return struct(*(as_column(key).alias(f"_k{i}") for i, key in enumerate(keys)))


@dataclass(frozen=True)
class RangeSlicing:
    """Ascending range boundaries over a composite key. Slice ``i + 1`` starts at ``cuts[i]``."""

    keys: Keys
    key_type: StructType
    cuts: list[dict]
    row_count: int
    has_long_tie: bool

    @classmethod
    def learn(
        cls, rows: DataFrame, keys: Keys, per_core: int = SLICES_PER_CORE
    ) -> RangeSlicing:
        """Compute boundaries for enough slices to use every core, or more for a large table."""
        row_count = rows.count()
        target_slices = max(
            per_core * rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(row_count / TARGET_ROWS_PER_SLICE),
        )
        return cls.into(
            min(target_slices, max(2, row_count // MIN_ROWS_PER_SLICE)),
            rows,
            keys,
            row_count,
        )

    @classmethod
    def into(
        cls,
        target_slices: int,
        rows: DataFrame,
        keys: Keys,
        row_count: int | None = None,
    ) -> RangeSlicing:
        """Compute boundaries for at most ``target_slices`` slices."""
        keys_df = rows.select(_as_struct(keys).alias("key"))
        key_type = keys_df.schema["key"].dataType
        row_count = rows.count() if row_count is None else row_count
        num_slices = min(target_slices, row_count, MAX_SLICES)
        quantiles = (
            _sample_quantiles(keys_df, row_count, num_slices) if num_slices > 1 else []
        )
        boundaries = [boundary for boundary, _ in groupby(quantiles)]
        return cls(
            keys,
            key_type,
            boundaries,
            row_count,
            has_long_tie=len(boundaries) < len(quantiles),
        )

    @property
    def size(self) -> int:
        """The number of slices."""
        return len(self.cuts) + 1

    @cached_property
    def key(self) -> Column:
        """The composite key as a single comparable struct column."""
        return _as_struct(self.keys)

    def constant(self, key: dict) -> Column:
        """Return a struct literal that can be compared with `key`."""
        return literal(key, self.key_type)

    def holds(self, index: int) -> Column:
        """Return a predicate matching the rows in slice ``index``."""
        in_range = lit(True)
        if index > 0:
            in_range &= self.key >= self.constant(self.cuts[index - 1])
        if index < len(self.cuts):
            in_range &= self.key < self.constant(self.cuts[index])
        return in_range

    def prefixes(self, prefix_len: int) -> list[dict]:
        """Return the first ``prefix_len`` key fields of each boundary."""
        names = self.key_type.names[:prefix_len]
        return [{name: boundary[name] for name in names} for boundary in self.cuts]

    def _prefix_array(self, prefix_len: int) -> Column:
        return literal(self.prefixes(prefix_len), ArrayType(self.key_type[:prefix_len]))

    def shares_prefix(self, prefix_len: int, boundary_index: Column) -> Column:
        """Return a predicate for rows whose first ``prefix_len`` keys match the given boundary."""
        prefix = get(self._prefix_array(prefix_len), boundary_index)
        return _as_struct(self.keys[:prefix_len]).eqNullSafe(prefix)

    def rows_sharing_a_prefix(self, rows: DataFrame, prefix_len: int) -> DataFrame:
        """Return the rows whose first ``prefix_len`` keys match any boundary."""
        single_row_df = rows.sparkSession.range(1, numPartitions=1)
        prefixes = single_row_df.select(inline(self._prefix_array(prefix_len)))
        join_conditions = [
            as_column(key).eqNullSafe(prefixes[name])
            for key, name in zip(self.keys, prefixes.columns)
        ]
        return rows.join(broadcast(prefixes), join_conditions, "left_semi")

    def starts(self, rows: DataFrame) -> list[int]:
        """Return each slice's offset, which is the number of rows in all preceding slices."""
        sizes = (
            dict(self.assign(rows).groupBy(SLICE).count().collect())
            if self.cuts
            else {}
        )
        return list(
            accumulate(
                (sizes.get(index, 0) for index in range(len(self.cuts))), initial=0
            )
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column using a binary search with one projection per step.

        Filter slices with `holds`, not on this column: predicate pushdown would inline the
        projections into each other, doubling the expression size at every step.
        """
        rows = rows.withColumns({"_key": self.key, SLICE: lit(0)})
        for depth in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << depth
            pivots = literal_sql(
                self.cuts[stride - 1 :: 2 * stride], ArrayType(self.key_type)
            )
            step_sql = f"2 * {SLICE} + if(_key >= get({pivots}, {SLICE}), 1, 0)"
            rows = rows.withColumn(SLICE, expr(step_sql))
        return rows.drop("_key")


def _sample_quantiles(
    keys_df: DataFrame, row_count: int, num_slices: int
) -> list[dict]:
    sample_size = max(_MIN_SAMPLED_KEYS, _SAMPLED_KEYS_PER_SLICE * num_slices)
    sample = keys_df.sample(min(1.0, sample_size / row_count), seed=0)
    quantiles_sql = f"transform(sequence(1L, {num_slices - 1}), i -> keys[int(i * size(keys) div {num_slices})])"
    sorted_sample = sample.agg(sort_array(collect_list("key")).alias("keys"))
    return json.loads(sorted_sample.select(to_lossless_json(quantiles_sql)).first()[0])


def slice_evenly(
    rows: DataFrame, keys: Keys, ties: Keys = (), per_core: int = SLICES_PER_CORE
) -> tuple[DataFrame, RangeSlicing]:
    """Compute a slicing that also splits heavily duplicated keys, such as replayed rows.

    This skew is rare, so the extra work is done only when it is detected: the rows get a unique ID
    in the `TIE` column and are materialized, then the slicing key is extended with ``ties`` and
    that ID. Returns the DataFrame to slice along with its slicing.
    """
    slicing = RangeSlicing.learn(rows, keys, per_core)
    if not slicing.has_long_tie:
        return rows, slicing
    rows_with_ids = materialize(rows.withColumn(TIE, monotonically_increasing_id()))
    return rows_with_ids, RangeSlicing.learn(
        rows_with_ids, [*keys, *ties, TIE], per_core
    )


def with_slice_ids(rows: DataFrame, slicing: RangeSlicing, name: str) -> DataFrame:
    """Add a slice ID that increases with the keys and identifies a task-sized range of rows."""
    # The generator blocks predicate pushdown, so downstream queries can safely filter on the ID.
    return slicing.assign(rows).withColumn(name, explode(array(SLICE))).drop(SLICE, TIE)
