"""Partition sizing and parallelism for model training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_SHARD = 25_000
# Shards keep the target size up to this count. Beyond it, they grow to what an executor can cache
# before more are added.
_SMALL_SHARDS = 64
_MAX_ROWS_PER_SHARD = 2_000_000
_MAX_CONCURRENT_FITS = 8


def choose_shard_count(row_count: int, rows_per_shard: int = ROWS_PER_SHARD) -> int:
    """Choose the partition count for an iterative fit, which runs hundreds of tasks per shard.

    Sampling and averaging are done by shard, so the count affects the fitted model. It therefore
    depends only on ``row_count`` and ``rows_per_shard``, never on cluster size.
    """
    target_shards = min(row_count // rows_per_shard, _SMALL_SHARDS)
    return max(
        2,
        target_shards,
        math.ceil(row_count / max(rows_per_shard, _MAX_ROWS_PER_SHARD)),
    )


def choose_task_count(
    spark: SparkSession, row_count: int, rows_per_shard: int = ROWS_PER_SHARD
) -> int:
    """Choose a partition count that minimizes task waves, for fits unaffected by partitioning."""
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(row_count / (num_cores * _MAX_ROWS_PER_SHARD))
    return min(max(2, row_count // rows_per_shard), num_waves * num_cores)


def repartition_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition a small DataFrame evenly. A large one already has enough input partitions."""
    num_shards = choose_shard_count(row_count)
    return df if num_shards >= _SMALL_SHARDS else df.repartition(num_shards)


def choose_fit_parallelism(spark: SparkSession, row_count: int) -> int:
    """Choose the number of concurrent fits. Large fits run alone to use the full executor cache."""
    capacity = (
        2 * spark.sparkContext.defaultParallelism // choose_shard_count(row_count)
    )
    return min(max(capacity, 1), _MAX_CONCURRENT_FITS)
