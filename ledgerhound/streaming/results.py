"""Parquet result tables with idempotent batch writes.

Each batch is written to a new directory and is committed once Spark adds the ``_SUCCESS`` marker.
Failed attempts are never read and files are immutable, so readers only see complete batches. Tables
that grow over time are partitioned, so a batch reads only the partitions it touches.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from ledgerhound.functions.values import create_literal_df
from ledgerhound.sources import folders

REMOVED = "_removed"
# After this many batches, changed partitions are compacted into a snapshot that supersedes their
# older directories.
BATCHES_PER_SNAPSHOT = 16

_BATCH = "_batch"
_PARTITION = "part"


class _BatchPartition(NamedTuple):
    """One batch's output for one partition. ``partition`` is the value in the directory name."""

    batch_id: int
    partition: str
    path: str


def _all_partitions(_: object) -> bool:
    return True


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of batches, optionally partitioned by the ``partition`` expression."""

    spark: SparkSession
    path: str
    schema: str
    partition: Column | None = None

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch. If several attempts succeed, only the latest is read."""
        writer = rows.write
        if self.partition is not None:
            partitioned_df = rows.withColumn(_PARTITION, self.partition).hint(
                "rebalance", _PARTITION
            )
            writer = partitioned_df.write.partitionBy(_PARTITION)
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer_with_marker.parquet(
            f"{self.path}/{batch_id:010d}-{time.time_ns()}-{uuid.uuid4().hex}"
        )

    def batches(self) -> dict[int, str]:
        """Return the directory name of each committed batch, keyed by batch ID."""
        markers = folders.list_matching(self.spark, f"{self.path}/*/_SUCCESS")
        return {int(name.partition("-")[0]): name for name, _ in markers}

    def parts(
        self, batch_filter: Callable[[int], bool], within: Callable[[str], bool]
    ) -> list[_BatchPartition]:
        """List the batch partitions matching ``batch_filter`` on ID and ``within`` on value."""
        partitions = []
        for batch_id, name in self.batches().items():
            batch_dir = f"{self.path}/{name}"
            if batch_filter(batch_id) and self.partition is None:
                partitions.append(_BatchPartition(batch_id, "", batch_dir))
            elif batch_filter(batch_id):
                for child in folders.list_children(self.spark, batch_dir):
                    column, _, value = child.partition("=")
                    if column == _PARTITION and within(value):
                        partitions.append(
                            _BatchPartition(batch_id, value, f"{batch_dir}/{child}")
                        )
        return partitions

    def rows(self, partitions: Sequence[_BatchPartition]) -> DataFrame:
        """Read the given batch partitions, as returned by `parts`."""
        if not partitions:
            return create_literal_df(self.spark, [], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in partitions)
        )

    def read(
        self,
        batch_filter: Callable[[int], bool] = _all_partitions,
        within: Callable[[str], bool] = _all_partitions,
    ) -> DataFrame:
        """Read committed rows, optionally filtered by batch ID and partition value."""
        return self.rows(self.parts(batch_filter, within))

    def newest(self) -> DataFrame:
        """Read the latest committed batch."""
        latest_id = max(self.batches(), default=None)
        return self.read(lambda batch_id: batch_id == latest_id)


def build_partition_filter(rows: DataFrame, partition: Column) -> Callable[[str], bool]:
    """Return a predicate matching the partition values, such as days, present in ``rows``."""
    values = {
        value for (value,) in rows.select(partition.cast("string")).distinct().collect()
    }
    return values.__contains__


class UpsertTable:
    """A merge-on-read table with one current row per key. Each batch writes only changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
    ):
        storage_schema = f"{schema}, {REMOVED} boolean, {_BATCH} bigint"
        self._changes = BatchLog(spark, f"{path}/changes", storage_schema, partition)
        self._snapshots = BatchLog(
            spark, f"{path}/snapshots", storage_schema, partition
        )
        self._key = list(key)
        self._partition = [] if partition is None else [partition.alias(_PARTITION)]

    def next_batch_id(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there is none."""
        return max(self._changes.batches(), default=-1) + 1

    def _last_snapshot(self, before: float) -> int:
        return max(
            (batch_id for batch_id in self._snapshots.batches() if batch_id < before),
            default=-1,
        )

    def versions(
        self, before: float = math.inf, within: Callable[[str], bool] = _all_partitions
    ) -> DataFrame:
        """Read the current rows without a shuffle. The result may include superseded versions."""
        snapshot_id = self._last_snapshot(before)
        changes = self._changes.parts(
            lambda batch_id: snapshot_id < batch_id < before, within
        )
        snapshots = self._snapshots.parts(
            lambda batch_id: batch_id <= snapshot_id, within
        )
        latest_snapshots = {part.partition: part for part in sorted(snapshots)}
        return self._changes.rows([*changes, *latest_snapshots.values()])

    def _newest(self, versions_df: DataFrame, *extra_keys: Column) -> DataFrame:
        value_cols = [name for name in versions_df.columns if name not in self._key]
        grouped = versions_df.groupBy(*self._key, *extra_keys)
        return grouped.agg(*(max_by(c, _BATCH).alias(c) for c in value_cols)).select(
            versions_df.columns
        )

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate the output of `versions` to the latest row per key, dropping deleted keys.

        The input may be pre-filtered, provided no version is kept while a later one is dropped.
        """
        return self._newest(versions_df).filter(~col(REMOVED)).drop(REMOVED, _BATCH)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        A retried batch therefore reads the same state as its first attempt.
        """
        return self.current(self.versions(before))

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert rows, which must be unique by key. A row with `REMOVED` true deletes its key."""
        self._changes.append(batch_id, _add_batch_metadata(rows, batch_id))
        snapshot_id = self._last_snapshot(batch_id)
        if batch_id - snapshot_id >= BATCHES_PER_SNAPSHOT:
            changed_partitions = {
                part.partition
                for part in self._changes.parts(
                    lambda stored_id: stored_id > snapshot_id, _all_partitions
                )
            }
            batch_df = self._changes.read(lambda stored_id: stored_id == batch_id)
            versions_df = self.versions(
                batch_id, changed_partitions.__contains__
            ).union(batch_df)
            # Keep tombstones, as they may mask a version in a partition that is not compacted.
            self._snapshots.append(
                batch_id, self._newest(versions_df, *self._partition)
            )

    def add(
        self,
        batch_id: int,
        increments_df: DataFrame,
        within: Callable[[str], bool] = _all_partitions,
    ) -> None:
        """Increment the stored counts, starting new keys at 0.

        All affected keys must be in the partitions selected by ``within``.
        """
        count_cols = [name for name in increments_df.columns if name not in self._key]
        combined_df = increments_df.withColumn("_changed", lit(True)).unionByName(
            self.current(self.versions(batch_id, within)), allowMissingColumns=True
        )
        totals_df = combined_df.groupBy(*self._key).agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("_changed").alias("_changed"),
        )
        self.upsert(batch_id, totals_df.filter("_changed").drop("_changed"))


def _add_batch_metadata(rows: DataFrame, batch_id: int) -> DataFrame:
    is_removed = col(REMOVED) if REMOVED in rows.columns else lit(False)
    return rows.withColumns({REMOVED: is_removed, _BATCH: lit(batch_id).cast("long")})
