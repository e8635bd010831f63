"""Shared streaming utilities: the base job class, query startup and deduplication."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerhound.session import is_local

USER_BUCKETS = 16

# Late data is never dropped, so state never expires. Use RocksDB to keep it on disk, off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Serializes query startup, because the defaults are temporarily set on the shared session.
_query_start_lock = threading.Lock()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in one directory on shared storage.

    When restarted with the same ``folder``, it resumes from the checkpoint. With a trigger
    ``interval`` such as '1 minute' it keeps running; otherwise it processes the available data and
    stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    needs_arrival_order: ClassVar[bool] = False

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start the streaming query on the job's input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _query_start_lock, _apply_state_store_defaults(self.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def _for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[int, DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        writer = stream.writeStream.outputMode(mode)
        return self._launch(
            writer.foreachBatch(lambda df, batch_id: write_batch(batch_id, df))
        )


def pre_aggregate_duplicates(stream: DataFrame, count_col: str) -> DataFrame:
    """Collapse identical rows within each Arrow batch and add their count as ``count_col``.

    Stateful operators shuffle every row by key. This map-side aggregation prevents a heavily
    duplicated row from skewing a single state partition.
    """
    columns = stream.columns

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select(
                [*columns, "count_all"]
            )
            yield from counts.rename_columns([*columns, count_col]).to_batches()

    return stream.mapInArrow(
        count_duplicates, StructType(list(stream.schema)).add(count_col, "long")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, emitting the first occurrence of each row."""
    return pre_aggregate_duplicates(stream, "_copies").drop("_copies").dropDuplicates()


def user_bucket(num_buckets: int) -> Column:
    """Return the hash bucket of ``user_id``, used to partition per-user tables.

    ``num_buckets`` must not change once the first batch has been written.
    """
    return pmod(xxhash64("user_id"), lit(num_buckets))
