"""Process text in Python workers while limiting their memory use on the executor."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerhound.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(
    df: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to large rows, capping batch bytes and releasing memory after each task.

    Each batch is copied off-heap several times on its way to Python. Spark reads the limit only at
    execution time, so it is left set on the session. An existing limit is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(partial(_run_and_release, function), schema)


def _run_and_release(
    function: BatchFunction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from function(batches)
    # Return freed memory to the OS; reused workers would otherwise retain it in later stages.
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
