"""Stream Parquet files from landing directories, and replay stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.functions.values import replace_nan_with_null
from ledgerhound.operators.slicing import SLICE, RangeSlicing
from ledgerhound.sources import folders
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.tables import Table
from ledgerhound.streaming.base import StreamJob

# Maximum total input file size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3

# By default, Spark skips files more than a week older than the newest file it has seen.
_NO_AGE_LIMIT = "36500d"
_MAX_FILES_PER_TRIGGER = 2**31 - 1


def read_feed(
    spark: SparkSession, table: Table, landing_dir: str, **options: str | int
) -> DataFrame:
    """Stream a table from the files that arrive in ``landing_dir`` or its partitions.

    Columns missing from the files present at startup are omitted. ``options`` are passed to
    Spark's file source; unless they set another limit, batches are capped at `MAX_BATCH_BYTES`.
    """
    schema = table.stored_in(spark, landing_dir, **options)
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", MAX_BATCH_BYTES)
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_NO_AGE_LIMIT, **options
    )
    return replace_nan_with_null(reader.parquet(landing_dir).select(schema.names))


def _stage_deliveries(
    spark: SparkSession, table: Table, data_dir: str, num_batches: int
) -> list[str]:
    """Stage a table in one pass, range-partitioned by arrival, and return the paths in order."""
    df = table.load(spark, data_dir)
    staging_dir = scratch_path(spark, "deliveries")
    arrival_slicing = RangeSlicing.into(num_batches, df, [table.arrival])
    arrival_slicing.assign(df).write.parquet(staging_dir, partitionBy=SLICE)
    batch_paths = [f"{staging_dir}/{SLICE}={index}" for index in range(num_batches)]
    return [path for path in batch_paths if folders.exists(spark, path)]


def _run_per_delivery(
    job: StreamJob, data_dir: str, tables: Sequence[Table], num_batches: int
) -> None:
    """Run the job once per staged batch, resuming from its checkpoint like a scheduled run."""
    spark = job.spark
    staged_paths = [
        _stage_deliveries(spark, table, data_dir, num_batches) for table in tables
    ]
    landing_dirs = [scratch_path(spark, "inbox") for _ in tables]
    for landing_dir in landing_dirs:
        folders.create(spark, landing_dir)

    read_options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": _MAX_FILES_PER_TRIGGER,
    }
    for index, batch_paths in enumerate(zip_longest(*staged_paths)):
        streams = []
        for table, batch_path, landing_dir in zip(tables, batch_paths, landing_dirs):
            if batch_path:
                folders.move(spark, batch_path, f"{landing_dir}/{index}")
            streams.append(read_feed(spark, table, landing_dir, **read_options))
        job.start(*streams).awaitTermination()


def replay(
    job: StreamJob, data_dir: str, *tables: Table, batches: int = 3
) -> DataFrame:
    """Replay stored tables through a job in at least ``batches`` batches and return its result.

    Tables with enough files are streamed in place. They are staged into batches first only if they
    have too few files or the job depends on arrival order.
    """
    if job.interval:
        raise ValueError(
            "A replay needs a job without an interval, which ends by itself"
        )
    spark = job.spark
    max_table_bytes = max(folders.size(spark, table.path(data_dir)) for table in tables)
    batches = max(batches, math.ceil(max_table_bytes / MAX_BATCH_BYTES))
    file_counts = [len(table.load(spark, data_dir).inputFiles()) for table in tables]
    if job.needs_arrival_order or min(file_counts) < batches:
        _run_per_delivery(job, data_dir, tables, batches)
    else:
        streams = [
            read_feed(
                spark,
                table,
                table.path(data_dir),
                maxFilesPerTrigger=math.ceil(n / batches),
            )
            for table, n in zip(tables, file_counts)
        ]
        job.start(*streams).awaitTermination()
    return job.result()
