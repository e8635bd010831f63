"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.session import is_local
from ledgerhound.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_app_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_or_create_app_folder(spark: SparkSession) -> str:
    """Return this application's directory on shared storage, creating it on first use."""
    shared_dir = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    with _lock:
        if key not in _app_folders:
            path = f"{shared_dir}/ledgerhound-{uuid.uuid4().hex}"
            folders.create_temporary(spark, path)
            _app_folders[key] = path
        return _app_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up on application exit."""
    return f"{_get_or_create_app_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set for ``checkpoint()`` and periodic MLlib checkpoints."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a cached DataFrame, the result needs no ``unpersist()`` and survives executor loss.
    Later reads benefit from column and partition pruning.
    """
    return _write_and_reload(
        rows, scratch_path(rows.sparkSession, "table"), partition_by
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted on context exit."""
    with folders.temporary(spark, _get_or_create_app_folder(spark)) as temp_dir:
        yield lambda rows: _write_and_reload(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse and unpersist on context exit. Lineage is preserved."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
