"""SparkSession creation and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit supplies it.

    The operators work with any session, regardless of its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("ledgerhound")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, steps: Mapping[K, Callable[[], V]], max_workers: int = 4
) -> dict[K, V]:
    """Run independent steps in a thread pool to use cores that would otherwise be idle."""
    with_session_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(with_session_context(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
