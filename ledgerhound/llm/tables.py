"""Load the input tables and tokenizer files used by the corpus operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, one per row: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human labels for some documents: ``doc_id`` plus 0/1 flags ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled web pages, one per row: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def broadcast_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a tokenizer file so that it only needs to exist on the driver.

    If ``path`` is not given, reads ``default_name`` from ``$TOKENIZER_DIR``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    return spark.sparkContext.broadcast(file.read_bytes())
