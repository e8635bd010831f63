"""Helpers for building small test tables from Python values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2024, 1, 1)


def _to_arrow_table(rows: Sequence[dict | tuple], schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark: SparkSession, rows: Sequence[dict | tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows; columns omitted from a dict row are null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_table(path: Path | str, rows: Sequence[dict | tuple], schema: str) -> str:
    """Write the rows as one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def make_payment(tx_id: int, minutes: float | None = 0, **overrides) -> dict:
    """Build a synthetic payment for user 1 at ``minutes`` after `START`, with no arrival delay."""
    ts = None if minutes is None else START + timedelta(minutes=minutes)
    defaults = {
        "user_id": 1,
        "amount": 10.0,
        "device": "ios",
        "country": "DE",
        "is_fraud": 0,
    }
    return {
        "tx_id": tx_id,
        "ts": ts,
        "received_at": ts or START,
        **defaults,
        **overrides,
    }


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (default: the column itself)."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect all rows as tuples, sorted by ``order_by`` (default: all columns)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]
