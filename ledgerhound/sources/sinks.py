"""Write named results to an output directory as Parquet or as CSV that round-trips losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerhound.session import run_concurrently
from ledgerhound.sources import folders

Results = Mapping[str, Callable[[], DataFrame]]

REPLACED = "_replaced"

# Multiline CSV files are not splittable, so cap each file at a size one task can handle.
_ROWS_PER_CSV_FILE = 1_000_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new CSV directory with headers. Nulls are empty fields; empty strings are ``""``."""
    rows.write.options(**_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_CSV_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header, inferring the schema from all rows if none is given.

    A header that does not match the schema raises an error instead of silently shifting columns.
    """
    # Spark reads any field equal to nullValue as null, quoted or not. A random sentinel never
    # matches real data, so only unquoted empty fields become null.
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


@dataclass(frozen=True)
class JobOutputDirectory:
    """Output directory for a job's named results.

    Each result is written to a staging directory and moved into place once complete, so a failed
    write leaves the previous version available. Replaced versions are archived under ``_replaced``
    until the directory's owner deletes them. Results are read back from storage after writing, so
    downstream steps do not recompute them.
    """

    spark: SparkSession
    path: str

    def csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a result as CSV with a header."""
        return read_csv(
            self.spark, self.publish(name, partial(write_csv, rows)), rows.schema
        )

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a result as a Parquet table."""
        return self.spark.read.schema(rows.schema).parquet(
            self.publish(name, rows.write.parquet)
        )

    def write_all(
        self, tables: Results | None = None, csv: Results | None = None
    ) -> dict[str, DataFrame]:
        """Build and write independent results concurrently, and return them keyed by name."""

        def make_write_step(
            write: Callable, name: str, build: Callable
        ) -> Callable[[], DataFrame]:
            return lambda: write(name, build())

        steps = {
            name: make_write_step(write, name, build)
            for write, builders in ((self.table, tables), (self.csv, csv))
            for name, build in (builders or {}).items()
        }
        return run_concurrently(self.spark, steps)

    def existing(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet result, returning an empty DataFrame if nothing has been written yet."""
        target_path = f"{self.path}/{name}"
        folders.create(self.spark, target_path)
        return self.spark.read.schema(schema).parquet(target_path)

    def add_new(
        self,
        name: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        partition_by: Sequence[str] = (),
        among: Column | None = None,
    ) -> None:
        """Idempotently append rows that do not match an existing row on ``key_cols``.

        ``among`` optionally filters the existing rows to those that could match an incoming key.
        """
        existing_rows = self.existing(name, rows.schema)
        if among is not None:
            existing_rows = existing_rows.filter(among)
        new_rows = rows.join(existing_rows, list(key_cols), "left_anti")
        if partition_by:
            new_rows = new_rows.hint("rebalance", *partition_by)
        new_rows.write.partitionBy(*partition_by).parquet(
            f"{self.path}/{name}", mode="append"
        )

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` on a staging path, move the output into place and return its path."""
        target_path = f"{self.path}/{name}"
        with folders.temporary(self.spark, self.path) as staging_dir:
            write(f"{staging_dir}/result")
            if folders.exists(self.spark, target_path):
                timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
                folders.move(
                    self.spark,
                    target_path,
                    f"{self.path}/{REPLACED}/{name}/{timestamp}",
                )
            folders.move(self.spark, f"{staging_dir}/result", target_path)
        return target_path
