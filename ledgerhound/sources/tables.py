"""Schemas for the five input tables, and readers that replace NaN with null."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerhound.functions.values import replace_nan_with_null

LABEL = "is_fraud"
RISK_SIGNALS = tuple(f"f{i}" for i in range(10))
CARD_COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
CARD_FEATURES = (*CARD_COMPONENTS, "amount")
CARD_VALUE_COLUMNS = ("elapsed_s", *CARD_FEATURES, LABEL)

# Maps each card table column to its header in the card CSV files.
CARD_CSV_NAMES = {
    "elapsed_s": "Time",
    **{name: name.capitalize() for name in CARD_FEATURES},
    LABEL: "Class",
}


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema."""

    name: str
    schema: str
    arrival: str | None = None
    """For a continuously ingested table, the column that increases in arrival order."""

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def stored_in(
        self, spark: SparkSession, path: str, **options: str | int
    ) -> StructType:
        """Return the declared schema, limited to the columns present in the files at ``path``.

        If there are no data files yet, return the full declared schema.
        """
        declared_schema = StructType.fromDDL(self.schema)
        try:
            stored_cols = {
                name.lower()
                for name in spark.read.options(**options).parquet(path).columns
            }
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return declared_schema
        return StructType(
            [field for field in declared_schema if field.name in stored_cols]
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from a file or directory.

        Columns missing from the files are omitted, so referencing one fails instead of returning
        nulls.
        """
        schema = self.stored_in(spark, path)
        return replace_nan_with_null(
            spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its standard path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


PAYMENTS = Table(
    "payments",
    "tx_id bigint, ts timestamp_ntz, user_id bigint, amount double, device string, "
    f"country string, is_fraud int, {_double_columns_ddl(RISK_SIGNALS)}, received_at timestamp_ntz",
    arrival="received_at",
)
MODEL_SCORES = Table(
    "model_scores",
    "tx_id bigint, model_name string, holdout string, is_fraud int, score double, "
    "scored_at timestamp_ntz",
    arrival="scored_at",
)
CARD_PAYMENTS = Table(
    "card_payments",
    f"row_id bigint, elapsed_s double, {_double_columns_ddl(CARD_FEATURES)}, is_fraud int",
    arrival="row_id",
)
CARD_CSV_LINES = Table(
    "card_csv_lines", "file_id bigint, line_no bigint, line_text string"
)
MODEL_BUNDLES = Table(
    "model_bundles",
    "bundle_name string, features array<string>, means array<double>, scales array<double>, "
    "layers array<struct<weights: array<array<double>>, biases: array<double>>>, threshold double",
)
