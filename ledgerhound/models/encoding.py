"""One-hot encoding with categories learned from the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, concat, concat_ws, lit, when

from ledgerhound.functions.values import create_literal_df, literal
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import (
    exclusive_cumulative_sum,
    with_running_measures,
)
from ledgerhound.sources.scratch import materialize


def _one_hot_encode(index: Column, num_categories: int) -> Column:
    def zeros(count: Column | int) -> Column:
        return array_repeat(lit(0), count)

    one_hot = concat(zeros(index), array(lit(1)), zeros(num_categories - 1 - index))
    return when(index.isNull(), zeros(num_categories)).otherwise(one_hot)


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoder backed by a lookup table of ``column``, ``category`` and ``slot`` (index).

    The categories stay distributed. MLlib's StringIndexer would collect them in one process and
    sort them by UTF-16 code unit instead of code point.
    """

    columns: Sequence[str]
    categories: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Index each column's distinct non-null values in code point order."""
        categories_df = (
            train.unpivot([], list(columns), "column", "category")
            .filter(col("category").isNotNull())
            .distinct()
        )
        indexed_df = with_running_measures(
            materialize(categories_df),
            {"slot": exclusive_cumulative_sum(lit(1))},
            by=["column"],
            order=["category"],
        )
        return cls(columns, materialize(indexed_df))

    def save(self, path: str) -> None:
        """Write the encoder to a new directory."""
        self.categories.write.parquet(f"{path}/categories")
        spark = self.categories.sparkSession
        columns_df = create_literal_df(
            spark, [{"columns": list(self.columns)}], "columns array<string>"
        )
        columns_df.write.parquet(f"{path}/columns")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEncoder:
        """Load an encoder written by `save`."""
        columns = spark.read.parquet(f"{path}/columns").first()[0]
        return cls(columns, spark.read.parquet(f"{path}/categories"))

    @cached_property
    def widths(self) -> dict[str, int]:
        """The number of categories in each column."""
        counts = dict(self.categories.groupBy("column").count().collect())
        return {name: counts.get(name, 0) for name in self.columns}

    @property
    def offsets(self) -> dict[str, int]:
        """The start index of each column in the concatenated one-hot vector."""
        return dict(zip(self.columns, accumulate(self.widths.values(), initial=0)))

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add each column's category index as ``<column>_slot``; null for null or unseen values."""
        for name in self.columns:
            lookup_df = self.categories.filter(col("column") == name).select(
                col("category").alias(name),
                col("slot").cast("int").alias(f"{name}_slot"),
            )
            df = lookup_join(df, lookup_df, [name], "left")
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a one-hot ``<column>_flags`` array per column; all zeros if null or unseen."""
        one_hot_cols = [
            _one_hot_encode(col(f"{name}_slot"), width)
            for name, width in self.widths.items()
        ]
        aliased_cols = (
            column.alias(name)
            for column, name in zip(one_hot_cols, self.flag_columns())
        )
        return self.with_slots(df).select(*df.columns, *aliased_cols)

    def flag_columns(self) -> list[str]:
        """Return the names of the one-hot array columns added by `transform`."""
        return [f"{name}_flags" for name in self.columns]

    def flag_names(self) -> DataFrame:
        """Return each one-hot feature's overall ``position`` and ``name`` (``column=category``)."""
        offset = literal(self.offsets, "map<string, bigint>")[col("column")]
        return self.categories.select(
            (offset + col("slot")).alias("position"),
            concat_ws("=", "column", "category").alias("name"),
        )
