"""Class counts and training weights that correct for class imbalance."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from ledgerhound.sources.tables import LABEL


class ClassCounts(NamedTuple):
    """Counts of legitimate (``honest``) and fraudulent rows."""

    honest: int
    frauds: int

    @property
    def total(self) -> int:
        """Total number of labelled rows."""
        return self.honest + self.frauds

    def require_both(self) -> ClassCounts:
        """Return self, or raise ValueError if either class has no rows to train on."""
        if not self.honest or not self.frauds:
            raise ValueError(
                "Training needs both classes, but the training rows hold "
                f"{self.honest} honest and {self.frauds} fraudulent payments"
            )
        return self

    def balanced_weight(self) -> Column:
        """Return a sample weight that sums to half the total row count within each class."""
        return _value_by_class(*(self.total / (2 * max(count, 1)) for count in self))

    def positive_weight(self) -> Column:
        """Return a sample weight: the legitimate-to-fraud ratio for fraud, 1 for legitimate rows."""
        return _value_by_class(1.0, self.honest / max(self.frauds, 1))


def _value_by_class(legit_value: float, fraud_value: float) -> Column:
    return when(col(LABEL) == 1, fraud_value).when(col(LABEL) == 0, legit_value)


def count_frauds() -> Column:
    """Return an aggregate expression that counts rows labelled as fraud."""
    return count_if(col(LABEL) == 1)


def count_honest() -> Column:
    """Return an aggregate expression that counts rows labelled as legitimate."""
    return count_if(col(LABEL) == 0)


def class_counts(df: DataFrame) -> ClassCounts:
    """Count the rows in each class, ignoring unlabelled rows."""
    return ClassCounts(*df.agg(count_honest(), count_frauds()).first())


def with_class_weights(df: DataFrame) -> DataFrame:
    """Drop unlabelled rows and add ``balanced_weight`` and ``positive_weight``."""
    counts = class_counts(df)
    return df.filter(col(LABEL).isNotNull()).withColumns(
        {
            "balanced_weight": counts.balanced_weight(),
            "positive_weight": counts.positive_weight(),
        }
    )


def class_balance(payments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts, the imbalance ratio and the time range for each group."""
    return payments.groupBy(*by).agg(
        count_honest().alias("neg"),
        count_frauds().alias("pos"),
        (count_honest() / greatest(count_frauds(), lit(1))).alias("ratio"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
