"""A persistable bundle of everything needed to classify raw payments with boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerhound.functions.scores import predict_label
from ledgerhound.functions.values import create_literal_df
from ledgerhound.models.bundles import MissingFeaturesError
from ledgerhound.models.trees import BoostedTrees
from ledgerhound.models.vectors import CATEGORICAL_FEATURES
from ledgerhound.operators.history import with_model_features
from ledgerhound.sources.tables import RISK_SIGNALS

INPUT_COLUMNS = (
    "tx_id",
    "ts",
    "user_id",
    "amount",
    *CATEGORICAL_FEATURES,
    *RISK_SIGNALS,
)


@dataclass(frozen=True)
class PaymentModel:
    """Boosted trees, the fallback amount for users with no history, and the decision threshold."""

    trees: BoostedTrees
    median_amount: float | None
    threshold: float | None

    def decide(self, payments_df: DataFrame) -> DataFrame:
        """Add the derived features, ``score``, ``threshold`` and ``pred`` without refitting.

        No label is required, and rows with null or unseen values are still scored.
        """
        if missing := [
            name for name in INPUT_COLUMNS if name not in payments_df.columns
        ]:
            raise MissingFeaturesError("boosted trees", missing)
        scored_df = self.trees.score(
            with_model_features(payments_df, self.median_amount)
        )
        threshold = lit(self.threshold).cast("double")
        return scored_df.withColumns(
            {"threshold": threshold, "pred": predict_label("score", threshold)}
        )

    def save(self, path: str) -> None:
        """Write the bundle to a new directory."""
        self.trees.save(path)
        create_literal_df(
            SparkSession.active(),
            [{"median_amount": self.median_amount, "threshold": self.threshold}],
            "median_amount double, threshold double",
        ).write.parquet(f"{path}/decision")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PaymentModel:
        """Load a bundle written by `save`."""
        return cls(
            BoostedTrees.load(spark, path),
            *spark.read.parquet(f"{path}/decision").first(),
        )
