"""Payment scoring job: apply the saved chronological model to any payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.models.payment_model import PaymentModel
from ledgerhound.operators.history import PRIOR_COUNT
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import LABEL, PAYMENTS

_OUTPUT_COLUMNS = (
    "tx_id",
    "ts",
    "user_id",
    PRIOR_COUNT,
    LABEL,
    "score",
    "threshold",
    "pred",
)


def run_payment_scoring(
    spark: SparkSession, model_path: str, payments_path: str, output_dir: str
) -> DataFrame:
    """Score and classify every payment, write the result as ``scores`` and return it.

    The label column is passed through if present. If input columns are missing, the job fails
    with a single error listing all of them.
    """
    predictions = PaymentModel.load(spark, model_path).decide(
        PAYMENTS.read(spark, payments_path)
    )
    columns = [name for name in _OUTPUT_COLUMNS if name in predictions.columns]
    return JobOutputDirectory(spark, output_dir).table(
        "scores", predictions.select(columns)
    )
