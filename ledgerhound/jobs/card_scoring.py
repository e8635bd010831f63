"""Scoring jobs: apply a saved model to a card CSV or to delivered files with mixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerhound.functions.scores import predict_label
from ledgerhound.models.bundles import load_bundle
from ledgerhound.operators import csv_lines
from ledgerhound.sources.csv_files import read_card_lines, read_cards, record_file_paths
from ledgerhound.sources.sinks import JobOutputDirectory


def run_card_scoring(
    spark: SparkSession,
    bundle_path: str,
    cards_path: str,
    output_dir: str,
    bundle_name: str | None = None,
    head: int = 0,
) -> DataFrame:
    """Score a card table or CSV, write the result as ``scores`` and return it.

    ``head`` limits scoring to the first N rows, as a smoke test; 0 scores all. If feature
    columns are missing, the job fails with a single error listing all of them.
    """
    bundle = load_bundle(spark, bundle_path, bundle_name)
    scored = bundle.score(read_cards(spark, cards_path, head))
    predictions = scored.select(
        "row_id", "score", lit(bundle.cut).alias("threshold"), "pred"
    )
    return JobOutputDirectory(spark, output_dir).table("scores", predictions)


def score_first_rows(
    spark: SparkSession,
    bundle_path: str,
    csv_path: str,
    limit: int = 10,
    bundle_name: str | None = None,
) -> DataFrame:
    """Score the first ``limit`` rows of a card CSV that has no IDs; 0 scores all.

    ``row_no`` is each row's zero-based position across the files, assigned without a shuffle.
    """
    bundle = load_bundle(spark, bundle_path, bundle_name)
    scored = bundle.score(read_cards(spark, csv_path, limit))
    return scored.select((col("row_id") - 1).alias("row_no"), "score", "pred")


def run_delivery_scoring(
    spark: SparkSession,
    bundle_path: str,
    delivery_path: str,
    output_dir: str,
    bundle_name: str | None = None,
) -> DataFrame:
    """Assign every line of the delivered CSV files a ``status`` and, where possible, a score.

    Writes and returns ``scores``. A file with missing feature columns does not fail the job: it is
    listed in ``refused_files`` with all of its missing features.
    """
    bundle = load_bundle(spark, bundle_path, bundle_name)
    lines = read_card_lines(spark, delivery_path)
    inputs = {
        f"input_{index}": feature for index, feature in enumerate(bundle.features)
    }
    probability = bundle.renamed(inputs).probability(list(inputs))
    status = (
        when(col("problem") == csv_lines.MISSING_COLUMNS, csv_lines.MISSING_COLUMNS)
        .when(col("score").isNull(), "bad_line")
        .otherwise("scored")
    )

    def score_lines() -> DataFrame:
        return (
            csv_lines.read_numbers(lines, inputs)
            .withColumn("score", when(col("problem").isNull(), probability))
            .withColumns({"status": status, "pred": predict_label("score", bundle.cut)})
            .select("file_id", "line_no", "status", "score", "pred")
        )

    def find_rejected_files() -> DataFrame:
        column_checks = csv_lines.check_columns(lines, {bundle.name: bundle.features})
        return column_checks.filter(~col("ok")).select("file_id", "missing")

    output = JobOutputDirectory(spark, output_dir)
    record_file_paths(lines, output)
    results = output.write_all(
        tables={"scores": score_lines}, csv={"refused_files": find_rejected_files}
    )
    return results["scores"]
