"""Ingestion job: load delivered card CSV files into a typed table and quarantine invalid lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from ledgerhound.operators.csv_lines import read_numbers
from ledgerhound.sources.csv_files import read_card_lines, record_file_paths
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import CARD_CSV_NAMES, LABEL

BAD_LABEL = "bad_label"
LINE_KEY = ("file_id", "line_no")


class CardLoadResult(NamedTuple):
    """The typed rows, and the rejected lines with their raw text and ``reason``."""

    loaded: DataFrame
    quarantine: DataFrame


def run_card_load(
    spark: SparkSession, delivery_path: str, output_dir: str
) -> CardLoadResult:
    """Load a delivery's lines into ``loaded`` and ``quarantine``, and return both tables.

    The load is idempotent and can be rerun after a failure or when files are added. Each line is
    in exactly one table. Loaded lines are never updated; quarantined lines are revalidated and
    move to ``loaded`` once they are corrected or their header arrives.
    """
    output = JobOutputDirectory(spark, output_dir)
    raw_lines = read_card_lines(spark, delivery_path)
    record_file_paths(raw_lines, output)

    parsed = read_numbers(raw_lines, CARD_CSV_NAMES)
    reason = coalesce("problem", when(~col(LABEL).isin(0, 1), BAD_LABEL))
    is_rejected = col("reason").isNotNull()
    validated = materialize(
        parsed.withColumn("reason", reason).withColumn(
            "line_text", when(is_rejected, col("line_text"))
        )
    )
    typed = validated.filter(~is_rejected).select(*LINE_KEY, *CARD_CSV_NAMES)
    typed = typed.withColumn(LABEL, col(LABEL).cast("int"))
    output.add_new("loaded", typed, LINE_KEY)
    loaded = output.existing("loaded", typed.schema)

    join_keys = list(LINE_KEY)
    new_rejects = validated.filter(is_rejected).select(
        *join_keys, "reason", "line_text"
    )
    prior_rejects = output.existing("quarantine", new_rejects.schema).join(
        validated, join_keys, "left_anti"
    )
    quarantine = new_rejects.union(prior_rejects).join(loaded, join_keys, "left_anti")
    return CardLoadResult(loaded, output.table("quarantine", quarantine))
