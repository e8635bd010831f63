"""Profiling job: compute the chart data for exploratory analysis of the card table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from ledgerhound.operators import cumulative
from ledgerhound.operators.balance import count_frauds
from ledgerhound.operators.cards import preview
from ledgerhound.operators.correlation import correlation_matrix
from ledgerhound.operators.histograms import compute_histograms
from ledgerhound.operators.quantiles import box_stats
from ledgerhound.sources.csv_files import read_cards
from ledgerhound.sources.scratch import cached
from ledgerhound.sources.sinks import JobOutputDirectory
from ledgerhound.sources.tables import LABEL

# The number of bins for each charted column.
HISTOGRAM_BINS = {LABEL: 3, "amount": 30}


def run_card_profile(
    spark: SparkSession, cards_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Profile a card table or CSV and return the written results by name.

    Fixed-size results are written as CSV. The running totals have one row per payment and are
    written as Parquet tables in time order.
    """
    cards = read_cards(spark, cards_path)
    value_cols = [name for name in cards.columns if name != "row_id"]
    totals = cumulative.running_totals(cards)
    tables = {
        "running_amount": lambda: cumulative.amount_series(totals),
        "running_fraud": lambda: cumulative.fraud_series(totals),
        "running_overlay": lambda: cumulative.overlay_series(totals),
    }
    summaries = {
        "amount_boxes": lambda: box_stats(cards, "amount", [LABEL]),
        "correlations": lambda: correlation_matrix(cards, value_cols),
        "histograms": lambda: compute_histograms(cards, HISTOGRAM_BINS),
        "preview": lambda: preview(cards),
        "row_counts": lambda: cards.agg(
            count("*").alias("all"), count_frauds().alias("fraud")
        ),
    }
    with cached(totals):
        return JobOutputDirectory(spark, output_dir).write_all(
            tables=tables, csv=summaries
        )


def _unpivot_metrics(section: str, metrics: DataFrame) -> DataFrame:
    as_doubles = metrics.select(*(col(name).cast("double") for name in metrics.columns))
    return as_doubles.unpivot([], None, "item", "figure").select(lit(section), "*")


def summarize_profile(profile: Mapping[str, DataFrame]) -> DataFrame:
    """Return a written profile's key metrics as rows of ``section``, ``item`` and ``figure``."""

    def get_final_totals(table: str, **total_cols: str) -> DataFrame:
        last_row = profile[table].orderBy(desc("elapsed_s"), desc("row_id")).limit(1)
        aggs = [
            coalesce(F.max(name), lit(0)).alias(item)
            for item, name in total_cols.items()
        ]
        return _unpivot_metrics("running_end", last_row.agg(*aggs))

    medians = [
        F.max(when(col(LABEL) == c, col("median"))).alias(str(c)) for c in (0, 1)
    ]
    histogram_name = when(col("col_name") == LABEL, "class_histogram").otherwise(
        "amount_histogram"
    )
    is_label_pair = (col("col_b") == LABEL) & (col("col_a") != LABEL)
    sections = [
        _unpivot_metrics("rows", profile["row_counts"]),
        profile["histograms"].select(histogram_name, col("bin").cast("string"), "n"),
        get_final_totals("running_amount", amount="cum_amount"),
        get_final_totals(
            "running_fraud", fraud_amount="cum_fraud_amount", fraud_count="cum_frauds"
        ),
        profile["correlations"]
        .filter(is_label_pair)
        .select(lit("label_correlation"), "col_a", "corr"),
        _unpivot_metrics("median_amount", profile["amount_boxes"].agg(*medians)),
    ]
    return reduce(lambda a, b: a.union(b), sections).toDF("section", "item", "figure")
