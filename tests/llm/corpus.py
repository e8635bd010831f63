"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "score",
        "kept",
        "digest",
        "content",
        "count",
        "size",
        "bucket",
        "shard",
        "slot",
    ),
    *(
        "spans",
        "risks",
        "words",
        "node",
        "root",
        "key",
        "ids",
        "length",
        "offset",
        "odd.name",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Straße İstanbul ÉCOLE école no-break em \x1c\x00 😀 𝒳 日本語のテキスト",
    "  two  spaces \n\n and   more, it's don't!  \n",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words, about a third of which are English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "that", "with", "for"])
        return "w" + str(rng.randrange(vocabulary)).translate(_DIGITS_TO_LETTERS)

    return " ".join(generate_word() for _ in range(num_words))


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioulmnrs")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)), SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with null, empty, non-ASCII and very long texts, a duplicate and a null id."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 30_000),
                "x" * 20_000,
                generate_text(2, 80),
            ]
        )
    )
    return [*rows, rows[-1], (None, generate_text(3, 60))]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CONFLICTING_COLUMN_NAMES` as string columns, plus a null ``source``."""
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, lit(None).cast("string").alias("source"))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from `make_edge_case_rows` with conflicting columns added."""
    return with_conflicting_columns(table(spark, make_edge_case_rows(), SCHEMA))
