"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the
input columns. Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ledgerhound.llm import (
    exact_dedup,
    near_dedup,
    packing,
    queries,
    sanitization,
    tables,
)
from ledgerhound.llm.tokenizing import tokenize_and_split
from ledgerhound.session import get_session
from ledgerhound.sources.scratch import materialize, workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return queries.quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.deduplicate_exact(docs)


def drop_minhash_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that disclose them, and recompute ``n_chars`` if present."""
    sanitized_df = sanitization.sanitize(docs, spans_column=None)
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        return sanitized_df.withColumn("n_chars", text_length)
    return sanitized_df


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and training sequence position."""
    chunks_df = tokenize_and_split(
        docs, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_near_dedup", drop_minhash_duplicates),
    ("pii", redact_pii),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(get_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
