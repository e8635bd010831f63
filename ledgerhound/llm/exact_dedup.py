"""Exact deduplication that avoids skew when one text makes up much of a corpus.

Digests are only used to filter and partition: a digest that occurs once proves its text unique,
and all other texts are aggregated in three stages that each compare the full content. Duplicates
are merged within each input partition, then per digest and salt, and finally across salts. As a
result, no task receives more than a few copies of any text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from ledgerhound.llm.expressions import lower_ascii, text_or_empty, row_as_struct
from ledgerhound.operators.joins import lookup_join, salted_join
from ledgerhound.sources.scratch import materialize

TextFunction = Callable[[Column], Column]

NUM_SALTS = 256


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Group documents by normalized text and mark the largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``digest`` of the normalized text. Different texts with colliding digests are not merged.

    Null text is treated as an empty string, and texts are compared in full regardless of length.
    Duplicate rows each count towards ``group_size`` and get the same result. A null id ranks below
    all other ids.
    """
    hashed_docs = _with_content_digest(docs.select("doc_id", "text"), normalize, digest)
    digests = materialize(hashed_docs.select("doc_id", "digest"))
    candidates = lookup_join(
        hashed_docs, _find_duplicate_digests(digests), ["digest"], "left_semi"
    )
    groups = materialize(
        _aggregate_by_content(candidates, col("doc_id"), salts).select(
            "digest", "keep_id", "group_size"
        )
    )

    group_sizes = groups.select("digest", col("group_size").alias("count"))
    members = salted_join(digests, groups, ["digest"], ["doc_id"], "left", group_sizes)
    colliding_digests = _find_duplicate_digests(groups)
    if not colliding_digests.isEmpty():
        # Resolve hash collisions by adding the full content to the join key.
        colliding_docs = lookup_join(
            hashed_docs, colliding_digests, ["digest"], "left_semi"
        )
        content_groups = _aggregate_by_content(colliding_docs, col("doc_id"), salts)
        resolved_docs = salted_join(
            colliding_docs, content_groups, ["digest", "content"], ["doc_id"]
        )
        members = lookup_join(members, colliding_digests, ["digest"], "left_anti")
        members = members.union(resolved_docs.select(members.columns))

    keep_id = when(isnull("group_size"), col("doc_id")).otherwise(col("keep_id"))
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def deduplicate_exact(
    docs: DataFrame,
    normalize: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_exact_duplicates` group.

    This also applies to fully duplicate rows. Ties on id and normalized text break arbitrarily.
    """
    hashed_docs = _with_content_digest(docs, normalize, digest)
    duplicate_digests = _find_duplicate_digests(hashed_docs)
    unique_docs = lookup_join(hashed_docs, duplicate_digests, ["digest"], "left_anti")
    groups = _aggregate_by_content(
        lookup_join(hashed_docs, duplicate_digests, ["digest"], "left_semi"),
        col("row"),
        salts,
    )
    return unique_docs.select("row.*").union(groups.select("winner.*"))


def _with_content_digest(
    docs: DataFrame, normalize: TextFunction, digest: TextFunction
) -> DataFrame:
    content = normalize(text_or_empty()).alias("content")
    normalized_docs = docs.select("doc_id", content, row_as_struct(docs).alias("row"))
    # A non-nullable join key stops Spark from adding a null filter that would hash each text twice.
    return normalized_docs.withColumn(
        "digest", coalesce(digest(col("content")).cast("string"), lit(""))
    )


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("digest").count().filter("count > 1").select("digest")
    )


def _aggregate_by_content(
    hashed_docs: DataFrame, payload: Column, salts: int
) -> DataFrame:
    """Return the row count, largest id and that row's ``payload`` for each distinct content.

    All rows in a partition share a salt, so the map side of the first aggregation emits one row
    per text and partition.
    """
    salted_docs = hashed_docs.withColumn("salt", spark_partition_id() % salts)
    partial_aggregates = salted_docs.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("salt_id"),
        count("*").alias("salt_size"),
        max_by(payload, struct("doc_id")).alias("winner"),
    )
    return partial_aggregates.groupBy("digest", "content").agg(
        F.max("salt_id").alias("keep_id"),
        F.sum("salt_size").alias("group_size"),
        max_by("winner", struct("salt_id")).alias("winner"),
    )
