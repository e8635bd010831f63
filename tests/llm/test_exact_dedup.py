"""Tests for exact deduplication against a pure-Python reference."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from ledgerhound.llm.exact_dedup import deduplicate_exact, find_exact_duplicates, sha256
from ledgerhound.operators import joins
from tests.building import column, table
from tests.llm.corpus import (
    SCHEMA,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)


def compute_expected_groups(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return Counter(
        (doc_id, max(ids, key=lambda i: (i is not None, i)), len(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def collect_actual_groups(duplicates) -> Counter:
    return Counter(
        map(tuple, duplicates.select("doc_id", "keep_id", "group_size").collect())
    )


@pytest.mark.parametrize("digest", [sha256, length], ids=["strong", "colliding"])
def test_deduplicates_skewed_group_by_content_without_broadcast(
    spark, monkeypatch, digest
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (i, "The HOT text" if i % 3 == 0 else f"Text {i % 700}") for i in range(1_500)
    ]
    docs = table(spark, rows, SCHEMA).repartition(7)
    assert collect_actual_groups(
        find_exact_duplicates(docs, digest=digest, salts=3)
    ) == compute_expected_groups(rows)
    expected_ids = sorted({keep_id for _, keep_id, _ in compute_expected_groups(rows)})
    assert (
        column(deduplicate_exact(docs, digest=digest, salts=3), "doc_id")
        == expected_ids
    )


def test_case_folding_is_ascii_only(spark):
    duplicates = find_exact_duplicates(
        make_documents(spark, ["Émile", "ÉMILE", "émile", "émile "])
    )
    assert column(duplicates, "keep_id", "doc_id") == [1, 1, 2, 3]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert collect_actual_groups(
        find_exact_duplicates(docs)
    ) == compute_expected_groups(make_edge_case_rows())
    deduplicated = deduplicate_exact(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert column(deduplicated, "doc_id") == [None, 1, 2, 4, 5, 6, 7, 8, 9]


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).count()
        == deduplicate_exact(empty_df).count()
        == 0
    )
