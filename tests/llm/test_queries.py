"""Tests that the named corpus queries match their reference SQL, where it exists."""

from __future__ import annotations

import pytest

from ledgerhound.llm import queries
from tests.building import write_table
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, generate_text

QUERY_SQL_CASES = [
    pytest.param(query, getattr(queries, f"{name.upper()}_SQL"), id=name)
    for name, query in vars(queries).items()
    if callable(query) and hasattr(queries, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    long_text = generate_text(0, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        long_text,
        long_text.upper(),
        f"{long_text} more",
        "a b c " * 30,
        "é" * 500,
    ]
    write_table(data_dir / "documents.parquet", list(enumerate(texts)), SCHEMA)
    pages = [
        (i, f"https://example.org/{i % 3}", html) for i, html in enumerate(texts * 2)
    ]
    write_table(
        data_dir / "pages.parquet", pages, "page_id long, url string, html string"
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["small_data", "odd_corpus"])
@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
