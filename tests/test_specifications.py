"""Tests that every named query with a SQL specification returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerhound.operators import slicing
from ledgerhound.plans import (
    cards,
    deliveries,
    histories,
    monitoring,
    payments,
    preparation,
    scores,
    streams,
    training,
)
from ledgerhound.sources.tables import (
    CARD_PAYMENTS,
    LABEL,
    MODEL_BUNDLES,
    MODEL_SCORES,
    PAYMENTS,
)
from tests.comparing import assert_same_tables, run_duckdb_query


def collect_query_sql_cases(*modules) -> list:
    """Return pytest parameters pairing each query with its ``<NAME>_SQL`` constant."""
    return [
        pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in modules
        for name, query in vars(module).items()
        if callable(query) and hasattr(module, f"{name.upper()}_SQL")
    ]


BATCH_QUERIES = collect_query_sql_cases(
    payments, histories, cards, deliveries, preparation, scores, training, monitoring
)


class SqlSpecificationBase:
    """Compares queries with their SQL specifications on a subclass's ``data`` directory."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data):
        """Run the selected queries concurrently, since small jobs leave most cores idle."""
        selected_tests = [item for item in request.session.items if item.cls is cls]
        queries = [item.callspec.params["query"] for item in selected_tests]
        with ThreadPoolExecutor(6) as pool:
            yield {
                q: pool.submit(lambda query: query(spark, data).toArrow(), q)
                for q in queries
            }

    def test_matches(self, results, data, query, sql):
        assert_same_tables(results[query].result(), run_duckdb_query(sql, data))


@pytest.mark.parametrize(("query", "sql"), BATCH_QUERIES)
class TestOnSampleData(SqlSpecificationBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data(cls, small_data):
        return small_data


@pytest.mark.parametrize(
    ("query", "sql"), collect_query_sql_cases(streams) + BATCH_QUERIES
)
class TestOnOddRowsInManySlices(SqlSpecificationBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data(cls, odd_data):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(slicing, "MIN_ROWS_PER_SLICE", 2)
            yield odd_data


@pytest.mark.parametrize(("query", "sql"), collect_query_sql_cases(streams))
class TestStreamsOnPartitionedTables(SqlSpecificationBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data(cls, spark, small_data, tmp_path_factory):
        """Write the sample data as multiple files, partitioned by columns the streams use."""
        data_dir = str(tmp_path_factory.mktemp("partitioned"))
        partition_columns = {
            PAYMENTS: ["country", LABEL],
            MODEL_SCORES: ["model_name"],
            CARD_PAYMENTS: [LABEL],
            MODEL_BUNDLES: [],
        }
        for table, columns in partition_columns.items():
            df = table.load(spark, small_data).repartition(2)
            df.write.parquet(table.path(data_dir), partitionBy=columns)
        return data_dir

    def test_matches(self, results, small_data, query, sql):
        expected = run_duckdb_query(sql, small_data)
        if "country" in expected.column_names:
            # Partition directory names do not distinguish empty strings from nulls.
            countries = [name or None for name in expected["country"].to_pylist()]
            column_index = expected.column_names.index("country")
            expected = expected.set_column(column_index, "country", [countries])
        assert_same_tables(results[query].result(), expected)
