"""Test that the external shuffle produces an exact Fisher-Yates permutation in balanced shards."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql.functions import expr

from ledgerhound.llm.sharding import fisher_yates, swap_index, write_shards
from tests.building import column, table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)


def test_fisher_yates_matches_sequential_shuffle(spark):
    buckets_df = table(
        spark, list(enumerate([1, 2, 3, 4, 64, 1_000])), "bucket long, count long"
    )
    steps_df = buckets_df.withColumn(
        "step", expr("explode(sequence(0, int(count) - 1))")
    )
    expected = {bucket: list(range(count)) for bucket, count in buckets_df.collect()}
    for bucket, i, j in sorted(
        steps_df.select("bucket", "step", swap_index(7)).collect()
    ):
        permutation = expected[bucket]
        permutation[i], permutation[j] = permutation[j], permutation[i]
    actual = fisher_yates(buckets_df, 7).collect()
    assert {row.bucket: np.argsort(row.places).tolist() for row in actual} == expected


def test_bucket_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.range(6_000).selectExpr("id AS bucket", "3L AS count")
    counts = column(fisher_yates(buckets_df, 0).groupBy("places").count(), "count")
    assert len(counts) == 6 and all(880 < count < 1_120 for count in counts)


def test_shards_are_balanced_contiguous_shuffled_and_independent_of_partitioning(
    spark, tmp_path
):
    docs = make_documents(spark, ["the same text"] * 2_003)
    shards_df = write_shards(docs, str(tmp_path / "one"), shards=5)
    shards_pdf = shards_df.orderBy("shard", "slot").toPandas()
    assert sorted(shards_pdf.doc_id) == list(range(2_003))
    assert sorted(shards_pdf.groupby("shard").size()) == [400, 400, 401, 401, 401]
    assert shards_pdf.slot.tolist() == shards_pdf.groupby("shard").cumcount().tolist()
    assert abs(np.corrcoef(shards_pdf.doc_id, shards_pdf.index)[0, 1]) < 0.1

    repartitioned_df = write_shards(
        docs.repartition(3), str(tmp_path / "two"), shards=5
    )
    assert (
        column(repartitioned_df, "doc_id", "shard", "slot")
        == shards_pdf.doc_id.tolist()
    )
    reseeded_df = write_shards(docs, str(tmp_path / "three"), shards=5, seed=1)
    assert column(reseeded_df, "doc_id", "shard", "slot") != shards_pdf.doc_id.tolist()


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark, tmp_path):
    docs = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "'same' AS text"
    )
    duplicates_df = write_shards(docs, str(tmp_path / "shards")).where("doc_id = -1")
    shard_counts = column(duplicates_df.groupBy("shard").count(), "count")
    assert len(shard_counts) == 16 and max(shard_counts) < 100


def test_edge_case_rows_are_written_unchanged(spark, tmp_path):
    written_rows = write_shards(
        make_edge_case_documents(spark), str(tmp_path / "odd")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(
        make_edge_case_rows()
    )
    assert len({row.shard for row in written_rows}) == len(written_rows)
    assert {(row.slot, row.bucket) for row in written_rows} == {(0, "extra")}
    assert write_shards(make_documents(spark, []), str(tmp_path / "empty")).count() == 0
