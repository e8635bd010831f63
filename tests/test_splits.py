"""Tests that splits and folds have exact sizes, preserve class ratios and ignore data layout."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from ledgerhound.operators import splits
from tests.building import column, collect_tuples
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")


def make_labelled_df(spark, num_rows: int, num_frauds: int):
    """Build ``num_rows`` labelled rows (``num_frauds`` fraudulent), plus one with a null label."""
    label = when(col("id") < num_rows, (col("id") < num_frauds).cast("int"))
    return spark.range(num_rows + 1).select(
        col("id").alias("row_id"), label.alias("is_fraud")
    )


@pytest.mark.parametrize(
    ("rows", "frauds", "sizes", "fraud_sizes"),
    [
        (1003, 37, [641, 161, 201], [24, 6, 7]),
        (15, 0, [9, 3, 3], [0, 0, 0]),
        (2, 2, [0, 1, 1], [0, 1, 1]),
        (0, 0, [0, 0, 0], [0, 0, 0]),
    ],
)
def test_stratified_sizes_are_exact(spark, rows, frauds, sizes, fraud_sizes):
    split_df = splits.stratified_split(make_labelled_df(spark, rows, frauds))
    counts = Counter((row.split, row.is_fraud) for row in split_df.collect())
    assert [counts[name, 0] + counts[name, 1] for name in splits.SPLITS] == sizes
    assert [counts[name, 1] for name in splits.SPLITS] == fraud_sizes


def test_stratified_split_depends_on_seed_not_data_layout(spark):
    df = make_labelled_df(spark, 2_000, 100)
    split_df = splits.stratified_split(df)
    assert_same_rows(
        split_df, splits.stratified_split(df.orderBy(desc("row_id")).repartition(17))
    )
    assert collect_tuples(split_df) != collect_tuples(
        splits.stratified_split(df, seed=1)
    )
    test_ids = column(splits.filter_split(split_df, "test"), "row_id")
    assert sum(test_ids) / len(test_ids) == pytest.approx(1_000, rel=0.1)


def test_folds_differ_by_at_most_one_row_per_class(spark):
    folds_df = splits.stratified_folds(make_labelled_df(spark, 110, 3))
    counts = Counter((row.is_fraud, row.fold) for row in folds_df.collect())
    assert sorted(counts[0, fold] for fold in range(5)) == [21, 21, 21, 22, 22]
    assert sorted(counts[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


@pytest.mark.parametrize("key", ["id", "id div 7", "if(id < 50, id, 50)"])
def test_chronological_split_sizes_are_exact_with_tied_sort_keys(spark, key):
    df = spark.range(103).selectExpr(f"{key} AS k")
    split_df = splits.chronological_split(df, order=["k"])
    assert Counter(column(split_df, "split")) == {"train": 61, "val": 21, "test": 21}
    assert_same_rows(
        split_df, splits.numbered_chronological_split(df, order=["k"]).drop("sort_pos")
    )


def test_rejects_invalid_split_fractions(spark):
    with pytest.raises(ValueError, match="at most 1"):
        splits.chronological_split(spark.range(5), 0.9, 0.2, order=["id"])
    with pytest.raises(ValueError, match="below 1"):
        splits.stratified_split(make_labelled_df(spark, 5, 1), test_share=1.0)
