"""Tests that sliced windows match native window functions and that slice sizes are not skewed."""

from __future__ import annotations

import random

import pytest
from pyspark import SparkContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, when

from ledgerhound.operators import joins, running, slicing
from tests.building import table, collect_tuples
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    group_keys = [
        rng.choice(["hot", None, f"g{rng.randrange(30)}"]) for _ in range(400)
    ]
    records = [
        (g, i, rng.choice([None, rng.randrange(9)])) for i, g in enumerate(group_keys)
    ]
    return table(spark, rng.sample(records, len(records)), "g string, id bigint, x int")


@pytest.mark.parametrize(
    ("by", "partitions", "sort"), [([], 1, False), (["g"], 17, True)]
)
def test_running_measures_match_native_windows(rows, by, partitions, sort):
    measures = {
        "through": running.cumulative_sum("x"),
        "before": running.exclusive_cumulative_sum("x"),
        "total": running.group_total("x"),
        "position": running.group_row_number(),
        "previous": running.previous_key("id"),
        "next": running.next_value("id"),
    }
    actual_df = running.with_running_measures(
        rows.repartition(partitions),
        measures,
        by=by,
        order=["id"],
        sort=sort,
        number="overall",
    )
    window = Window.partitionBy(*by).orderBy("id")
    x = coalesce("x", lit(0))
    expected_df = rows.withColumns(
        {
            "through": F.sum(x).over(window),
            "before": F.sum(x).over(window) - x,
            "total": F.sum(x).over(Window.partitionBy(*by)),
            "position": count("*").over(window),
            "previous": lag("id").over(window),
            "next": lead("id").over(window),
            "overall": count("*").over(Window.orderBy(*by, "id")),
        }
    )
    assert_same_rows(actual_df, expected_df)


def test_sort_option_returns_globally_sorted_rows(rows):
    numbered_df = running.with_running_measures(
        rows, {"n": running.group_row_number()}, order=["id"], sort=True
    )
    assert [row.n for row in numbered_df.collect()] == list(range(1, 401))


def test_global_row_number_and_measures_share_one_sort(rows, capsys):
    measures = {"n": running.group_row_number()}
    sort_keys = [*slicing.nulls_last("x"), "id"]
    running.with_running_measures(
        rows, measures, by=["g"], order=sort_keys, sort=True, number="all"
    ).explain()
    assert capsys.readouterr().out.count("Sort [") == 1


def test_slice_size_is_bounded_at_low_parallelism(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    ids_df = spark.range(3_000_000)
    grouped_by_slice = (
        slicing.RangeSlicing.learn(ids_df, ["id"], per_core=1)
        .assign(ids_df)
        .groupBy(slicing.SLICE)
    )
    assert grouped_by_slice.count().agg(F.max("count")).first()[0] < 400_000


def test_hot_key_is_spread_across_slices(spark):
    skewed_df = spark.range(6_000).select(
        when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("k")
    )
    df, boundaries = slicing.slice_evenly(skewed_df, ["k"])
    slice_sizes_df = (
        slicing.with_slice_ids(df, boundaries, "slice").groupBy("slice").count()
    )
    num_slices = slicing.SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3 * 6_000 / num_slices


def test_running_measures_scale_to_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(slicing, "TARGET_ROWS_PER_SLICE", 10)
    numbered_df = running.with_running_measures(
        spark.range(50_000), {"n": running.group_row_number()}, order=["id"]
    )
    assert numbered_df.filter("n != id + 1").isEmpty()


def test_empty_input(rows):
    assert running.with_running_measures(
        rows.limit(0), {"n": running.group_row_number()}, order=["id"]
    ).isEmpty()


def test_ties_share_rank_and_nulls_rank_last(spark):
    records = [("a", 0.5), ("b", None), ("c", 0.9), ("d", 0.5), ("e", 0.0), ("f", None)]
    ranked_df = running.with_rank(
        table(spark, records, "key string, rate double"), "rate", "key"
    )
    assert [rank for _, _, rank in collect_tuples(ranked_df)] == [2, 5, 1, 2, 4, 5]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_above_broadcast_threshold_matches_native_join(
    spark, rows, monkeypatch, how
):
    lookup_df = table(
        spark, [("hot", 1), ("g3", 2), ("g4", 3), ("unused", 4)], "g string, y int"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.2)
    assert_same_rows(
        joins.lookup_join(rows, lookup_df, ["g"], how), rows.join(lookup_df, "g", how)
    )
