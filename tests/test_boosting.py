"""Test boosted trees for model correctness and the number of Spark jobs used in training."""

from __future__ import annotations

import pickle
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ledgerhound.functions.scores import fraud_probability
from ledgerhound.models import boosting, branching
from ledgerhound.models.trees import (
    EARLY_STOPPED_TREES,
    SAMPLED_TREES,
    BoostedTrees,
    fit_boosted_trees,
    stopping_point,
)
from ledgerhound.models.vectors import NUMERIC_FEATURES
from ledgerhound.operators.balance import class_counts
from ledgerhound.operators.splits import stratified_split
from tests.building import column


@pytest.fixture(scope="module")
def train(spark):
    """Return synthetic payments whose fraud risk depends on two signals, device and country."""
    rng, num_rows = np.random.default_rng(7), 3_000
    features = {name: rng.normal(size=num_rows) for name in NUMERIC_FEATURES}
    device = rng.choice(["ios", "web", "android", None], num_rows)
    country = rng.choice(["DE", "FR", "IT"], num_rows)
    risk = (
        features["f0"]
        + features["f0"] * features["f1"]
        + 2 * (device == "web")
        - (country == "FR")
    )
    features["f2"] = pa.array(features["f2"], mask=rng.random(num_rows) < 0.1)
    labels = (risk + rng.logistic(size=num_rows) > 2).astype(np.int32)
    columns = {
        "sort_pos": range(num_rows),
        "device": device,
        "country": country,
        "is_fraud": labels,
    }
    return spark.createDataFrame(pa.table({**columns, **features})).coalesce(2)


def count_spark_jobs(spark) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def scores(model, df) -> np.ndarray:
    return np.array(column(model.score(df), "score", "sort_pos"))


def weighted_loss(scored_df, counts) -> float:
    loss = expr("-ln(if(is_fraud = 1, score, 1 - score))")
    weight = counts.positive_weight()
    return scored_df.agg(F.sum(weight * loss) / F.sum(weight)).first()[0]


def test_trees_match_mllib_and_overlap_gives_comparable_loss(train):
    settings = replace(
        EARLY_STOPPED_TREES, trees=10, depth=3, max_bins=32, overlap=False
    )
    model = fit_boosted_trees(train, settings)
    counts = class_counts(train)
    features_df = model.inputs.transform(train).withColumn(
        "weight", counts.positive_weight()
    )
    gbt = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.05, minInstancesPerNode=20)
    mllib_model = gbt.setLabelCol("is_fraud").setWeightCol("weight").fit(features_df)
    expected_df = mllib_model.transform(features_df).withColumn(
        "score", fraud_probability("probability")
    )
    assert scores(model, train) == pytest.approx(
        column(expected_df, "score", "sort_pos"), abs=1e-6
    )

    overlap_df = fit_boosted_trees(train, replace(settings, overlap=True)).score(train)
    assert weighted_loss(overlap_df, counts) < 1.01 * weighted_loss(expected_df, counts)


def test_each_additional_full_depth_tree_takes_about_one_job(spark, train):
    job_counts = []
    for num_trees in (3, 13):
        jobs_before = count_spark_jobs(spark)
        model = fit_boosted_trees(train, replace(SAMPLED_TREES, trees=num_trees))
        job_counts.append(count_spark_jobs(spark) - jobs_before)
        assert [len(levels) for levels, _ in model.trees] == [6] * num_trees
    assert job_counts[1] - job_counts[0] <= 12


def test_histogram_is_exact_for_full_block_in_one_bin():
    num_rows = branching.MAX_BLOCK_ROWS
    binning = branching.Binning([], [[0.0]])
    zeros = np.zeros(num_rows, np.uint8)
    contributions = branching.compute_histogram_contributions(
        np.full(num_rows, 50.0), num_rows
    )
    joint_bins = list(branching.build_joint_bins([zeros], binning))
    histogram = branching.build_histogram(joint_bins, zeros, 1, contributions, num_rows)
    assert list(histogram[:, 0, 0]) == [num_rows, 0, num_rows * 2**19, 0]


@pytest.mark.parametrize("honest", [0, 30_000, 59_000, 60_000])
@pytest.mark.parametrize("leaves_out", [False, True])
def test_growing_trees_share_scans_with_separate_histograms(honest, leaves_out):
    rng = np.random.default_rng(3)
    num_rows = 60_000
    node_counts = [32, 16, 8, 4, 2, 1]
    binning = branching.Binning([12, 17], [range(31)] * 4)
    bins = [rng.integers(size, size=num_rows, dtype=np.uint8) for size in binning.sizes]
    nodes = np.stack(
        [
            rng.integers(n + leaves_out, size=num_rows, dtype=np.uint8)
            for n in node_counts
        ]
    )
    contributions = branching.compute_histogram_contributions(
        rng.normal(size=num_rows), honest
    )
    joint_bins = list(branching.build_joint_bins(bins, binning))
    with mock.patch("numpy.bincount", wraps=np.bincount) as bincount_spy:
        actual = branching.build_histogram(
            joint_bins, nodes, node_counts, contributions, honest
        )
    rows_scanned = sum(len(call.args[0]) for call in bincount_spy.call_args_list)
    assert rows_scanned <= 4 * num_rows * len(joint_bins)

    expected = np.zeros_like(actual)
    labels = (np.arange(num_rows) >= honest).astype(int)
    for node_offset, num_nodes, node_ids in zip(
        np.cumsum([0, *node_counts]), node_counts, nodes
    ):
        for bin_offset, bin_ids in zip(np.cumsum([0, *binning.sizes]), bins):
            mask = node_ids < num_nodes
            cells = (
                labels[mask],
                node_offset + node_ids[mask],
                bin_offset + bin_ids[mask],
            )
            np.add.at(expected[:2], cells, 1)
            np.add.at(expected[2:], cells, contributions[mask] - 2**36)
    assert (actual == expected).all()


def test_trees_are_independent_of_partitioning_shuffle_aggregation_and_checkpointing(
    train, monkeypatch
):
    settings = replace(SAMPLED_TREES, trees=6, depth=3)
    expected = fit_boosted_trees(train, settings).trees
    assert fit_boosted_trees(train, settings, seed=-1).trees != expected
    monkeypatch.setattr(boosting, "MAX_CELLS_SUMMED_DIRECTLY", 0)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "MAX_BLOCK_ROWS", 250)
    assert (
        fit_boosted_trees(train, replace(settings, rows_per_shard=600)).trees
        == expected
    )


def test_overlapping_trees_fit_leaves_to_residuals_of_all_previous_trees(train):
    model = fit_boosted_trees(train, replace(EARLY_STOPPED_TREES, trees=12))
    arrow_table = model.inputs.transform(train).select("inputs", "is_fraud").toArrow()
    counts = class_counts(train)
    bins = model.binning.apply(arrow_table[0].combine_chunks())
    labels = arrow_table[1].to_numpy()
    weights = np.where(labels == 1, counts.honest / counts.frauds, 1)
    for tree_index, (levels, leaves) in enumerate(model.trees[1:], start=1):
        margins = branching.add_tree_predictions(
            np.zeros(len(arrow_table)), model.trees[:tree_index], bins, model.binning
        )
        residuals = 4 * (labels - branching.margins_to_probabilities(margins))
        leaf_ids = branching.assign_nodes(levels, bins, model.binning)
        for leaf in set(leaf_ids):
            mask = leaf_ids == leaf
            assert mask.sum() >= EARLY_STOPPED_TREES.min_rows_per_leaf
            mean_residual = np.average(residuals[mask], weights=weights[mask])
            assert leaves[leaf] == pytest.approx(0.05 * mean_residual, abs=1e-6)


def test_saved_model_round_trips_and_scores_edge_case_values(spark, train, tmp_path):
    # Synthetic edge cases: a high-cardinality device column, infinite amounts and all-null columns.
    edge_case_df = train.withColumns(
        {
            "device": expr("if(device = 'web', device, string(sort_pos % 300))"),
            "country": lit(None).cast("string"),
            "amount": expr("if(sort_pos % 9 = 0, double('inf'), amount)"),
            "f9": lit(None).cast("double"),
        }
    )
    model = fit_boosted_trees(edge_case_df, replace(SAMPLED_TREES, trees=3))
    model.save(str(tmp_path))
    loaded = BoostedTrees.load(spark, str(tmp_path))
    assert (loaded.trees, loaded.binning) == (model.trees, model.binning)
    unseen_df = train.withColumn(
        "f1", expr("if(sort_pos % 2 = 0, double('nan'), NULL)")
    )
    actual = scores(loaded, unseen_df)
    assert ((0 < actual) & (actual < 1)).all() and (
        actual == scores(model, unseen_df)
    ).all()


@pytest.mark.parametrize("rows", [0, 1, 3_001])
def test_scoring_evaluates_shared_splits_once_and_matches_tree_traversal(rows):
    evaluated_thresholds = []

    class ComparisonSpy(np.ndarray):
        def __gt__(self, threshold):
            evaluated_thresholds.append(threshold)
            return np.asarray(self) > threshold

    rng = np.random.default_rng(5)
    binning = branching.Binning([300], [range(7)])
    bins = [rng.integers(size, size=rows, dtype=np.uint16) for size in binning.sizes]
    splits = [(-1, 7), (0, 2), (0, 299), *((1, split_bin) for split_bin in range(7))]
    trees, expected = [], np.zeros(rows)
    for depth in [6] * 100 + [1, 9]:
        levels = [
            [splits[i] for i in rng.integers(10, size=2**n)] for n in range(depth)
        ]
        leaves = rng.normal(size=2**depth)
        nodes = np.zeros(rows, int)
        for level in levels:
            feature, split_bin = np.array(level)[nodes].T
            nodes = 2 * nodes + (
                (feature == 0) & (bins[0] == split_bin)
                | (feature == 1) & (bins[1] > split_bin)
            )
        trees.append((levels, leaves.tolist()))
        expected += leaves[nodes]
    initial_margins = np.zeros(rows)
    actual = branching.add_tree_predictions(
        initial_margins, trees, [bins[0], bins[1].view(ComparisonSpy)], binning
    )
    assert (actual == expected).all() and not initial_margins.any()
    assert sorted(evaluated_thresholds) == list(range(7))


def test_early_stopping_ends_training_without_refitting(spark, train, monkeypatch):
    calls = []

    def stopping_point_spy(losses, patience):
        calls.append((list(losses), count_spark_jobs(spark)))
        return stopping_point(losses, patience)

    monkeypatch.setattr("ledgerhound.models.trees.stopping_point", stopping_point_spy)
    settings = replace(EARLY_STOPPED_TREES, learning_rate=0.3, stop_early_above=1_000)
    model = fit_boosted_trees(train, settings)
    losses = calls[-1][0]
    assert model.tree_count == stopping_point(losses, 10) == len(losses) - 1
    assert (
        count_spark_jobs(spark) - calls[0][1] <= model.tree_count + 2 * settings.depth
    )

    validation_df = stratified_split(train, 0.1, 0, "sort_pos").filter(
        "split != 'train'"
    )
    final_loss = weighted_loss(model.score(validation_df), class_counts(train))
    assert (losses[0], losses[-1]) == pytest.approx((np.log(2), final_loss), abs=1e-12)


@pytest.mark.parametrize("held_back_share", [0.1, 1])
def test_validation_rows_are_used_for_loss_but_not_scanned_for_splits(held_back_share):
    rng, num_rows = np.random.default_rng(11), 60_000
    binning = branching.Binning([], [np.linspace(-2, 2, 254)] * 2)
    arrow_table = pa.table(
        {
            "inputs": rng.normal(size=(num_rows, 2)).tolist(),
            "is_fraud": rng.integers(2, size=num_rows),
            "draw": rng.integers(2**32, size=num_rows),
            "held_back": (is_validation := rng.random(num_rows) < held_back_share),
        }
    )

    def aggregate_block(block_table: pa.Table) -> list:
        blocks = [
            pickle.loads(boosting._serialize_block(binning, block_table)[0][0].as_py())
        ]
        plan = boosting._PassPlan(
            binning, 3.0, 1, 1, 20, 42, growing=[[[(0, 100)]], []]
        )
        return [
            np.asarray(aggregate)
            for _, aggregate in boosting._aggregate_partition(plan, blocks)
        ]

    with mock.patch("numpy.bincount", wraps=np.bincount) as bincount_spy, mock.patch(
        "gc.freeze"
    ):
        loss, *actual = aggregate_block(arrow_table)
        assert (
            sum(len(call.args[0]) for call in bincount_spy.call_args_list)
            == 2 * (~is_validation).sum()
        )
        _, *expected = aggregate_block(arrow_table.filter(~is_validation))
    total_weight = (1 + 2 * arrow_table["is_fraud"].to_numpy()[is_validation]).sum()
    assert loss == pytest.approx([total_weight * np.log(2), total_weight])
    assert len(actual) == 2 and all(map(np.array_equal, actual, expected))
