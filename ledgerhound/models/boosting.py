"""Distributed gradient boosting with about one scan of the training data per tree.

Rows are binned once and cached on the executors. In each pass, every task builds histograms of its
residuals by node and bin, and the merged histograms determine the next splits. The loss, split
criterion and leaf values match MLlib's gradient-boosted trees.

MLlib runs one pass per level of each tree, and launching thousands of jobs takes minutes. Here
consecutive trees are pipelined, each one level behind the previous, so that they share a pass. A
tree's final splits and leaves are fitted to the residuals of all earlier trees. A split n levels
higher is chosen before the n preceding trees are finished.
"""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.models.branching import (
    MAX_BLOCK_ROWS,
    Binning,
    Level,
    Tree,
    add_tree_predictions,
    find_best_splits,
    find_bin_edges,
    sample_candidate_bins,
    build_histogram,
    build_joint_bins,
    assign_nodes,
    margins_to_probabilities,
    compute_histogram_contributions,
)
from ledgerhound.models.layers import as_matrix
from ledgerhound.models.sharding import ROWS_PER_SHARD, choose_task_count
from ledgerhound.operators.balance import ClassCounts
from ledgerhound.sources.scratch import enable_checkpoints
from ledgerhound.sources.tables import LABEL

register_pickle_by_value(__name__)

# Maximum number of histogram cells, across all tasks, to merge on the driver without a shuffle.
MAX_CELLS_SUMMED_DIRECTLY = 4_000_000
# Refresh interval for the cached margins. In between, each pass reapplies the newer trees.
TREES_PER_UPDATE = 8
TREES_PER_CHECKPOINT = 16 * TREES_PER_UPDATE
_MIN_ROWS_FOR_EDGES = 10_000
_MAX_OBJECTS_SEARCHED = 20_000
_DRAWS = 2**32
_LOSS = -1


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the ensemble and its trees."""

    name: str
    trees: int = 500
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 32
    min_rows_per_leaf: int = 1
    stop_early_above: int | None = None
    """Above this many training rows, 10% are held out as a validation set for early stopping."""
    patience: int = 10
    """Stop after this many consecutive trees without improvement in the validation loss."""
    rows_per_shard: int = ROWS_PER_SHARD
    overlap: bool = True
    """Whether to pipeline consecutive trees. If false, each level of each tree takes a pass."""


class _PassPlan(NamedTuple):
    """Task inputs for one pass. ``recent`` holds finished trees not yet in the cached margins."""

    binning: Binning
    fraud_weight: float
    row_share: float
    feature_share: float
    min_rows_per_leaf: int
    seed: int
    finished: int = 0
    recent: Sequence[Tree] = ()
    growing: Sequence[list[Level]] = ()


def row_sampling_value(key: str, seed: int) -> Column:
    """Return a seeded hash of the key that determines which samples include the row."""
    return pmod(xxhash64(key, lit(seed), lit("trees")), lit(_DRAWS))


def compute_bin_edges(
    examples: DataFrame, n_numeric: int, counts: ClassCounts, max_bins: int
) -> list[list[float]]:
    """Compute bin edges for the last ``n_numeric`` inputs, using the same sample size as MLlib."""
    fraction = max(max_bins**2, _MIN_ROWS_FOR_EDGES) / counts.total
    sample = examples.filter(~col("held_back") & (col("draw") < fraction * _DRAWS))
    table = sample.select(
        F.slice("inputs", -n_numeric, n_numeric), counts.positive_weight()
    ).toArrow()
    values = as_matrix(table[0].combine_chunks(), n_numeric)
    weights = table[1].to_numpy()
    return [find_bin_edges(column, weights, max_bins) for column in values.T]


def _serialize_block(binning: Binning, rows: pa.Table) -> pa.RecordBatch:
    rows = rows.sort_by([("held_back", "ascending"), (LABEL, "ascending")])
    labels = rows[LABEL].to_numpy()
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("Every training row needs the label 0 or 1")
    n_train = len(rows) - np.count_nonzero(rows["held_back"].to_numpy())
    block = {
        "bins": binning.apply(rows["inputs"].combine_chunks()),
        "fitted": n_train,
        "honest": n_train - np.count_nonzero(labels[:n_train]),
        "held_back_frauds": labels[n_train:] == 1,
        "draws": rows["draw"].to_numpy()[:n_train].astype(np.uint32),
        "margins": np.zeros(len(rows)),
    }
    return pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})


def _build_binned_blocks(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin rows into blocks, each ordered as training negatives, positives, then validation rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > MAX_BLOCK_ROWS:
            rows = pa.Table.from_batches(buffer)
            yield _serialize_block(binning, rows[:MAX_BLOCK_ROWS])
            buffer = rows[MAX_BLOCK_ROWS:].to_batches()
    if buffer:
        yield _serialize_block(binning, pa.Table.from_batches(buffer))


def _update_margins(plan: _PassPlan, block: dict) -> dict:
    margins = add_tree_predictions(
        block["margins"], plan.recent, block["bins"], plan.binning
    )
    return {**block, "margins": margins}


def _compute_validation_loss(plan: _PassPlan, block: dict) -> np.ndarray:
    """Return the total weighted log loss and total weight of a block's validation rows."""
    margins = block["margins"][block["fitted"] :]
    is_fraud = block["held_back_frauds"]
    weights = np.where(is_fraud, plan.fraud_weight, 1.0)
    losses = np.logaddexp(0, np.where(is_fraud, -2, 2) * margins)
    return np.array([(weights * losses).sum(), weights.sum()])


def _get_node_counts(plan: _PassPlan) -> list[int]:
    return [2 ** len(levels) for levels in plan.growing]


def _assign_sampled_nodes(
    plan: _PassPlan, bins: list[np.ndarray], draws: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield node indices per growing tree. Unsampled rows get the node count as a sentinel."""
    for tree_idx, levels in enumerate(plan.growing, plan.finished):
        nodes = assign_nodes(levels, bins, plan.binning)
        n_nodes = 2 ** len(levels)
        if plan.row_share < 1:
            # An odd multiplier permutes the sampling values, and each tree uses its own.
            factor = np.uint32(
                np.random.default_rng([plan.seed, tree_idx]).integers(_DRAWS) | 1
            )
            is_excluded = draws * factor >= int(plan.row_share * _DRAWS)
            nodes = np.maximum(nodes, is_excluded * nodes.dtype.type(n_nodes))
        yield nodes


def _compute_block_histogram(plan: _PassPlan, block: dict) -> np.ndarray:
    """Build the histogram of a block's training rows over the nodes of all growing trees."""
    bins = [column[: block["fitted"]] for column in block["bins"]]
    row_stats = compute_histogram_contributions(
        block["margins"][: block["fitted"]], block["honest"]
    )
    joint_bins = list(build_joint_bins(bins, plan.binning))
    nodes = np.stack(list(_assign_sampled_nodes(plan, bins, block["draws"])))
    return build_histogram(
        joint_bins, nodes, _get_node_counts(plan), row_stats, block["honest"]
    )


def _aggregate_partition(
    plan: _PassPlan, blocks: Iterable[dict]
) -> Iterator[tuple[int, Sequence]]:
    """Yield a partition's validation loss and its partial histogram for each growing tree."""
    # Workers run the GC after each task. Freezing avoids rescanning all imports every time.
    if len(gc.get_objects()) > _MAX_OBJECTS_SEARCHED:
        gc.freeze()
    loss, total = np.zeros(2), None
    for block in map(partial(_update_margins, plan), blocks):
        loss += _compute_validation_loss(plan, block)
        hist = _compute_block_histogram(plan, block)
        total = hist if total is None else np.add(total, hist, out=total)
    yield _LOSS, loss
    if total is None:
        return
    # Histogram values are integers, so downcast them to the smallest dtype for transfer.
    for tree_idx, hist in enumerate(
        np.split(total, np.cumsum(_get_node_counts(plan))[:-1], axis=1)
    ):
        yield tree_idx, [
            stat.astype(np.min_scalar_type(int(stat.max()))) for stat in hist
        ]


def _select_splits(
    plan: _PassPlan, summed: tuple[int, Sequence]
) -> tuple[int, Sequence]:
    """Compute a tree's next splits and each child's mean residual from its merged histogram."""
    tree_idx, hist = summed
    if tree_idx == _LOSS:
        return summed
    depth = len(plan.growing[tree_idx])
    rng = np.random.default_rng([plan.seed, plan.finished + tree_idx, depth + 1])
    candidates = sample_candidate_bins(plan.binning, 2**depth, plan.feature_share, rng)
    hist = np.asarray(hist, float)
    return tree_idx, find_best_splits(
        hist, candidates, plan.binning, plan.fraud_weight, plan.min_rows_per_leaf
    )


def _add(total: Sequence, part: Sequence) -> np.ndarray:
    """Add a partial aggregate to the running total, in place after the first call."""
    total = np.asarray(total, float)
    for i, stat in enumerate(part):
        total[i] += stat
    return total


def _run_pass(blocks: RDD, n_tasks: int, plan: _PassPlan) -> dict[int, Sequence]:
    partials = blocks.mapPartitions(partial(_aggregate_partition, plan))
    n_cells = sum(plan.binning.sizes) * sum(_get_node_counts(plan))
    keys = range(_LOSS, len(plan.growing))
    if n_tasks * n_cells > MAX_CELLS_SUMMED_DIRECTLY:
        return (
            partials.reduceByKey(_add, len(keys))
            .map(partial(_select_splits, plan))
            .collectAsMap()
        )
    collected = partials.collect()
    totals = (reduce(_add, (part for k, part in collected if k == key)) for key in keys)
    return dict(map(partial(_select_splits, plan), zip(keys, totals)))


def _cache_blocks(blocks: RDD, n_trees: int) -> RDD:
    """Cache the blocks, checkpointing periodically to limit recomputation after executor loss."""
    # A serialized cache is compressed and would have to be decompressed on every pass.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if n_trees % TREES_PER_CHECKPOINT == 0:
        blocks.checkpoint()
    return blocks


def train_ensemble(
    examples: DataFrame,
    binning: Binning,
    counts: ClassCounts,
    settings: TreeSettings,
    seed: int,
    should_stop: Callable[[Sequence[float]], bool],
) -> list[Tree]:
    """Train on rows with ``inputs``, a label, ``draw`` (`row_sampling_value`) and ``held_back``.

    If ``held_back`` flags any validation rows, ``should_stop`` is called after each new tree with
    the validation losses for 0, 1, 2, ... trees, and can stop training early. Passes run on an RDD
    to avoid query planning overhead.
    """
    spark = examples.sparkSession
    enable_checkpoints(spark)
    n_tasks = choose_task_count(spark, counts.total, settings.rows_per_shard)
    binned = examples.repartition(n_tasks).mapInArrow(
        partial(_build_binned_blocks, binning), "block binary"
    )
    plan = _PassPlan(
        binning,
        counts.honest / counts.frauds,
        settings.row_share,
        settings.feature_share,
        settings.min_rows_per_leaf,
        seed % 2**64,
    )
    trees, recent, growing, losses = [], [], [], []
    cached = [_cache_blocks(binned.rdd.map(lambda row: pickle.loads(row.block)), 0)]
    try:
        while len(trees) < settings.trees:
            # The first tree has no shrinkage and changes every residual, so it is not pipelined.
            can_start_tree = not growing or (settings.overlap and len(trees) > 0)
            if can_start_tree and len(trees) + len(growing) < settings.trees:
                growing = [*growing, []]
            if len(recent) == TREES_PER_UPDATE:
                updated = cached[-1].map(
                    partial(_update_margins, plan._replace(recent=recent))
                )
                cached.append(_cache_blocks(updated, len(trees)))
                recent = []
            plan = plan._replace(finished=len(trees), recent=recent, growing=growing)
            results = _run_pass(cached[-1], n_tasks, plan)
            if len(cached) > 1:
                cached.pop(0).unpersist()

            loss, validation_weight = results[_LOSS]
            if validation_weight and len(losses) == len(trees):
                losses.append(loss / validation_weight)
                if should_stop(losses):
                    break
            growing = [
                [*levels, results[tree_idx][0]]
                for tree_idx, levels in enumerate(growing)
            ]
            if len(growing[0]) >= settings.depth:
                # The initial residuals are twice the labels, encoded as -1 and 1.
                rate = settings.learning_rate if trees else 0.5
                trees.append((growing.pop(0), (rate * results[0][1]).tolist()))
                recent = [*recent, trees[-1]]
    finally:
        for blocks in cached:
            blocks.unpersist()
    return trees


def ensemble_score(
    trees: Sequence[Tree], binning: Binning, inputs: Column | str
) -> Column:
    """Return the ensemble's predicted fraud probability for a feature array column."""

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        margins = add_tree_predictions(
            np.zeros(len(batch)), trees, binning.apply(batch), binning
        )
        return pa.array(margins_to_probabilities(margins))

    return score(inputs)
