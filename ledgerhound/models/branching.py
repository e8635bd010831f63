"""NumPy routines for histogram-based regression trees, run within a task on a block of rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.models.layers import as_matrix

register_pickle_by_value(__name__)

# The (column, bin) split of each node in one tree level, from left to right.
Level = list[tuple[int, int]]
# A tree's levels from the root down, and its leaf values.
Tree = tuple[list[Level], list[float]]
# The joint histogram shape for a group of adjacent columns, and each row's flat index into it.
JointBins = tuple[list[int], np.ndarray]

# Sentinel column for an unsplit node, which sends all rows to its left child.
_NO_SPLIT = -1
# Columns share a joint histogram as long as it fits in the CPU cache.
_MAX_JOINT_BINS = 1024
# Trees also share one, as long as the table of their nodes and the joint bins fits.
_MAX_JOINT_CELLS = 72 * _MAX_JOINT_BINS
# Below this row count, marginalizing a joint histogram takes longer than building it.
_MIN_ROWS_FOR_JOINT_BINS = 8 * _MAX_JOINT_BINS
# Splits are evaluated in batches of nodes with about this many bins in total.
_MAX_BINS_COMPARED = 8 * _MAX_JOINT_BINS
# Each row packs its quantized error and a count of one `_ROW` into a single double. This limit
# keeps the errors from overflowing into the count, and every sum exact regardless of row order.
MAX_BLOCK_ROWS = 2**17 - 1
_ERROR_STEPS, _ROW = 2**19, 2**36


class Binning(NamedTuple):
    """Maps inputs to bins: categorical columns by category index, then numeric columns by edges.

    The last bin of a categorical column holds the rows without a known category.
    """

    widths: Sequence[int]
    edges: Sequence[Sequence[float]]

    @property
    def sizes(self) -> list[int]:
        """The number of bins in each column."""
        return [count + 1 for count in (*self.widths, *map(len, self.edges))]

    def apply(self, inputs: pa.Array) -> list[np.ndarray]:
        """Bin a batch of input arrays, returning one array of bin indices per column."""
        values = as_matrix(inputs, len(self.sizes)).T
        n_categorical = len(self.widths)
        bins = [
            *values[:n_categorical],
            *map(np.searchsorted, self.edges, values[n_categorical:]),
        ]
        return [
            column.astype(np.min_scalar_type(size))
            for column, size in zip(bins, self.sizes)
        ]


def find_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> list[float]:
    """Return weighted quantile bin edges, placed at midpoints between adjacent distinct values."""
    # Sum weights in ascending order so that the edges do not depend on row order.
    order = np.argsort(weights)
    distinct, inverse = np.unique(values[order], return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints.tolist()
    cum_weights = np.bincount(inverse, weights[order]).cumsum()
    steps = np.arange(1, max_bins)
    targets = steps * cum_weights[-1] / max_bins
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2, targets, "right"
    )
    # A heavily weighted value can be nearest to several targets; these use subsequent midpoints.
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]].tolist()


def _compute_split_masks(
    splits: Level, bins: list[np.ndarray], binning: Binning
) -> np.ndarray:
    """Return a packed bitmask per split, marking the rows that would go to the right child."""
    masks = np.zeros((len(splits), math.ceil(len(bins[0]) / 8)), np.uint8)
    for mask, (col, bin_idx) in zip(masks, splits):
        if col != _NO_SPLIT:
            goes_right = (
                bins[col] == bin_idx
                if col < len(binning.widths)
                else bins[col] > bin_idx
            )
            mask[:] = np.packbits(goes_right, bitorder="little")
    return masks


def _traverse_trees(trees: np.ndarray, masks: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's leaf index in equal-depth trees, whose nodes are indices into ``masks``."""
    (n_trees, n_splits), n_bytes = trees.shape, masks.shape[1]
    nodes = np.zeros((n_trees, n_rows), np.min_scalar_type(n_splits + 1))
    children = []
    for depth in range(n_splits.bit_length()):
        right = masks[trees[:, 2**depth - 1 : 2 ** (depth + 1) - 1]]
        in_node = (
            np.stack(children, axis=2).reshape(n_trees, 2**depth, n_bytes)
            if children
            else 0xFF
        )
        right &= in_node
        children = [in_node ^ right, right]
        nodes += nodes
        nodes += np.unpackbits(np.bitwise_or.reduce(right, axis=1), 1, n_rows, "little")
    return nodes


def _assign_nodes_per_tree(
    trees: Sequence[Sequence[Level]], bins: list[np.ndarray], binning: Binning
) -> Iterator[np.ndarray]:
    """Yield the `assign_nodes` result for each tree, evaluating shared splits only once."""
    n_rows, ids = len(bins[0]), {}
    encoded_trees = [
        [ids.setdefault(split, len(ids)) for split in chain(*tree)] for tree in trees
    ]
    masks = _compute_split_masks(list(ids), bins, binning)
    batch_size = 1 + MAX_BLOCK_ROWS // (n_rows + 1)
    for _, same_depth in groupby(encoded_trees, len):
        group = np.array(list(same_depth), np.intp)
        for start in range(0, len(group), batch_size):
            yield from _traverse_trees(group[start : start + batch_size], masks, n_rows)


def assign_nodes(
    levels: Sequence[Level], bins: list[np.ndarray], binning: Binning
) -> np.ndarray:
    """Return the node each row reaches after traversing ``levels``, indexed from the left."""
    return next(_assign_nodes_per_tree([levels], bins, binning))


def add_tree_predictions(
    margins: np.ndarray, trees: Sequence[Tree], bins: list[np.ndarray], binning: Binning
) -> np.ndarray:
    """Return the margins with each tree's predictions added. A margin is half the log odds."""
    margins = margins.copy()
    leaf_indices = _assign_nodes_per_tree(
        [levels for levels, _ in trees], bins, binning
    )
    for (_, leaves), nodes in zip(trees, leaf_indices):
        # Indices are always in range; wrapping is just faster than bounds checking.
        margins += np.array(leaves).take(nodes, mode="wrap")
    return margins


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert margins to fraud probabilities."""
    return (1 + np.tanh(margins)) / 2


def build_joint_bins(bins: list[np.ndarray], binning: Binning) -> Iterator[JointBins]:
    """Combine adjacent columns into groups that share a joint histogram."""
    shape, indices = [], 0
    for column, size in zip(bins, binning.sizes):
        if shape and math.prod(shape) * size > _MAX_JOINT_BINS:
            yield shape, indices
            shape, indices = [], 0
        upcast = column.astype(np.promote_types(column.dtype, np.uint16))
        shape = [*shape, size]
        indices = indices * size + upcast
    yield shape, indices


def compute_histogram_contributions(margins: np.ndarray, n_neg: int) -> np.ndarray:
    """Pack each row's count and quantized error. The first ``n_neg`` rows are the negatives."""
    errors = margins_to_probabilities(
        np.concatenate([margins[:n_neg], -margins[n_neg:]])
    )
    return np.rint(errors * _ERROR_STEPS) + _ROW


def _group_trees(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Group trees by first-fit decreasing, keeping each product of sizes within ``capacity``."""
    groups = []
    for tree in sorted(range(len(sizes)), key=lambda tree: -sizes[tree]):
        for group in groups:
            if math.prod(sizes[member] for member in group) * sizes[tree] <= capacity:
                group.append(tree)
                break
        else:
            groups.append([tree])
    return groups


def _marginalize(table: np.ndarray, *axes: int) -> np.ndarray:
    """Sum the table over all axes except ``axes``."""
    return (
        table if len(axes) == table.ndim else np.einsum(table, range(table.ndim), axes)
    )


def _sum_by_group_and_bin(
    joint_bins: Sequence[JointBins],
    keys: np.ndarray,
    n_groups: int,
    row_stats: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the sums of ``row_stats`` by group key and bin for each column."""
    for shape, indices in joint_bins:
        size = math.prod(shape)
        table = np.bincount(keys * size + indices, row_stats, n_groups * size).reshape(
            -1, *shape
        )
        yield from (_marginalize(table, 0, axis) for axis in range(1, table.ndim))


def _fill_node_sums(
    sums: Sequence[np.ndarray],
    joint_bins: Sequence[JointBins],
    nodes: np.ndarray,
    row_stats: np.ndarray,
) -> None:
    """Sum ``row_stats`` by node and bin into each tree's table, with one scan per tree group."""
    if len(row_stats) < _MIN_ROWS_FOR_JOINT_BINS:
        unraveled = (
            zip(shape, np.unravel_index(indices, shape))
            for shape, indices in joint_bins
        )
        joint_bins = [([size], bins) for columns in unraveled for size, bins in columns]
    max_bins = max(math.prod(shape) for shape, _ in joint_bins)
    sizes = [
        max(len(hist), last + 1) for hist, last in zip(sums, nodes.max(axis=1).tolist())
    ]
    for group in _group_trees(
        sizes, min(2 * len(row_stats), _MAX_JOINT_CELLS) // max_bins
    ):
        shape = [sizes[tree] for tree in group]
        keys = np.zeros(len(row_stats), np.min_scalar_type(math.prod(shape) * max_bins))
        start = 0
        for tree in group:
            keys = keys * sizes[tree] + nodes[tree]
        for column in _sum_by_group_and_bin(
            joint_bins, keys, math.prod(shape), row_stats
        ):
            table = column.reshape(*shape, -1)
            end = start + column.shape[1]
            for axis, tree in enumerate(group):
                sums[tree][:, start:end] = _marginalize(table, axis, len(group))[
                    : len(sums[tree])
                ]
            start = end


def build_histogram(
    joint_bins: Sequence[JointBins],
    nodes: np.ndarray,
    node_counts: int | Sequence[int],
    row_stats: np.ndarray,
    n_neg: int,
) -> np.ndarray:
    """Return the negative and positive row counts, then their error sums, by node and bin.

    For multiple trees, pass one row of ``nodes`` and one node count per tree. Their nodes are
    concatenated in the result. A tree excludes rows whose node index equals its node count.
    """
    nodes = np.atleast_2d(nodes)
    ends = np.cumsum(node_counts)
    hist = np.zeros((4, ends[-1], sum(sum(shape) for shape, _ in joint_bins)))
    for counts, errors, rows in zip(hist[:2], hist[2:], (np.s_[:n_neg], np.s_[n_neg:])):
        if len(row_stats[rows]):
            class_bins = [(shape, indices[rows]) for shape, indices in joint_bins]
            _fill_node_sums(
                np.split(errors, ends[:-1]), class_bins, nodes[:, rows], row_stats[rows]
            )
            np.floor(errors * (1 / _ROW), out=counts)
            errors -= counts * _ROW
    return hist


def sample_candidate_bins(
    binning: Binning, n_nodes: int, fraction: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a fraction of the one-hot and numeric features per node and return their bin mask."""
    n_features = sum(binning.widths) + len(binning.edges)
    feature_mask = np.tile(
        np.arange(n_features) < math.ceil(fraction * n_features), (n_nodes, 1)
    )
    bins_per_feature = [1] * sum(binning.widths) + binning.sizes[len(binning.widths) :]
    bin_mask = np.repeat(rng.permuted(feature_mask, axis=1), bins_per_feature, axis=1)
    return np.insert(bin_mask, np.cumsum(binning.widths, dtype=int), False, axis=1)


def _find_best_bins(
    child_stats: np.ndarray, candidates: np.ndarray, fraud_weight: float, min_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether each node splits, its best bin, and the mean residuals of its children."""
    neg_counts, pos_counts, neg_errors, pos_errors = child_stats
    sums = (fraud_weight * pos_errors - neg_errors) * (4 / _ERROR_STEPS)
    weights = neg_counts + fraud_weight * pos_counts
    means = sums / np.maximum(weights, np.finfo(float).tiny)
    gains = weights[0] * weights[1] * (means[0] - means[1]) ** 2
    gains *= candidates & (np.minimum(*(neg_counts + pos_counts)) >= min_rows)

    # Unsplit nodes use the last bin: no row is above it, so its left child is the whole node.
    has_split = gains.max(axis=1) > 0
    best = np.where(has_split, gains.argmax(axis=1), gains.shape[1] - 1)
    return has_split, best, means[:, np.arange(len(best)), best].T.ravel()


def find_best_splits(
    hist: np.ndarray,
    candidates: np.ndarray,
    binning: Binning,
    fraud_weight: float,
    min_rows: int,
) -> tuple[Level, np.ndarray]:
    """Return the splits that maximize weighted variance reduction, and each child's mean residual.

    The residual is ``4 * (label - score)``.
    """
    starts = np.cumsum([0, *binning.sizes[:-1]])
    right = hist.copy()
    columns = np.split(right, starts[1:], axis=2)
    total = columns[0].sum(axis=2, keepdims=True)
    for column in columns[len(binning.widths) :]:
        np.subtract(total, column.cumsum(axis=2), out=column)

    results = []
    batch_size = math.ceil(_MAX_BINS_COMPARED / right.shape[2])
    for offset in range(0, len(candidates), batch_size):
        nodes = np.s_[offset : offset + batch_size]
        child_stats = np.stack(
            [total[:, nodes] - right[:, nodes], right[:, nodes]], axis=1
        )
        results.append(
            _find_best_bins(child_stats, candidates[nodes], fraud_weight, min_rows)
        )
    has_split, best, means = map(np.concatenate, zip(*results))
    column = np.searchsorted(starts, best, "right") - 1
    level = zip(
        np.where(has_split, column, _NO_SPLIT).tolist(),
        (best - starts[column]).tolist(),
    )
    return list(level), means
