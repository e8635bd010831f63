"""Distributed training of a small ReLU network with early stopping.

MLlib's multilayer perceptron supports neither ReLU nor early stopping, so this module uses
iterative parameter mixing (McDonald, Hall and Mann, 2010). Rows are randomly partitioned into
shards. In each epoch, every task runs minibatch Adam on its own shard from the same initial state,
and the results are averaged. Only parameters leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.models.bundles import Bundle
from ledgerhound.models.layers import (
    as_layers,
    as_matrix,
    loss_gradient,
    total_log_loss,
)
from ledgerhound.models.scaling import Scaler
from ledgerhound.models.sharding import ROWS_PER_SHARD, choose_shard_count
from ledgerhound.operators.balance import class_counts
from ledgerhound.operators.splits import DEFAULT_SEED, stratified_split
from ledgerhound.sources.scratch import cached
from ledgerhound.sources.tables import LABEL

register_pickle_by_value(__name__)

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-8
# Up to this many shards, parameters are summed on the driver to avoid a shuffle.
MAX_SHARDS_SUMMED_DIRECTLY = 16


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    hidden_units: tuple[int, ...] = (64, 32)
    max_passes: int = 30
    patience: int = 5
    held_back_share: float = 0.1
    min_improvement: float = 1e-4
    learning_rate: float = 1e-3
    batch_size: int = 32
    """Minibatch size per shard. The effective batch size is this times the number of shards."""
    rows_per_shard: int = ROWS_PER_SHARD
    l2_penalty: float = 1e-4


class FittedNetwork(NamedTuple):
    """The network with the lowest validation loss, and the validation loss of each epoch."""

    bundle: Bundle
    losses: list[float]


class _EpochPlan(NamedTuple):
    """Task inputs for one epoch. ``state`` stacks the parameters and Adam's two moments."""

    state: np.ndarray
    steps_taken: int
    sizes: tuple[int, ...]
    shards: int
    settings: NetworkSettings
    seed: int
    learns: bool = True


def _build_matrix_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as a matrix once, so later epochs skip the row-by-row conversion."""
    for batch in batches:
        matrix = as_matrix(batch.column(0), width).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"block": [matrix.tobytes()]})


def _train_shard(
    plan: _EpochPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Evaluate the incoming network on validation rows, train on the rest, and yield the sums."""
    state = plan.state.astype(np.float32)
    parameters, momentum, variance = state
    initial_layers = as_layers(plan.state[0], plan.sizes)
    layers = as_layers(parameters, plan.sizes)
    rng = np.random.default_rng([plan.seed, plan.steps_taken])
    step = plan.steps_taken
    loss_sum = 0.0
    val_count = 0
    train_count = 0

    for block in (block for batch in batches for block in batch.column(0)):
        matrix = np.frombuffer(block.as_buffer(), np.float32).reshape(
            -1, plan.sizes[0] + 2
        )
        is_validation = matrix[:, 0] == 1
        val_rows = matrix[is_validation]
        train_rows = rng.permutation(matrix[~is_validation])
        loss_sum += total_log_loss(initial_layers, val_rows[:, 2:], val_rows[:, 1])
        val_count = val_count + len(val_rows)
        train_count = train_count + len(train_rows)
        for start in range(
            0, len(train_rows) if plan.learns else 0, plan.settings.batch_size
        ):
            minibatch = train_rows[start : start + plan.settings.batch_size]
            gradient = loss_gradient(layers, minibatch[:, 2:], minibatch[:, 1])
            gradient += plan.settings.l2_penalty / len(minibatch) * parameters
            step += 1
            momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
            variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - variance)
            bias_correction = math.sqrt(1 - _VARIANCE_DECAY**step) / (
                1 - _MOMENTUM_DECAY**step
            )
            step_size = plan.settings.learning_rate * bias_correction
            parameters -= step_size * momentum / (np.sqrt(variance) + _EPSILON)

    sums = np.concatenate(
        [[loss_sum, val_count, train_count], train_count * state.ravel().astype(float)]
    )
    yield pa.RecordBatch.from_pydict({"slot": np.arange(len(sums)), "value": sums})


def _run_epoch(blocks_df: DataFrame, plan: _EpochPlan) -> tuple[float, np.ndarray]:
    """Run one epoch; return the validation loss before it and the averaged state after it."""
    sums_df = blocks_df.mapInArrow(
        partial(_train_shard, plan), "slot bigint, value double"
    )
    if plan.shards > MAX_SHARDS_SUMMED_DIRECTLY:
        sums_df = sums_df.groupBy("slot").agg(F.sum("value").alias("value"))
    indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    sums = np.bincount(indices, weights=values)
    loss_sum, val_count, train_count = sums[:3]
    return float(loss_sum / val_count), sums[3:].reshape(plan.state.shape) / train_count


def _initialize_state(layer_sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return Glorot uniform parameters (Glorot and Bengio, 2010) and zeroed Adam moments."""
    shapes = list(pairwise(layer_sizes))
    limits = np.repeat(
        [math.sqrt(6 / (fan_in + fan_out)) for fan_in, fan_out in shapes],
        [(fan_in + 1) * fan_out for fan_in, fan_out in shapes],
    )
    state = np.zeros((3, len(limits)))
    state[0] = np.random.default_rng(seed).uniform(-limits, limits)
    return state


def _prepare_training_blocks(
    train: DataFrame, scaler: Scaler, num_shards: int, key: str, seed: int
) -> DataFrame:
    """Shuffle rows into matrix blocks whose columns are a validation flag, label and features."""
    features_sql = ", ".join(f"coalesce({expr}, 0D)" for expr in scaler.expressions())
    shuffle_key = xxhash64(key, lit(seed))
    return (
        train.repartition(num_shards, shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .selectExpr(
            f"array(double(split != 'train'), double({LABEL}), {features_sql}) AS row"
        )
        .mapInArrow(
            partial(_build_matrix_blocks, len(scaler.features) + 2), "block binary"
        )
    )


def _train(
    blocks_df: DataFrame, plan: _EpochPlan, steps_per_epoch: int
) -> tuple[np.ndarray, list[float]]:
    """Train until the epoch limit or early stopping; return the best parameters and loss history.

    Each epoch is evaluated in the scan that trains the next one, which halves the number of scans.
    An evaluation-only scan runs only when its result could end training.
    """
    settings = plan.settings
    best_parameters = plan.state[0]
    losses = []
    stale_epochs = 0
    state = None
    while len(losses) < settings.max_passes and stale_epochs < settings.patience:
        if state is None:
            _, state = _run_epoch(blocks_df, plan)
        plan = plan._replace(
            state=state, steps_taken=plan.steps_taken + steps_per_epoch
        )
        will_continue = (
            len(losses) + 1 < settings.max_passes
            and stale_epochs + 1 < settings.patience
        )
        loss, next_state = _run_epoch(blocks_df, plan._replace(learns=will_continue))
        state = next_state if will_continue else None
        best_loss = min(losses, default=math.inf)
        stale_epochs = (
            0 if loss < best_loss - settings.min_improvement else stale_epochs + 1
        )
        if loss < best_loss:
            best_parameters = plan.state[0]
        losses.append(loss)
    return best_parameters, losses


def fit_network(
    train: DataFrame,
    features: Sequence[str],
    settings: NetworkSettings = NetworkSettings(),
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> FittedNetwork:
    """Fit a network on standardized features, without class weights.

    Missing values are mean-imputed for training. A stratified validation set, sampled by the
    unique ``key``, is held out for early stopping.
    """
    counts = class_counts(train).require_both()
    scaler = Scaler.fit(train.filter(col(LABEL).isNotNull()), features)
    num_shards = choose_shard_count(counts.total, settings.rows_per_shard)
    train_rows_per_shard = math.ceil(
        counts.total * (1 - settings.held_back_share) / num_shards
    )
    layer_sizes = (len(features), *settings.hidden_units, 1)
    plan = _EpochPlan(
        _initialize_state(layer_sizes, seed), 0, layer_sizes, num_shards, settings, seed
    )

    split_df = stratified_split(train, settings.held_back_share, 0, key, seed)
    with cached(
        _prepare_training_blocks(split_df, scaler, num_shards, key, seed)
    ) as blocks_df:
        parameters, losses = _train(
            blocks_df, plan, math.ceil(train_rows_per_shard / settings.batch_size)
        )
    return FittedNetwork(
        Bundle("mlp", scaler, as_layers(parameters, layer_sizes)), losses
    )
