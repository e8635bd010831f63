"""The arithmetic of a small dense network, as run inside a task on one batch of rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerhound.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Weights with one row per unit, and one bias per unit.
Layer = tuple[np.ndarray, np.ndarray]


def as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """A column of equally long arrays as a matrix, with NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_layers(parameters: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """View a flat parameter vector as the layers of a network with the given sizes."""
    layers, start = [], 0
    for inputs, units in pairwise(sizes):
        end = start + inputs * units
        layers.append(
            (
                parameters[start:end].reshape(units, inputs),
                parameters[end : end + units],
            )
        )
        start = end + units
    return layers


def _forward_pass(layers: Sequence[Layer], inputs: np.ndarray) -> list[np.ndarray]:
    outputs = [inputs]
    for weights, biases in layers[:-1]:
        outputs.append(np.maximum(outputs[-1] @ weights.T + biases, 0))
    weights, biases = layers[-1]
    return [*outputs, outputs[-1] @ weights.T + biases]


def predict_log_odds(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """The log odds of each row, equal to the last bit for equal rows.

    A BLAS product may round a row differently depending on its place in the batch, which would
    turn tied scores into distinct ones.
    """
    values = inputs
    for depth, (weights, biases) in enumerate(layers):
        activated = np.maximum(values, 0) if depth else values
        values = np.einsum("ri,ui->ru", activated, weights) + biases
    return values[:, 0]


def total_log_loss(
    layers: Sequence[Layer], inputs: np.ndarray, labels: np.ndarray
) -> float:
    """The log loss summed over the rows."""
    log_odds = _forward_pass(layers, inputs)[-1][:, 0]
    return float(np.sum(np.logaddexp(0, log_odds) - labels * log_odds))


def loss_gradient(
    layers: Sequence[Layer], inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """The gradient of the mean log loss, laid out like the flat parameter vector."""
    *layer_inputs, log_odds = _forward_pass(layers, inputs)
    error = (0.5 + 0.5 * np.tanh(log_odds / 2) - labels[:, None]) / len(labels)
    parts = []
    for (weights, _), below in zip(reversed(layers), reversed(layer_inputs)):
        parts += [error.sum(axis=0), (error.T @ below).ravel()]
        if below is not inputs:
            error = (error @ weights) * (below > 0)
    return np.concatenate(parts[::-1])
