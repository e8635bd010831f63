"""Toxicity scoring with sparse logistic regression, trained with FTRL-Proximal.

Features are words, stems, bigrams and skip-grams, hashed into a fixed-size table. They are binary,
so a slur has the same weight in a long text as in a short one. The optimizer follows McMahan et al.
(2013): learning rates are per coordinate, and L1 regularization keeps most weights at exactly zero.
Only the non-zero weights are stored and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.llm.batches import CodePoints
from ledgerhound.llm.supervised import (
    Parameters,
    SampleLimits,
    Scorer,
    fit_on_sample,
    sigmoid,
    with_scores,
)

register_pickle_by_value(__name__)

# Offsets from an n-gram's first word: unigrams, bigrams, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((), (1,), (2,), (3,))
# Stems are features too, so that inflected forms missing from the training data still match.
STEM_LENGTH = 5

# Alphanumeric lookup for the Basic Multilingual Plane. The last entry covers higher code points.
_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(0x10000)] + [True])


@dataclass(frozen=True)
class FtrlSettings:
    """Feature hash table size and optimizer hyperparameters."""

    bits: int = 22
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.1
    """L1 regularization strength, relative to the total loss of one epoch."""
    l2: float = 0.01
    passes: int = 10
    smoothing: float = 30.0
    """Pseudocount added to each feature, split according to the sample's class distribution."""
    min_value: float = 0.4
    """Features with an absolute log odds ratio below this threshold are dropped."""
    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=32 * 1024 * 1024)
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model: non-zero ``weights``, their ``indices``, the hash ``bits`` and the ``bias``."""

    parameters: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        settings: FtrlSettings = FtrlSettings(),
    ) -> ToxicityModel:
        """Train on a sample of the labelled documents, capped by ``settings.sample``.

        Null labels and ids are ignored. If no document is labelled, every score is 0.5.
        """
        train_fn = partial(train_ftrl, settings=settings)
        return cls(
            fit_on_sample(docs, labels, label, train_fn, settings.sample, settings.seed)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` for each input row.

        A score depends only on the full text, so duplicate rows get the same score. Null and
        empty texts are scored using only the bias.
        """
        return with_scores(docs, col("doc_id"), load_scorer, self.parameters)


def features(texts: Sequence[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel arrays of text and feature indices."""
    points = CodePoints.of([text.lower() for text in texts])
    in_word = _IS_WORD_CHAR.take(points.codes, mode="clip")
    words = points.words(in_word)
    ngrams = [
        *(words.grams(gaps) for gaps in NGRAM_OFFSETS),
        points.words(in_word, STEM_LENGTH),
    ]
    keys = np.sort(
        np.concatenate([ngram.owners << bits | ngram.buckets(bits) for ngram in ngrams])
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> bits, keys & ((1 << bits) - 1)


def _feature_log_odds_ratios(
    examples: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Compute each feature's absolute smoothed log odds ratio between the two classes.

    A text has thousands of uninformative features. Scaling by this ratio (Wang and Manning, 2012)
    lets the model learn the informative ones first, before it can overfit on the rest.
    """
    counts = np.zeros((2, 1 << settings.bits), np.float32)
    for indices, label in zip(examples, labels):
        counts[label, indices] += 1
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    counts /= settings.smoothing * class_priors[:, None].astype(np.float32)
    return np.abs(np.log1p(counts[1]) - np.log1p(counts[0]))


def train_ftrl(
    texts: list[str], labels: np.ndarray, settings: FtrlSettings
) -> Parameters:
    """Fit the weights with online updates. The bias is an extra coordinate with no L1 penalty."""
    examples = [features([text], settings.bits)[1].astype(np.int32) for text in texts]
    log_ratios = _feature_log_odds_ratios(examples, labels, settings)
    selected = np.flatnonzero(log_ratios >= settings.min_value)
    bias_idx = len(selected)
    values = np.append(log_ratios[selected], 1)
    for i, indices in enumerate(examples):
        informative = indices[log_ratios[indices] >= settings.min_value]
        examples[i] = np.append(selected.searchsorted(informative), bias_idx)
    # Per-coordinate state: the adjusted gradient sum and the L2 norm of past gradients.
    grad_sums, grad_norms = np.zeros((2, bias_idx + 1))

    def compute_weights(
        total: np.ndarray, norm: np.ndarray, epochs: float
    ) -> np.ndarray:
        shrunk = np.sign(total) * np.maximum(
            np.abs(total) - settings.l1 * max(epochs, 1), 0
        )
        shrunk[-1] = total[-1]
        return -shrunk / ((settings.beta + norm) / settings.alpha + settings.l2)

    rng = np.random.default_rng(settings.seed)
    for epoch in range(settings.passes):
        for step, example_idx in enumerate(rng.permutation(len(examples))):
            active = examples[example_idx]
            value, total, norm = values[active], grad_sums[active], grad_norms[active]
            weights = compute_weights(total, norm, epoch + step / len(examples))
            gradient = (sigmoid(weights @ value) - labels[example_idx]) * value
            grad_norms[active] = new_norm = np.sqrt(norm * norm + gradient * gradient)
            grad_sums[active] = (
                total + gradient - (new_norm - norm) / settings.alpha * weights
            )

    weights = compute_weights(grad_sums, grad_norms, settings.passes) * values
    nonzero = np.flatnonzero(weights[:bias_idx])
    return {
        "bits": np.array(settings.bits),
        "indices": selected[nonzero],
        "weights": weights[nonzero],
        "bias": np.array(weights[bias_idx]),
    }


def load_scorer(parameters: Parameters) -> Scorer:
    """Build a function that maps texts to log odds using the given model parameters."""
    bits = int(parameters["bits"])
    weights = np.zeros(1 << bits, np.float32)
    weights[parameters["indices"]] = parameters["weights"]

    def predict_log_odds(texts: Sequence[str]) -> np.ndarray:
        text_indices, feature_indices = features(texts, bits)
        return (
            np.bincount(text_indices, weights[feature_indices], len(texts))
            + parameters["bias"]
        )

    return predict_log_odds
