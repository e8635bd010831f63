"""Quality scoring with fastText-style supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities. Case
and punctuation are preserved because they are strong quality signals. Both layers are trained with
stochastic gradient descent (SGD).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.llm.batches import (
    ODD_MULTIPLIER,
    CodePoints,
    HashedTokens,
    is_whitespace,
    mix64,
)
from ledgerhound.llm.expressions import row_as_struct
from ledgerhound.llm.supervised import (
    Parameters,
    SampleLimits,
    Scorer,
    fit_on_sample,
    with_scores,
)

register_pickle_by_value(__name__)

CHAR_NGRAM_SIZES = range(3, 6)
# Number of end tokens added to each text. They shrink scores of very short texts towards the prior.
END_TOKENS = 5
# Number of repeat tokens added when a word equals the previous word. Repetition is the same signal
# regardless of the word, which the word's own n-grams cannot capture.
REPEAT_TOKENS = 4

_END_HASH = np.uint64(0)
_REPEAT_HASH = np.uint64(1 << 63)
# The learning rate is damped for texts with fewer than about this many distinct features.
_FEW_FEATURES = 100


@dataclass(frozen=True)
class EmbeddingSettings:
    """Embedding table size and SGD hyperparameters."""

    bits: int = 19
    dimensions: int = 8
    embedding_rate: float = 600.0
    """Large because mean pooling gives each embedding only a tiny fraction of the gradient."""
    output_rate: float = 0.01
    passes: int = 2
    min_steps: int = 3_000
    """Minimum number of SGD steps. Small samples train for extra epochs to reach it."""
    sample: SampleLimits = SampleLimits()
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, stored as ``margins``: the output layer's log odds per hash bucket."""

    parameters: Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        settings: EmbeddingSettings = EmbeddingSettings(),
    ) -> QualityModel:
        """Train on a sample of the labelled documents, limited by ``settings.sample``.

        Null labels and ids are ignored. If there are no labelled documents, every score is 0.5.
        """
        train_fn = partial(train_embeddings, settings=settings)
        return cls(
            fit_on_sample(
                docs, labels, label_col, train_fn, settings.sample, settings.seed
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` for each input row.

        A score depends only on the full text, so duplicate rows get the same score. Null and
        empty texts are scored on the end token alone.
        """
        return with_scores(docs, col("doc_id"), load_scorer, self.parameters)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all their columns unchanged."""
        payload = row_as_struct(docs).alias("row")
        scored = with_scores(docs, payload, load_scorer, self.parameters)
        return scored.filter(col("score") >= threshold).select("row.*")


def features(texts: Sequence[str]) -> Iterator[HashedTokens]:
    """Yield all hashed feature occurrences in the texts, one feature type at a time."""
    code_points = CodePoints.of(texts)
    text_indices = np.arange(len(texts))
    yield HashedTokens(
        np.full(END_TOKENS * len(texts), _END_HASH), text_indices.repeat(END_TOKENS)
    )

    in_word = ~is_whitespace(code_points.codes)
    words = code_points.words(in_word)
    yield words
    yield words.grams([1])
    is_repeat = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    repeat_text_indices = words.owners[1:][is_repeat].repeat(REPEAT_TOKENS)
    yield HashedTokens(
        np.full(len(repeat_text_indices), _REPEAT_HASH), repeat_text_indices
    )

    # A character n-gram never spans words, but may include the space on either side of its word.
    char_hashes = mix64(np.where(in_word, code_points.codes, 32).astype(np.uint64))
    char_text_indices = text_indices.repeat(np.diff(code_points.offsets))
    hashes = char_hashes
    is_valid = np.ones(len(char_hashes), bool)
    for size in range(2, CHAR_NGRAM_SIZES.stop):
        hashes = hashes[:-1] * ODD_MULTIPLIER + char_hashes[size - 1 :]
        is_valid = is_valid[:-1] & (size == 2 or in_word[size - 2 : -1])
        if size in CHAR_NGRAM_SIZES:
            yield HashedTokens(
                hashes[is_valid], char_text_indices[: len(is_valid)][is_valid]
            )


def train_embeddings(
    texts: list[str], labels: np.ndarray, settings: EmbeddingSettings
) -> Parameters:
    """Minimize the softmax loss with per-example SGD, decaying the learning rates linearly to 0."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bits, settings.dimensions), np.float32)
    output_weights = np.linalg.qr(rng.normal(size=(settings.dimensions, 2)))[
        0
    ].T / np.sqrt(2)
    n_steps = max(settings.passes * len(texts), settings.min_steps) if texts else 0
    epoch_indices = []
    for step in range(n_steps):
        epoch_indices = epoch_indices or rng.permutation(len(texts)).tolist()
        index = epoch_indices.pop()
        buckets = np.concatenate(
            [tokens.buckets(settings.bits) for tokens in features([texts[index]])]
        )
        active_buckets, counts = np.unique(buckets, return_counts=True)
        frequencies = (counts / len(buckets)).astype(np.float32)

        vectors = embeddings.take(active_buckets, axis=0)
        hidden = frequencies @ vectors
        logits = output_weights @ hidden
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[index]] -= 1

        decay = 1 - step / n_steps
        lr = (
            decay
            * settings.embedding_rate
            / (1 + _FEW_FEATURES * frequencies @ frequencies)
        )
        embeddings[active_buckets] = vectors - np.outer(
            frequencies, (lr * error @ output_weights).astype(np.float32)
        )
        output_weights -= (
            decay
            * settings.output_rate
            / (1 + hidden @ hidden)
            * np.outer(error, hidden)
        )

    # Mean pooling and the output layer are linear, so they commute, and with two classes only the
    # logit difference matters. Projecting the table here leaves one value per bucket to distribute.
    return {
        "margins": embeddings
        @ (output_weights[1] - output_weights[0]).astype(np.float32)
    }


def load_scorer(parameters: Parameters) -> Scorer:
    """Build a function that maps texts to log odds using the fitted parameters."""
    margins = parameters["margins"]
    bits = len(margins).bit_length() - 1

    def predict_log_odds(texts: Sequence[str]) -> np.ndarray:
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for tokens in features(texts):
            totals += np.bincount(
                tokens.owners, margins[tokens.buckets(bits)], len(texts)
            )
            counts += np.diff(np.searchsorted(tokens.owners, np.arange(len(texts) + 1)))
        return totals / counts

    return predict_log_odds
