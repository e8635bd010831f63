"""Shared text classifier utilities for training on a bounded sample and scoring a full corpus."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.llm.batches import split_batches
from ledgerhound.llm.expressions import text_or_empty
from ledgerhound.llm.workers import map_batches
from ledgerhound.sources.scratch import workspace

register_pickle_by_value(__name__)

Parameters = dict[str, np.ndarray]
Trainer = Callable[[list[str], np.ndarray], Parameters]
Scorer = Callable[[Sequence[str]], np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total text bytes in a training sample."""

    rows: int = 10_000
    text_bytes: int = 16 * 1024 * 1024


def fold(folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    train: Trainer,
    limits: SampleLimits,
    seed: int,
) -> Parameters:
    """Run ``train`` in a single task on a stratified sample of full texts with binary labels.

    Each class gets up to half of ``limits``, so the minority class is well represented. The result
    includes ``prior_shift``, which corrects the log odds for this rebalancing. The sample and its
    order are deterministic given the data and seed. Rows with a null id or a label other than 0 or
    1 are excluded, and a document with conflicting labels is treated as 1.
    """
    valid_labels = labels.filter(col(label_column).isin(0, 1)).select(
        "doc_id", col(label_column).alias("label")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text") + 1).alias("size")
    )
    sort_keys = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    max_class_bytes = limits.text_bytes // 2

    with workspace(docs.sparkSession) as store:
        labelled = store(
            doc_sizes.filter(col("size") <= max_class_bytes).join(doc_labels, "doc_id")
        )

        def sample_class(class_label: int) -> DataFrame:
            candidates = (
                labelled.filter(col("label") == class_label)
                .orderBy(*sort_keys)
                .limit(limits.rows // 2)
            )
            with_cumulative_size = candidates.withColumn(
                "filled", F.sum("size").over(Window.orderBy(*sort_keys))
            )
            return with_cumulative_size.filter(col("filled") <= max_class_bytes).select(
                "doc_id", "label"
            )

        sampled_labels = store(sample_class(0).union(sample_class(1)))
        sample = texts.join(broadcast(sampled_labels), "doc_id").repartition(1)
        sorted_sample = sample.sortWithinPartitions(*sort_keys, "text")
        fitted = map_batches(
            sorted_sample, partial(_train_on_batches, train), "parameters binary"
        )
        # Spark does not invoke the Python function on an empty partition.
        result_rows = fitted.collect()
        parameters = (
            pickle.loads(result_rows[0][0])
            if result_rows
            else train([], np.array([], int))
        )
        return parameters | {
            "prior_shift": np.array(
                _prior_log_odds(labelled) - _prior_log_odds(sampled_labels)
            )
        }


def with_scores(
    docs: DataFrame,
    passthrough: Column,
    load: Callable[[Parameters], Scorer],
    parameters: Parameters,
) -> DataFrame:
    """Score every text without a shuffle, returning ``passthrough``, ``score`` and ``predicted``.

    The parameters are broadcast. Their size depends on the number of hash buckets, not on the data.
    """
    texts = docs.select(passthrough, text_or_empty().alias("text"))
    broadcast_parameters = docs.sparkSession.sparkContext.broadcast(parameters)
    schema = StructType([texts.schema[0], StructField("score", DoubleType())])
    scored = map_batches(texts, partial(_score, load, broadcast_parameters), schema)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _prior_log_odds(labelled: DataFrame) -> float:
    counts = dict(labelled.groupBy("label").count().collect())
    return math.log(counts[1] / counts[0]) if len(counts) == 2 else 0.0


def _train_on_batches(
    train: Trainer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += batch["text"].to_pylist()
        labels += batch["label"].to_pylist()
    yield pa.record_batch(
        {"parameters": [pickle.dumps(train(texts, np.array(labels, int)))]}
    )


def _score(
    load: Callable[[Parameters], Scorer],
    parameters: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    predict_log_odds = load(parameters.value)
    for chunk in split_batches(batches):
        scores = sigmoid(
            predict_log_odds(chunk["text"].to_pylist())
            + parameters.value["prior_shift"]
        )
        yield chunk.select([0]).append_column("score", pa.array(scores, pa.float64()))
