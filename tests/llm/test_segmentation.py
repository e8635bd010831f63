"""Test SentencePiece segmentation sampling against full enumeration and the library's decoder."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerhound.llm.lattice import Vocabulary
from ledgerhound.llm.segmentation import DEFAULT_MODEL, decode, sample_segmentations
from tests.building import column, table, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as model_file:
        return Vocabulary(model_file.read())


def compute_segmentation_probabilities(
    vocabulary: Vocabulary, text: str, alpha: float
) -> dict[tuple, float]:
    def segment(suffix: str) -> list[tuple]:
        piece_ids = [
            vocabulary.processor.piece_to_id(suffix[: i + 1])
            for i in range(len(suffix))
        ]
        paths = [
            (p, *tail)
            for i, p in enumerate(piece_ids)
            if p
            for tail in segment(suffix[i + 1 :])
        ]
        return paths if suffix else [()]

    segmentations = segment(vocabulary.processor.normalize(text))
    weights = np.exp(
        [alpha * vocabulary.weights[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def test_large_sample_count_enumerates_all_segmentations(spark, vocabulary):
    expected = compute_segmentation_probabilities(vocabulary, "the cat", 0.5)
    actual = sample_segmentations(
        make_documents(spark, ["the cat"]), samples=500
    ).collect()
    assert len(actual) == len(expected) > 30
    assert {tuple(r.ids): math.exp(r.log_probability) for r in actual} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in actual} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, vocabulary):
    probabilities = compute_segmentation_probabilities(vocabulary, "in a", 0.2)
    num_trials = 8_000
    samples = sample_segmentations(
        make_documents(spark, ["in a"] * num_trials), alpha=0.2
    ).collect()
    frequencies = Counter()
    estimates = defaultdict(float)
    for row in samples:
        frequencies[row.sample, tuple(row.ids)] += 1 / num_trials
        estimates[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / num_trials
        )
    for ids, p in probabilities.items():
        other_probs = [q for other_ids, q in probabilities.items() if other_ids != ids]
        p_second = sum(q * p / (1 - q) for q in other_probs)
        p_third = sum(
            q * r / (1 - q) * p / (1 - q - r)
            for i, q in enumerate(other_probs)
            for r in other_probs[:i] + other_probs[i + 1 :]
        )
        assert [frequencies[k, ids] for k in range(3)] == pytest.approx(
            [p, p_second, p_third], abs=0.02
        )
        assert estimates[ids] == pytest.approx(p, abs=0.02)


def test_sampling_is_deterministic_per_row_key_regardless_of_batching(spark):
    docs = make_documents(spark, [generate_text(0, 60)] * 6 + [generate_text(1, 500)])
    baseline = collect_tuples(sample_segmentations(docs))
    assert (
        collect_tuples(sample_segmentations(docs.filter("doc_id > 3").repartition(3)))
        == baseline[12:]
    )
    assert len({tuple(row[2]) for row in baseline}) == len(baseline) == 21
    assert collect_tuples(sample_segmentations(docs, seed=1)) != baseline


def test_edge_case_rows_decode_to_original_text(spark, vocabulary):
    texts = dict(make_edge_case_rows())
    decoded_rows = decode(
        sample_segmentations(make_edge_case_documents(spark))
    ).collect()
    for row in decoded_rows:
        assert row.round_trip
        assert (
            row.text
            == vocabulary.processor.decode(row.ids or [1])
            == (texts[row.doc_id] or "")
        )
    # Null and empty texts have one segmentation, the blank text has two, and the last row is duplicated.
    expected = {**dict.fromkeys(texts, 3), 0: 1, 1: 1, 2: 2, 9: 6}
    assert Counter(row.doc_id for row in decoded_rows) == expected
    assert sample_segmentations(make_documents(spark, [])).count() == 0


def test_round_trip_is_false_when_normalization_changes_text(spark):
    assert not any(
        column(sample_segmentations(make_documents(spark, ["a▁b"])), "round_trip")
    )


def test_decode_matches_sentencepiece(spark, vocabulary):
    encoded = [
        [1, *vocabulary.processor.encode(text), 2] for text in EDGE_CASE_TEXTS[1:]
    ]
    encoded_df = table(
        spark, list(enumerate([None, *encoded])), "n int, ids array<int>"
    )
    decoded_df = decode(encoded_df.withColumn("text", lit(0)))
    assert column(decoded_df, "text", "n") == list(EDGE_CASE_TEXTS)
