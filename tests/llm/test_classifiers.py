"""Tests for the toxicity and quality classifiers: held-out accuracy and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ledgerhound.llm import queries, tables
from ledgerhound.llm.quality_classifier import EmbeddingSettings, QualityModel
from ledgerhound.llm.supervised import SampleLimits, fit_on_sample
from ledgerhound.llm.toxicity import (
    FtrlSettings,
    ToxicityModel,
    load_scorer,
    train_ftrl,
)
from tests.building import column, table, collect_tuples
from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
MODELS = [
    pytest.param(ToxicityModel, FtrlSettings(), id="toxicity"),
    pytest.param(QualityModel, EmbeddingSettings(min_steps=100), id="quality"),
]


@pytest.mark.parametrize(
    ("query", "label", "folds", "remainder", "least_accuracy"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.95),
        (queries.quality_scores, "quality", 3, 1, 0.98),
    ],
)
def test_held_out_accuracy(
    spark, medium_data, query, label, folds, remainder, least_accuracy
):
    scores = query(spark, medium_data).toPandas()
    in_fold = [zlib.crc32(str(i).encode()) % folds == remainder for i in scores.doc_id]
    assert scores.held_out.tolist() == in_fold and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    assert (held_out.predicted == held_out[label]).mean() >= least_accuracy


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path, query):
    scores = query(spark, small_data)
    labels = pd.read_parquet(f"{small_data}/labels.parquet")
    is_held_out = labels.doc_id.isin(column(scores.where("held_out"), "doc_id"))
    labels.loc[is_held_out, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(query(spark, str(tmp_path))) == collect_tuples(scores)


def test_quality_model_generalizes_from_few_labels(spark, small_data, medium_data):
    scores = queries.quality_model(spark, small_data).score(
        tables.read_documents(spark, medium_data)
    )
    labeled = scores.join(tables.read_labels(spark, medium_data), "doc_id").toPandas()
    assert labeled[labeled.quality == 1].predicted.all()
    assert labeled[labeled.quality == 0].predicted.mean() < 0.1


def test_ftrl_learns_skip_gram_with_sparse_weights():
    def make_text(seed: int) -> str:
        """Build a synthetic text that is toxic only when its two trigger words are close."""
        gap = generate_text(-seed, 1 if seed % 2 else 6)
        return f"{generate_text(seed, 30)} you {gap} fool {generate_text(seed + 1_000, 30)}"

    fitted = train_ftrl(
        [make_text(i) for i in range(400)], np.arange(400) % 2, FtrlSettings()
    )
    assert len(fitted["weights"]) < 20
    predictions = load_scorer(fitted)([make_text(i) for i in range(400, 500)]) > 0
    assert predictions.tolist() == [bool(i % 2) for i in range(100)]


def test_sample_is_bounded_and_balanced(spark):
    docs = make_documents(spark, ["x" * 99] * 1_000)
    labels = docs.select("doc_id", (col("doc_id") < 10).cast("int").alias("rare"))

    def count_labels(texts, targets):
        return {"counts": np.bincount(targets)}

    row_limited = fit_on_sample(
        docs, labels, "rare", count_labels, SampleLimits(rows=60), seed=0
    )
    assert row_limited["counts"].tolist() == [30, 10]
    assert row_limited["prior_shift"] == pytest.approx(np.log(30 / 990))
    byte_limited = fit_on_sample(
        docs, labels, "rare", count_labels, SampleLimits(text_bytes=1_000), seed=0
    )
    assert byte_limited["counts"].tolist() == [5, 5]


@pytest.mark.parametrize(("model", "settings"), MODELS)
def test_handles_edge_case_rows_and_labels(spark, model, settings):
    docs = make_edge_case_documents(spark)
    labels = [(i, i % 2, i % 2) for i in range(12)] + [
        (None, 1, 1),
        (1, None, None),
        (2, 1, 1),
    ]
    scores = model.fit(
        docs, table(spark, labels, LABELS_SCHEMA), settings=settings
    ).score(docs)
    _, null_score, empty_score, *_, original_score, duplicate_score = actual = column(
        scores, "score", "doc_id"
    )
    assert len(actual) == docs.count() and all(0 <= score <= 1 for score in actual)
    assert null_score == empty_score and original_score == duplicate_score


@pytest.mark.parametrize(("model", "settings"), MODELS)
def test_handles_empty_input(spark, model, settings):
    fitted = model.fit(
        make_documents(spark, []), table(spark, [], LABELS_SCHEMA), settings=settings
    )
    assert fitted.score(make_documents(spark, [])).count() == 0
    assert column(fitted.score(make_documents(spark, ["anything", ""])), "score") == [
        0.5,
        0.5,
    ]


def test_keep_good_preserves_input_columns(spark):
    docs = make_edge_case_documents(spark)
    filtered = QualityModel.fit(docs, table(spark, [], LABELS_SCHEMA)).keep_good(docs)
    assert (
        collect_tuples(filtered, "doc_id") == collect_tuples(docs, "doc_id")
        and filtered.dtypes == docs.dtypes
    )
