"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from ledgerhound.sources.scratch import materialize
from tests.building import column, table
from tests.llm.corpus import make_documents, make_edge_case_documents

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def apply_stages(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def test_each_stage_removes_its_target_content(spark, medium_data):
    high_quality = spark.read.parquet(f"{medium_data}/labels.parquet").where(
        "quality = 1"
    )
    source_docs = spark.read.parquet(f"{medium_data}/documents.parquet").join(
        high_quality, "doc_id"
    )
    clean_docs = source_docs.where(
        "n_chars > 2000 AND text NOT RLIKE '[0-9]'"
    ).dropDuplicates(["lang"])
    first, second, third, *_ = column(clean_docs, "text")
    # The low-quality text and the email address are synthetic.
    texts = [
        first,
        second,
        f"{third} jo@example.org",
        first,
        f"{second} end",
        "the!! of!! " * 99,
    ]
    docs = table(
        spark,
        [(i, t, "en", None, len(t)) for i, t in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )

    *filtered, packed = apply_stages(spark, docs, medium_data)
    assert all(result.dtypes == docs.dtypes for result in filtered)
    ids_by_stage = [column(result, "doc_id") for result in filtered]
    assert ids_by_stage == [[0, 1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3], [1, 2, 3]]
    assert column(filtered[-1], "text", "doc_id") == [second, f"{third} [EMAIL]", first]
    assert filtered[-1].where("n_chars != length(text)").isEmpty()
    assert column(packed.where("piece = 0"), "doc_id") == [1, 2, 3]


def test_stages_handle_edge_case_rows_and_empty_input(spark, small_data):
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    docs = make_edge_case_documents(spark)
    for _, stage in filter_stages:
        result = stage(spark, docs, small_data)
        assert result.dtypes == docs.dtypes and result.collect()
    assert (
        packing_stage(spark, docs, small_data).where("piece = 0").count()
        == docs.count()
    )
    assert apply_stages(spark, make_documents(spark, []), small_data)[-1].count() == 0


def test_end_to_end_run_packs_most_documents(spark, small_data):
    pieces = corpus_pipeline.run(spark, small_data).toPandas()
    assert 120 < pieces.doc_id.nunique() < 180
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024
