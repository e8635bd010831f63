"""Test that Python workers receive texts intact, in batches limited by byte size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import col

from ledgerhound.llm import supervised
from ledgerhound.llm.workers import BATCH_BYTES_SETTING, map_batches

MEGABYTE = 1024 * 1024


def test_scoring_limits_batch_bytes_for_long_texts(spark, monkeypatch):
    def report_batch_sizes(load, parameters, batches):
        for batch in batches:
            sizes = pa.array([float(batch.nbytes)] * len(batch))
            yield batch.select([0]).append_column("score", sizes)

    monkeypatch.setattr(supervised, "_score", report_batch_sizes)
    ids_df = spark.newSession().range(300, numPartitions=1)
    docs = ids_df.selectExpr("id AS doc_id", "rpad(string(id), 100000, 'x') AS text")
    scored_rows = supervised.with_scores(docs, col("doc_id"), None, {}).collect()
    assert (
        len(scored_rows) == 300 and max(row.score for row in scored_rows) < 5 * MEGABYTE
    )


def test_map_batches_preserves_session_limit_and_oversized_texts(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1000")
    texts_df = session.range(3, numPartitions=1).selectExpr(
        "rpad(string(id), 5000, 'x') AS text"
    )
    assert map_batches(texts_df, iter, texts_df.schema).collect() == texts_df.collect()
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"
