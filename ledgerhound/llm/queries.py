"""Corpus operators as named queries over a data directory, with equivalent SQL where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from ledgerhound.llm import (
    exact_dedup,
    near_dedup,
    packing,
    quality_rules,
    sanitization,
    segmentation,
    sharding,
    tables,
    warc,
)
from ledgerhound.llm.expressions import text_or_empty
from ledgerhound.llm.identifiers import DETECTORS
from ledgerhound.llm.quality_classifier import QualityModel
from ledgerhound.llm.supervised import fold
from ledgerhound.llm.tokenizing import tokenize_and_split
from ledgerhound.llm.toxicity import ToxicityModel
from ledgerhound.sources.scratch import scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_LOWER_TEXT_SQL = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_rules(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
           AS lines
    FROM documents
), windows AS (
    SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, phrase) AS found
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS i,
               unnest([words[j:j + 2] FOR j IN range(1, len(words) - 1)]) AS phrase
        FROM parts
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM windows WHERE found > 1)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
       AND word_chars / n_words BETWEEN 2.5 AND 12
       AND n_symbols / n_words <= 0.1
       AND len([w FOR w IN words IF lower(w) IN {quality_rules.STOP_WORDS}
                AND (w = upper(w) OR w[2:] = lower(w[2:]))]) / n_words >= 0.02
       AND n_dup_lines / len(lines) <= 0.5
       AND len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')]) / len(lines) <= 0.9
       AND len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) / len(lines) <= 0.3
       AS kept
FROM parts LEFT JOIN repeats USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out one fifth of the labels from training."""
    docs = tables.read_documents(spark, data_dir)
    is_holdout = fold(5) == 0
    model = ToxicityModel.fit(
        docs, tables.read_labels(spark, data_dir).filter(~is_holdout)
    )
    return model.score(docs).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingles have a Jaccard similarity of at least 0.8."""
    similarity = near_dedup.SimilaritySettings(shingle_words=2, threshold=0.8)
    return near_dedup.find_near_duplicates(
        tables.read_documents(spark, data_dir), similarity
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id,
           if(len(w) < 2, w, list_distinct([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]))
           AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w
          FROM documents)
), entries AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS found FROM sets
    UNION SELECT doc_id, other FROM reached JOIN links ON found = one
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(found) AS component_id,
       doc_id = min(found) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata."""
    path = scratch_path(spark, "archive")
    warc.write_warc(tables.read_pages(spark, data_dir), path)
    return warc.read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id
    FROM pages
)
"""


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts and return per-record metadata."""
    written = sharding.write_shards(
        tables.read_documents(spark, data_dir), scratch_path(spark, "shards"), shards=16
    )
    return written.select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document and verify each by decoding it."""
    return segmentation.sample_segmentations(tables.read_documents(spark, data_dir))


def _is_quality_holdout() -> Column:
    return fold(3) == 1


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on two thirds of the labels in ``data_dir``."""
    train_labels = tables.read_labels(spark, data_dir).filter(~_is_quality_holdout())
    return QualityModel.fit(tables.read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with `quality_model` and flag those held out from training."""
    scores = quality_model(spark, data_dir).score(
        tables.read_documents(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifiers, the terms that disclose them and sanitized text."""
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = tables.read_documents(spark, data_dir).select("doc_id", "text")
    return sanitization.sanitize(docs).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitized_text"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    pieces = tokenize_and_split(
        tables.read_documents(spark, data_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    duplicates = exact_dedup.find_exact_duplicates(
        tables.read_documents(spark, data_dir)
    )
    return duplicates.withColumnRenamed("digest", "text_sha256")


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT_SQL} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""
