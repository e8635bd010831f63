"""Queries on delivered card CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerhound.jobs.card_load import LINE_KEY, run_card_load
from ledgerhound.jobs.card_scoring import run_delivery_scoring
from ledgerhound.models.bundles import map_bundle_groups
from ledgerhound.operators import csv_lines
from ledgerhound.plans.fragments import BUNDLE_ROWS, bundle_score_sql
from ledgerhound.sources.scratch import scratch_path
from ledgerhound.sources.tables import (
    CARD_CSV_LINES,
    CARD_CSV_NAMES,
    CARD_VALUE_COLUMNS,
    MODEL_BUNDLES,
)

_PARSED = r"""
split AS (
  SELECT DISTINCT file_id, line_no, list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
  FROM card_csv_lines WHERE line_text != ''),
headers AS (SELECT file_id, fields AS header FROM split WHERE line_no = 1),
parsed AS (
  SELECT file_id, line_no, header,
         list_transform(fields, lambda f: if(trim(f, ' ') IN ('', 'NA', 'NaN'), NULL, trim(f, ' ')))
           AS texts,
         list_transform(texts, lambda t: if(
           regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(t AS DOUBLE)), TRY_CAST(t AS DOUBLE), NULL)) AS numbers
  FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 1)"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file from its header and all data lines."""
    return csv_lines.infer_column_types(CARD_CSV_LINES.load(spark, data_dir))


CSV_SCHEMA_INFERENCE_SQL = rf"""
WITH {_PARSED}
SELECT c.file_id, col_no::INT AS col_no, col_name,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN count(line_no)
                 = count(TRY_CAST(regexp_extract(texts[col_no], '^[+-]?\d+$') AS BIGINT))
              THEN 'bigint'
            WHEN count(texts[col_no]) = count(numbers[col_no]) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS n_lines, count(line_no) - count(texts[col_no]) AS n_missing
FROM (SELECT *, unnest(header) AS col_name, generate_subscripts(header, 1) AS col_no FROM headers) c
LEFT JOIN parsed ON parsed.file_id = c.file_id AND len(texts) = len(c.header)
GROUP BY ALL
"""


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each stored model's features are missing from each delivered file."""
    lines = CARD_CSV_LINES.load(spark, data_dir)
    required_features = MODEL_BUNDLES.load(spark, data_dir).select(
        "bundle_name", "features"
    )
    results = map_bundle_groups(
        required_features, lambda group: csv_lines.check_columns(lines, dict(group))
    )
    return results.withColumnRenamed("name", "bundle_name")


REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH {_PARSED}
SELECT file_id, bundle_name, len(absent) = 0 AS ok, len(absent)::INT AS n_missing,
       coalesce(array_to_string(absent, ','), '') AS missing
FROM (SELECT *, list_filter(features, lambda f: NOT list_contains(coalesce(header, []), f))
                  AS absent
      FROM (SELECT *, unnest((SELECT list(b) FROM model_bundles b), max_depth := 2)
            FROM (SELECT DISTINCT file_id FROM card_csv_lines) LEFT JOIN headers USING (file_id)))
"""


def card_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the card load job and return each line's ``status``, with values for loaded lines."""
    result = run_card_load(
        spark, CARD_CSV_LINES.path(data_dir), scratch_path(spark, "card-load")
    )
    loaded = result.loaded.select(
        *LINE_KEY, lit("loaded").alias("status"), *CARD_VALUE_COLUMNS
    )
    quarantined = result.quarantine.select(*LINE_KEY, col("reason").alias("status"))
    return loaded.unionByName(quarantined, allowMissingColumns=True)


_LOADED_VALUES = ", ".join(
    f"if(status = 'loaded', numbers[places[{position}]], NULL) AS {name}"
    for position, name in enumerate(CARD_CSV_NAMES, start=1)
)
CARD_CSV_LOAD_JOB_SQL = f"""
WITH {_PARSED}
SELECT * REPLACE (is_fraud::INT AS is_fraud)
FROM (
  SELECT file_id, line_no,
         CASE WHEN list_count(places) < len(places) THEN 'missing_columns'
              WHEN len(texts) != len(header) THEN 'field_count'
              WHEN list_filter(places, lambda p: texts[p] IS NOT NULL AND numbers[p] IS NULL) != []
                THEN 'bad_number'
              WHEN numbers[places[-1]] NOT IN (0, 1) THEN 'bad_label'
              ELSE 'loaded' END AS status,
         {_LOADED_VALUES}
  FROM (SELECT *, list_transform({list(CARD_CSV_NAMES.values())},
                                 lambda name: list_position(header, name)) AS places FROM parsed))
"""


def csv_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivered line with the stored 'best_model' and return the written output."""
    return run_delivery_scoring(
        spark,
        MODEL_BUNDLES.path(data_dir),
        CARD_CSV_LINES.path(data_dir),
        scratch_path(spark, "delivery-scoring"),
        bundle_name="best_model",
    )


CSV_SCORING_JOB_SQL = f"""
WITH {_PARSED}
SELECT file_id, line_no,
       CASE WHEN list_count(places) < len(places) THEN 'missing_columns'
            WHEN len(texts) != len(header) OR list_count(inputs) < len(inputs) THEN 'bad_line'
            ELSE 'scored' END AS status,
       if(status = 'scored', {bundle_score_sql("inputs")}, NULL) AS score,
       (score >= coalesce(threshold, 0.5))::INT AS pred
FROM (SELECT *, list_transform(features, lambda name: list_position(header, name)) AS places,
             list_transform(places, lambda p: numbers[p]) AS inputs
      FROM (SELECT *, 'best_model' AS bundle_name FROM parsed)
      JOIN {BUNDLE_ROWS} USING (bundle_name))
"""
