"""Write card CSV files and read them as a typed table or as raw lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ledgerhound.functions import csv_fields
from ledgerhound.functions.values import quote_identifier, replace_nan_with_null
from ledgerhound.operators.cards import first_rows
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import (
    exclusive_cumulative_sum,
    with_running_measures,
)
from ledgerhound.sources import folders
from ledgerhound.sources.scratch import materialize
from ledgerhound.sources.sinks import JobOutputDirectory, write_csv
from ledgerhound.sources.tables import CARD_CSV_LINES, CARD_CSV_NAMES, LABEL

logger = logging.getLogger(__name__)

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
# A line's position: its file, its block's offset, and an ID that is consecutive within the block.
_LINE_POSITION_COLUMNS = ("file_path", "_offset", "_arrival")


def _contains_csv(spark: SparkSession, path: str) -> bool:
    return any(
        name.endswith(_CSV_SUFFIXES)
        for name in [path, *folders.list_children(spark, path)]
    )


def _with_line_position(raw_lines: DataFrame) -> DataFrame:
    metadata = col("_metadata")
    position = (
        metadata["file_path"],
        metadata["file_block_start"],
        monotonically_increasing_id(),
    )
    return raw_lines.withColumns(dict(zip(_LINE_POSITION_COLUMNS, position)))


def _with_line_numbers(
    lines: DataFrame, output_col: str, by: Sequence[str], header_lines: int = 0
) -> DataFrame:
    """Number materialized lines from 1 in file order, skipping each file's header lines.

    Only per-block counts are shuffled. Line numbers are derived from each block's starting number.
    """
    block_id = xxhash64("file_path", "_offset").alias("_block")
    skip_count = when(col("_offset") == 0, header_lines).otherwise(0)
    blocks = lines.groupBy("file_path", "_offset").agg(
        (F.min("_arrival") + skip_count).alias("_first"),
        (count("*") - skip_count).alias("_lines"),
    )
    block_starts = with_running_measures(
        materialize(blocks),
        {"_before": exclusive_cumulative_sum("_lines")},
        by=by,
        order=_LINE_POSITION_COLUMNS[:2],
    )
    block_starts = materialize(block_starts.select(block_id, "_first", "_before"))
    return (
        lookup_join(lines.select("*", block_id), block_starts, ["_block"])
        .filter("_arrival >= _first")
        .withColumn(output_col, expr("_before + _arrival - _first + 1"))
    )


def _cast_to_card_schema(df: DataFrame) -> DataFrame:
    """Rename and cast columns to the card schema. Invalid numbers and labels become null."""
    csv_to_table_names = {csv_name: name for name, csv_name in CARD_CSV_NAMES.items()}

    def cast_column(source_name: str) -> Column:
        name = csv_to_table_names.get(source_name, source_name)
        value = col(quote_identifier(source_name)).try_cast(
            "bigint" if name == "row_id" else "double"
        )
        return (
            when(value.isin(0, 1), value.cast("int")) if name == LABEL else value
        ).alias(name)

    return replace_nan_with_null(df.select(*map(cast_column, df.columns)))


def write_card_csv(cards: DataFrame, path: str) -> None:
    """Write card payments using their CSV column names, keeping ``row_id`` if present."""
    write_csv(cards.withColumnsRenamed(CARD_CSV_NAMES), path)


def read_card_csv(spark: SparkSession, path: str, head: int = 0) -> DataFrame:
    """Read card CSV files with a common header into a card table, parsing them only once.

    All columns are parsed as numbers, and non-numeric fields become null. Lines with the wrong
    field count produce rows of nulls, and their count is logged as a warning. If there is no
    ``row_id`` column, rows are numbered from 1 in file order. A positive ``head`` limits the result
    to the first ``head`` rows. For files with differing headers, use `read_card_lines`.
    """
    line = col("value")
    raw_lines = spark.read.text(path)
    lines = _with_line_position(raw_lines.filter(line != ""))
    header = spark.read.csv(path, header=True, escape='"').columns
    if head:
        lines = lines.orderBy(*_LINE_POSITION_COLUMNS).limit(
            head + len(raw_lines.inputFiles())
        )

    schema = ", ".join(
        f"{quote_identifier(n)} {'bigint' if n == 'row_id' else 'double'}"
        for n in header
    )
    is_header = line.contains(header[0]) & (
        csv_fields.header_names(line) == lit(header)
    )
    parsed = materialize(
        lines.select(
            *_LINE_POSITION_COLUMNS,
            is_header.alias("is_header"),
            (csv_fields.field_count(line) == len(header)).alias("fits"),
            from_csv(line, schema, {"escape": '"'}).alias("fields"),
        )
    )
    file_checks = parsed.groupBy("file_path").agg(
        min_by("is_header", struct(*_LINE_POSITION_COLUMNS[1:])).alias("starts_right"),
        count_if(~col("fits")).alias("refused"),
    )
    invalid_header_file, malformed_count = file_checks.selectExpr(
        "min(file_path) FILTER (WHERE NOT starts_right)", "sum(refused)"
    ).first()
    if invalid_header_file:
        raise ValueError(
            f"{invalid_header_file} does not start with the header {','.join(header)}"
        )
    if malformed_count:
        logger.warning(
            "Refused %d lines of %s for their number of fields", malformed_count, path
        )

    numbered = _with_line_numbers(parsed, "row_id", by=[], header_lines=1)
    values = {name: when(col("fits"), col("fields")[name]) for name in header}
    row_id = col(
        "fields.row_id" if values.pop("row_id", None) is not None else "row_id"
    )
    limited = numbered.filter(col("row_id") <= head) if head else numbered
    return _cast_to_card_schema(
        limited.select(row_id, *(value.alias(name) for name, value in values.items()))
    )


def read_cards(spark: SparkSession, path: str, head: int = 0) -> DataFrame:
    """Read card payments from Parquet or CSV, preserving the source columns and their order.

    A positive ``head`` limits the result to the first ``head`` rows.
    """
    if head < 0:
        raise ValueError(f"head must not be negative, but is {head}")
    if _contains_csv(spark, path):
        return read_card_csv(spark, path, head)
    cards = _cast_to_card_schema(spark.read.parquet(path))
    return first_rows(cards, head) if head else cards


def read_card_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV files, or a Parquet table of their lines, as one row per line.

    For CSV input, ``file_id`` is a hash of ``file_path``, so it is stable across runs.
    """
    if not _contains_csv(spark, path):
        return CARD_CSV_LINES.read(spark, path)
    lines = _with_line_numbers(
        materialize(_with_line_position(spark.read.text(path))),
        "line_no",
        by=["file_path"],
    )
    return lines.selectExpr(
        "xxhash64(file_path) AS file_id", "line_no", "value AS line_text", "file_path"
    )


def record_file_paths(lines: DataFrame, output: JobOutputDirectory) -> None:
    """Append new file ID-to-path mappings to the ``files`` table if ``lines`` has file paths."""
    if "file_path" in lines.columns:
        output.add_new(
            "files", lines.select("file_id", "file_path").distinct(), ["file_id"]
        )
