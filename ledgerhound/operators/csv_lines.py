"""Operators on raw CSV files, represented as rows of ``file_id``, ``line_no`` and ``line_text``.

Each file is parsed using its own header (line 1). Lines are partitioned independently of their
file, so one very large file does not create a straggler task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from ledgerhound.functions import csv_fields
from ledgerhound.functions.values import literal
from ledgerhound.operators.joins import lookup_join
from ledgerhound.sources.scratch import materialize

MISSING_COLUMNS = "missing_columns"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"


def _extract_data_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated, non-empty lines, excluding headers."""
    is_data_line = (col("line_no") > 1) & (col("line_text") != "")
    return (
        lines.filter(is_data_line).select("file_id", "line_no", "line_text").distinct()
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    headers_df = lines.filter((col("line_no") == 1) & (col("line_text") != ""))
    deduped_df = headers_df.dropDuplicates(["file_id"])
    return deduped_df.select(
        "file_id", csv_fields.header_names(col("line_text")).alias("names")
    )


def _find_missing_columns(required: Column) -> Column:
    """Return required columns missing from the header, in order, or all if there is no header."""
    header_names = coalesce("names", array())
    return F.filter(required, lambda name: ~array_contains(header_names, name))


def check_columns(lines: DataFrame, required: Mapping[str, Sequence[str]]) -> DataFrame:
    """Report the missing columns for each file and each named list of required columns."""
    required_lists = literal(
        [
            {"name": name, "required": list(columns)}
            for name, columns in required.items()
        ],
        "array<struct<name string, required array<string>>>",
    )
    files_df = (
        lines.select("file_id")
        .distinct()
        .join(_parse_headers(lines), "file_id", "left")
    )
    checks_df = files_df.select("file_id", "names", inline(required_lists))
    return checks_df.withColumn(
        "absent", _find_missing_columns(col("required"))
    ).select(
        "file_id",
        "name",
        (size("absent") == 0).alias("ok"),
        size("absent").alias("n_missing"),
        array_join("absent", ",").alias("missing"),
    )


def read_numbers(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse numeric columns, given as ``{output name: header name}``, from every data line.

    ``problem`` is the first of `MISSING_COLUMNS`, `FIELD_COUNT` and `BAD_NUMBER` that applies to
    the line, or null. Missing values are valid and are parsed as null.
    """
    required_names = literal(list(columns.values()), "array<string>")
    layouts_df = (
        _parse_headers(lines)
        .filter(size(_find_missing_columns(required_names)) == 0)
        .select(
            "file_id",
            size("names").alias("width"),
            transform(required_names, lambda name: array_position("names", name) - 1)
            .cast("array<int>")
            .alias("places"),
        )
    )
    parsed_df = (
        lookup_join(
            _extract_data_lines(lines), materialize(layouts_df), ["file_id"], "left"
        )
        .withColumn("fields", csv_fields.parse_numeric_fields(col("line_text")))
        .withColumn("numbers", transform("places", lambda index: get("fields", index)))
    )
    error_code = (
        when(col("width").isNull(), MISSING_COLUMNS)
        .when(size("fields") != col("width"), FIELD_COUNT)
        .when(array_contains("numbers", float("nan")), BAD_NUMBER)
    )
    return parsed_df.select(
        "file_id",
        "line_no",
        "line_text",
        error_code.alias("problem"),
        *(col("numbers")[index].alias(name) for index, name in enumerate(columns)),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all lines whose field count matches the header.

    The type is 'bigint' if all fields are integers, 'double' if all non-missing fields are
    numeric, and 'string' otherwise or if no lines match. Fields are aggregated by file, field
    count and column before joining the headers, which avoids shuffling lines by file.
    """
    keys = ["file_id", "width", "pos"]
    # A nullable join key or an inner explode would make Spark add a filter that reparses each line.
    type_stats_df = (
        _extract_data_lines(lines)
        .select(
            "file_id", csv_fields.infer_field_types(col("line_text")).alias("kinds")
        )
        .withColumn("width", coalesce(size("kinds"), lit(0)))
        .select("file_id", "width", posexplode_outer("kinds").alias("pos", "kind"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_lines"),
            count_if(col("kind") == csv_fields.MISSING).alias("n_missing"),
            bool_and(col("kind") == csv_fields.WHOLE).alias("all_whole"),
            bool_and(col("kind") != csv_fields.TEXT).alias("no_text"),
        )
    )
    columns_df = _parse_headers(lines).select(
        "file_id",
        size("names").alias("width"),
        posexplode("names").alias("pos", "col_name"),
    )
    inferred_type = when(col("all_whole"), "bigint").when(col("no_text"), "double")
    return columns_df.join(type_stats_df, keys, "left").select(
        "file_id",
        (col("pos") + 1).alias("col_no"),
        "col_name",
        inferred_type.otherwise("string").alias("inferred_type"),
        *(coalesce(name, lit(0)).alias(name) for name in ("n_lines", "n_missing")),
    )
