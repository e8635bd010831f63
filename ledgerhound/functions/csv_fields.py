"""Column expressions for splitting CSV lines and parsing numeric fields.

Spark's CSV reader applies one schema to all files and accepts numbers such as ``1d`` or
``Infinity``. Delivered files each have their own header and need strict validation, so their
lines are read as text and parsed with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)

# Strings treated as missing values.
MISSING_MARKERS = ("", "NA", "NaN")

MISSING, WHOLE, DECIMAL, TEXT = range(4)

# The quantifiers are possessive so that matching stays linear in the length of a field.
_FIELD_PATTERN = r'( *+"(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_SIMPLE_NUMBER_PATTERN = r"-?+[0-9]{1,18}+(?:\.[0-9]++)?+"
_SIMPLE_NUMERIC_LINE_PATTERN = (
    rf'\A(?:{_SIMPLE_NUMBER_PATTERN},|"{_SIMPLE_NUMBER_PATTERN}",)++\z'
)


def _append_delimiter(line: Column) -> Column:
    return concat(line, lit(","))


def _split_raw_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Quoted commas are not delimiters."""
    return regexp_extract_all(_append_delimiter(line), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)


def _parse_fields(line: Column) -> Column:
    return transform(_split_raw_fields(line), lambda field: trim(_unquote(trim(field))))


def _is_simple_numeric_line(line: Column) -> Column:
    """Check whether all fields are simple numbers, the fast path that nearly every line takes."""
    return _append_delimiter(line).rlike(_SIMPLE_NUMERIC_LINE_PATTERN)


def _infer_field_type(text: Column) -> Column:
    return (
        when(text.isin(*MISSING_MARKERS), MISSING)
        .when(text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), WHOLE)
        .when(
            text.rlike(_DECIMAL_PATTERN)
            & (F.abs(text.try_cast("double")) < float("inf")),
            DECIMAL,
        )
        .otherwise(TEXT)
    )


def _parse_number(text: Column) -> Column:
    value = when(_infer_field_type(text) == TEXT, float("nan")).otherwise(
        text.try_cast("double")
    )
    return when(~text.isin(*MISSING_MARKERS), value)


def field_count(line: Column) -> Column:
    """Return the number of fields in a line."""
    return size(split(regexp_replace(line, '"[^"]*+"', ""), ","))


def header_names(line: Column) -> Column:
    """Return the column names in a header line, unquoted and otherwise unchanged."""
    return transform(_split_raw_fields(line), _unquote)


def infer_field_types(line: Column) -> Column:
    """Infer the type of each field in a data line, ignoring quotes and surrounding spaces.

    `WHOLE` is an optionally signed integer that fits in 64 bits. `DECIMAL` is any other finite
    decimal number, including scientific notation.
    """
    fast_path = transform(
        split(line, ","),
        lambda field: when(field.contains("."), DECIMAL).otherwise(WHOLE),
    )
    return when(_is_simple_numeric_line(line), fast_path).otherwise(
        transform(_parse_fields(line), _infer_field_type)
    )


def parse_numeric_fields(line: Column) -> Column:
    """Parse each field of a data line as a double: null for `MISSING` and NaN for `TEXT`."""
    fast_path = split(replace(line, lit('"'), lit("")), ",").try_cast("array<double>")
    return when(_is_simple_numeric_line(line), fast_path).otherwise(
        transform(_parse_fields(line), _parse_number)
    )
