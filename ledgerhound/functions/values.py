"""Null handling, literals and small numeric helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    try_divide,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

# Spark's default JSON formats truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'ignoreNullFields', 'false')"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float | None) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    Spark sorts NaN above every number and propagates it through sums. The operators expect null as
    the only missing value, so tables are normalized once, on read.
    """
    columns = []
    for field in df.schema:
        name = quote_identifier(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        columns.append(f"nanvl({name}, NULL) AS {name}" if is_float else name)
    return df.selectExpr(*columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def double_array(columns: Iterable[str]) -> Column:
    """Combine columns into an array of doubles, in the order given."""
    return expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_to_cents(amount: Column | str) -> Column:
    """Round half to even to two decimal places, based on the shortest decimal representation."""
    return bround(amount, 2)


def category_at(categories: Sequence[str], index: Column) -> Column:
    """Return the category at a zero-based index, or null if the index is out of bounds."""
    return get(literal(list(categories), "array<string>"), index)


def to_lossless_json(sql: str) -> Column:
    """Serialize a struct or array expression to JSON that round-trips through `literal`."""
    return expr(f"to_json({sql}, {_LOSSLESS_JSON_OPTIONS})")


def literal_sql(value: Sequence | dict, data_type: DataType | str) -> str:
    """Format a nested constant of any size as SQL that the optimizer folds into one literal."""
    # Escape quotes, which would end the SQL string, and "$", which triggers variable substitution.
    escaped_json = json.dumps(value).replace("'", r"\u0027").replace("$", r"\u0024")
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    return f"from_json(r'{escaped_json}', '{type_name}', {_LOSSLESS_JSON_OPTIONS})"


def literal(value: Sequence | dict, data_type: DataType | str) -> Column:
    """Create a literal column from a nested constant."""
    return expr(literal_sql(value, data_type))


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values without using Python workers."""
    values = literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(values))
