"""Helpers to select, rename, cast and derive columns."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from personmonth.functions.numbers import cast_error_message, is_int64
from personmonth.functions.sql import identifier, literal, named_columns


def select_by_position(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select columns by 1-based position and alias each to its key in ``positions``."""
    columns = df.columns
    out_of_range = [
        position for position in positions.values() if not 1 <= position <= len(columns)
    ]
    if out_of_range:
        raise ValueError(f"no column at {out_of_range}; the table has {len(columns)}")
    select_exprs = {
        name: identifier(columns[position - 1]) for name, position in positions.items()
    }
    return df.select(*named_columns(**select_exprs))


def move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the key columns to the front, preserving the order of the other columns."""
    other_cols = [name for name in df.columns if name not in keys]
    return df.select(*map(identifier, [*keys, *other_cols]))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names so that they match across tables from different years."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"columns differ only in case or padding: {duplicates}")
    return df.toDF(*names)


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, failing the job instead of coercing bad values.

    Fails on unparseable strings, fractional values in integer columns and nulls in columns
    declared ``NOT NULL``.
    """
    columns = {}
    for field in StructType.fromDDL(schema):
        error_expr = _field_violation(df, field)
        cast_expr = _try_cast_field(field)
        columns[field.name] = (
            f"if({error_expr} IS NULL, {cast_expr}, raise_error({error_expr}))"
        )
    return df.select(*named_columns(**columns))


def schema_violation(df: DataFrame, schema: str) -> str:
    """Return SQL for the error :func:`enforce_schema` would raise on a row, null if it is valid."""
    return f"coalesce({', '.join(_field_violation(df, field) for field in StructType.fromDDL(schema))})"


def _try_cast_field(field: StructField) -> str:
    return f"try_cast({identifier(field.name)} AS {field.dataType.simpleString()})"


def _field_violation(df: DataFrame, field: StructField) -> str:
    source_col, checks = identifier(field.name), {}
    if not field.nullable:
        checks[f"{source_col} IS NULL"] = literal(f"{field.name} is null")
    is_fractional = isinstance(df.schema[field.name].dataType, FractionalType)
    if is_fractional and isinstance(field.dataType, IntegralType):
        checks[f"NOT {is_int64(source_col)}"] = literal(f"{field.name} is not whole")
    checks[f"{_try_cast_field(field)} IS NULL"] = cast_error_message(
        source_col, field.dataType.simpleString()
    )
    return f"CASE {' '.join(f'WHEN {condition} THEN {message}' for condition, message in checks.items())} END"


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the columns.

    Unlike ``dropna`` this keeps NaN, and Catalyst can push it down into scans and through joins.
    """
    predicates = [f"{identifier(name)} IS NOT NULL" for name in columns or df.columns]
    return df.where(" AND ".join(predicates))


def apply_formula(
    df: DataFrame,
    formula: Callable[..., Column],
    input_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add or replace ``output_col`` by applying ``formula`` to ``input_cols``.

    Built-in Spark functions benefit from code generation; a ``pandas_udf`` is also supported.
    """
    return df.withColumn(
        output_col, formula(*[F.col(identifier(name)) for name in input_cols])
    )
