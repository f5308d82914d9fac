"""Helpers for safely embedding Python values and identifiers in Spark SQL expressions."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int | float) -> str:
    """Render a Python value as a SQL literal, preserving its type and exact value."""
    if isinstance(value, str):
        # Spark would read "${...}" as a configuration variable, even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    return str(int(value))


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, commas or dots."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build a null-safe ``IN`` predicate that supports an empty list.

    The result is never null, so filtering on its negation keeps rows with null values.
    """
    in_list = ", ".join(map(literal, choices))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def optimization_barrier(value: str) -> str:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Catalyst inlines a regular column's expression into every filter on it, including filters
    inferred from downstream joins. It does not push them below the generator producing the column.
    """
    return f"explode(array({value}))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` once even inside a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def explode_years(years: range) -> str:
    """Explode each input row into one row per year in the range."""
    return f"explode(sequence({years[0]}, {years[-1]}))"
