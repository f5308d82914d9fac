"""Null-propagating aggregates that prevent missing values from silently lowering a total."""


def strict_sum(value: str, where: str = "true") -> str:
    """Sum the rows matching ``where``, returning null if any of their values is null."""
    return _propagate_nulls(f"sum({value}) FILTER (WHERE {where})", value, where)


def strict_mean(value: str) -> str:
    """Return the unweighted mean, or null if any value is null."""
    return _propagate_nulls(f"avg({value})", value, "true")


def weighted_mean(value: str, weight: str) -> str:
    """Return the weighted mean, or null if any input is null or the weights sum to 0.

    Products are computed as doubles because employment * wage overflows bigint on large tables.
    """
    return f"try_divide({strict_sum(f'double({weight}) * ({value})')}, sum({weight}))"


def sum_or_zero(value: str, where: str = "true") -> str:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    return f"coalesce(sum({value}) FILTER (WHERE {where}), 0)"


def _propagate_nulls(agg_expr: str, value: str, where: str) -> str:
    return f"if(bool_or(({where}) AND ({value}) IS NULL), NULL, {agg_expr})"
