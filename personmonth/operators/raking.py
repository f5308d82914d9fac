"""Iterative proportional fitting of sparse two-way tables."""

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.joins import choose_join_hint
from personmonth.operators.staging import cached, materialize


def rake(
    cells_df: DataFrame,
    by: str,
    row_key: str,
    column_key: str,
    value_col: str,
    n_iterations: int,
) -> DataFrame:
    """Add ``raked``: the value after scaling rows, then columns, to their totals ``n_iterations`` times.

    Each ``by`` group is a separate table with at most one positive cell per ``row_key`` and
    ``column_key``. Target marginals are read from ``row_total`` and ``column_total``.

    The cells never change; the only state between iterations is one factor per column. With cells
    partitioned by row and few columns, each iteration shuffles only per-column partial sums.
    """
    if n_iterations < 1:
        raise ValueError("raking needs at least one pass")
    join_keys = [by, column_key]
    scaled_value = f"{value_col} * factor"
    row_factor = f"row_total / sum({scaled_value}) OVER (PARTITION BY {by}, {row_key})"
    column_factor = named_columns(
        factor=f"max(column_total) / sum({value_col} * row_factor)"
    )

    with cached(
        cells_df.repartition(by, row_key).sortWithinPartitions(by, row_key)
    ) as cached_df:
        factors_df = materialize(
            cached_df.groupBy(*join_keys).agg(*named_columns(factor="1D"))
        )
        apply_hint = choose_join_hint(factors_df)
        for _ in range(n_iterations):
            row_fitted_df = (
                cached_df.join(apply_hint(factors_df), join_keys)
                .select("*", *named_columns(row_factor=row_factor))
                .drop("factor")
            )
            factors_df = materialize(
                row_fitted_df.groupBy(*join_keys).agg(*column_factor)
            )
        fitted_df = row_fitted_df.join(apply_hint(factors_df), join_keys)
        return materialize(
            fitted_df.select(
                *cells_df.columns, *named_columns(raked=f"{scaled_value} * row_factor")
            )
        )
