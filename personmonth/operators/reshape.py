"""Pivot and unpivot operators. Labels are always passed explicitly, never inferred from data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from personmonth.functions.sql import identifier, literal, named_columns

Labels = Mapping[str, str | int]


def pivot_with_validation(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Labels,
    fill: int | float | None = None,
    record_no: str | None = None,
) -> DataFrame:
    """Pivot to one row per group and one column per label, validating in the same aggregation.

    ``columns`` maps each output column to its label; records with other labels are ignored. A
    missing label yields ``fill``, while a null value stays null. The added ``problem`` column is
    null for a valid group, otherwise ``no_labels``, ``repeated_label`` or ``missing_value``.

    If ``record_no`` is given, rows in a group that share it count as duplicates of one record
    rather than a repeated label. This avoids a separate shuffle to deduplicate them first.
    """
    indexes = range(len(columns))
    cases = " ".join(
        f"WHEN {literal(label)} THEN {i}" for i, label in enumerate(columns.values())
    )
    indexed = df.selectExpr("*", f"CASE {label_col} {cases} END AS slot")

    def agg_for_label(index: int, agg_func: str, expr: str) -> str:
        return f"{agg_func}(if(slot = {index}, {expr}, NULL))"

    presence_exprs = [
        (
            agg_for_label(i, "min", record_no)
            if record_no
            else agg_for_label(i, "sum", "1")
        )
        for i in indexes
    ]
    repeat_checks = [
        f"{presence_exprs[i]} != {agg_for_label(i, 'max', record_no) if record_no else 1}"
        for i in indexes
    ]
    fill_expr = "NULL" if fill is None else literal(fill)
    value_exprs = {
        name: f"if({presence_exprs[i]} IS NULL, {fill_expr}, {agg_for_label(i, 'max', value_col)})"
        for i, name in enumerate(columns)
    }
    problem_expr = f"""CASE
        WHEN count(slot) = 0 THEN 'no_labels'
        WHEN {" OR ".join(repeat_checks)} THEN 'repeated_label'
        WHEN bool_or(slot IS NOT NULL AND {value_col} IS NULL) THEN 'missing_value'
    END"""
    return indexed.groupBy(*keys).agg(
        *named_columns(**value_exprs, problem=problem_expr)
    )


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Labels,
    fill: int | float | None = None,
) -> DataFrame:
    """Pivot trusted data with :func:`pivot_with_validation`, failing if a group repeats a label."""
    error_message = (
        f"concat('label repeated in group ', to_json(struct({', '.join(keys)})))"
    )
    return (
        pivot_with_validation(df, keys, label_col, value_col, columns, fill)
        .filter(
            f"assert_true(NOT problem <=> 'repeated_label', {error_message}) IS NULL"
        )
        .drop("problem")
    )


def unpivot(
    df: DataFrame, keys: Sequence[str], label_col: str, value_col: str, columns: Labels
) -> DataFrame:
    """Invert :func:`pivot` to one row per group and label, preserving nulls and label types."""
    stack_args = ", ".join(
        f"{literal(label)}, {identifier(name)}" for name, label in columns.items()
    )
    return df.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS ({label_col}, {value_col})"
    )


def distinct_values_across_columns(
    df: DataFrame, columns: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null values across ``columns`` for each group of ``keys``."""
    exploded = df.selectExpr(
        *keys, f"explode(array({', '.join(columns)})) AS {output_col}"
    )
    return exploded.filter(f"{output_col} IS NOT NULL").distinct()
