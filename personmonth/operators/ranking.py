"""Ranking, sorting and row numbering that avoid sending a large group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.functions.sql import identifier, named_columns
from personmonth.operators.staging import materialize

# Number of low bits monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33

# Spark pads part-file numbers to five digits, so any more files would sort out of order.
MAX_SORTED_PARTITIONS = 100_000


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by the SQL ``order_by``, numbered in ``position``.

    Spark applies the limit before and after the shuffle, so each input partition sends at most
    ``k`` rows per group regardless of group size.
    """
    return _add_rank(rows, "row_number()", keys, order_by).filter(f"position <= {k}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, with_ties: bool = False
) -> DataFrame:
    """Return the first row per group, optionally with ties, pruning rows before the shuffle."""
    ranked = _add_rank(rows, "rank()" if with_ties else "row_number()", keys, order_by)
    return ranked.filter("position = 1").drop("position")


def _add_rank(
    rows: DataFrame, rank_expr: str, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    return rows.selectExpr("*", f"{rank_expr} OVER ({window}) AS position")


def most_frequent(rows: DataFrame, column: str, k: int, weight: str = "1") -> DataFrame:
    """Return the ``k`` most frequent non-null values with their ``position`` and ``count``.

    Ties are broken by value.
    """
    non_null = rows.filter(f"{column} IS NOT NULL")
    counts = non_null.groupBy(column).agg(*named_columns(count=f"sum({weight})"))
    top_k = counts.orderBy(F.desc("count"), column).limit(k)
    return (
        top_k.selectExpr(
            f"sort_array(collect_list(struct(-count, {column}, count))) AS entries"
        )
        .selectExpr("posexplode(entries) AS (offset, entry)")
        .selectExpr("offset + 1 AS position", f"entry.{column}", "entry.count")
    )


def sort_rows(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    within_partitions: bool = False,
) -> DataFrame:
    """Sort ascending with nulls last by ``columns``, defaulting to all columns left to right."""
    sort_cols = [F.asc_nulls_last(identifier(name)) for name in columns or rows.columns]
    if within_partitions:
        return rows.sortWithinPartitions(*sort_cols)
    if (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_SORTED_PARTITIONS
    ):
        return rows.repartitionByRange(
            MAX_SORTED_PARTITIONS, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    return rows.orderBy(*sort_cols)


def add_global_row_number(
    rows: DataFrame, output_col: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Sort with :func:`sort_rows` and prepend a consecutive, 1-based row number as ``output_col``.

    Each range partition numbers its own rows, offset by the row count of preceding partitions.
    The sorted rows are checkpointed first so that task retries see the same partitions and order.
    """
    sorted_rows = materialize(sort_rows(rows, columns))
    row_counts = dict(sorted_rows.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    local_index_expr = f"monotonically_increasing_id() % {2**_ROW_NUMBER_BITS}"
    return sorted_rows.selectExpr(
        f"{offset_expr} + {local_index_expr} AS {identifier(output_col)}", "*"
    )
