"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects all of a group's values in one buffer. This module aggregates
weights by value and then by narrow bucket. A cumulative sum over each group's few buckets locates
the one containing the quantile, and only that bucket's values are sorted. A bucket can hold any
number of distinct fractional values, so such buckets are subdivided until they are small enough.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from personmonth.functions.sql import named_columns
from personmonth.operators.columns import drop_nulls
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import stage

MAX_SORTED_VALUES = 100_000

# Log-scale buckets preserve value order and are about 3 percent wide.
_MAGNITUDE_EXPR = "nanvl(abs(double(value)), double('inf'))"
_COARSE_BUCKET_EXPR = (
    f"coalesce(if(value < 0, -1, 1) * floor(32 * log1p({_MAGNITUDE_EXPR})), 0)"
)
_FINE_BUCKET_EXPR = "coalesce(floor(1024 * try_divide(value - low, high - low)), 0)"

_MIDDLE_RANKS = {"below": "(total + 1) div 2", "above": "total div 2 + 1"}
_MEDIAN_EXPR = "(double(below) + above) / 2"


def weighted_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return each group's ``total`` weight and percentiles (``p10`` etc.), each the smallest value
    whose cumulative weight reaches that percentage. Weights must be positive integers.
    """
    ranks = {
        f"p{p}": f"total div 100 * {p} + (total % 100 * {p} + 99) div 100"
        for p in percentiles
    }
    return _find_values_at_ranks(rows, keys, value, weight, ranks)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, output_col: str, weight: str = "1"
) -> DataFrame:
    """Return each group's median, averaging the two middle values when the count is even."""
    middle_df = _find_values_at_ranks(rows, keys, value, weight, _MIDDLE_RANKS)
    return middle_df.selectExpr(*keys, f"{_MEDIAN_EXPR} AS {output_col}")


def range_and_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's count (``total``), ``lowest``, median (``middle``) and ``highest``."""
    ranks = {"lowest": "1", "highest": "total", **_MIDDLE_RANKS}
    stats_df = _find_values_at_ranks(rows, keys, value, "1", ranks)
    return stats_df.selectExpr(
        *keys, "total", "lowest", f"{_MEDIAN_EXPR} AS middle", "highest"
    )


def _find_values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    ranks: Mapping[str, str],
) -> DataFrame:
    """Return the value where each group's cumulative weight reaches each rank (SQL over ``total``)."""
    values_df = (
        drop_nulls(rows.select(*keys, *named_columns(value=value, weight=weight)))
        .groupBy(*keys, "value")
        .agg(*named_columns(weight="sum(weight)"))
        .select(
            "*",
            *named_columns(
                band=_COARSE_BUCKET_EXPR, outer_passed="0L", outer_total="bigint(NULL)"
            ),
        )
    )
    join_keys = [*keys, "outer_passed", "band"]
    if isinstance(values_df.schema["value"].dataType, IntegralType):
        candidates_df = values_df.join(
            _find_rank_buckets(values_df, keys, ranks), join_keys
        )
    else:
        while True:
            values_df = stage(values_df)
            buckets_df = prepare_lookup(_find_rank_buckets(values_df, keys, ranks))
            candidates_df = values_df.join(buckets_df, join_keys)
            if buckets_df.filter(f"n_values > {MAX_SORTED_VALUES}").isEmpty():
                break
            fine_bucket_cols = named_columns(
                band=_FINE_BUCKET_EXPR, outer_passed="passed", outer_total="total"
            )
            values_df = candidates_df.select(
                *keys, "value", "weight", *fine_bucket_cols
            )
    cumulative_weight = f"passed + sum(weight) OVER (PARTITION BY {', '.join(keys)}, passed ORDER BY value)"
    rank_aggs = {
        name: f"min(if(reached >= {rank}, value, NULL))" for name, rank in ranks.items()
    }
    cumulative_df = candidates_df.select("*", *named_columns(reached=cumulative_weight))
    return cumulative_df.groupBy(*keys).agg(
        *named_columns(total="max(total)", **rank_aggs)
    )


def _find_rank_buckets(
    values_df: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return the buckets containing a rank, with the cumulative weight before each as ``passed``."""
    partition_by = ", ".join(keys)
    cumulative_weight = f"sum(band_weight) OVER (PARTITION BY {partition_by}, outer_passed ORDER BY band)"
    bucket_aggs = named_columns(
        band_weight="sum(weight)",
        known_total="max(outer_total)",
        n_values="count(*)",
        low="min(value)",
        high="max(value)",
    )
    position_cols = named_columns(
        total=f"coalesce(known_total, sum(band_weight) OVER (PARTITION BY {partition_by}))",
        passed=f"outer_passed + {cumulative_weight} - band_weight",
    )
    rank_predicates = [
        f"{rank} BETWEEN passed AND passed + band_weight" for rank in ranks.values()
    ]
    buckets_df = values_df.groupBy(*keys, "outer_passed", "band").agg(*bucket_aggs)
    return buckets_df.select("*", *position_cols).filter(" OR ".join(rank_predicates))
