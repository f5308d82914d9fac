"""Poisson bootstrap confidence intervals for groups of any size.

Instead of sampling n of n rows with replacement, each row gets an independent Poisson(1) count
(Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). Each group is split into
bounded chunks, whose partial sums for all replicates are computed separately and then merged.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.functions.sql import named_columns
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import stage

REPLICATES = 600

# Target rows per resampling chunk, and the fan-in when merging partial sums.
CHUNK_SIZE = 4096

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])


def weighted_mean_intervals(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    identity: Sequence[str],
    confidence: float = 0.95,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return each group's ``n_rows`` and ``low``/``high`` bootstrap percentiles of its weighted mean.

    Keys, values and weights must be non-null. ``identity`` lists the columns that uniquely identify
    a row. Their hash assigns the chunk and seeds the sampling, so results are deterministic.
    """
    tail_prob = (1 - confidence) / 2

    @F.arrow_udf("binary")
    def resample_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        quantiles = np.searchsorted(
            _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
        ).astype(float)
        for chunks in batches:
            yield pa.array(
                [
                    _compute_replicate_sums(chunk.values, quantiles).tobytes()
                    for chunk in chunks
                ]
            )

    @F.arrow_udf("binary")
    def merge_sums(partial_sums: pa.Array) -> pa.Array:
        return pa.array(
            [
                sum(map(np.frombuffer, buffers)).tobytes()
                for buffers in partial_sums.to_pylist()
            ]
        )

    @F.arrow_udf("array<double>")
    def compute_bounds(sums: pa.Array) -> pa.Array:
        return pa.array(
            [_percentile_bounds(buffer, tail_prob) for buffer in sums.to_pylist()],
            pa.list_(pa.float64()),
        )

    hash_expr = f"xxhash64({', '.join(identity)})"
    term_expr = f"struct({hash_expr} AS lot, double({weight}) AS weight, double({value}) AS value)"
    df = stage(df.selectExpr(*keys, f"{term_expr} AS term"))
    group_sizes = prepare_lookup(
        df.groupBy(*keys).agg(*named_columns(n_rows="count(*)"))
    )
    group_cols = [*keys, "n_rows"]
    chunked_df = df.join(group_sizes, list(keys)).selectExpr(
        "*", f"pmod(term.lot, ceil(n_rows / {chunk_size})) AS chunk"
    )
    # Resampling is CPU-heavy for its input size, so prevent AQE from coalescing partitions by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunked_df.repartition(n_partitions, *group_cols, "chunk").groupBy(
        *group_cols, "chunk"
    )
    sums = chunks.agg(
        resample_chunks(F.sort_array(F.collect_list("term"))).alias("sums")
    )
    n_chunks = (group_sizes.selectExpr("max(n_rows)").first()[0] or 0) / chunk_size
    while n_chunks > 1:
        grouped_sums = sums.groupBy(
            *group_cols, *named_columns(chunk=f"chunk div {chunk_size}")
        )
        sums = grouped_sums.agg(
            merge_sums(F.sort_array(F.collect_list("sums"))).alias("sums")
        )
        n_chunks /= chunk_size
    intervals = sums.withColumn("ends", compute_bounds("sums"))
    return intervals.selectExpr(*group_cols, "ends[0] AS low", "ends[1] AS high")


def _compute_replicate_sums(
    terms: pa.StructArray, poisson_quantiles: np.ndarray
) -> np.ndarray:
    """Return per-replicate sums of the resampled weights (row 0) and weighted values (row 1)."""
    row_hashes, weights, values = (field.to_numpy() for field in terms.flatten())
    rng = np.random.default_rng(row_hashes[:1].view(np.uint64))
    quantile_indices = rng.integers(
        len(poisson_quantiles), size=(len(row_hashes), REPLICATES), dtype=np.uint16
    )
    return np.stack([weights, weights * values]) @ poisson_quantiles.take(
        quantile_indices
    )


def _percentile_bounds(sums: bytes, tail_prob: float) -> list[float] | None:
    weights, totals = np.frombuffer(sums).reshape(2, REPLICATES)
    means = np.sort(totals[weights != 0] / weights[weights != 0])
    tail_count = int(tail_prob * len(means))
    return [means[tail_count], means[-1 - tail_count]] if len(means) else None
