"""Partition a corpus into shards of roughly equal byte size using histogram sort.

Histogram sort (Kale and Krishnan, 1993) finds its splitters before shuffling any rows. Each pass
sends candidate boundaries to all partitions, collects the exact byte counts between them, and
refines the intervals that still miss a target. The passes read a narrow table of keys and sizes;
the full rows are shuffled only once. All executor-side work runs in Spark SQL.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.llm.columns import (
    stash_columns,
    get_shuffle_partitions,
    restore_columns,
)
from personmonth.operators.staging import stage

type Key = tuple[int, int]

PROBES_PER_INTERVAL = 16

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class _Histogram:
    """Non-empty bins in key order, with cumulative byte and row counts at every bin edge."""

    first_keys: list[Key]
    last_keys: list[Key]
    bytes_below: list[int]
    rows_below: list[int]

    def bin_at(self, n_bytes: float) -> int:
        return bisect_right(self.bytes_below, n_bytes) - 1

    def nearest_edge(self, n_bytes: float) -> int:
        edges = range(len(self.bytes_below))[self.bin_at(n_bytes) :][:2]
        return min(edges, key=lambda edge: abs(self.bytes_below[edge] - n_bytes))


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.01,
    key: str = "xxhash64(text)",
    size: str = "coalesce(octet_length(text), 0) + 1",
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and a consecutive zero-based ``slot`` in that shard.

    Rows are ordered by the integer ``key``, then by ``doc_id``, nulls last. The default key orders
    the corpus pseudorandomly and keeps identical texts adjacent. Each shard boundary is within
    ``tolerance`` (a fraction of the shard size) of its target, or as close as whole rows allow.
    Rows with the same key are split only if the tolerance requires it, and rows with the same key
    and id are never split. Null sizes and sizes below one count as one. Small inputs may leave
    some shards empty.

    Each shard is sorted as several key ranges, so the work is spread over the session's shuffle
    partitions even when there are few shards.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("n_shards must be positive, and the tolerance not negative")
    major, minor = (
        f"coalesce(bigint({expr}), {_HIGHEST}L)" for expr in (key, "doc_id")
    )
    keyed_df = stash_columns(
        docs,
        key=f"struct({major} AS major, {minor} AS minor)",
        size=f"greatest(bigint({size}), 1L)",
    )
    ranges_per_shard = math.ceil(get_shuffle_partitions(docs) / n_shards)
    n_ranges = n_shards * ranges_per_shard
    # Boundaries within a shard only balance tasks, so they may be off by a quarter of a range.
    tolerances = [
        0.25 if i % ranges_per_shard else tolerance * ranges_per_shard
        for i in range(1, n_ranges)
    ]
    splitters, row_offsets = _find_splitters(
        stage(keyed_df.select("key", "size")), tolerances
    )

    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    assigned_df = keyed_df.selectExpr("*", f"{_bin_index(splitters)} AS key_range")
    assigned_df = assigned_df.selectExpr(
        "*", f"int(key_range DIV {ranges_per_shard}) AS shard"
    )
    row_number_expr = "row_number() OVER (PARTITION BY shard, key_range ORDER BY key.major, key.minor)"
    slot_expr = (
        f"{_array_literal(first_slots, 'bigint')}[key_range] + {row_number_expr} - 1"
    )
    repartitioned_df = assigned_df.repartitionById(n_ranges, "key_range")
    return restore_columns(
        repartitioned_df, docs, size="size", shard="shard", slot=slot_expr
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`shard_by_bytes` to a new directory, partitioned by shard.

    Reading a shard's Parquet files in part-number order yields its rows in slot order.
    """
    sharded_df.write.partitionBy("shard").parquet(path)


def _find_splitters(
    keys_df: DataFrame, tolerances: Sequence[float]
) -> tuple[list[Key], list[int]]:
    """Return the start key of each range after the first, and the row offset of every range.

    ``tolerances`` gives the allowed error for each boundary, as a fraction of a range's byte size.
    """
    n_ranges = len(tolerances) + 1
    probes = _generate_probes((_LOWEST, _LOWEST), (_HIGHEST, _HIGHEST), n_ranges)
    while True:
        histogram = _build_histogram(keys_df, probes)
        range_bytes = histogram.bytes_below[-1] / n_ranges
        targets = [range_bytes * i for i in range(1, n_ranges)]
        edges = [histogram.nearest_edge(target) for target in targets]
        bins_to_refine = {
            histogram.bin_at(target)
            for target, edge, tolerance in zip(targets, edges, tolerances)
            if abs(histogram.bytes_below[edge] - target) > tolerance * range_bytes
        }
        refined_probes = set().union(
            *(
                _generate_probes(histogram.first_keys[i], histogram.last_keys[i])
                for i in bins_to_refine
            )
        )
        if not refined_probes:
            row_offsets = [histogram.rows_below[edge] for edge in (0, *edges)]
            return _get_boundary_keys(histogram, edges), row_offsets
        enclosing_edges = (
            histogram.bin_at(target) + side for target in targets for side in (0, 1)
        )
        probes = refined_probes.union(_get_boundary_keys(histogram, enclosing_edges))


def _get_boundary_keys(histogram: _Histogram, edges: Iterable[int]) -> list[Key]:
    return [
        histogram.first_keys[edge] for edge in edges if edge < len(histogram.first_keys)
    ]


def _generate_probes(first_key: Key, last_key: Key, n_targets: int = 1) -> set[Key]:
    """Generate evenly spaced boundaries between two keys, splitting by id if major keys match."""
    n_steps = n_targets * PROBES_PER_INTERVAL

    def subdivide(low: int, high: int) -> set[int]:
        return {
            low + (high - low) * step // n_steps for step in range(1, n_steps + 1)
        } - {low}

    if first_key[0] != last_key[0]:
        return {(major, _LOWEST) for major in subdivide(first_key[0], last_key[0])}
    return {(first_key[0], minor) for minor in subdivide(first_key[1], last_key[1])}


def _build_histogram(keys_df: DataFrame, probes: set[Key]) -> _Histogram:
    binned_df = keys_df.selectExpr("*", f"{_bin_index(sorted(probes))} AS bin")
    aggs = named_columns(
        first="min(key)", last="max(key)", n_bytes="sum(size)", n_rows="count(*)"
    )
    bins = sorted(binned_df.groupBy("bin").agg(*aggs).collect())
    return _Histogram(
        [tuple(row.first) for row in bins],
        [tuple(row.last) for row in bins],
        list(accumulate((row.n_bytes for row in bins), initial=0)),
        list(accumulate((row.n_rows for row in bins), initial=0)),
    )


def _bin_index(boundaries: Sequence[Key]) -> str:
    """Build a SQL binary search that counts the sorted boundaries at or below the row's ``key``."""
    boundaries_expr = _array_literal(
        [{"major": major, "minor": minor} for major, minor in boundaries],
        "struct<major: bigint, minor: bigint>",
    )
    steps_expr = _array_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )
    next_index_expr = (
        f"if(get({boundaries_expr}, passed + step - 1) <= key, passed + step, passed)"
    )
    return f"aggregate({steps_expr}, 0, (passed, step) -> {next_index_expr})"


def _array_literal(values: list, element_type: str) -> str:
    """Build a SQL array of numbers or structs that Spark constant-folds into a single literal."""
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"
