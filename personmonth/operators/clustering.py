"""K-means clustering with multiple initializations.

A single k-means run can converge to a poor local optimum, so many runs are trained together. Each
pass over the data updates all of them, and only per-cluster summaries are collected to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from personmonth.functions.sql import literal, named_columns

N_STARTS = 32

# A run has converged when at most this fraction of the points would be reassigned.
CONVERGENCE_TOLERANCE = 0.01

# When ``earlier`` (the previous centroids) is set, ``centres`` are the means of its clusters.
_RUN_SCHEMA = (
    "struct<start: int, centres: array<array<double>>, earlier: array<array<double>>>"
)


def standardize(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and population standard deviation 1, or to 0 if constant.

    A feature that varies only by upstream floating-point error is treated as constant.
    """
    stats_exprs = {
        name: f"array(avg({name}), stddev_pop({name}))" for name in feature_cols
    }
    scaled_exprs = dict.fromkeys(feature_cols, "0D")
    for name, (mean, stddev) in (
        df.agg(*named_columns(**stats_exprs)).first().asDict().items()
    ):
        if stddev and stddev > 1e-13 * abs(mean):
            scaled_exprs[name] = (
                f"round(({name} - {literal(mean)}) / {literal(stddev)}, 12)"
            )
    other_cols = [name for name in df.columns if name not in scaled_exprs]
    return df.select(*other_cols, *named_columns(**scaled_exprs))


def k_means(
    df: DataFrame, feature_cols: Sequence[str], k: int, n_starts: int = N_STARTS
) -> DataFrame:
    """Add each standardized point's zero-based ``cluster`` and ``distance`` to its centroid.

    Returns fewer than ``k`` clusters only if there are fewer than ``k`` distinct points. Iterates
    until the run with the lowest sum of squared errors converges. Results are deterministic. The
    input is scanned several times and should be persisted.
    """
    runs = _initialize_runs(df, feature_cols, k, n_starts)
    if not (k := len(runs[0]["centres"])):
        return df.select(
            "*", *named_columns(cluster="int(NULL)", distance="double(NULL)")
        )
    while True:
        stats = _summarize_clusters(df, feature_cols, runs, k)
        # Round the errors so that floating-point noise in the sums does not break ties.
        best_id = min(
            stats,
            key=lambda run_id: float(
                f"{_sum_over_clusters(stats[run_id], 'error'):.9e}"
            ),
        )
        reassigned_ratio = _sum_over_clusters(
            stats[best_id], "n_moved"
        ) / _sum_over_clusters(stats[best_id], "n_points")
        if "earlier" in runs[best_id] and reassigned_ratio <= CONVERGENCE_TOLERANCE:
            break
        runs = [_update_centroids(run, stats[run["start"]]) for run in runs]
    assigned_df = _cross_join_runs(df, [runs[best_id]]).selectExpr(
        "*", f"{_nearest_centroid(feature_cols, 'earlier', k)}.cluster AS cluster"
    )
    distance_expr = (
        f"sqrt({_squared_distance(feature_cols, 'centres[cluster]')}) AS distance"
    )
    return assigned_df.selectExpr(*df.columns, "cluster", distance_expr)


def _initialize_runs(
    df: DataFrame, feature_cols: Sequence[str], k: int, n_starts: int
) -> list[dict]:
    """Seed each run with k-means++, weighting all points by squared distance to the nearest centroid."""
    runs = [{"start": run_id, "centres": []} for run_id in range(n_starts)]
    for n_centroids in range(k):
        weight_expr = (
            f"{_nearest_centroid(feature_cols, 'centres', n_centroids)}.gap"
            if n_centroids
            else "1D"
        )
        hash_expr = f"xxhash64(start, {n_centroids}, {', '.join(df.columns)})"
        sampling_key = (
            f"-ln((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}) / odds"
        )
        candidates_df = (
            _cross_join_runs(df, runs)
            .selectExpr("*", f"{weight_expr} AS odds")
            .filter("odds > 0")
        )
        sample_agg = named_columns(
            point=f"min_by(array({', '.join(feature_cols)}), {sampling_key})"
        )
        if not (samples := candidates_df.groupBy("start").agg(*sample_agg).collect()):
            break
        for run_id, point in samples:
            runs[run_id]["centres"].append(point)
    return runs


def _summarize_clusters(
    df: DataFrame, feature_cols: Sequence[str], runs: list[dict], k: int
) -> dict[int, list[Row]]:
    """Assign points to their nearest centroid and return per-cluster statistics for each run."""
    assignment_cols = named_columns(
        now=_nearest_centroid(feature_cols, "centres", k),
        was=_nearest_centroid(feature_cols, "earlier", k),
    )
    cluster_aggs = named_columns(
        mean=f"array({', '.join(f'avg({name})' for name in feature_cols)})",
        n_points="count(*)",
        n_moved="count_if(now.cluster != was.cluster)",
        error="sum(now.gap)",
        farthest=f"max(struct(now.gap, array({', '.join(feature_cols)}) AS point))",
    )
    grouped = (
        _cross_join_runs(df, runs)
        .select("*", *assignment_cols)
        .groupBy("start", "now.cluster")
    )
    stats_by_run = defaultdict(list)
    for cluster in sorted(grouped.agg(*cluster_aggs).collect()):
        stats_by_run[cluster.start].append(cluster)
    return stats_by_run


def _sum_over_clusters(clusters: list[Row], metric: str) -> float:
    return sum(cluster[metric] for cluster in clusters)


def _update_centroids(run: dict, clusters: list[Row]) -> dict:
    """Set each centroid to its cluster mean, reinitializing empty clusters at the farthest point."""
    means = [cluster.mean for cluster in clusters]
    if n_empty := len(run["centres"]) - len(means):
        farthest_point = max(cluster.farthest for cluster in clusters).point
        return {"start": run["start"], "centres": means + [farthest_point] * n_empty}
    return {"start": run["start"], "centres": means, "earlier": run["centres"]}


def _cross_join_runs(df: DataFrame, runs: list[dict]) -> DataFrame:
    return df.selectExpr(
        "*", f"inline(from_json('{json.dumps(runs)}', 'array<{_RUN_SCHEMA}>'))"
    )


def _squared_distance(feature_cols: Sequence[str], centroid_expr: str) -> str:
    return " + ".join(
        f"pow({name} - {centroid_expr}[{i}], 2)" for i, name in enumerate(feature_cols)
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids_col: str, k: int) -> str:
    candidates = ", ".join(
        f"struct({_squared_distance(feature_cols, f'{centroids_col}[{i}]')} AS gap, {i} AS cluster)"
        for i in range(k)
    )
    return f"array_min(array({candidates}))"
