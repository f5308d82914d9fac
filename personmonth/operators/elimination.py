"""Least squares on a sparse graph by elimination of low-degree nodes.

Each edge encodes that ``node`` exceeds ``other`` by ``gap``, has a ``weight``, and is stored in
both directions. The star-mesh transform replaces a node with equivalent edges among its neighbors.
Applying it to many nodes at once shrinks every chain and tree by a constant fraction per step,
whereas an iterative solver would need one iteration per edge.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.staging import stage

MAX_DEGREE = 4

# Each step eliminates a third of a chain, so this many steps per bit of the edge count suffice.
_STEPS_PER_BIT = 3


def solve_by_elimination(
    edges_df: DataFrame,
    by: Sequence[str],
    solve_reduced: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Solve for the ``value`` of each ``node`` in each ``by`` group. Omitted nodes have value 0.

    ``solve_reduced`` solves the same problem on the denser graph that remains after elimination.
    """
    edges_df, eliminated_stars = stage(edges_df), []
    for seed in range(_STEPS_PER_BIT * edges_df.count().bit_length()):
        stars_df = stage(_select_independent_stars(edges_df, by, seed))
        if stars_df.isEmpty():
            break
        edges_df = stage(_apply_star_mesh_transform(edges_df, stars_df, by))
        eliminated_stars.append(stars_df)
    values_df = solve_reduced(edges_df)
    weighted_mean = named_columns(
        value="sum(weight * (coalesce(value, 0) + gap)) / sum(weight)"
    )
    for stars_df in reversed(eliminated_stars):
        neighbors_df = stars_df.join(
            values_df.withColumnRenamed("node", "other"), [*by, "other"], "left"
        )
        values_df = stage(
            values_df.unionByName(neighbors_df.groupBy(*by, "node").agg(*weighted_mean))
        )
    return values_df


def _select_independent_stars(
    edges_df: DataFrame, by: Sequence[str], seed: int
) -> DataFrame:
    """Return the edges of an independent set of low-degree nodes, selected by hash priority."""
    low_degree_df = (
        edges_df.groupBy(*by, "node").count().filter(f"count <= {MAX_DEGREE}")
    )
    priority = f"struct(xxhash64({seed}, node), node)"
    neighbors_df = low_degree_df.selectExpr(
        *by, "node AS other", f"{priority} AS rival_lot"
    )
    candidates_df = edges_df.join(low_degree_df, [*by, "node"], "left_semi").join(
        neighbors_df, [*by, "other"], "left"
    )
    min_neighbor_priority = (
        f"min(rival_lot) OVER (PARTITION BY {', '.join([*by, 'node'])})"
    )
    flagged_df = candidates_df.selectExpr(
        "*", f"coalesce({priority} < {min_neighbor_priority}, true) AS wins"
    )
    return flagged_df.filter("wins").select(*edges_df.columns)


def _apply_star_mesh_transform(
    edges_df: DataFrame, stars_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    centers_df = stars_df.selectExpr(*by, "node", "node AS other")
    remaining_df = edges_df.join(centers_df, [*by, "node"], "anti").join(
        centers_df, [*by, "other"], "anti"
    )
    star_aggs = named_columns(
        arms="collect_list(struct(other, weight, gap))", total="sum(weight)"
    )
    mesh_edge_cols = named_columns(
        node="a.other",
        other="b.other",
        weight="a.weight * b.weight / total",
        gap="b.gap - a.gap",
    )
    mesh_df = (
        stars_df.groupBy(*by, "node")
        .agg(*star_aggs)
        .selectExpr("*", "explode(arms) AS a")
        .selectExpr("*", "explode(array_remove(arms, a)) AS b")
        .select(*by, *mesh_edge_cols)
    )
    edge_aggs = named_columns(
        weight="sum(weight)", gap="sum(weight * gap) / sum(weight)"
    )
    return (
        remaining_df.unionByName(mesh_df).groupBy(*by, "node", "other").agg(*edge_aggs)
    )
