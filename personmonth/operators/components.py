"""Connected components of a graph given as an edge list.

Uses the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). They converge in few iterations even on long chains. Implemented as
aggregations and joins, they never collect a node's neighbors in a single task.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.apply import map_rows
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import stage

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges_df: DataFrame, by: Sequence[str] = (), edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``component``.

    Columns ``a`` and ``b`` hold the edge endpoints, and each ``by`` group is a separate graph. The
    smallest node of each component has no output row.
    """
    parents_df = edges_df.filter("a != b").selectExpr(
        *by, "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    parents_df = parents_df.distinct()
    while True:
        parents_df = stage(_merge_locally(parents_df, edges_per_chunk))
        if _is_star_forest(parents_df, by):
            return parents_df.withColumnRenamed("parent", "component")
        parents_df = _small_star(_large_star(parents_df, by), by)


def _merge_locally(edges_df: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Reduce each chunk of edges to stars with the same connectivity, without a shuffle."""

    def merge_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in batched(rows, edges_per_chunk):
            yield from union_find(chunk)

    return map_rows(
        edges_df,
        merge_partition,
        ", ".join(" ".join(column) for column in edges_df.dtypes),
    )


def union_find(edges: Iterable[tuple]) -> Iterator[tuple]:
    """Given edges ``(*group, a, b)``, link each non-root node to its component's smallest node."""
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for *group, a, b in edges:
        min_root, max_root = sorted((find_root((*group, a)), find_root((*group, b))))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((*node, find_root(node)[-1]) for node in parents)


def _find_min_parents(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return prepare_lookup(
        edges_df.groupBy(*by, "node").agg(*named_columns(smallest="min(parent)"))
    )


def _large_star(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Point each node at its parent's smallest parent."""
    grandparents_df = _find_min_parents(edges_df, by).withColumnRenamed(
        "node", "parent"
    )
    joined_df = edges_df.join(grandparents_df, [*by, "parent"], "left")
    return joined_df.selectExpr(*by, "node", "coalesce(smallest, parent) AS parent")


def _small_star(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    joined_df = edges_df.join(_find_min_parents(edges_df, by), [*by, "node"])
    return joined_df.selectExpr(
        *by, "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges_df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        *by, "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy(*by, "node").agg(
        *named_columns(unsettled="bool_or(is_child) AND count(*) > 1")
    )
    return nodes_df.filter("unsettled").isEmpty()
