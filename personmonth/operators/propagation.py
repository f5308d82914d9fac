"""Iterative value propagation along the edges of a weighted graph."""

import math

from pyspark.sql import DataFrame

from personmonth.functions.sql import named_columns
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import cached, stage

EDGES_PER_CHUNK = 20_000

_EDGES_PER_TASK = 1_000_000
_CHUNK_KEYS = ["source", "lot"]


def propagate(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    base_col: str,
    n_iterations: int,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Add ``total``: each node's base value plus contributions from up to ``n_iterations`` hops.

    Nodes have a unique ``id``. Edges run from ``source`` to ``target`` and may be duplicated.
    Totals start at ``base_col``. Each iteration synchronously sets every total to the base value
    plus the sum, over incoming edges, of ``coefficient`` times the source's total. Both inputs are
    scanned several times, so persist them first.

    Edges are partitioned by source once and never reshuffled. Each iteration shuffles only
    (id, value) pairs: the totals being joined to the edges, and the partial sums per target. To
    avoid skew, the edges of a high-degree source are salted into chunks of about
    ``edges_per_chunk``, and its total is replicated to each chunk.
    """
    if edges_per_chunk < 1:
        raise ValueError("links_per_lot must be positive")
    hot_sources_df = prepare_lookup(
        edges_df.groupBy("source")
        .agg(*named_columns(n_lots=f"int(ceil(count(*) / {edges_per_chunk}))"))
        .filter("n_lots > 1")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(hot_sources_df, "source", "left").fillna({"n_lots": 1})
        return joined_df.selectExpr(*df.columns, f"{salt_expr} AS lot")

    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(edges_df.count() / _EDGES_PER_TASK))
    salted_df = add_salt(edges_df, "pmod(hash(target), n_lots)").repartition(
        n_partitions, *_CHUNK_KEYS
    )
    base_df = totals_df = nodes_df.selectExpr("id", f"double({base_col}) AS total")
    with cached(salted_df.sortWithinPartitions(*_CHUNK_KEYS)) as cached_edges_df:
        for _ in range(n_iterations):
            sources_df = totals_df.withColumnRenamed("id", "source")
            replicated_df = add_salt(sources_df, "explode(sequence(0, n_lots - 1))")
            messages_df = cached_edges_df.join(
                replicated_df.hint("merge"), _CHUNK_KEYS
            ).selectExpr("target AS id", "coefficient * total AS total")
            totals_df = stage(
                base_df.union(messages_df)
                .groupBy("id")
                .agg(*named_columns(total="sum(total)"))
            )
    return nodes_df.join(totals_df.hint("merge"), "id")
