"""Exact top-k inner product search over ball trees, pruned by each query's kth best score.

Candidates are hash-partitioned into shards with one tree each, and queries into blocks. Each block
searches the shards in rounds that grow fourfold. Results are merged after each round, and each
query's kth score becomes the next round's threshold, which prunes whole subtrees and keeps the
output small. Neither side is broadcast, and a task holds one tree and one block at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from personmonth.functions.sql import named_columns
from personmonth.llm.ball_tree import BallTree, TopKResults
from personmonth.llm.columns import get_shuffle_partitions
from personmonth.llm.text_arrays import expand_run_lengths
from personmonth.operators.ranking import top_k_per_group
from personmonth.operators.staging import stage

SHARD_ROWS = 16_384
BLOCK_ROWS = 512

_ROUND_GROWTH_FACTOR = 4
_BLOCKS_PER_TREE_COPY = 32


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. Ties go to the smaller id,
    and a query with fewer than ``k`` candidates returns all of them. Scores are exact longs if both
    arrays hold integers (clamped on 64-bit overflow), and doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids are deduplicated by keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    sharded_df, n_shards = _partition_vectors(
        candidates, numeric_type, shard_rows, "shard"
    )
    blocked_df, n_blocks = _partition_vectors(
        queries, numeric_type, block_rows, "block"
    )
    trees = stage(_build_trees(sharded_df, n_shards))

    schema = f"query_id bigint, vec_id bigint, score {numeric_type}"
    top_k_df = queries.sparkSession.createDataFrame(
        [], f"{schema}, position int"
    ).limit(0)
    for shard_offsets in _iter_search_rounds(n_shards):
        thresholds = top_k_df.filter(f"position = {k}").selectExpr(
            "query_id AS vec_id", "score AS floor_score", "vec_id AS floor_id"
        )
        block_tree_pairs = _pair_blocks_with_trees(
            blocked_df.join(thresholds, "vec_id", "left"),
            n_blocks,
            trees,
            n_shards,
            shard_offsets,
        )
        round_results = block_tree_pairs.mapInArrow(
            lambda batches: _search_trees(batches, k, exclude_own_id), schema
        )
        merged_df = round_results.union(top_k_df.drop("position"))
        top_k_df = stage(
            top_k_per_group(merged_df, ["query_id"], "score DESC, vec_id", k)
        )
    return top_k_df.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, numeric_type: str, partition_rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Hash valid vectors into partitions of about ``partition_rows``; also return the partition count."""
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid_df = df.select(
        *named_columns(
            vec_id="bigint(vec_id)", embedding=f"embedding::array<{numeric_type}>"
        )
    )
    valid_df = valid_df.filter(f"vec_id IS NOT NULL AND {is_finite}")
    n_partitions = max(math.ceil(df.count() / partition_rows), 1)
    vectors = valid_df.groupBy("vec_id").agg(*named_columns(embedding="min(embedding)"))
    return (
        vectors.selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {n_partitions})) AS {partition_col}"
        ),
        n_partitions,
    )


def _build_trees(sharded_df: DataFrame, n_shards: int) -> DataFrame:
    def build_tree(shard: pa.Table) -> pa.Table:
        vectors = shard["embedding"].combine_chunks()
        n_dims = pc.max(pc.list_value_length(vectors)).as_py()
        tree = BallTree.build(shard["vec_id"].to_numpy(), _to_matrix(vectors, n_dims))
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    repartitioned_df = sharded_df.repartitionById(
        min(n_shards, get_shuffle_partitions(sharded_df)), "shard"
    )
    return repartitioned_df.groupBy("shard").applyInArrow(
        build_tree, "shard int, tree binary"
    )


def _iter_search_rounds(n_shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _pair_blocks_with_trees(
    queries: DataFrame,
    n_blocks: int,
    trees: DataFrame,
    n_shards: int,
    shard_offsets: range,
) -> DataFrame:
    """Return one row per block of ``queries`` and ``tree`` that it searches in this round.

    Blocks start at different shards to balance the load from the first round. A tree searched by
    many blocks is replicated across salt values (``lane``) to bound the work per join key.
    """
    n_salts = math.ceil(
        n_blocks * len(shard_offsets) / n_shards / _BLOCKS_PER_TREE_COPY
    )
    queries_expr = "collect_list(struct(vec_id, embedding, floor_score, floor_id))"
    blocks = queries.groupBy("block").agg(*named_columns(queries=queries_expr))
    shards_expr = f"transform(sequence({shard_offsets[0]}, {shard_offsets[-1]}), step -> (block + step) % {n_shards})"
    salt_expr = f"int(pmod(xxhash64(block), {n_salts}))"
    salted_blocks = blocks.selectExpr(
        "queries", f"{salt_expr} AS lane", f"explode({shards_expr}) AS shard"
    )
    tree_replicas = trees.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS lane"
    )
    join_keys = ["shard", "lane"]
    n_partitions = get_shuffle_partitions(queries)
    salted_blocks, tree_replicas = (
        df.repartition(n_partitions, *join_keys)
        for df in (salted_blocks, tree_replicas)
    )
    return salted_blocks.join(tree_replicas.hint("merge"), join_keys).select(
        "queries", "tree"
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], k: int, exclude_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, tree_bytes in zip(batch["queries"], batch["tree"]):
            ids, vectors, *thresholds = block.values.flatten()
            tree = BallTree.from_bytes(tree_bytes.as_py())
            top_k = TopKResults(k, *map(_to_masked_array, thresholds))
            excluded_ids = ids.to_numpy() if exclude_own_id else None
            tree.search(_to_matrix(vectors, tree.points.shape[1]), excluded_ids, top_k)
            query_indices, *results = top_k.found()
            yield pa.record_batch(
                [ids.take(query_indices), *results], ["query_id", "vec_id", "score"]
            )


def _to_masked_array(values: pa.Array) -> np.ma.MaskedArray:
    null_mask = values.is_null().to_numpy(zero_copy_only=False)
    return np.ma.masked_array(values.fill_null(0).to_numpy(), null_mask)


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Zero-pad or truncate vectors to rows of ``n_dims``; dropped values would only multiply zeros."""
    values = vectors.flatten().to_numpy()
    row, column = expand_run_lengths(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), n_dims), values.dtype)
    in_bounds = column < n_dims
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix
