"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

A single bucket can hold a third of the corpus, so its candidate pairs are never enumerated.

1. Documents with identical shingle sets are collapsed into one representative.
2. Each bucket gets a *pivot*: the member with the largest total bucket size, which is the most
   typical text of a group. Each candidate is verified in a bounded block along with its best pivot.
   This connects nearly all of a group in a single pass over its texts.
3. Buckets whose members are now all connected are skipped. In the rest, documents outside the
   pivot's group are verified against all members, block by block. Where that is expensive, an exact
   bound first prunes documents that have too little overlap with other groups.

Any two documents that share a bucket are thus either connected or proven to be below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from personmonth.functions.sql import named_columns
from personmonth.llm.columns import (
    DOCUMENT_KEY,
    stash_columns,
    get_shuffle_partitions,
    restore_columns,
)
from personmonth.llm.shingles import (
    compute_band_hashes,
    choose_lsh_bands,
    build_inverted_index,
    compute_intersection_sizes,
    compute_shingle_sets,
    super_minhash,
)
from personmonth.llm.text_arrays import lengths_to_offsets, text_slices
from personmonth.operators.components import connected_components, union_find
from personmonth.operators.joins import prepare_lookup
from personmonth.operators.staging import run_concurrently, stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets reach the Jaccard ``threshold``.

    LSH bands use at most ``signature_length`` slots in total and are chosen so that a pair at the
    threshold shares no bucket with probability at most ``miss_rate``. Verification runs in blocks
    of about ``block_documents`` documents, or fewer if they reach ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    signature_length: int = 160
    miss_rate: float = 1e-6
    block_documents: int = 128
    block_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle have a word"
            )

    def is_reached(self, intersection, union):
        """Check the Jaccard threshold using integer arithmetic. Accepts arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle uses
    all its words as a single shingle. Texts that are null or have no words never match. Every match
    is verified against the full sets of 64-bit shingle hashes.

    ``component_id`` is the smallest id in the connected component. Exactly one row with that id is
    kept, even if the input has duplicate rows. Null ids sort last.
    """
    grouped = _with_representatives(docs, config)
    return grouped.selectExpr(
        "doc_id", "n_shingles", "keeper.doc_id AS component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with only the input columns."""
    duplicates = _with_representatives(docs, config).filter("NOT kept")
    duplicates = prepare_lookup(
        duplicates.selectExpr("doc", "doc = keeper.doc AS repeats_keeper").distinct()
    )
    rows = stash_columns(docs, doc=DOCUMENT_KEY)
    deduplicated = rows.join(duplicates, "doc", "left_anti")
    if not (representative_copies := duplicates.filter("repeats_keeper")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(representative_copies, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return restore_columns(deduplicated, docs)


def _with_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row a ``node`` id and its group's representative (``keeper``)."""
    rows = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "doc_id", "string(text) AS text")
    sketches = stage(_compute_sketches(rows, config))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    duplicate_sets = by_digest.agg(
        *named_columns(first="min(node)", copies="count(*)")
    ).filter("copies > 1")
    nodes = sketches.join(
        prepare_lookup(duplicate_sets.drop("copies")), "digest", "left"
    )
    nodes = nodes.selectExpr("*", "coalesce(first, node) AS label")
    for label_mapping in _iter_label_merges(
        nodes.filter("n_shingles > 0 AND label = node"), rows, config
    ):
        nodes = _relabel(nodes, label_mapping)
    nodes = stage(
        nodes.selectExpr("label", "n_shingles", "struct(doc, node, doc_id) AS own")
    )
    groups = (
        nodes.groupBy("label")
        .agg(*named_columns(first="min(own)", size="count(*)"))
        .filter("size > 1")
    )
    return nodes.join(prepare_lookup(groups), "label", "left").selectExpr(
        "own.*",
        "n_shingles",
        "coalesce(first, own) AS keeper",
        "coalesce(first.node = own.node, true) AS kept",
    )


def _compute_sketches(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_bands, rows_per_band = choose_lsh_bands(
        config.threshold, config.signature_length, config.miss_rate
    )

    @F.arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                shingle_sets = compute_shingle_sets(
                    texts[row_slice], config.shingle_words
                )
                buckets = compute_band_hashes(
                    super_minhash(shingle_sets, n_bands * rows_per_band), n_bands
                )
                columns = {
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                    "buckets": _to_list_array(buckets),
                }
                yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    # Node ids are materialized before they are referenced, so task retries cannot change them.
    node_id = F.monotonically_increasing_id().alias("node")
    sketches = rows.select("doc", "doc_id", compute_sketch("text").alias("sketch"))
    return sketches.select(node_id, "doc", "doc_id", "sketch.*")


def _to_list_array(hashes: np.ndarray | list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(row_hashes) for row_hashes in hashes])
    return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))


def _iter_label_merges(
    sketches: DataFrame, rows: DataFrame, config: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield mappings from ``label`` to ``component``, which must be applied in order."""
    candidates = stage(_find_candidates(sketches))
    texts = rows.join(prepare_lookup(candidates.select("doc", "node")), "doc").select(
        "node", "text"
    )
    texts, members = run_concurrently(
        rows.sparkSession,
        lambda: stage(texts.dropDuplicates(["node"])),
        lambda: stage(_with_pivots(candidates)),
    )
    label_mapping = _verify_candidates(
        _build_pivot_tiles(members, config), texts, config
    )
    yield label_mapping
    unresolved = stage(_find_unresolved_members(members, label_mapping))
    if not unresolved.isEmpty():
        remaining_candidates = _prune_by_overlap_bound(unresolved, texts, config)
        yield _verify_candidates(
            _build_unmatched_tiles(remaining_candidates, config), texts, config
        )


def _relabel(rows: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = rows.join(label_mapping, "label", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return nodes with shared ``buckets``, summing those buckets' sizes as ``centrality``."""
    memberships = sketches.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = prepare_lookup(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    aggregations = named_columns(
        centrality="sum(count)", buckets="collect_list(bucket)"
    )
    candidates = (
        memberships.join(shared_buckets, "bucket").groupBy("node").agg(*aggregations)
    )
    return candidates.join(sketches.select("node", "doc", "n_shingles"), "node")


def _with_pivots(candidates: DataFrame) -> DataFrame:
    memberships = candidates.selectExpr(
        "node", "n_shingles", "centrality", "explode(buckets) AS bucket"
    )
    pivots = memberships.groupBy("bucket").agg(
        *named_columns(best="max(struct(centrality, node))")
    )
    return memberships.join(prepare_lookup(pivots), "bucket").drop("centrality")


def _count_blocks(
    members: DataFrame, config: SimilarityConfig, output_column: str, **extra_aggs: str
) -> DataFrame:
    """Compute the number of blocks needed for the members of each ``pivot``."""
    by_count = f"count(*) / {config.block_documents}"
    by_size = f"least(sum(n_shingles) / {config.block_shingles}, count(*))"
    block_count_agg = {output_column: f"ceil(greatest({by_count}, {by_size}))"}
    return members.groupBy("pivot").agg(*named_columns(**block_count_agg, **extra_aggs))


def _block_id(n_blocks: str) -> str:
    return f"pmod(xxhash64(node), {n_blocks})"


def _tile_id(block: str, unmatched_block: str = "0") -> str:
    """Build SQL for a tile id. A pivot's tile ids are consecutive to spread them across tasks."""
    return f"shiftright(xxhash64(pivot), 2) + {unmatched_block} * n_blocks + {block}"


def _build_pivot_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each node to one block of its best pivot, replicating the pivot to all its blocks."""
    assignments = members.groupBy("node", "n_shingles").agg(
        *named_columns(pivot="max(best).node")
    )
    assignments = stage(assignments.filter("node != pivot"))
    block_counts = prepare_lookup(_count_blocks(assignments, config, "n_blocks"))
    blocks = assignments.join(block_counts, "pivot").selectExpr(
        f"{_tile_id(_block_id('n_blocks'))} AS tile",
        "explode(array(node, pivot)) AS node",
    )
    return blocks.distinct().selectExpr("*", "node AS label")


def _find_unresolved_members(members: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Return nodes in multi-group buckets by ``pivot``; ``stray`` flags those outside its group."""
    labelled = _relabel(members.selectExpr("*", "node AS label"), label_mapping)
    bucket_flags = labelled.groupBy("bucket").agg(
        *named_columns(mixed="min(label) != max(label)")
    )
    unresolved = labelled.join(prepare_lookup(bucket_flags.filter("mixed")), "bucket")
    nodes = unresolved.selectExpr(
        "best.node AS pivot", "node", "n_shingles", "label"
    ).distinct()
    with_pivot = nodes.join(
        label_mapping.withColumnRenamed("label", "pivot"), "pivot", "left"
    )
    return with_pivot.selectExpr(
        *nodes.columns, "label != coalesce(component, pivot) AS stray"
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """For pivots with multiple blocks, drop members that cannot match another group.

    A node's intersection with any node in another group is at most ``n_shared``, the number of its
    shingles that occur in other groups. The other node's remaining shingles add to their union.
    """
    large_pivots = _count_blocks(
        members, config, "n_blocks", smallest="min(n_shingles)"
    )
    large_pivots = prepare_lookup(large_pivots.filter("n_blocks > 1"))
    if large_pivots.isEmpty():
        return members
    tile_id = f"max_by({_tile_id(_block_id('n_blocks'))}, struct(n_blocks, pivot))"
    tiles = (
        members.join(large_pivots, "pivot")
        .groupBy("node", "label")
        .agg(*named_columns(tile=tile_id))
    )
    exclusive_counts = prepare_lookup(_count_exclusive_shingles(tiles, texts, config))
    n_shared = F.expr("n_shingles - coalesce(n_private, 0)")
    min_union = F.col("n_shingles") + F.greatest(F.col("smallest") - n_shared, F.lit(0))
    can_match = F.col("smallest").isNull() | config.is_reached(n_shared, min_union)
    with_stats = members.join(large_pivots, "pivot", "left").join(
        exclusive_counts, "node", "left"
    )
    return stage(with_stats.filter(can_match).select(*members.columns))


def _count_exclusive_shingles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Count each node's shingles that occur under no other label, as ``n_private``.

    Texts in a tile overlap heavily, so each tile emits an inverted index from shingle to nodes.
    """

    def build_tile_index(tile: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        shingles, offsets, row_indices = build_inverted_index(shingle_sets)
        labels, nodes = (
            tile[name].to_numpy()[row_indices] for name in ("label", "node")
        )
        columns = {
            "shingle": shingles.view(np.int64),
            "low": np.minimum.reduceat(labels, offsets),
            "high": np.maximum.reduceat(labels, offsets),
            "holders": pa.ListArray.from_arrays(np.append(offsets, len(nodes)), nodes),
        }
        return pa.table(columns)

    schema = "shingle long, low long, high long, holders array<long>"
    index = stage(_group_by_tile(tiles, texts).applyInArrow(build_tile_index, schema))
    shingle_flags = index.groupBy("shingle").agg(
        *named_columns(mixed="min(low) != max(high)")
    )
    exclusive = index.filter("low = high").join(
        prepare_lookup(shingle_flags.filter("mixed")), "shingle", "anti"
    )
    postings = exclusive.selectExpr("explode(holders) AS node")
    return postings.groupBy("node").agg(*named_columns(n_private="count(*)"))


def _build_unmatched_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """For each pivot, build one tile per pair of an unmatched-node block and a member block."""
    block_counts = _count_blocks(members, config, "n_blocks").join(
        _count_blocks(members.filter("stray"), config, "n_stray_blocks"), "pivot"
    )
    member_args = (
        f"sequence(0, n_stray_blocks - 1), n -> {_tile_id(_block_id('n_blocks'), 'n')}"
    )
    unmatched_args = (
        f"sequence(0, n_blocks - 1), n -> {_tile_id('n', _block_id('n_stray_blocks'))}"
    )
    tile_ids = f"array_union(transform({member_args}), if(stray, transform({unmatched_args}), array()))"
    with_counts = members.join(prepare_lookup(block_counts), "pivot")
    return with_counts.selectExpr("node", "label", f"explode({tile_ids}) AS tile")


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each tile and merge matching labels into components."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        sizes = np.array([len(s) for s in shingle_sets])
        overlaps = compute_intersection_sizes(shingle_sets)
        is_match = np.triu(
            config.is_reached(overlaps, sizes[:, None] + sizes - overlaps), 1
        )
        edges = tile["label"].to_numpy()[np.argwhere(is_match)].tolist()
        star_edges = np.array(list(union_find(edges)), np.int64).reshape(-1, 2)
        return pa.table({"a": star_edges[:, 0], "b": star_edges[:, 1]})

    components = connected_components(
        _group_by_tile(tiles, texts).applyInArrow(find_edges, "a long, b long")
    )
    return prepare_lookup(components.withColumnRenamed("node", "label"))


def _group_by_tile(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    n_partitions = get_shuffle_partitions(texts)
    tile_texts = texts.join(prepare_lookup(tiles), "node").selectExpr(
        "*", f"int(pmod(tile, {n_partitions})) task"
    )
    return tile_texts.repartitionById(n_partitions, "task").groupBy("task", "tile")
