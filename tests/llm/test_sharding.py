"""Tests for the balance and ordering guarantees of histogram-sort sharding."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from personmonth.llm.sharding import shard_by_bytes, write_shards
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="module")
def docs(spark):
    """Return skewed documents: a third share one text and the rest vary widely in size."""
    text_expr = (
        "if(id % 3 = 0, repeat('é', 150), concat(id, repeat('x', int(id * id % 500))))"
    )
    return spark.range(20_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    counts = Counter(row.shard for row in rows)
    expected_positions = [
        (shard, slot)
        for shard, count in sorted(counts.items())
        for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions
    return sizes


@pytest.mark.parametrize(
    ("n_shards", "tolerance"), [(1, 0.01), (3, 0.01), (8, 0.001), (50, 0)]
)
def test_shards_are_balanced_with_hot_key(docs, n_shards, tolerance):
    sharded_df = shard_by_bytes(docs, n_shards, tolerance)
    rows = sharded_df.selectExpr("*", "xxhash64(text) AS key").collect()
    assert sorted(row.doc_id for row in rows) == list(range(20_000))
    sizes = get_shard_sizes(rows)
    target_size = sizes.total() / n_shards
    assert sorted(sizes) == list(range(n_shards))
    assert all(
        abs(size - target_size) <= max(2 * tolerance * target_size, 510)
        for size in sizes.values()
    )
    rows_by_position = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert rows_by_position == sorted(rows, key=lambda row: (row.key, row.doc_id))


def test_plan_has_one_shuffle_and_no_python_udfs(docs):
    plan = get_physical_plan(shard_by_bytes(docs, 2))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_write_shards_preserves_slot_order(docs, tmp_path):
    sharded_df = shard_by_bytes(docs, 2, key="doc_id", size="1", tolerance=0)
    write_shards(sharded_df, str(tmp_path / "out"))
    for shard in range(2):
        files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        doc_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert doc_ids == list(range(10_000 * shard, 10_000 * (shard + 1)))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 2_000_000),
        (None, None),
        (1, ""),
        (-(2**63), "a"),
    ]
    sharded_df = shard_by_bytes(
        corpora.with_conflicting_columns(make_documents_df(spark, rows)), 30
    )
    assert set(get_shard_sizes(sharded_df.collect())) <= set(range(30))
    expected = [(doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_same_rows(sharded_df.select("doc_id", "text", "size"), expected)
    corpora.assert_conflicting_columns_preserved(sharded_df)
    assert collect_rows(shard_by_bytes(make_documents_df(spark, []), 8)) == []
