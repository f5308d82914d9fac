"""Test that Poisson resampling produces the expected distribution and source proportions."""

import math
from collections import Counter

import pytest

from personmonth.llm.mixing import (
    Mixture,
    sample_mixture,
    mix_sources,
    compute_source_rates,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'123456789' AS text", source_expr
    )


def test_sampling_rates_give_each_source_its_target_share(docs):
    expected = [
        ("web", 160_000, 4 / 7, 0.75),
        ("books", 40_000, 2 / 7, 1.5),
        (None, 10_000, 1 / 7, 3.0),
    ]
    assert_same_rows(compute_source_rates(docs), expected)


def test_applies_explicit_weights_and_excludes_unlisted_sources(docs, either_join):
    mixed_df = sample_mixture(docs, Mixture({"web": 1, None: 3, "absent": 9}, epochs=2))
    assert mixed_df.columns == docs.columns
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert counts == pytest.approx({"web": 10_500, None: 31_500}, rel=0.03)


def test_document_copies_are_poisson_distributed_and_numbered_sequentially(docs):
    mixed_df = mix_sources(docs, Mixture(temperature=1, epochs=1.5))
    rows = collect_rows(mixed_df.select("doc_id", "copy_no"))
    copy_counts = Counter(doc_id for doc_id, _ in rows)
    assert set(rows) == {
        (doc_id, n) for doc_id, count in copy_counts.items() for n in range(count)
    }
    observed = Counter(copy_counts[doc_id] for doc_id in range(21_000))
    for count in range(7):
        expected = 21_000 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(observed[count] - expected) < 4 * math.sqrt(expected)


def test_upsamples_tiny_source_without_partition_skew(spark, docs):
    input_df = docs.union(make_df(spark, [(-1, "123456789", "rare")], SCHEMA))
    mixed_df = mix_sources(input_df, Mixture({"rare": 1})).selectExpr(
        "spark_partition_id()", "copy_no"
    )
    partition_ids, copy_numbers = zip(*collect_rows(mixed_df))
    assert sorted(copy_numbers) == list(range(len(copy_numbers)))
    assert len(copy_numbers) == pytest.approx(21_001, rel=0.03)
    assert max(Counter(partition_ids).values()) < len(copy_numbers) / 6


def test_shuffle_order_is_global_and_depends_only_on_seed(docs):
    mixed_rows = collect_rows(
        mix_sources(docs).select("shuffle_key", "doc_id", "source")
    )
    assert [row[0] for row in mixed_rows] == sorted(row[0] for row in mixed_rows)
    assert {source for _, _, source in mixed_rows[:100]} == {"web", "books", None}
    repartitioned_df = mix_sources(docs.repartition(3))
    assert mixed_rows == collect_rows(
        repartitioned_df.select("shuffle_key", "doc_id", "source")
    )
    assert [row[1:2] for row in mixed_rows] != collect_rows(
        mix_sources(docs, seed=1).select("doc_id")
    )


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    rows = [(None, None, None), (None, "x" * 500_000, "a"), (1, "", "a"), (1, "", "a")]
    docs = make_df(spark, rows, SCHEMA)
    upsampling_mixture = Mixture(temperature=1, epochs=12)
    sampled_counts = Counter(collect_rows(sample_mixture(docs, upsampling_mixture)))
    assert set(sampled_counts) == set(rows) and sampled_counts[rows[-1]] % 2 == 0
    conflicting_df = corpora.with_conflicting_columns(docs)
    corpora.assert_conflicting_columns_preserved(
        mix_sources(conflicting_df, upsampling_mixture)
    )
    assert (
        collect_rows(mix_sources(docs.limit(0)))
        == collect_rows(mix_sources(docs, Mixture({})))
        == []
    )
    with pytest.raises(ValueError):
        Mixture({"a": -1})
