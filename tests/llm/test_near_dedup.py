"""Test SuperMinHash near-deduplication against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from personmonth.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from personmonth.llm.shingles import (
    choose_lsh_bands,
    compute_intersection_sizes,
    super_minhash,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def generate_near_duplicate_rows(seed):
    """Generate near-threshold copies, a chain of edits and texts dominated by a shared passage."""
    rng = random.Random(seed)
    original, passage, *chain = (
        corpora.prose(rng, n_words) for n_words in (200, 150, 200)
    )
    for _ in range(25):
        chain.append(corpora.apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(
            corpora.apply_random_edits(rng, original, rng.randrange(8))
            for _ in range(70)
        ),
        *(f"{passage} {corpora.prose(rng, rng.randint(5, 60))}" for _ in range(70)),
        *(original, original.upper(), original.replace(" ", "\t ")),
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = generate_near_duplicate_rows(1)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(threshold=0.85)
    )
    assert_same_rows(groups_df, brute_force.group_near_duplicates(rows, "0.85"))


def test_groups_match_brute_force_when_buckets_exceed_block_size(spark, either_join):
    rows = generate_near_duplicate_rows(2)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(block_documents=6)
    )
    assert_same_rows(groups_df, brute_force.group_near_duplicates(rows, "0.8"))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(threshold=0.85)
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_keeps_one_row_per_group_with_duplicate_long_and_null_rows(spark):
    rng = random.Random(3)
    long_text = corpora.prose(rng, 150_000)
    short_text = corpora.prose(rng, 50)
    shared_prefix_text = (
        f"{long_text[: len(long_text) // 2]} {corpora.prose(rng, 75_000)}"
    )
    expected = [
        (1, long_text),
        (3, shared_prefix_text),
        (4, short_text),
        (4, "same id"),
        (None, "no id"),
    ]
    expected += [(5, None), (6, ""), (6, "")]
    duplicates = [
        (2, corpora.apply_random_edits(rng, long_text, 300)),
        (4, short_text),
        (4, short_text),
        (None, short_text),
    ]
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, duplicates + expected)
    )
    deduped_df = drop_near_duplicates(docs)
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
    corpora.assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def generate_random_sets(rng, count, size):
    return list(rng.integers(2**63, size=(count, size)).astype(np.uint64))


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = generate_random_sets(np.random.default_rng(4), 600, 40)
    left, right = (
        super_minhash([u[offset : offset + 30] for u in unions], 128)
        for offset in (0, 10)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_early_termination_does_not_change_signatures():
    [elements] = generate_random_sets(np.random.default_rng(5), 1, 300)
    singleton_signatures = super_minhash(list(elements[:, None]), 32)
    assert (np.sort(singleton_signatures >> 32, axis=1) == np.arange(32)).all()
    set_signatures = super_minhash([elements[:size] for size in (2, 30, 300)], 32)
    assert (
        set_signatures
        == [singleton_signatures[:size].min(axis=0) for size in (2, 30, 300)]
    ).all()


def test_lsh_bands_meet_target_false_negative_rate():
    n_bands, n_rows = choose_lsh_bands(0.8, 160, 1e-6)
    assert n_bands * n_rows <= 160 and (1 - 0.8**n_rows) ** n_bands <= 1e-6
    with pytest.raises(ValueError):
        choose_lsh_bands(0.1, 8, 1e-6)


def test_computes_pairwise_intersection_sizes():
    sets = [np.array(members, np.uint64) for members in ([1, 2, 3], [2, 3, 4], [9])]
    assert np.triu(compute_intersection_sizes(sets), 1).tolist() == [
        [0, 2, 0],
        [0, 0, 0],
        [0, 0, 0],
    ]
