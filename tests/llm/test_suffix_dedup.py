"""Tests for suffix-array deduplication against a brute-force substring index."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from personmonth.llm.queries import repeated_passages
from personmonth.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from personmonth.llm.suffix_dedup import find_repeats, remove_repeats
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


@given(st.text("ab\x00é", min_size=8, max_size=60), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    encoded = text.encode()
    substrings = [encoded[i : i + depth] for i in range(len(encoded) - depth + 1)]
    suffix_array, lcp = build_suffix_array(encoded, np.arange(len(substrings)), depth)
    assert [substrings[i] for i in suffix_array] == sorted(substrings)
    prefix_lengths = (
        [len(os.path.commonprefix([s, substrings[i]])) for s in substrings[:i]]
        for i in suffix_array
    )
    assert longest_previous_factors(suffix_array, lcp).tolist() == [
        max(lengths, default=0) for lengths in prefix_lengths
    ]


def generate_overlapping_rows(seed, length):
    """Generate documents mixing random words with excerpts of one passage, sized near `length`."""
    rng = random.Random(seed)
    passage = corpora.prose(rng, length)

    def sample_excerpt():
        start = rng.randrange(length)
        return passage[start : start + rng.randint(length // 2, 2 * length)]

    texts = [
        sample_excerpt().join(corpora.generate_words(rng, rng.randint(2, 3)))
        for _ in range(60)
    ]
    periodic_texts = [
        "a" * length,
        "a" * (length + 1),
        "ab" * length,
        "é" * length,
        "b" * length,
    ]
    return list(
        enumerate(
            [
                *texts,
                *texts[:3],
                *periodic_texts,
                *EDGE_CASE_TEXTS,
                corpora.prose(rng, 300),
            ]
        )
    )


@pytest.mark.parametrize(
    ("length", "max_bucket_pieces"), [(5, 128), (40, 3), (400, 128)]
)
def test_repeated_and_later_spans_match_brute_force(spark, length, max_bucket_pieces):
    rows = generate_overlapping_rows(length, length)
    result_df = find_repeats(
        make_documents_df(spark, rows), length, max_bucket_pieces
    ).drop("text")
    assert_same_rows(result_df, brute_force.repeated_spans(rows, length))


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark, either_join):
    passage = corpora.prose(random.Random(1), 100)
    rows = [(doc_id, f"{doc_id:03d}{passage}{doc_id:03d}") for doc_id in range(400)]
    result_df = find_repeats(make_documents_df(spark, rows)).drop("text")
    assert_same_rows(result_df, brute_force.repeated_spans(rows, 400))


def test_removal_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    rows = [
        (1, "ä0123456789ö"),
        (2, "<Ĥ0123456789ü>"),
        (None, "-0123456789-"),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = remove_repeats(
        make_documents_df(spark, rows), min_length=10
    ).drop("removed_spans")
    assert_same_rows(
        deduplicated_df, [rows[0], (2, "<>"), (None, "--"), (3, None), (4, "")]
    )


def test_matches_cross_block_boundaries_but_not_document_boundaries(spark):
    rng = random.Random(2)
    long_text = corpora.prose(rng, 120_000).encode("ascii", "ignore").decode()
    passage = "0123456789"
    rows = [
        (1, long_text),
        (2, f"[{long_text[524_000:524_700]}]"),
        (3, passage * 30),
        (4, passage * 30),
    ]
    deduplicated_df = remove_repeats(
        make_documents_df(spark, rows), keep_first=False
    ).drop("removed_spans")
    assert_same_rows(
        deduplicated_df,
        [(1, long_text[:524_000] + long_text[524_700:]), (2, "[]"), *rows[2:]],
    )


def test_duplicate_rows_have_repeated_spans_but_no_later_spans(spark):
    text = corpora.prose(random.Random(3), 30).encode("ascii", "ignore").decode()
    docs_df = make_documents_df(spark, [(1, text), (1, text), (2, f"#{text[20:90]}#")])
    result_df = find_repeats(corpora.with_conflicting_columns(docs_df), min_length=40)
    full_spans = [{"start": 0, "end": len(text)}]
    excerpt_spans = [{"start": 1, "end": 71}]
    expected = [
        (1, full_spans, []),
        (1, full_spans, []),
        (2, excerpt_spans, excerpt_spans),
    ]
    assert_same_rows(
        result_df.select("doc_id", "repeated_spans", "later_spans"), expected
    )
    corpora.assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize(("length", "max_bucket_pieces"), [(1, 128), (8, 2), (50, 128)])
def test_repeated_and_later_word_spans_match_brute_force(
    spark, length, max_bucket_pieces
):
    rows = generate_overlapping_rows(length, 8 * length)
    docs_df = make_documents_df(spark, rows)
    result_df = find_repeats(
        docs_df, max_bucket_pieces=max_bucket_pieces, min_words=length
    )
    spans_df = result_df.select("doc_id", "repeated_word_spans", "later_word_spans")
    assert_same_rows(spans_df, brute_force.repeated_word_spans(rows, length))


def test_counts_fifty_word_repeats_when_no_bytes_are_removed(
    spark, tmp_path, either_join
):
    short_words, long_words = (
        [f"{stem}{i}" for i in range(51)] for stem in ("é", "lengthy")
    )
    texts = [
        f"one {' '.join(short_words)} two",
        f"three {' '.join(short_words)} four",
        " ".join(short_words[:50]),
        " ".join(short_words[:49]),
        " ".join(long_words),
        "\r\n\t\v\f".join(long_words),
        " ".join(long_words),
        None,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    result_df = repeated_passages(spark, corpora.write_tables(tmp_path, documents=rows))
    expected = [
        (doc_id, 0, count) for doc_id, count in enumerate([51, 51, 50, 0, 51, 51, 0, 0])
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_repeated_words"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(make_documents_df(spark, []))) == []
