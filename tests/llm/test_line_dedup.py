"""Test winnowing-based line deduplication against a brute-force reference."""

import random
import re

import pytest

from personmonth.llm.line_dedup import (
    RunThreshold,
    delete_repeated_lines,
    drop_repeated_lines,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def generate_random_rows(seed):
    rng = random.Random(seed)
    lines = [*"abcde", "", " ", "a\r", "é" * 6, "a longer line", "x" * 30]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    return list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\n" * 20]))


@pytest.mark.parametrize(
    "size", [RunThreshold(2, 1), RunThreshold(3, 20), RunThreshold(5, 1000)]
)
def test_line_dedup_matches_brute_force(spark, size):
    rows = generate_random_rows(size.lines)
    expected = brute_force.remove_repeated_lines(rows, size.lines, size.n_bytes)
    assert_same_rows(
        delete_repeated_lines(make_documents_df(spark, rows), size), expected
    )


def test_keeps_shared_footer_only_in_first_document(spark, either_join):
    footer = "All rights reserved\nContact\nImprint"
    rows = [(n, f"Heading\nstory {n}\n{footer}\nend {n}") for n in range(3000)]
    deduped_df = drop_repeated_lines(make_documents_df(spark, rows[::-1]))
    rows_without_footer = [(n, text.replace(f"{footer}\n", "")) for n, text in rows[1:]]
    assert_same_rows(deduped_df, [rows[0], *rows_without_footer])


def test_removes_very_long_duplicate_run_entirely(spark):
    text = "\n".join(f"line {n}" for n in range(40_000))
    rows = [(1, text), (2, f"new\n{text}"), (3, text)]
    assert_same_rows(
        drop_repeated_lines(make_documents_df(spark, rows)), [(1, text), (2, "new")]
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a\nb\nc\nd"), (7, "a\nb\nc"), (7, "a\nb\nc"), (8, None), (9, "")]
    assert_same_rows(
        drop_repeated_lines(make_documents_df(spark, rows)), [(None, "d"), *rows[1:]]
    )


def test_avoids_python_udfs_and_handles_extra_columns_and_empty_input(spark):
    deduped_df = delete_repeated_lines(
        corpora.with_conflicting_columns(
            make_documents_df(spark, generate_random_rows(0))
        )
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(deduped_df))
    corpora.assert_conflicting_columns_preserved(deduped_df)
    assert collect_rows(delete_repeated_lines(make_documents_df(spark, []))) == []
