"""Tests for the URL trie against a linear scan of the rules. All URLs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from personmonth.llm.queries import URL_RULES
from personmonth.llm.url_filter import (
    VERDICTS,
    build_trie,
    apply_url_rules,
    find_longest_match,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import corpora

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/".__add__)


@given(
    st.lists(st.tuples(st.sampled_from(VERDICTS), HOSTS, PATHS), max_size=30),
    HOSTS,
    PATHS,
)
def test_trie_finds_longest_match_and_blocks_on_ties(rules, host, path):
    matches = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    trie = build_trie(
        (verdict, rule_host + rule_path) for verdict, rule_host, rule_path in rules
    )
    assert find_longest_match(trie, host, path) == (
        max(matches)[:0:-1] if matches else None
    )


def test_url_parsing_and_rule_precedence(spark):
    expected = [
        (
            "http://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "block"),
        (
            "x://a.net/fr/" + "b/" * 50_000,
            "a.net",
            "/fr/" + "b/" * 50_000,
            "net/fr/",
            "block",
        ),
        ("example.com/", "", "", None, "block"),
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages_df = make_df(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(apply_url_rules(pages_df, URL_RULES, default="block"), expected)


def test_avoids_shuffle_and_handles_conflicting_columns_and_empty_input(spark):
    pages_df = make_df(spark, [("http://a.com/", "old")], "url string, host string")
    result_df = apply_url_rules(corpora.with_conflicting_columns(pages_df), URL_RULES)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_rows(result_df.select("host")) == [("a.com",)]
    corpora.assert_conflicting_columns_preserved(result_df)
    assert collect_rows(apply_url_rules(pages_df.limit(0), [])) == []


def test_rejects_invalid_verdict_and_oversized_trie(spark):
    with pytest.raises(ValueError, match="not a verdict"):
        build_trie([("maybe", "com/")])
    with pytest.raises(ValueError, match="at most 10 "):
        apply_url_rules(make_df(spark, [], "url string"), URL_RULES, max_trie_bytes=10)
