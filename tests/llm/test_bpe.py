"""Test that tree-merged BPE encoding matches encoding each text in a single pass."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from personmonth.llm import bpe, token_tree
from personmonth.llm.token_tree import Codec, merge_encodings, bisect_text
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

# Texts whose tokenization depends on long-range context.
UNSPLIT_TEXTS = (
    "a" * 5001,
    "ab" * 2000 + "a",
    " " * 3000 + "x" + "\n" * 3000,
    "'" * 1500 + "s" + "'s" * 900,
    "<|endoftext|>" * 300,
    "e" + "\u0323\u0301" * 900 + " \u1100\u1161\u11a8" * 400,
    "".join(random.Random(1).choices("etaoin", k=6000)),
    "".join(random.Random(2).choices("中文本\U0001f600é1.", k=3000)),
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def codec(path) -> Codec:
    return Codec(path.read_text())


@pytest.fixture(scope="module")
def vocabulary(spark, path) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(spark, str(path))


def encode_whole_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_tree_merge(text, leaf_chars, encode):
    leaves = bisect_text(text, leaf_chars)
    return merge_encodings(leaves, [encode(leaf) for leaf in leaves], encode)[
        1
    ].tolist()


PIECES = st.sampled_from(
    [
        "a",
        "the",
        " ",
        "\n",
        "'s",
        "'",
        "7",
        ".",
        "Σ",
        "İ",
        "\u0301",
        "\u0323",
        "<|endoftext|>",
    ]
)
RUNS = st.tuples(PIECES | st.text(max_size=3), st.sampled_from([1, 1, 2, 3, 40, 300]))
TEXTS = st.lists(RUNS, max_size=25).map(
    lambda runs: "".join(piece * n for piece, n in runs)
)


@settings(deadline=None, max_examples=60)
@given(text=TEXTS, leaf_chars=st.sampled_from([150, 700]))
def test_tree_merge_and_word_cache_match_whole_text_encoding(
    tokenizer, codec, text, leaf_chars
):
    assert encode_with_tree_merge(text, leaf_chars, codec.encode) == encode_whole_text(
        tokenizer, text
    )
    assert codec.encode_all(pa.array([text, ""])).to_pylist() == [
        encode_whole_text(tokenizer, text),
        [],
    ]


def test_word_cache_eviction_preserves_token_ids(tokenizer, codec, monkeypatch):
    monkeypatch.setattr(token_tree, "MAX_REMEMBERED_WORDS", 100)
    for seed in range(5):
        text = corpora.prose(random.Random(seed), 300)
        assert codec.encode_all(pa.array([text])).to_pylist() == [
            encode_whole_text(tokenizer, text)
        ]


def test_tree_merge_reencodes_only_small_windows_of_prose(tokenizer, codec):
    text = corpora.prose(random.Random(3), 20_000)
    encoded_lengths = []

    def encode_spy(chunk):
        encoded_lengths.append(len(chunk))
        return codec.encode(chunk)

    assert encode_with_tree_merge(text, 16_000, encode_spy) == encode_whole_text(
        tokenizer, text
    )
    assert sum(encoded_lengths) < 1.2 * len(text)


def test_round_trip_matches_tokenizer_on_edge_case_long_and_duplicate_rows(
    spark, tokenizer, vocabulary
):
    texts = [*EDGE_CASE_TEXTS, *UNSPLIT_TEXTS, corpora.prose(random.Random(4), 8000)]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    token_ids = [encode_whole_text(tokenizer, text) for _, text in rows]
    decoded = tokenizer.decode_batch(token_ids, skip_special_tokens=False)
    expected = [(*row, *results) for row, *results in zip(rows, token_ids, decoded)]
    docs = make_documents_df(spark, rows)
    assert_same_rows(bpe.round_trip(docs, vocabulary, leaf_chars=1000), expected)
    assert_same_rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary), expected)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer, vocabulary):
    ids_df = make_df(
        spark, [(None,), ([],), ([320, None, -1, 10**6, 321],)], "ids array<int>"
    )
    decoded_df = bpe.decode(ids_df, vocabulary).select("decoded")
    assert_same_rows(decoded_df, [("",), ("",), (tokenizer.decode([320, 321]),)])


def test_preserves_extra_columns_and_handles_empty_input(spark, vocabulary):
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, [(1, "short"), (2, "longer " * 9)])
    )
    corpora.assert_conflicting_columns_preserved(
        bpe.encode(docs, vocabulary, leaf_chars=10)
    )
    assert (
        collect_rows(bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary))
        == []
    )
