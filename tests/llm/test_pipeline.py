"""Test each stage of the corpus pipeline on documents with known data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from personmonth.llm.queries import read_documents
from personmonth.operators.staging import stage
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpora

RNG = random.Random(1)
LABELLED_TEXTS = corpora.generate_labelled_texts(RNG, 300)
CLEAN_IDS = {n for n, (_, *labels) in enumerate(LABELLED_TEXTS) if labels == [1, 0]}
SINGLE_LINE_TEXT = corpora.prose(RNG, 300, per_line=300)
FOOTER = corpora.prose(RNG, 60)
OWN_PART = corpora.prose(RNG, 80)
INJECTED_DOCS = {
    301: LABELLED_TEXTS[2][0],
    302: SINGLE_LINE_TEXT,
    303: corpora.apply_random_edits(RNG, SINGLE_LINE_TEXT, 2),
    304: f"{corpora.prose(RNG, 80)}\n{FOOTER}",
    305: f"{OWN_PART}\n{FOOTER}",
    306: corpora.prose(RNG, 30_000),
    307: None,
    308: " \n",
    None: corpora.prose(RNG, 80),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rows = [
        *enumerate(text for text, _, _ in LABELLED_TEXTS),
        *INJECTED_DOCS.items(),
        (302, SINGLE_LINE_TEXT),
    ]
    sources = ("web", "web", "web", "books", "books", "code", None)
    return corpora.write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=[(*row, None, sources[(row[0] or 0) % 7], None) for row in rows],
        labels=[(n, *labels) for n, (_, *labels) in enumerate(LABELLED_TEXTS[:220])],
    )


@pytest.fixture(scope="module")
def after(spark, tables):
    """Return each stage's output for documents that have extra columns with conflicting names."""
    stage_outputs = {
        "start": corpora.with_conflicting_columns(read_documents(spark, tables))
    }
    for name, apply_stage in corpus_pipeline.STAGES:
        stage_outputs[name] = stage(
            apply_stage(spark, [*stage_outputs.values()][-1], tables)
        )
    return stage_outputs


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))


def test_quality_classifier_drops_junk_toxic_and_blank_documents(after):
    assert set(count_doc_ids(after["quality_classifier"])) == CLEAN_IDS | set(
        INJECTED_DOCS
    ) - {307, 308}


def test_line_dedup_removes_only_repeated_lines(after):
    input_rows = collect_rows(after["quality_classifier"].select("doc_id", "text"))
    expected = [
        (n, OWN_PART if n == 305 else text) for n, text in input_rows if n != 301
    ]
    deduped_df = after["line_dedup"].select("doc_id", "text", "n_chars")
    assert_same_rows(deduped_df, [(n, text, len(text)) for n, text in expected])


def test_near_dedup_keeps_one_document_per_group(after):
    assert count_doc_ids(after["line_dedup"]) - count_doc_ids(
        after["minhash_near_dedup"]
    ) == {302: 1, 303: 1}


def test_mixing_resamples_documents_and_all_samples_are_tokenized(after):
    input_counts = count_doc_ids(after["minhash_near_dedup"])
    sampled_counts = count_doc_ids(after["source_mixing"])
    assert set(sampled_counts) < set(input_counts) and max(sampled_counts.values()) > 1
    assert (
        count_doc_ids(
            after["bpe_tokens"].filter("n_tokens = size(ids) AND n_tokens > 0")
        )
        == sampled_counts
    )


def test_all_stages_except_last_preserve_input_schema(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert after[name].dtypes == after["start"].dtypes
        corpora.assert_conflicting_columns_preserved(after[name])


def test_end_to_end_run_matches_stage_by_stage_output(spark, tables, after):
    assert_same_rows(corpus_pipeline.run(spark, tables), after["bpe_tokens"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, corpora.write_tables(tmp_path))) == []
    )
