"""Tests for the built-in corpus queries on sample, edge-case and empty tables."""

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from personmonth.llm import definitions, queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force, corpora


def read_document_texts(tables):
    return collect_rows(
        pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
    )


def make_sql_check(reference_sql):
    def check(result, tables):
        with duckdb.connect() as conn:
            for name in corpora.SCHEMAS:
                conn.read_parquet(f"{tables}/{name}.parquet").create_view(name)
            expected = conn.sql(reference_sql).to_arrow_table()
            actual_rel, expected_rel = map(conn.from_arrow, (result, expected))
            assert (actual_rel.columns, actual_rel.types) == (
                expected_rel.columns,
                expected_rel.types,
            )
        assert_same_rows(result, expected)

    return check


def has_the_measures(result, tables):
    metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in read_document_texts(tables)
    ]
    expected = [(*row, row[1] < 50 or 2 * row[-1] > row[1]) for row in metrics]
    assert_same_rows(result.drop_columns(["p_junk", "p_toxic", "kept"]), expected)
    assert (True, True) not in collect_rows(result.select(["base_failed", "kept"]))


def has_the_library_tokens(result, tables):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )

    def compute_digests(text):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        return len(token_ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    assert_same_rows(
        result,
        [
            (doc_id, *compute_digests(text))
            for doc_id, text in read_document_texts(tables)
        ],
    )


def has_sizes_and_checksums(result, tables):
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in read_document_texts(tables)
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    assert set(result["shard"].to_pylist()) <= set(range(8))


def has_only_given_documents(result, tables):
    sampled_docs = collect_rows(result.select(["doc_id", "text"]))
    input_docs = read_document_texts(tables)
    assert set(sampled_docs) <= set(input_docs) and len(sampled_docs) == pytest.approx(
        len(input_docs), rel=0.3
    )


def has_every_document(result, tables):
    assert_same_rows(
        result.select(["doc_id"]), [row[:1] for row in read_document_texts(tables)]
    )


CHECKS = {
    queries.nearest_vectors: make_sql_check(definitions.NEAREST_VECTORS_SQL),
    queries.quality_verdicts: has_the_measures,
    queries.deduplicated_lines: make_sql_check(definitions.DEDUPLICATED_LINES_SQL),
    queries.token_digests: has_the_library_tokens,
    queries.mixed_documents: has_only_given_documents,
    queries.url_verdicts: make_sql_check(definitions.URL_VERDICTS_SQL),
    queries.repeated_passages: make_sql_check(definitions.REPEATED_PASSAGES_SQL),
    queries.near_duplicates: make_sql_check(definitions.NEAR_DUPLICATES_SQL),
    queries.document_shards: has_sizes_and_checksums,
    queries.quality_grades: has_every_document,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates on small tables."""
    table_dirs = {
        "sample": sample_dir,
        "odd": corpora.write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": corpora.write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_case(query, tables):
        CHECKS[query](query(spark, table_dirs[tables]).toArrow(), table_dirs[tables])

    selected_items = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.name: pool.submit(run_case, **item.callspec.params)
            for item in selected_items
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", CHECKS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_returns_expected_result(request, outcomes, query, tables):
    outcomes[request.node.name].result()
