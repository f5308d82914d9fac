"""Full-table queries for each corpus operator, given a Spark session and a tables directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from personmonth.llm import bpe
from personmonth.llm.line_dedup import delete_repeated_lines
from personmonth.llm.mixing import mix_sources
from personmonth.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from personmonth.llm.quality_grades import (
    grade_documents,
    ratings_from_labels,
    train_grade_model,
)
from personmonth.llm.quality_rules import apply_quality_rules, train_quality_model
from personmonth.llm.sharding import shard_by_bytes
from personmonth.llm.suffix_dedup import find_repeats, split_around_spans
from personmonth.llm.top_k import top_k_inner_products
from personmonth.llm.url_filter import apply_url_rules
from personmonth.sources.storage import Folder
from personmonth.sources.tables import repartition_if_small, get_table_folder

VOCABULARY_FILE = "word_bpe_49k.json"

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(get_table_folder(Folder(spark, tables_dir), name).path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    docs = read_table(spark, tables_dir, "documents")
    return repartition_if_small(docs, Folder(spark, tables_dir), "documents")


def load_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the corpus vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.load(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, quantized in steps of 1/64."""
    # A component that would overflow a long becomes null, which excludes its vector.
    quantize_expr = f"if(abs(64 * double(x)) < {2.0**63}D, floor(64 * double(x)), NULL)"
    vectors = read_table(spark, tables_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS embedding"
    )
    return top_k_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's metrics, quality and toxicity probabilities, and verdict."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return apply_quality_rules(docs, model).drop("text")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the deleted lines."""
    deduplicated_df = delete_repeated_lines(read_documents(spark, tables_dir))
    return deduplicated_df.selectExpr(
        "doc_id",
        "bigint(size(deleted_lines)) AS n_deleted_lines",
        "deleted_lines",
        "text",
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return bpe.round_trip(docs, load_vocabulary(spark)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its byte size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule, and allow/block verdict."""
    verdicts_df = apply_url_rules(read_table(spark, tables_dir, "pages"), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document statistics for removing all copies of repeated 400-byte substrings.

    ``n_removed_later`` is the number of bytes removed if first occurrences are kept.
    ``n_repeated_words`` counts the words in repeated 50-word passages, regardless of byte length.
    """

    def sum_span_lengths(spans_col: str) -> str:
        return f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"

    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return find_repeats(docs, min_words=50).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        f"{sum_span_lengths('repeated_spans')} AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        f"sha2(concat_ws('', {split_around_spans('repeated_spans')}), 256) AS kept_sha256",
        f"{sum_span_lengths('later_spans')} AS n_removed_later",
        f"{sum_span_lengths('repeated_word_spans')} AS n_repeated_words",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with 85% similar five-word shingle sets."""
    return find_near_duplicate_groups(
        read_documents(spark, tables_dir), SimilarityConfig(threshold=0.85)
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(docs, n_shards=8).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's expected grade (0 = junk, 1 = toxic, 2 = clean) and verdict."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    model = train_grade_model(
        docs, ratings_from_labels(read_table(spark, tables_dir, "labels"))
    )
    return grade_documents(docs, model).drop("text")
