"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names.

Every stage accepts text of any length and returns an empty DataFrame for empty input. The first
stage drops text that is null or has no words; later stages pass it through, and it yields no
tokens. Deduplication keeps the smallest id among identical texts (nulls last), and duplicate rows
are removed from the third stage onward. A null source is treated as a separate source.
"""

from pyspark.sql import DataFrame, SparkSession

from personmonth.llm import bpe
from personmonth.llm.columns import stash_columns, restore_columns
from personmonth.llm.line_dedup import drop_repeated_lines
from personmonth.llm.mixing import sample_mixture
from personmonth.llm.near_dedup import drop_near_duplicates
from personmonth.llm.quality_grades import (
    ratings_from_labels,
    select_by_grade,
    train_grade_model,
)
from personmonth.llm.queries import load_vocabulary, read_documents, read_table
from personmonth.operators.staging import stage


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels``; drop wordless and likely junk or toxic texts."""
    ratings = ratings_from_labels(read_table(spark, sf_dir, "labels"))
    return select_by_grade(docs, train_grade_model(docs, ratings))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences and drop documents that contain nothing else.

    ``n_chars`` is recomputed, and is null for null text.
    """
    deduped_df = drop_repeated_lines(docs)
    char_counts_df = stash_columns(deduped_df, n_chars="bigint(char_length(text))")
    return restore_columns(char_counts_df, deduped_df, n_chars="n_chars")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 80%), keeping the smallest id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes."""
    return sample_mixture(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, token count, token ``ids`` and a hash of the decoded text."""
    tokenized_df = bpe.round_trip(
        docs.select("doc_id", "source", "text"), load_vocabulary(spark)
    )
    return tokenized_df.selectExpr(
        "doc_id",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_clean),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
