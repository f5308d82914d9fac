"""Build a bounded classifier training set from a corpus and its labels.

Sampling and n-gram counting run in Spark, and only discriminative n-grams are kept as features.
Only feature counts are collected to the driver, never the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.functions.sql import named_columns
from personmonth.llm.ngram_features import (
    REPEATED_WORD_FEATURE,
    N_FEATURES,
    NgramCounter,
    NgramCounts,
)
from personmonth.llm.shingles import compute_shingle_sets
from personmonth.llm.text_arrays import text_batches, text_slices
from personmonth.operators.ranking import first_per_group
from personmonth.operators.staging import stage

VALID_TEXT = "make_valid_utf8(string(text))"

_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for classifier training.

    ``max_examples`` caps the number of labelled rows, which are sampled by a hash of their id and
    ``seed``. At most ``max_features`` n-grams are selected per defect to detect. Each must be
    ``min_ratio`` times as frequent in positive (defective) texts as in negative ones, with a
    likelihood-ratio statistic of at least ``min_evidence``. ``two_sided`` also allows n-grams that
    indicate the negative class; their weights accumulate in a long text and can outweigh a few
    toxic terms. ``l2`` is the ridge penalty.
    """

    max_examples: int = 20_000
    max_features: int = 1000
    min_ratio: float = 4.0
    min_evidence: float = 12.0
    two_sided: bool = False
    l2: float = 1.0
    seed: int = 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a bounded sample of ``text`` and labels, with a pseudorandom hash (``lot``) per text.

    Labels with no matching document or a null text are skipped. Texts with the same labels are
    deduplicated on their minimum and then their maximum shingle hash. Otherwise, the model would
    learn the vocabulary of a heavily duplicated page as a sign of a defect.
    """

    @F.arrow_udf("array<long>")
    def get_min_max_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                shingle_sets = (
                    hashes.view(np.int64)
                    for hashes in compute_shingle_sets(texts[row_slice], _SHINGLE_WORDS)
                )
                yield pa.array(
                    [[*hashes[:1], *hashes[-1:]] for hashes in shingle_sets],
                    pa.list_(pa.int64()),
                )

    label_cols = [name for name in labels.columns if name != "doc_id"]
    matched_labels = labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    randomized_labels = matched_labels.orderBy(
        F.xxhash64(F.lit(config.seed), "doc_id"), *label_cols
    )
    texts = docs.selectExpr("doc_id", "text").filter("text IS NOT NULL")
    texts = texts.join(
        F.broadcast(randomized_labels.limit(config.max_examples)), "doc_id"
    )
    sample = texts.groupBy("doc_id", *label_cols).agg(
        *named_columns(text=f"min({VALID_TEXT})")
    )
    sample = stage(sample.withColumn("extremes", get_min_max_shingles("text")))
    deduplicated_df = sample.drop("text")
    for hash_index in range(2):
        deduplicated_df = first_per_group(
            deduplicated_df, [f"get(extremes, {hash_index})", *label_cols], "doc_id"
        )
    selected_keys = deduplicated_df.select(
        F.struct("doc_id", *label_cols).alias("chosen")
    )
    sample = sample.join(
        F.broadcast(selected_keys),
        F.struct("doc_id", *label_cols) == F.col("chosen"),
        "semi",
    )
    return sample.selectExpr(
        *label_cols, "text", f"xxhash64({config.seed}, extremes) AS lot"
    )


def select_features(
    sample: DataFrame, label_exprs: Sequence[str], config: TrainingConfig
) -> np.ndarray:
    """Return the sorted union of the most discriminative features for each boolean label.

    A text is ignored for any label whose expression evaluates to null.
    """
    class_exprs = [
        f"({expr}) <=> {outcome}"
        for expr in label_exprs
        for outcome in ("true", "false")
    ]
    class_cols = [f"side_{i}" for i in range(len(class_exprs))]

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds each class's total document count.
        counter = NgramCounter()
        doc_freqs = np.zeros((len(class_cols), N_FEATURES + 1), np.int32)
        for batch in text_batches(batches):
            counts = counter(batch["text"])
            for class_col, class_freqs in zip(class_cols, doc_freqs):
                in_class = batch[class_col].to_numpy(zero_copy_only=False)
                np.add.at(class_freqs, counts.column[in_class[counts.row]], np.int32(1))
                class_freqs[-1] += in_class.sum()
        seen_features = np.flatnonzero(doc_freqs.any(axis=0))
        yield pa.record_batch(
            [seen_features, *doc_freqs[:, seen_features]],
            names=["feature", *class_cols],
        )

    labelled_df = sample.selectExpr("text", *class_exprs).toDF("text", *class_cols)
    partial_counts = labelled_df.mapInArrow(
        count_doc_frequencies,
        ", ".join(["feature long", *(f"{name} int" for name in class_cols)]),
    )
    totals = (
        partial_counts.groupBy("feature").sum(*class_cols).toDF("feature", *class_cols)
    )
    table = totals.filter(
        f"greatest({', '.join(class_cols)}) > 1 OR feature = {N_FEATURES}"
    ).toArrow()
    features, *counts = (
        column.to_numpy() for column in table.sort_by("feature").columns
    )
    selected_features = [
        features[
            _select_top_features(
                pos_counts[:-1], neg_counts[:-1], pos_counts[-1], neg_counts[-1], config
            )
        ]
        for pos_counts, neg_counts in zip(counts[::2], counts[1::2])
        if table.num_rows
    ]
    return np.unique(np.concatenate([[REPEATED_WORD_FEATURE], *selected_features]))


def _select_top_features(
    pos_counts: np.ndarray,
    neg_counts: np.ndarray,
    n_pos: int,
    n_neg: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the top feature indices, ranked by a G-test on per-class document frequencies."""

    def log_likelihood(hits: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(total, 1)) for n in (hits, total - hits)
        )

    alt_log_likelihood = log_likelihood(pos_counts, n_pos) + log_likelihood(
        neg_counts, n_neg
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(pos_counts + neg_counts, n_pos + n_neg)
    )
    meets_ratio = pos_counts * n_neg >= config.min_ratio * neg_counts * n_pos
    if config.two_sided:
        meets_ratio |= neg_counts * n_pos >= config.min_ratio * pos_counts * n_neg
    candidates = np.flatnonzero(meets_ratio & (g_statistic >= config.min_evidence))
    return candidates[
        np.argsort(-g_statistic[candidates], kind="stable")[: config.max_features]
    ]


def collect_examples(
    sample: DataFrame, features: np.ndarray
) -> tuple[NgramCounts, pa.Table]:
    """Collect the sample's feature counts and non-text columns in a deterministic order."""

    @F.arrow_udf("array<struct<column: int, count: int>>")
    def count_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = NgramCounter(features)
        for texts in batches:
            for row_slice in text_slices(texts):
                counts = counter(texts[row_slice])
                fields = [counts.column, counts.count.astype(np.int32)]
                yield pa.ListArray.from_arrays(
                    np.searchsorted(counts.row, np.arange(len(counts.n_words) + 1)),
                    pa.StructArray.from_arrays(fields, ["column", "count"]),
                )

    metadata_cols = [name for name in sample.columns if name != "text"]
    n_words = F.regexp_count("text", F.lit(r"\S+"))
    counts_df = sample.select(
        *metadata_cols, n_words.alias("n_words"), count_features("text").alias("cells")
    )
    table = counts_df.toArrow().sort_by([(name, "ascending") for name in metadata_cols])
    cells = table["cells"].combine_chunks()
    column, count = (field.to_numpy() for field in cells.flatten().flatten())
    row = pc.list_parent_indices(cells).to_numpy()
    word_counts = table["n_words"].to_numpy()
    counts = NgramCounts(row, column.astype(np.intp), count, word_counts, len(features))
    return counts, table.select(metadata_cols)
