"""Quality filtering with fixed thresholds on text metrics and calibrated n-gram classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.functions.sql import literal
from personmonth.llm.columns import stash_columns, restore_columns
from personmonth.llm.fitting import fit_calibration, fit_logistic, sigmoid
from personmonth.llm.ngram_features import NgramCounter
from personmonth.llm.text_arrays import (
    TextBlock,
    mix64,
    ngram_hashes,
    expand_run_lengths,
    text_slices,
)
from personmonth.llm.training import (
    VALID_TEXT,
    TrainingConfig,
    collect_examples,
    sample_labelled_documents,
    select_features,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# One in this many labelled texts is held out of feature selection and fitting for calibration.
_CALIBRATION_EVERY = 5

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Target for each probability. Toxicity is trained on readable texts, as junk is dropped anyway.
_OUTCOMES = {"p_junk": "quality = 0", "p_toxic": "if(quality <=> 0, NULL, toxic != 0)"}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept.

    A probability threshold only rejects a text whose n-grams raise its log odds by more than
    ``benefit_of_doubt``, so a model with too few labels to be confident defaults to keeping texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_junk: float = 0.5
    max_toxic: float = 0.15
    benefit_of_doubt: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram ``features`` with the log-odds weights and intercept for each outcome."""

    features: np.ndarray
    log_odds: dict[str, tuple[np.ndarray, float]]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a logistic regression to each of the 0/1 labels ``quality`` and ``toxic``.

    Scores are calibrated to probabilities by Platt scaling on a held-out fifth of the sample. Null
    labels are ignored; an outcome with no labels gets probability 0.5 for every text.
    """
    outcomes = labels.selectExpr("doc_id", *_OUTCOMES.values()).toDF(
        "doc_id", *_OUTCOMES
    )
    sample = sample_labelled_documents(
        docs, outcomes.dropna(how="all", subset=list(_OUTCOMES)), config
    )
    train_split = sample.filter(f"lot % {_CALIBRATION_EVERY} != 0")
    features = select_features(train_split, list(_OUTCOMES), config)
    examples, table = collect_examples(sample, features)
    held_out = table["lot"].to_numpy() % _CALIBRATION_EVERY == 0

    def fit_calibrated(outcome: pa.ChunkedArray) -> tuple[np.ndarray, float]:
        has_label = outcome.is_valid().to_numpy()
        targets = outcome.fill_null(False).to_numpy()
        weights, intercept = fit_logistic(
            examples, targets, has_label & ~held_out, config.l2
        )
        calibration_mask = has_label & held_out
        slope, shift = fit_calibration(
            examples.scores(weights)[calibration_mask] + intercept,
            targets[calibration_mask],
        )
        return slope * weights, slope * intercept + shift

    return QualityModel(
        features, {name: fit_calibrated(table[name]) for name in _OUTCOMES}
    )


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add full-text metrics, both classifier probabilities and the filter result to every row.

    - ``n_words``, ``word_chars``: number of words, and of code points in those words.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by trigrams that repeat within the text.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``p_junk``, ``p_toxic``: classifier probabilities.
    - ``kept``: true if not ``base_failed`` and both probabilities are within the thresholds.

    Null text is treated as empty and fails. Rows are scored independently, without a shuffle.
    """
    fields = [
        *(f"{name} long" for name in _METRIC_COLUMNS),
        *(f"{name} double" for name in _OUTCOMES),
    ]

    @F.arrow_udf(", ".join(fields))
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = NgramCounter(model.features)
        for texts in batches:
            for row_slice in text_slices(texts):
                counts = counter(texts[row_slice])
                metrics = compute_text_metrics(TextBlock(texts[row_slice]))
                for name, (weights, intercept) in model.log_odds.items():
                    metrics[name] = sigmoid(counts.scores(weights) + intercept)
                yield pa.StructArray.from_arrays(list(metrics.values()), list(metrics))

    base_failed = (
        f"found.n_words < {thresholds.min_words} "
        f"OR 100 * found.n_repeat_words > {thresholds.max_repeat_percent} * found.n_words"
    )

    def within_limit(name: str, limit: float) -> str:
        min_limit = float(
            sigmoid(model.log_odds[name][1] + thresholds.benefit_of_doubt)
        )
        return f"found.{name} <= {literal(max(limit, min_limit))}"

    model_passed = f"{within_limit('p_junk', thresholds.max_junk)} AND {within_limit('p_toxic', thresholds.max_toxic)}"
    scored = stash_columns(docs, text=VALID_TEXT).withColumn(
        "found", score_texts("text")
    )
    metric_exprs = {name: f"found.{name}" for name in (*_METRIC_COLUMNS, *_OUTCOMES)}
    flag_exprs = {
        "base_failed": base_failed,
        "kept": f"NOT ({base_failed}) AND {model_passed}",
    }
    return restore_columns(scored, docs, **metric_exprs, **flag_exprs)


def compute_text_metrics(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute the heuristic quality metrics for each text in a block."""
    word_bytes = np.diff(
        np.append(0, np.cumsum(block.word_spans[1]))[block.word_bounds]
    )
    continuation_bytes = block.count(block.bytes & 0xC0 == 0x80)
    is_symbol = block.joined.translate(bytes(byte in SYMBOLS for byte in range(256)))
    values = (
        block.n_words,
        word_bytes - continuation_bytes,
        block.count(np.frombuffer(is_symbol, bool)),
        np.array([_count_duplicate_lines(text) for text in block.texts], np.int64),
        _count_repeated_words(block),
    )
    return dict(zip(_METRIC_COLUMNS, values))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(block: TextBlock) -> np.ndarray:
    text_indices, positions = expand_run_lengths(
        np.maximum(block.n_words - REPEAT_WINDOW + 1, 0)
    )
    window_starts = block.word_bounds[text_indices] + positions
    salts = mix64(np.arange(len(block), dtype=np.uint64))
    window_hashes = (
        ngram_hashes(block.word_hashes, REPEAT_WINDOW)[window_starts]
        ^ salts[text_indices]
    )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(block.word_hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), block.word_bounds))
