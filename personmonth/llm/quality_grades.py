"""Ordinal quality classifier using cumulative-link regression on hashed n-grams.

A single weight vector scores each text, and increasing thresholds map scores to grades. Every
rating therefore informs every boundary, and the cumulative grade probabilities can never cross.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personmonth.functions.sql import literal
from personmonth.llm.columns import stash_columns, restore_columns
from personmonth.llm.fitting import fit_cumulative_logit
from personmonth.llm.ngram_features import NgramCounter
from personmonth.llm.text_arrays import text_slices
from personmonth.llm.training import (
    VALID_TEXT,
    TrainingConfig,
    collect_examples,
    sample_labelled_documents,
    select_features,
)

LABEL_GRADES = ("junk", "toxic", "clean")


@dataclass(frozen=True)
class GradeModel:
    """``P(grade > g) = sigmoid(score - thresholds[g])``, with a score linear in ``features``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


@dataclass(frozen=True)
class SelectionCriteria:
    """Keep a text if ``P(grade >= min_grade) >= min_probability``, using the top grade by default.

    A text is also kept if its n-grams lower its score by at most ``benefit_of_doubt``, so a model
    trained on too few ratings to be confident defaults to keeping texts.
    """

    min_grade: int | None = None
    min_probability: float = 0.85
    benefit_of_doubt: float = 1.0


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Convert the 0/1 labels ``quality`` and ``toxic`` to a ``grade`` index into ``LABEL_GRADES``.

    The grade is null if the labels do not determine it.
    """
    readable_grade = "CASE WHEN toxic != 0 THEN 1 WHEN toxic = 0 THEN 2 END"
    return labels.selectExpr(
        "doc_id",
        f"CASE WHEN quality = 0 THEN 0 WHEN quality != 0 THEN {readable_grade} END AS grade",
    )


def train_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int = len(LABEL_GRADES),
    config: TrainingConfig = TrainingConfig(),
) -> GradeModel:
    """Fit the model to ``ratings`` (``doc_id``, ``grade`` from 0 to ``n_grades - 1``).

    Null and out-of-range grades are ignored; conflicting ratings for a text are all used.
    If there are no rated texts, the model assigns every document the top grade.
    """
    if n_grades < 2:
        raise ValueError("a scale needs at least two grades")
    top_grade = n_grades - 1
    valid_ratings = ratings.filter(f"grade BETWEEN 0 AND {top_grade}").selectExpr(
        "doc_id", "int(grade) grade"
    )
    sample = sample_labelled_documents(docs, valid_ratings, config)
    binary_targets = [
        f"CASE grade WHEN {g} THEN true WHEN {top_grade} THEN false END"
        for g in range(top_grade)
    ]
    features = select_features(sample, binary_targets, config)
    examples, table = collect_examples(sample, features)
    if not table.num_rows:
        return GradeModel(
            features, np.zeros(examples.n_weights), np.full(top_grade, -np.inf)
        )
    grades = table["grade"].to_numpy()
    return GradeModel(
        features, *fit_cumulative_logit(examples, grades, n_grades, config.l2)
    )


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Score each full text, adding ``score``, ``expected_grade``, ``tail_probability``, ``kept``.

    ``tail_probability`` is the probability of the minimum required grade or higher, and ``kept``
    flags texts that meet ``criteria``. Texts that are null or have no words get null in all three
    numeric columns and are not kept. Rows are scored independently, without a shuffle.
    """
    scored, output_exprs = _score_documents(docs, model, criteria)
    return restore_columns(scored, docs, **output_exprs)


def select_by_grade(
    docs: DataFrame,
    model: GradeModel,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Return the rows kept by :func:`grade_documents`, with only the input columns."""
    scored, output_exprs = _score_documents(docs, model, criteria)
    return restore_columns(scored.filter(output_exprs["kept"]), docs)


def _score_documents(
    docs: DataFrame, model: GradeModel, criteria: SelectionCriteria
) -> tuple[DataFrame, dict[str, str]]:
    top_grade = len(model.thresholds)
    min_grade = top_grade if criteria.min_grade is None else criteria.min_grade
    if not 1 <= min_grade <= top_grade:
        raise ValueError(f"min_grade must be from 1 to {top_grade}")

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = NgramCounter(model.features)
        for texts in batches:
            for row_slice in text_slices(texts):
                counts = counter(texts[row_slice])
                yield pa.array(
                    counts.scores(model.weights), pa.float64(), mask=counts.n_words == 0
                )

    tail_probs = [
        f"1 / (1 + exp({literal(threshold)} - score))"
        for threshold in model.thresholds.tolist()
    ]
    meets_probability = (
        f"{tail_probs[min_grade - 1]} >= {literal(criteria.min_probability)}"
    )
    return stash_columns(docs, text=VALID_TEXT).withColumn(
        "score", score_texts("text")
    ), {
        "score": "score",
        "expected_grade": " + ".join(tail_probs),
        "tail_probability": tail_probs[min_grade - 1],
        "kept": f"coalesce({meets_probability} OR score >= {literal(-criteria.benefit_of_doubt)}, false)",
    }
