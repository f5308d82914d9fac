"""Test both quality classifiers on held-out texts, and the text metrics against a reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from personmonth.llm import fitting, queries
from personmonth.llm.ngram_features import NgramCounter, NgramCounts
from personmonth.llm.quality_grades import (
    SelectionCriteria,
    grade_documents,
    ratings_from_labels,
    select_by_grade,
    train_grade_model,
)
from personmonth.llm.quality_rules import (
    apply_quality_rules,
    compute_text_metrics,
    train_quality_model,
)
from personmonth.llm.text_arrays import TextBlock
from personmonth.llm.training import TrainingConfig, sample_labelled_documents
from tests.builders import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMAS, make_documents_df

LABELLED_TEXTS = corpora.generate_labelled_texts(random.Random(1), 500)
N_LABELLED = 350


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark, [(n, text) for n, (text, _, _) in enumerate(LABELLED_TEXTS)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, *labels) for n, (_, *labels) in enumerate(LABELLED_TEXTS[:N_LABELLED])]
    return make_df(
        spark, [*rows, *rows[:9], (None, 1, 1), (1, None, None)], SCHEMAS["labels"]
    )


@pytest.fixture(scope="module")
def quality_model(docs, labels):
    return train_quality_model(docs, labels)


@pytest.fixture(scope="module")
def grade_model(docs, labels):
    return train_grade_model(docs, ratings_from_labels(labels))


@pytest.fixture(params=["rules", "grades"])
def judge(request, quality_model, grade_model):
    if request.param == "rules":
        return lambda df: apply_quality_rules(df, quality_model)
    return lambda df: grade_documents(df, grade_model)


PARTS = st.sampled_from([*"abé#  \n\r\u00a0\x00", "longer_than_eight"])


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(PARTS, max_size=60).map("".join), min_size=1, max_size=5
    )
)
def test_text_metrics_match_brute_force(texts):
    metrics = compute_text_metrics(TextBlock(pa.array(texts, pa.string())))
    assert list(zip(*metrics.values())) == [
        brute_force.compute_quality_metrics(text) for text in texts
    ]


def test_classifies_held_out_texts_correctly(docs, judge):
    predictions_df = judge(docs.filter(f"doc_id >= {N_LABELLED}")).select(
        "doc_id", "kept"
    )
    expected = [(n, labels == [1, 0]) for n, (_, *labels) in enumerate(LABELLED_TEXTS)]
    assert_same_rows(predictions_df, expected[N_LABELLED:])


def test_detects_toxicity_at_end_of_very_long_text(spark, judge):
    clean_text = corpora.prose(random.Random(2), 120_000)
    rows = [
        (1, clean_text),
        (2, f"{clean_text} {' and '.join(corpora.TOXIC_WORDS * 1000)}"),
    ]
    predictions_df = judge(make_documents_df(spark, rows)).select("doc_id", "kept")
    assert_same_rows(predictions_df, [(1, True), (2, False)])


def test_scoring_avoids_shuffle_and_preserves_extra_columns(docs, judge):
    scored_df = judge(corpora.with_conflicting_columns(docs))
    assert "Exchange" not in get_physical_plan(scored_df)
    corpora.assert_conflicting_columns_preserved(scored_df)
    assert collect_rows(judge(docs.limit(0))) == []


def test_edge_case_and_repetitive_texts_fail_base_rules(spark, quality_model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "to be or not " * 20]
    scored_df = apply_quality_rules(
        make_documents_df(spark, [(None, text) for text in texts]), quality_model
    )
    expected = [
        (None, text, *brute_force.compute_quality_metrics(text), True, False)
        for text in texts
    ]
    assert_same_rows(scored_df.drop("p_junk", "p_toxic"), expected)


def test_grades_are_ordered_and_null_for_blank_texts(spark, docs, grade_model):
    junk, toxic, clean = sorted(
        grade_documents(docs.filter("doc_id < 3"), grade_model).collect()
    )
    assert junk.expected_grade < 0.5 < toxic.expected_grade < 1.5 < clean.expected_grade
    selected_df = select_by_grade(
        docs.filter("doc_id < 3"), grade_model, SelectionCriteria(min_grade=1)
    )
    assert_same_rows(selected_df, [(n, LABELLED_TEXTS[n][0]) for n in (1, 2)])
    blank_df = grade_documents(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS[:4])), grade_model
    ).drop("text")
    assert_same_rows(blank_df, [(n, None, None, None, False) for n in range(4)])


def test_models_trained_without_labels_keep_all_documents(docs, labels):
    graded_df = grade_documents(
        docs, train_grade_model(docs, ratings_from_labels(labels.limit(0)))
    )
    assert collect_rows(graded_df.select("expected_grade", "kept").distinct()) == [
        (2.0, True)
    ]
    scored_df = apply_quality_rules(docs, train_quality_model(docs, labels.limit(0)))
    assert collect_rows(scored_df.select("p_junk", "kept").distinct()) == [(0.5, True)]


def test_training_sample_is_bounded_and_independent_of_partitioning(docs, labels):
    config = TrainingConfig(max_examples=40)
    sample_df = sample_labelled_documents(docs, labels, config)
    assert sample_df.count() == 40
    assert_same_rows(
        sample_df,
        sample_labelled_documents(docs.repartition(3), labels.repartition(5), config),
    )


def test_training_sample_drops_most_near_duplicates(spark):
    rng = random.Random(5)
    original = corpora.insulting(rng, 400)
    duplicates_df = make_documents_df(
        spark, [(n, corpora.apply_random_edits(rng, original, 1)) for n in range(200)]
    )
    sample_df = sample_labelled_documents(
        duplicates_df,
        duplicates_df.selectExpr("doc_id", "1 AS toxic"),
        TrainingConfig(),
    )
    assert sample_df.count() < 15


def test_models_trained_on_few_labels_keep_all_clean_documents(docs, labels):
    train_labels_df = labels.filter("doc_id < 5")
    clean_df = docs.filter("doc_id % 5 > 1")
    assert (
        select_by_grade(
            clean_df, train_grade_model(docs, ratings_from_labels(train_labels_df))
        ).count()
        == 300
    )
    assert (
        apply_quality_rules(clean_df, train_quality_model(docs, train_labels_df))
        .filter("kept")
        .count()
        == 300
    )


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["ab", "", "ab ab cd", None, "cd Ünï cd"]
    counter = NgramCounter()
    batch_features = counter(pa.array(texts))
    for row, text in enumerate(texts):
        single_features = counter(pa.array([text], pa.string()))
        assert (
            batch_features.column[batch_features.row == row].tolist()
            == single_features.column.tolist()
        )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(3)
    log_odds = rng.normal(0, 2, 20_000)
    outcomes = rng.random(20_000) < fitting.sigmoid(log_odds)
    calibration = fitting.fit_calibration(4 * log_odds + 2, outcomes)
    assert calibration == pytest.approx((0.25, -0.5), abs=0.05)


def test_cumulative_logit_fit_recovers_probabilities_of_four_grades():
    rng, n_samples = np.random.default_rng(4), 30_000
    feature = rng.integers(3, size=n_samples)
    effects = np.array([-1.0, 0.0, 2.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    grades = np.searchsorted(
        thresholds, effects[feature] + rng.logistic(size=n_samples)
    )
    examples = NgramCounts(
        np.arange(n_samples), feature, np.ones(n_samples), np.full(n_samples, 100), 3
    )
    weights, fitted_thresholds = fitting.fit_cumulative_logit(
        examples, grades, 4, l2=0.1
    )
    errors = (examples.scores(weights) - effects[feature])[:, None] - (
        fitted_thresholds - thresholds
    )
    assert np.abs(errors).max() < 0.1


@pytest.mark.parametrize("graded", [False, True])
def test_classifies_held_out_documents_from_sample_dataset(spark, data_dir, graded):
    tables_dir = str(data_dir / "sf0.1")
    docs = queries.read_documents(spark, tables_dir)
    labels = queries.read_table(spark, tables_dir, "labels")
    train_labels_df = labels.filter("doc_id % 3 != 0")
    holdout_df = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    if graded:
        scored_df = grade_documents(
            holdout_df, train_grade_model(docs, ratings_from_labels(train_labels_df))
        )
    else:
        model = train_quality_model(docs, train_labels_df)
        scored_df = apply_quality_rules(holdout_df, model).filter("NOT base_failed")
    kind_expr = "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END AS kind"
    keep_rates = dict(
        scored_df.selectExpr(kind_expr, "int(kept)").groupBy("kind").avg().collect()
    )
    assert (
        keep_rates["clean"] > 0.98
        and keep_rates["toxic"] < 0.05
        and keep_rates["junk"] < 0.1
    ), keep_rates
