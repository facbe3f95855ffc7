"""Tests for the ordinal classifier's held-out accuracy and the consistency of its probabilities."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array

from flowledger.llm.fitting import minimise
from flowledger.llm.ordinal import OrdinalModel
from tests.llm.texts import (
    make_documents_df,
    labels,
    make_edge_case_documents,
    generate_prose,
)
from tests.tables import collect_rows

GRADES = (0, 1, 2, 5)
RATINGS = [(doc_id, GRADES[doc_id % 4]) for doc_id in range(300)]


def make_graded_text(doc_id: int) -> str:
    """Generate prose with noisy words (uppercase, ending in "!!"). Higher grades have less noise."""
    rng = Random(doc_id)
    noise_rate = (0.9, 0.5, 0.2, 0)[doc_id % 4]
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word
        for word in generate_prose(doc_id).split()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark, [(doc_id, make_graded_text(doc_id)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus) -> OrdinalModel:
    return OrdinalModel.fit(corpus, labels(spark, "grade", RATINGS))


def rate_documents(docs_df, model: OrdinalModel, min_grade: int):
    return docs_df.select("doc_id", model.rating(min_grade).alias("rating")).select(
        "doc_id", "rating.*"
    )


def test_predicts_grades_of_held_out_documents(corpus, model):
    assert tuple(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    predictions = collect_rows(
        rate_documents(corpus.filter("doc_id >= 300"), model, min_grade=2)
    )
    assert (
        np.mean(
            [
                abs(expected_grade - GRADES[doc_id % 4])
                for doc_id, expected_grade, _, _ in predictions
            ]
        )
        < 0.2
    )
    assert (
        np.mean([is_kept == (doc_id % 4 >= 2) for doc_id, _, _, is_kept in predictions])
        >= 0.97
    )


def test_fit_is_identical_across_arrow_batch_sizes(spark, corpus, model, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    refit_model = OrdinalModel.fit(corpus, labels(spark, "grade", RATINGS))
    assert np.array_equal(refit_model.weights, model.weights) and np.array_equal(
        refit_model.thresholds, model.thresholds
    )


def test_expected_grade_equals_sum_of_tail_probabilities_for_edge_cases(spark, model):
    tails_column = array(
        *(model.rating(grade)["tail_probability"] for grade in range(7))
    )
    predictions = (
        make_documents_df(spark, make_edge_case_documents())
        .select(model.rating(0)["expected_grade"], tails_column)
        .collect()
    )
    assert len(predictions) == len(make_edge_case_documents())
    for expected_grade, tail_probs in predictions:
        assert (tail_probs[0], tail_probs[6]) == (1, 0) and tail_probs == sorted(
            tail_probs, reverse=True
        )
        assert expected_grade == pytest.approx(sum(tail_probs[1:]))


def test_thresholds_match_class_priors_for_uninformative_text(spark):
    docs_df = make_documents_df(spark, [(doc_id, None) for doc_id in range(10)])
    model = OrdinalModel.fit(
        docs_df, labels(spark, "grade", enumerate([0] * 5 + [1] * 3 + [2] * 2))
    )
    assert model.thresholds == pytest.approx(np.log([5 / 5, 8 / 2]), abs=0.05)


@pytest.mark.parametrize(
    "ratings, verdict",
    [([], (None, 1.0, True)), ([(1, 0), (2, None)], (0.0, 0.0, False))],
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, ratings, verdict):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = OrdinalModel.fit(docs_df, labels(spark, "grade", ratings))
    assert collect_rows(rate_documents(docs_df, model, min_grade=1)) == [
        (1, *verdict),
        (2, *verdict),
    ]
    assert rate_documents(make_documents_df(spark, []), model, min_grade=1).isEmpty()


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point: np.ndarray) -> tuple[float, np.ndarray]:
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimise(rosenbrock, np.zeros(2)) == pytest.approx([1, 1], abs=1e-3)
