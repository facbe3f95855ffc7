"""The language models are normalized, and their likelihood ratio detects held-out toxic texts."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flowledger.llm import toxicity
from flowledger.llm.toxicity import KneserNeyPair, ToxicityModel, count_bigrams
from flowledger.session import stage_to_parquet
from tests.llm.texts import (
    make_documents_df,
    labels,
    make_edge_case_documents,
    generate_prose,
    vocabulary,
)
from tests.tables import collect_rows

# Fictional insults used as toxic tokens in these tests.
INSULTS = ("grumpkin", "snotwurst", "blatherer", "noodlehead")


def is_toxic(doc_id: int) -> bool:
    return doc_id % 5 == 0


def make_text(doc_id: int) -> str:
    """Generate prose in one of two languages; the second is three times as common among toxic texts."""
    rng = Random(doc_id)
    words = generate_prose(
        doc_id, 150, language=int(rng.random() < (0.6 if is_toxic(doc_id) else 0.2))
    ).split()
    for _ in range(3 * is_toxic(doc_id)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(500)] + [
        (-i, make_text(0)) for i in range(5, 1_500, 5)
    ]
    label_rows = [(doc_id, int(is_toxic(doc_id))) for doc_id, _ in rows]
    return ToxicityModel.fit(
        make_documents_df(spark, rows), labels(spark, "toxic", label_rows)
    )


def score_rows(spark, model: ToxicityModel, rows) -> list[tuple]:
    scores_df = make_documents_df(spark, rows).select(
        "doc_id", model.toxicity().alias("found")
    )
    return collect_rows(scores_df, "doc_id", "found.score", "found.predicted")


def test_detects_insults_despite_language_skew_and_duplicates(spark, model):
    predictions = score_rows(
        spark, model, [(doc_id, make_text(doc_id)) for doc_id in range(500, 700)]
    )
    assert (
        np.mean([predicted == is_toxic(doc_id) for doc_id, _, predicted in predictions])
        >= 0.99
    )


def test_scores_edge_cases_and_detects_insults_despite_case_and_punctuation(
    spark, model
):
    predictions = score_rows(
        spark, model, [*make_edge_case_documents(), (99, "You “GRUMPKIN”,snotwurst!")]
    )
    assert len(predictions) == len(make_edge_case_documents()) + 1
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) == (doc_id == 99)
        for doc_id, score, predicted in predictions
    )
    assert not score_rows(spark, model, [])


@pytest.mark.parametrize(
    "history", ["", vocabulary(0)[0], vocabulary(1)[300], INSULTS[0], "unseen"]
)
def test_next_word_probabilities_sum_to_one_in_both_classes(model, history):
    words = sorted({*vocabulary(0), *vocabulary(1), *INSULTS})
    log_likelihoods, _ = model.models.log_likelihoods(
        pa.array([history, *(f"{history} {word}" for word in words)])
    )
    assert np.exp(log_likelihoods[:, 1:] - log_likelihoods[:, :1]).sum(
        axis=1
    ) == pytest.approx([1, 1], abs=2e-3)


def test_small_model_matches_hand_computed_probabilities(spark):
    rows = [
        (label, f"{first} {last}")
        for label, last in enumerate("xy")
        for first in "abcd"
    ]
    examples_df = spark.createDataFrame(pa.table(list(zip(*rows)), ["label", "text"]))
    counts_df = count_bigrams(examples_df.selectExpr("*", "false AS held_out")).select(
        "bigram", "all.*"
    )
    log_likelihoods, _ = KneserNeyPair.estimate(
        counts_df, discount=0.5
    ).log_likelihoods(pa.array(["a", "a y"]))
    # Each class has eight continuations over five words; four in the toxic class are "y". In both classes, "a x"
    # and "a y" each have a count of 0.5, which is discounted to zero, so P(y | a) comes entirely from backoff.
    base_probability = 0.5 / (2 * 5 * 0.5 + 1)
    assert np.exp(log_likelihoods[:, 1] - log_likelihoods[:, 0]) == pytest.approx(
        [2.5 * base_probability / 8, (3.5 + 2.5 * base_probability) / 8]
    )


@pytest.mark.parametrize(
    "marked", [[], [(doc_id, 0) for doc_id in range(12)] + [(3, None), (None, 1)]]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, marked):
    model = ToxicityModel.fit(
        make_documents_df(spark, make_edge_case_documents()),
        labels(spark, "toxic", marked),
    )
    assert {
        predicted
        for _, _, predicted in score_rows(spark, model, [(1, None), (2, make_text(0))])
    } == {0}


def test_every_labelled_document_is_counted(spark):
    rows = [(doc_id, f"word{doc_id}") for doc_id in range(14_000)]
    label_rows = [(doc_id, doc_id % 2) for doc_id, _ in rows]
    models = ToxicityModel.fit(
        make_documents_df(spark, rows), labels(spark, "toxic", label_rows)
    ).models
    assert models.continuations.values.sum() == pytest.approx(len(rows))


def test_pruning_neutral_words_from_large_vocabulary_preserves_likelihood_ratios(
    spark, monkeypatch
):
    texts = [f"{make_text(doc_id)} rare{doc_id}" for doc_id in range(100)]
    examples_df = spark.createDataFrame(
        pa.table(
            {"label": [int(is_toxic(doc_id)) for doc_id in range(100)], "text": texts}
        )
    )
    counts_df = stage_to_parquet(
        count_bigrams(examples_df.selectExpr("*", "false AS held_out")).select(
            "bigram", "all.*"
        )
    )
    full_models = KneserNeyPair.estimate(counts_df, discount=0.75)
    monkeypatch.setattr(toxicity, "SMALL_VOCABULARY", 0)
    pruned_models = KneserNeyPair.estimate(counts_df, discount=0.75)
    assert len(pruned_models.continuations.keys) <= len(
        full_models.continuations.keys
    ) - len(texts)
    log_ratios = [
        np.diff(models.log_likelihoods(pa.array(texts))[0], axis=0)
        for models in (pruned_models, full_models)
    ]
    assert log_ratios[0] == pytest.approx(log_ratios[1], abs=1e-9)
