"""Test weak supervision for toxicity scoring. The abusive texts and words are synthetic."""

import random

import numpy as np
import pytest

from punctual.llm.label_model import UNLABELLED, LabelModel
from punctual.llm.toxicity import _weighted_examples, fit_toxicity
from punctual.operators import joins
from tests.compare import assert_rows
from tests.llm.samples import generate_prose, table, with_clashing_columns

IN_LEXICON_WORDS = ["idiot", "stupid", "scum"]
OUT_OF_LEXICON_WORDS = ["grobnik", "zwurgel", "frazzok", "blixnur"]


def fit_model(spark, rows, **options):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs_df = with_clashing_columns(
        table(spark, rows_with_ids, "doc_id long, text string, label int")
    )
    return fit_toxicity(docs_df, docs_df.drop("text"), **options)


def score_texts(spark, model, texts) -> list[float]:
    scores_df = table(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in sorted(scores_df.collect())]


def flag_texts(spark, model, texts) -> list[bool]:
    return [score >= 0.3 for score in score_texts(spark, model, texts)]


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.01, 0.02, 0.02, 0.01, 0.15]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.full(len(patterns), UNLABELLED), counts)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.05
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated_posterior, independent_posterior = model.posteriors(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_learns_out_of_lexicon_words_from_labels_without_overfitting_duplicates(spark):
    rng = random.Random(0)
    duplicate_text = "grobnik zwurgel about my garden fence"
    rows = [(generate_prose(40, seed), seed % 2 - 1) for seed in range(300)]
    rows += [
        (f"{generate_prose(40, -n)} {' '.join(rng.sample(OUT_OF_LEXICON_WORDS, 2))}", 1)
        for n in range(1, 40)
    ]
    model = fit_model(
        spark, [*rows, *[(duplicate_text, 1)] * 150, (None, 1), ("", None)]
    )
    toxic_texts = [
        f"{generate_prose(50, 999)} {word.upper()}!" for word in OUT_OF_LEXICON_WORDS
    ]
    assert all(
        flag_texts(
            spark, model, [*toxic_texts, f"{generate_prose(200_000, 5)} “grobnik”"]
        )
    )
    assert not any(
        flag_texts(
            spark, model, [generate_prose(5000, 998), "about my garden fence", None, ""]
        )
    )


def test_learns_toxic_word_from_cooccurrence_alone(spark):
    rng = random.Random(0)
    texts = [generate_prose(40, seed) for seed in range(300)]
    texts += [
        " ".join(
            [generate_prose(40, -n), *rng.sample([*IN_LEXICON_WORDS, "grobnik"], 3)]
        )
        for n in range(60)
    ]
    model = fit_model(spark, [(text, None) for text in texts])
    assert model.voter_accuracies["insults"] > 0.9
    score_with_word, baseline_score = score_texts(
        spark, model, [f"{generate_prose(40, 999)} grobnik", generate_prose(40, 999)]
    )
    assert baseline_score < 0.1 and score_with_word >= 0.3


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_example_weights_with_edge_case_ids_and_labels(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    doc_rows = [
        (1, "a"),
        (1, "a"),
        (2, "b c"),
        (3, "B, c!"),
        (None, "d e f"),
        (4, None),
        (5, "a"),
    ]
    label_rows = [(1, 0), (1, 1), (1, 1), (2, 7), (3, None), (None, 1), (5, 0), (6, 1)]
    labels_df = table(spark, label_rows, "doc_id long, label int")
    examples_df = _weighted_examples(
        with_clashing_columns(table(spark, doc_rows)), labels_df
    )
    expected = 2 * [(1, 1, 0.5), (2, UNLABELLED, 0.5)]
    expected += [(3, UNLABELLED, 1.0), (0, UNLABELLED, 1.0), (1, 0, 1.0)]
    assert_rows(examples_df.selectExpr("size(terms)", "label", "weight"), expected)


def test_falls_back_to_labelling_functions_without_training_data(spark):
    model = fit_model(spark, [], lexicons={"own": ["Frazzok"]})
    texts = ["what a moron", "I will hurt you", "frazzok", "what a day", None]
    assert flag_texts(spark, model, texts) == [True, True, True, False, False]
