"""Tests for the quality classifier: density estimates, holdout accuracy and edge cases."""

import numpy as np
import pytest

from punctual.llm.quality import Density, QualityModel, fit_quality
from punctual.llm.statistics import STATISTICS, text_statistics
from tests.compare import assert_rows, values
from tests.llm.samples import (
    generate_junk_text,
    generate_prose,
    table,
    with_clashing_columns,
)


def fit_model(spark, rows) -> QualityModel:
    train_df = table(spark, rows, "text string, label int")
    return fit_quality(train_df.withColumn("statistics", text_statistics()))


def score_texts(spark, model, texts) -> list[float]:
    scored_df = table(spark, enumerate(texts)).select(
        "doc_id", model.score(text_statistics())
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    positives = [(generate_prose(10 + 5 * seed, seed), 1) for seed in range(120)]
    negatives = [(generate_junk_text(10 + 9 * seed, seed), 0) for seed in range(45)]
    return fit_model(
        spark,
        [
            *positives,
            *negatives,
            (None, 1),
            ("", 1),
            ("no label", None),
            ("odd label", 7),
        ],
    )


def test_cholesky_log_density_matches_multivariate_normal():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9, 3))
    mean = rng.normal(size=3)
    covariance = np.cov(points.T)
    deviations = points - mean
    mahalanobis_sq = np.einsum(
        "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
    )
    expected = np.log(4) - (np.log(np.linalg.det(covariance)) + mahalanobis_sq) / 2
    assert Density.of(4, mean, covariance).log_at(points) == pytest.approx(expected)


def test_computes_statistics_for_short_text(spark):
    (features,) = (
        table(spark, [(1, "Éa Éa Éa\n12, #bcd")]).select(text_statistics()).first()
    )
    stats = dict(zip(STATISTICS, features, strict=True))
    assert np.expm1([stats["words"], stats["word_length"]]) == pytest.approx(
        [5, 13 / 5]
    )
    # Smoothing adds 20 to each denominator: 9 letters, 13 visible characters and 5 words.
    ratios = {
        "upper_case": 3 / 29,
        "digit": 2 / 33,
        "symbol": 1 / 33,
        "doubled_word": 2 / 25,
    }
    assert {
        name: np.sin(stats[f"{name}_share"]) ** 2 for name in ratios
    } == pytest.approx(ratios)


def test_classifies_unseen_documents(spark, model):
    seeds = range(500, 530)
    assert (
        min(
            score_texts(
                spark, model, [generate_prose(seed - 470, seed) for seed in seeds]
            )
        )
        > 0.7
    )
    assert (
        max(
            score_texts(
                spark, model, [generate_junk_text(seed - 470, seed) for seed in seeds]
            )
        )
        < 0.3
    )


def test_long_text_is_scored_without_truncation(spark, model):
    assert (
        score_texts(
            spark, model, [generate_prose(2000, 1) + generate_junk_text(200_000, 0)]
        )[0]
        < 0.3
    )


def test_texts_without_words_score_zero(spark, model):
    assert score_texts(spark, model, [None, "", " \n"]) == [0, 0, 0]


def test_quality_filter_preserves_columns_and_duplicates(spark, model):
    good_doc = (None, generate_prose(80, 900))
    docs_df = with_clashing_columns(
        table(spark, [good_doc, good_doc, (1, generate_junk_text(80, 900)), (2, None)])
    )
    assert_rows(model.accepted(docs_df, 0.7), docs_df.filter("doc_id IS NULL"))
    assert values(model.accepted(docs_df.limit(0), 0.7), "doc_id") == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([1], 1), ([0, 0], 0)])
def test_handles_classes_without_training_examples(spark, labels, score):
    model = fit_model(spark, [(generate_prose(50, 1), label) for label in labels])
    assert score_texts(
        spark, model, [generate_prose(70, 2), generate_junk_text(70, 2)]
    ) == pytest.approx([score, score])
