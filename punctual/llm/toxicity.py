"""A toxicity classifier trained with weak supervision on the full input corpus.

1. Labelling functions ("voters"), made of lexicons and regex patterns, vote on each document. If
   some documents are labelled, extra lexicons are mined from them to cover unlisted abusive terms.
2. A generative label model estimates the voters' accuracies and correlations from their agreement,
   and assigns a probabilistic label to each unlabelled document.
3. A logistic regression is trained on those labels with the documents' terms as features. It
   generalises to terms that no voter covers but that co-occur with the voters' terms.

Near-duplicates share the weight of a single document, so that a heavily duplicated toxic text
doesn't bias the model against the harmless words in it.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.arrays import (
    lengths_of,
    to_list_array,
    lists_to_matrix,
    group_indices,
    apply_in_chunks,
    lookup_sorted,
    matrix_to_lists,
)
from punctual.llm.label_model import UNLABELLED, LabelModel
from punctual.llm.rows import DOCUMENT_KEY, document_key, sanitise_text
from punctual.llm.voters import (
    built_in_voters,
    families,
    extract_terms,
    term_lists,
    word_terms,
)
from punctual.operators.joins import join_lookup, aggregate_by_key
from punctual.session import create_local_df, materialize_parquet

_DRAWN_LEXICONS = 8
# Minimum toxic fraction of a term's documents, for a mined lexicon and for a regression feature.
_VOTER_PRECISION, _FEATURE_PRECISION = 0.8, 0.5
# L2 regularisation strength: the precision of a Gaussian prior on each coefficient.
_WEIGHT_PENALTY = 0.02
# Fraction of a document's weight given to the single-term samples derived from it.
_ALONE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over sorted `terms`, with the estimated accuracy of each voter."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float
    voter_accuracies: dict[str, float]

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the text as a whole is toxic.

        Weights are non-negative, so harmless text doesn't dilute abuse. A null or empty text gets
        the minimum score.
        """
        return apply_in_chunks(self._chances, "double", sanitise_text(text))

    def _chances(self, texts: pa.Array) -> pa.Array:
        terms, rows = extract_terms(texts)
        found, term_indices = lookup_sorted(self.terms, terms)
        rows, term_indices = np.unique([rows[found], term_indices], axis=1)
        logits = self.intercept + np.bincount(
            rows, self.weights[term_indices], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -logits)))


def _match_terms(
    vocabulary: np.ndarray, terms: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each term found in `vocabulary`."""
    found, term_indices = lookup_sorted(vocabulary, pc.list_flatten(terms).to_numpy())
    return group_indices(lengths_of(terms))[found], term_indices


def _votes(voters: list[np.ndarray], terms: pa.ListArray) -> np.ndarray:
    """Build the row-by-voter matrix, with 1 where a row contains any of the voter's terms."""
    vocabulary = np.unique(np.concatenate(voters))
    rows, term_indices = _match_terms(vocabulary, terms)
    votes = np.zeros((len(terms), len(voters)), np.int64)
    for i, voter in enumerate(voters):
        votes[rows[np.isin(vocabulary[term_indices], voter)], i] = 1
    return votes


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Iterable[str]] | None = None,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit the classifier on all `docs` (`doc_id`, `text`), with `labels` for any subset of them.

    `labels` has `doc_id` and `label`: 1 for toxic, 0 for clean, anything else for unknown. An id
    labelled both ways is toxic, and a null id is unlabelled. `lexicons` adds voters, as a mapping
    of name to words. The features are the `max_terms` most discriminative terms plus the terms of
    the built-in and supplied voters. With empty input, the model flags what those voters flag.
    Null texts have no terms, repeated rows count as duplicates, and other columns are ignored.
    """
    examples = _weighted_examples(docs, labels)
    seed_voters = built_in_voters() | {
        name: word_terms(words) for name, words in (lexicons or {}).items()
    }
    labelled = examples.filter(F.col("label") != UNLABELLED).withColumn(
        "belief", F.col("label")
    )
    mined_terms = _select_discriminative_terms(labelled, _VOTER_PRECISION, max_terms)
    voters = seed_voters | {
        f"drawn_{i}": mined_terms[i::_DRAWN_LEXICONS] for i in range(_DRAWN_LEXICONS)
    }
    voter_terms = list(voters.values())
    label_model = _fit_label_model(examples, voter_terms)

    def compute_soft_labels(terms: pa.ListArray, hard_labels: pa.Array) -> pa.Array:
        posteriors = label_model.posteriors(_votes(voter_terms, terms))
        return pa.array(
            np.where(hard_labels.to_numpy() == UNLABELLED, posteriors, hard_labels)
        )

    soft_label = apply_in_chunks(
        compute_soft_labels, "double", F.col("terms"), F.col("label")
    )
    soft_labelled = examples.withColumn("belief", soft_label)
    seed_terms = np.unique(np.concatenate(list(seed_voters.values())))
    terms = np.union1d(
        _select_discriminative_terms(soft_labelled, _FEATURE_PRECISION, max_terms),
        seed_terms,
    )
    weights, intercept = _fit_regression(
        soft_labelled, terms, np.searchsorted(terms, seed_terms)
    )
    accuracies = dict(zip(voters, label_model.accuracies.tolist(), strict=True))
    return ToxicityModel(terms, weights, intercept, accuracies)


def _weighted_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize each document's `terms`, `label` and `weight` for reuse across training passes.

    Labels and weights are computed on narrow rows, so texts are never shuffled and terms are
    shuffled at most once.
    """
    terms = apply_in_chunks(term_lists, "array<long>", sanitise_text()).alias("terms")
    weights = materialize_parquet(_weights(docs, labels), "weights")
    examples = join_lookup(
        docs.select(*document_key(), terms), weights, DOCUMENT_KEY, "left"
    )
    return materialize_parquet(
        examples.drop(*DOCUMENT_KEY).fillna({"label": UNLABELLED, "weight": 1}), "terms"
    )


def _weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `label` and `weight` by document key, for labelled or near-duplicate documents."""
    fingerprint = apply_in_chunks(families, "long", sanitise_text()).alias("family")
    valid_labels = labels.filter("label IN (0, 1)").selectExpr(
        "doc_id", "int(label) AS label"
    )
    labelled = docs.select("doc_id", *document_key(), fingerprint).join(
        aggregate_by_key(valid_labels, ["doc_id"], F.max("label").alias("label")),
        "doc_id",
        "left",
    )
    fingerprinted = materialize_parquet(
        labelled.fillna({"label": UNLABELLED}), "families"
    )
    group_weights = aggregate_by_key(
        fingerprinted, ["family", "label"], (1 / F.count("*")).alias("weight")
    )
    weighted = fingerprinted.join(group_weights, ["family", "label"]).select(
        *DOCUMENT_KEY, "label", "weight"
    )
    return weighted.filter(f"label != {UNLABELLED} OR weight < 1").distinct()


def _select_discriminative_terms(
    examples: DataFrame, min_precision: float, max_terms: int
) -> np.ndarray:
    """Return the terms most associated with a high soft label (`belief`), strongest first.

    Terms are ranked by log-likelihood ratio. The threshold rises with the number of documents,
    because a larger corpus has more terms that could pass it by chance.
    """
    weight_sums = [
        F.expr("sum(weight * belief) AS toxic"),
        F.expr("sum(weight) AS total"),
    ]
    toxic_weight, total_weight = examples.agg(*weight_sums).first()
    if not toxic_weight or toxic_weight >= total_weight:
        return np.zeros(0, np.int64)

    def llr_component(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / F.col("total") / expected_rate)
        ).otherwise(0)

    base_rate = toxic_weight / total_weight
    clean_weight = F.col("total") - F.col("toxic")
    llr = llr_component(F.col("toxic"), base_rate) + llr_component(
        clean_weight, 1 - base_rate
    )
    candidates = (
        examples.select(F.explode("terms").alias("term"), "weight", "belief")
        .groupBy("term")
        .agg(*weight_sums)
        .filter(F.col("toxic") >= max(min_precision, base_rate) * F.col("total"))
        .select("term", F.round(llr, 6).alias("evidence"))
        .filter(F.col("evidence") >= log(5 * total_weight))
    )
    top_terms = candidates.orderBy(F.desc("evidence"), "term").take(max_terms)
    return np.array([row.term for row in top_terms], np.int64)


def _fit_label_model(examples: DataFrame, voters: list[np.ndarray]) -> LabelModel:
    """Fit the label model on weighted counts of vote combinations, aggregated in Spark.

    The size of the collected result is bounded by the number of voters, not by the corpus size.
    """

    def compute_votes(terms: pa.ListArray) -> pa.ListArray:
        return matrix_to_lists(_votes(voters, terms).astype(np.int8))

    with_votes = examples.withColumn(
        "votes", apply_in_chunks(compute_votes, "array<byte>", F.col("terms"))
    )
    counts = (
        with_votes.groupBy("votes", "label")
        .agg(F.sum("weight").alias("count"))
        .toArrow()
    )
    votes = lists_to_matrix(counts["votes"].combine_chunks(), len(voters)).astype(
        np.int8
    )
    return LabelModel.fit(votes, counts["label"].to_numpy(), counts["count"].to_numpy())


def _fit_regression(
    examples: DataFrame, vocabulary: np.ndarray, seed_indices: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the logistic regression and return its coefficients and intercept.

    Each document yields a toxic and a clean sample, weighted by its soft label (`belief`).
    """

    def encode_terms(doc_terms: pa.ListArray) -> pa.ListArray:
        rows, term_indices = np.unique(_match_terms(vocabulary, doc_terms), axis=1)
        return to_list_array(
            term_indices, np.searchsorted(rows, np.arange(len(doc_terms) + 1))
        )

    encoded = examples.withColumn(
        "places", apply_in_chunks(encode_terms, "array<long>", F.col("terms"))
    )
    stack_expr = (
        "stack(2, 1D, weight * belief, 0D, weight * (1 - belief)) AS (label, weight)"
    )
    grouped = encoded.selectExpr("places", stack_expr).groupBy("places", "label")
    # Add low-weight single-term samples, similar to dropout, so the voters' terms don't dominate.
    single_term_expr = f"struct(array(place) AS places, label, {_ALONE} * weight / size(places) AS weight)"
    augmented_expr = f"array_append(transform(places, place -> {single_term_expr}), struct(places, label, weight))"
    samples = grouped.agg(F.sum("weight").alias("weight")).filter("weight > 0")
    samples = samples.selectExpr(f"inline({augmented_expr})")
    # Prior: one toxic pseudo-sample per seed term, and an empty clean one of equal total weight.
    prior = [
        *[([index], 1.0, 1.0) for index in seed_indices.tolist()],
        ([], 0.0, float(len(seed_indices))),
    ]
    samples = samples.union(
        create_local_df(examples.sparkSession, prior, samples.schema)
    )
    samples = materialize_parquet(samples.hint("rebalance"), "cases")

    feature_names = [str(index) for index in range(len(vocabulary))]
    vectoriser = CountVectorizerModel.from_vocabulary(
        feature_names, "places", "features"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_WEIGHT_PENALTY / samples.agg(F.sum("weight")).first()[0],
        standardization=False,
        lowerBoundsOnCoefficients=DenseMatrix(
            1, len(vocabulary), np.zeros(len(vocabulary))
        ),
    )
    train_df = samples.withColumn("places", F.col("places").cast("array<string>"))
    model = regression.fit(vectoriser.transform(train_df))
    return model.coefficients.toArray(), model.intercept
