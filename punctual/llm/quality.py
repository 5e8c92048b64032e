"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over their text statistics. Spark aggregates
the moments of all labelled documents, so fitting needs only a few small matrices on the driver.
Each class covariance is shrunk toward the pooled covariance and toward a spherical one, with the
shrinkage weights chosen by cross-validation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.arrays import lists_to_matrix, apply_in_chunks, prepare_workers
from punctual.llm.rows import sanitise_text
from punctual.llm.statistics import STATISTICS, compute_statistics
from punctual.session import materialize_parquet

_NUM_FEATURES = len(STATISTICS)
_WORD_COUNT_INDEX = STATISTICS.index("words")
_FOLDS = 5
# Prevents a feature with near-zero training variance from dominating the score.
_MIN_VARIANCE = 0.01

type _Adder = Callable[[np.ndarray, int, int, np.ndarray], None]


class Shrinkage(NamedTuple):
    """Weights for shrinking a class covariance toward the pooled one, then a spherical one."""

    pooled: float
    sphere: float


# Near-ties in validation error go to the first candidate, so the strongest pooling comes first.
SHRINKAGES = tuple(
    Shrinkage(*pair) for pair in product([0.8, 0.6, 0.3, 0.1], [0.01, 0.001, 0.1])
)


@dataclass(frozen=True)
class Density:
    """A Gaussian density weighted by class size, with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_height: float

    @classmethod
    def of(cls, count: float, mean: np.ndarray, covariance: np.ndarray) -> Self:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(count) - np.log(factor.diagonal()).sum()
        )

    def log_at(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_height - mahalanobis / 2


_EMPTY_CLASS_DENSITY = Density(
    np.zeros(_NUM_FEATURES), np.zeros((_NUM_FEATURES, _NUM_FEATURES)), -1e9
)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier defined by the class densities of bad and good documents."""

    bad: Density
    good: Density

    @classmethod
    def of(cls, moments: np.ndarray, shrinkage: Shrinkage) -> Self:
        """Build a model from each class's summed outer products of (1, features)."""
        counts, means, covariances = zip(*map(_summarise_moments, moments), strict=True)
        pooled = np.tensordot(counts, covariances, 1) / max(sum(counts), 1)
        # The target is spherical after scaling each feature by its overall standard deviation.
        variances = (
            _summarise_moments(moments.sum(axis=0))[2].diagonal() + _MIN_VARIANCE
        )

        def fit_density(
            count: float, mean: np.ndarray, covariance: np.ndarray
        ) -> Density:
            blend = (1 - shrinkage.pooled) * covariance + shrinkage.pooled * pooled
            scale = max((blend.diagonal() / variances).mean(), _MIN_VARIANCE)
            shrunk = (
                1 - shrinkage.sphere
            ) * blend + shrinkage.sphere * scale * np.diag(variances)
            return Density.of(count, mean, shrunk) if count else _EMPTY_CLASS_DENSITY

        return cls(*map(fit_density, counts, means, covariances))

    def chances(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_at(features) - self.bad.log_at(features)
        return np.where(
            features[:, _WORD_COUNT_INDEX] > 0, np.exp(-np.logaddexp(0, -log_odds)), 0.0
        )

    def score(self, features: Column) -> Column:
        """Return the probability that a text is good from its `text_statistics` (0 if no words)."""
        return apply_in_chunks(
            lambda rows: pa.array(self.chances(lists_to_matrix(rows, _NUM_FEATURES))),
            "double",
            features,
        )

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose `text` scores at least `threshold`, keeping duplicates and columns."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(compute_statistics(texts)))

        return docs.filter(
            apply_in_chunks(score_texts, "double", sanitise_text()) >= threshold
        )


def _summarise_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance from a moment matrix."""
    count = moments[0, 0]
    mean = moments[0, 1:] / max(count, 1)
    return count, mean, moments[1:, 1:] / max(count, 1) - np.outer(mean, mean)


def fit_quality(
    examples: DataFrame, shrinkages: Sequence[Shrinkage] = SHRINKAGES
) -> QualityModel:
    """Fit a model on all rows with `statistics` and a `label`: 1 for good, 0 for bad.

    Rows with any other label, or without words, are skipped. Duplicate rows each count. If only one
    class has examples, every text with words is assigned to it; if neither does, every text with
    words scores 0.5.
    """
    labelled = examples.filter("label IN (0, 1)").selectExpr(
        "statistics", "int(label) AS label"
    )
    # Materialise before filtering, or Spark would compute the statistics twice.
    usable = materialize_parquet(labelled, "quality").filter(
        F.col("statistics")[_WORD_COUNT_INDEX] > 0
    )
    # Duplicate texts hash to the same fold, which prevents leakage into the validation fold.
    with_folds = usable.withColumn("fold", F.pmod(F.xxhash64("statistics"), _FOLDS))
    moments = _compute_moments(with_folds)
    errors = _validation_errors(with_folds, moments, shrinkages)
    return QualityModel.of(
        moments.sum(axis=0), shrinkages[int(errors.round(1).argmin())]
    )


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) by fold and label."""

    def add_moments(
        sums: np.ndarray, fold: int, label: int, features: np.ndarray
    ) -> None:
        augmented = np.insert(features, 0, 1, axis=1)
        sums[fold, label] += augmented.T @ augmented

    return _aggregate_folds(
        examples, (_FOLDS, 2, _NUM_FEATURES + 1, _NUM_FEATURES + 1), add_moments
    )


def _validation_errors(
    examples: DataFrame, moments: np.ndarray, shrinkages: Sequence[Shrinkage]
) -> np.ndarray:
    """Return the total out-of-fold squared error for each shrinkage candidate."""
    train_moments = [
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(_FOLDS)
    ]
    models = [
        [QualityModel.of(train, shrinkage) for shrinkage in shrinkages]
        for train in train_moments
    ]

    def add_errors(
        sums: np.ndarray, fold: int, label: int, features: np.ndarray
    ) -> None:
        sums += [
            np.square(model.chances(features) - label).sum() for model in models[fold]
        ]

    return _aggregate_folds(examples, (len(shrinkages),), add_errors)


def _aggregate_folds(
    examples: DataFrame, shape: tuple[int, ...], accumulate: _Adder
) -> np.ndarray:
    """Apply `accumulate` to each fold and label within each partition, then sum the results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = lists_to_matrix(batch["statistics"], _NUM_FEATURES)
            folds = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            for fold, label in product(range(_FOLDS), range(2)):
                accumulate(
                    sums, fold, label, features[(folds == fold) & (labels == label)]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    prepare_workers()
    cell_sums = (
        examples.mapInArrow(sum_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    total = np.zeros(shape)
    for cell, amount in cell_sums.collect():
        total.flat[cell] = amount
    return total
