"""Predict the probability of an outcome, such as a late arrival, from booking-time features.

The model is naive Bayes with empirical-Bayes smoothing: the carrier, the origin, the month, the
weekday and the scheduled hour each shift the log-odds by how their own rate differs from the base
rate. It ranks flights about as well as a logistic regression, but is fitted from counts in one
pass and applied with joins, so its scores don't depend on the input partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from punctual.functions.dates import clock_hour
from punctual.operators.joins import join_lookup, total_bytes
from punctual.session import checkpoint_df


def _features() -> dict[str, Column]:
    return {
        "_carrier": F.col("op_carrier"),
        "_origin": F.col("origin"),
        "_month": F.month("fl_date"),
        "_weekday": F.weekday("fl_date"),
        "_hour": clock_hour(F.col("crs_dep_time")),
    }


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _prior_flights(summary: Row, base_rate: float) -> int:
    """Estimate the prior strength: the flight count at which a value's own rate gets half weight.

    It is derived from the overdispersion of the feature's rates relative to sampling noise.
    """
    sum_of_squares = (
        summary.squares - 2 * base_rate * summary.hits + base_rate**2 * summary.flights
    )
    overdispersion = sum_of_squares / (base_rate * (1 - base_rate)) - (
        summary.distinct_values - 1
    )
    return max(1, int(summary.flights / max(1, overdispersion)))


@dataclass(frozen=True)
class RiskModel:
    """Naive Bayes model. `effects` maps each feature to a lookup table of `_effect` by value."""

    base_rate: float
    effects: dict[str, DataFrame]
    effects_size: int

    @classmethod
    def fit(cls, flights: DataFrame, label_col: str) -> "RiskModel":
        """Fit the model to predict the boolean column `label_col`."""
        features = _features()
        feature_name = F.coalesce(
            *[F.when(F.grouping(name) == 0, name) for name in features]
        )
        # Pre-aggregate, because grouping sets expand each input row once per feature.
        counts = checkpoint_df(
            flights.withColumns(features)
            .groupBy(*features)
            .agg(F.count("*").alias("n"), F.count_if(label_col).alias("k"))
            .groupingSets([[name] for name in features], *features)
            .agg(
                feature_name.alias("feature"),
                F.sum("n").alias("n"),
                F.sum("k").alias("k"),
            )
        )
        summaries = (
            counts.groupBy("feature")
            .agg(
                F.expr("count(*) AS distinct_values"),
                F.expr("sum(n) AS flights"),
                F.expr("sum(k) AS hits"),
                F.expr("sum(k / n * k) AS squares"),
                total_bytes(counts),
            )
            .collect()
        )
        if not summaries:
            return cls(0.5, {}, 0)
        base_rate = (summaries[0].hits + 1) / (summaries[0].flights + 2)
        effects = {}
        for summary in sorted(summaries):
            prior_strength = _prior_flights(summary, base_rate)
            smoothed_rate = (F.col("k") + prior_strength * base_rate) / (
                F.col("n") + prior_strength
            )
            effects[summary.feature] = counts.filter(
                F.col("feature") == summary.feature
            ).select(
                summary.feature,
                (_log_odds(smoothed_rate) - _log_odds(F.lit(base_rate))).alias(
                    "_effect"
                ),
            )
        return cls(base_rate, effects, max(summary.bytes for summary in summaries))

    def score(self, flights: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the outcome as `output_col`.

        Null and unseen feature values have no effect, so every flight gets a score.
        """
        scored = flights.withColumns(
            _features() | {output_col: _log_odds(F.lit(self.base_rate))}
        )
        for feature, effects in self.effects.items():
            scored = (
                join_lookup(scored, effects, [feature], "left", self.effects_size)
                .withColumn(output_col, F.col(output_col) + F.zeroifnull("_effect"))
                .drop("_effect")
            )
        return scored.withColumn(output_col, 1 / (1 + F.exp(-F.col(output_col)))).drop(
            *_features()
        )
