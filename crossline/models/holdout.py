"""Time-based train/holdout splitting and shared model training helpers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.times import days, time_literal
from crossline.operators.bars import get_max_timestamp
from crossline.settings import require_positive
from crossline.sources.workspace import stage

HOLDOUT_DAYS = 7


@dataclass(frozen=True)
class Evaluation:
    """Holdout predictions and error metrics for a model and its baselines."""

    scored: DataFrame
    metrics: dict[str, float | None]


def split_train_holdout(
    examples: DataFrame, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set and a holdout set covering the last ``holdout_days``.

    An example's label comes from the bar at its ``next_time``. To prevent label leakage, an example
    is used for training only if that bar is also at or before the cutoff.
    """
    require_positive(holdout_days=holdout_days)
    staged = stage(examples, "examples")
    cutoff = time_literal(get_max_timestamp(staged)) - days(holdout_days)
    return staged.where(F.col("next_time") <= cutoff), staged.where(
        F.col("datetime") > cutoff
    )


def with_feature_vector(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column required by Spark ML estimators."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )


def with_prior_examples(
    examples: DataFrame, features: Sequence[str], neutral_labels: list[float]
) -> DataFrame:
    """Select the features and label, and append one all-zero example for each of the ``neutral_labels``.

    These rows act as a weak prior: negligible with real data, they yield a neutral model on empty input.
    """
    zero_features = [F.lit(0.0).alias(name) for name in features]
    labels = F.explode(F.lit(neutral_labels)).alias("label")
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        *zero_features, labels
    )
    return examples.select(*features, "label").unionByName(prior)


def clip(value: Column, limit: Column | float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` so that bad quotes cannot dominate a fit."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))
