"""Predict the probability that a ticker's next bar raises an alert.

The next close crosses the moving average exactly when it crosses the mean of the closes that remain
in the window. A logistic regression estimates the probability from the distance to this threshold,
scaled by recent volatility, and from the ticker's recent rates of price changes and alerts.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crossline.functions.crossing import HOLD, Average
from crossline.models.holdout import (
    HOLDOUT_DAYS,
    Evaluation,
    clip,
    split_train_holdout,
    with_feature_vector,
    with_prior_examples,
)
from crossline.operators.averages import add_average_columns
from crossline.operators.bars import build_bar_series
from crossline.settings import PERIOD, require_text
from crossline.sources.workspace import stage

log = logging.getLogger(__name__)

FEATURES = (
    "distance",
    "nearness",
    "level",
    "level_and_still",
    "still_share",
    "alert_share",
)

_FEATURE_WINDOW_BARS = 20
_MAX_MOVE_FRACTION = 0.1
_MAX_SCALED_DISTANCE = 8.0


def build_alert_examples(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Build one example per usable bar, with backward-looking :data:`FEATURES`, ``next_alert`` and ``label``."""
    average = Average(period)
    retained_count = F.least(average.count, F.lit(period - 1))
    crossover_threshold = F.try_divide(average.total - F.col("oldest"), retained_count)
    signed_distance = F.signum(average.gap) * F.coalesce(
        F.col("units") - crossover_threshold, F.lit(0.0)
    )
    base_columns = {
        "distance": _quantize(
            clip(signed_distance / (F.col("usual_move") + 1), _MAX_SCALED_DISTANCE),
            0.25,
        ),
        "still_share": _quantize(F.col("still_share"), 1 / _FEATURE_WINDOW_BARS),
        "alert_share": _quantize(F.col("alert_share"), 1 / _FEATURE_WINDOW_BARS),
        "level": (average.gap == 0).cast("double"),
        "label": F.col("next_alert").cast("double"),
    }
    derived_columns = {
        "nearness": F.tanh("distance"),
        "level_and_still": F.col("level") * F.col("still_share"),
    }
    examples = (
        _with_rolling_features(bars, average)
        .withColumns(base_columns)
        .withColumns(derived_columns)
    )
    return examples.select(
        "bar_id", "ticker", "datetime", "next_alert", "next_time", *FEATURES, "label"
    )


def train_alert_model(examples: DataFrame, model_path: str) -> None:
    """Fit the model to ``examples`` and save it to ``model_path``, which must not already exist.

    The features are quantized, so one pass aggregates any number of examples into a bounded table of
    counts, and the solver iterates over that table only.
    """
    counts = (
        with_prior_examples(examples, FEATURES, [0.0, 1.0])
        .groupBy(*FEATURES, "label")
        .count()
    )
    regression = LogisticRegression(
        weightCol="count", maxIter=30, tol=1e-4, regParam=1e-4
    )
    regression.fit(with_feature_vector(stage(counts, "alert-cases"), FEATURES)).save(
        model_path
    )


def predict_alert_probabilities(examples: DataFrame, model_path: str) -> DataFrame:
    """Score ``examples`` with the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        with_feature_vector(examples, FEATURES)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "bar_id", "ticker", "datetime", "next_alert", probability.alias("probability")
    )


def evaluate_alert_model(
    bars: DataFrame,
    model_path: str,
    period: int = PERIOD,
    holdout_days: int = HOLDOUT_DAYS,
) -> Evaluation:
    """Train on all but the last ``holdout_days``, save the model, and score the holdout set.

    Reports the mean squared error of the model and of a baseline that always predicts the holdout alert rate.
    """
    require_text(model_path=model_path)
    train, holdout = split_train_holdout(
        build_alert_examples(bars, period), holdout_days
    )
    train_alert_model(train, model_path)
    scored = predict_alert_probabilities(holdout, model_path)
    label = F.col("next_alert").cast("double")
    errors = scored.agg(
        F.avg((F.col("probability") - label) ** 2).alias("model_mse"),
        F.var_pop(label).alias("constant_mse"),
    )
    metrics = errors.first().asDict()
    log.info("errors in predicting the next alert: %s", metrics)
    return Evaluation(scored, metrics)


def _with_rolling_features(bars: DataFrame, average: Average) -> DataFrame:
    units, alert = F.col("units"), F.col("alert")
    abs_move = F.abs(units - F.coalesce("previous_units", units))
    capped_move = F.least(abs_move, _MAX_MOVE_FRACTION * F.abs(units))

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rowsBetween(1 - _FEATURE_WINDOW_BARS, 0)
        oldest = F.lag(units, average.period - 1, 0).over(window)
        return (
            add_average_columns(df, window, [average], oldest=oldest)
            .withColumn("alert", average.status != HOLD)
            .withColumns(
                {
                    "usual_move": F.avg(capped_move).over(trailing_window),
                    "still_share": F.avg((abs_move == 0).cast("int")).over(
                        trailing_window
                    ),
                    "alert_share": F.avg(alert.cast("int")).over(trailing_window),
                    "next_alert": F.lead(alert).over(window),
                    "next_time": F.lead("datetime").over(window),
                }
            )
        )

    return (
        build_bar_series(bars)
        .rolling(
            add_window_columns, before=average.period + _FEATURE_WINDOW_BARS, after=1
        )
        .frame
    )


def _quantize(value: Column, step: float) -> Column:
    return F.rint(value / step) * step
