"""Forecast each bar's next close.

A single linear model for all tickers predicts the next price move. Normal bars use the last move,
the distance to the moving average, and the trend as features. Spikes use a reversion feature. Where
the average has recently forecast better than the previous close, the series is noisy (``scattered``)
and the distance to the rolling median is used. Features and label are normalized by a per-bar scale,
so low- and high-priced stocks carry equal weight and a constant price is forecast unchanged.
"""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crossline.functions.crossing import Average
from crossline.functions.metrics import mae, rmse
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

log = logging.getLogger(__name__)

FEATURES = ("from_spike", "to_median", "last_move", "to_average", "trend")

_OUTPUT_COLUMNS = ("bar_id", "ticker", "datetime", "close", "mms", "next_close")
_FEATURE_WINDOW_BARS = 20
_SPIKE_THRESHOLD = 0.5
_TYPICAL_MOVE_FRACTION = 0.005
_MIN_SCALE = 1e-6
_MAX_SCALED_MOVE = 4.0


def build_close_examples(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Build one example per usable bar, with backward-looking :data:`FEATURES`, ``next_close`` and ``label``."""
    close, spike, is_noisy, scale = map(F.col, ("close", "spike", "scattered", "scale"))
    recent_closes = F.col("recent_closes")

    def lag_close(offset: int) -> Column:
        return F.coalesce(F.try_element_at(recent_closes, F.lit(-1 - offset)), close)

    median_of_three = F.sort_array(F.array(close, lag_close(1), lag_close(2)))[1]
    median = F.get(F.sort_array(recent_closes), (F.size(recent_closes) / 2).cast("int"))
    is_spike = ~is_noisy & (
        F.abs(close - median_of_three) > _SPIKE_THRESHOLD * F.abs(median_of_three)
    )
    is_normal = ~is_noisy & (spike == 0)
    volatility = F.when(is_noisy, F.col("usual_move")).otherwise(F.abs(spike))

    def normalize(delta: Column) -> Column:
        return clip(delta / scale, _MAX_SCALED_MOVE)

    def normalize_or_zero(delta: Column, condition: Column = is_normal) -> Column:
        return F.when(condition, normalize(delta)).otherwise(0.0)

    return (
        _with_rolling_features(bars, Average(period))
        .withColumn("spike", F.when(is_spike, close - median_of_three).otherwise(0.0))
        .withColumn(
            "scale", volatility + _TYPICAL_MOVE_FRACTION * F.abs(close) + _MIN_SCALE
        )
        .withColumns(
            {
                "from_spike": normalize(-spike),
                "to_median": normalize_or_zero(median - close, is_noisy),
                "last_move": normalize_or_zero(close - lag_close(1)),
                "to_average": normalize_or_zero(F.col("mms") - close),
                "trend": normalize_or_zero(
                    (close - recent_closes[0]) / _FEATURE_WINDOW_BARS
                ),
                "label": normalize(F.col("next_close") - close),
            }
        )
        .select(*_OUTPUT_COLUMNS, "next_time", "scale", *FEATURES, "label")
    )


def train_close_model(examples: DataFrame, model_path: str) -> None:
    """Fit the model in one pass over ``examples`` and save it to ``model_path``, which must not already exist."""
    regression = LinearRegression(fitIntercept=False, regParam=1e-3, solver="normal")
    regression.fit(
        with_feature_vector(with_prior_examples(examples, FEATURES, [0.0]), FEATURES)
    ).save(model_path)


def forecast_closes(examples: DataFrame, model_path: str) -> DataFrame:
    """Score ``examples`` with the saved model."""
    scored = LinearRegressionModel.load(model_path).transform(
        with_feature_vector(examples, FEATURES)
    )
    forecast = F.col("close") + F.col("prediction") * F.col("scale")
    return scored.select(*_OUTPUT_COLUMNS, forecast.alias("forecast"))


def evaluate_close_model(
    bars: DataFrame,
    model_path: str,
    period: int = PERIOD,
    holdout_days: int = HOLDOUT_DAYS,
) -> Evaluation:
    """Train on all but the last ``holdout_days``, save the model, and score the holdout set."""
    require_text(model_path=model_path)
    train, holdout = split_train_holdout(
        build_close_examples(bars, period), holdout_days
    )
    train_close_model(train, model_path)
    scored = forecast_closes(holdout, model_path)
    metric_exprs = [
        metric_fn(F.col(prediction_col) - F.col("next_close")).alias(
            f"{prediction_col}_{metric_fn.__name__}"
        )
        for prediction_col in ("forecast", "mms", "close")
        for metric_fn in (mae, rmse)
    ]
    metrics = scored.agg(*metric_exprs).first().asDict()
    log.info("errors in forecasting the next close: %s", metrics)
    return Evaluation(scored, metrics)


def _with_rolling_features(bars: DataFrame, average: Average) -> DataFrame:
    close = F.col("close")
    previous_close = F.col("previous_close")

    def relative_error(prediction: Column) -> Column:
        """Return the symmetric relative error, bounded by 1 so that one spike cannot dominate the comparison."""
        return F.try_divide(F.abs(close - prediction), F.abs(close) + F.abs(prediction))

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rowsBetween(1 - _FEATURE_WINDOW_BARS, 0)
        error_reduction = relative_error(previous_close) - relative_error(
            average.previous_value
        )
        has_history = F.lag(close, _FEATURE_WINDOW_BARS).over(window).isNotNull()
        averaged = add_average_columns(
            df, window, [average], previous_close=F.lag(close).over(window)
        )
        return averaged.withColumns(
            {
                "mms": average.value,
                "recent_closes": F.collect_list(close).over(trailing_window),
                "usual_move": F.avg(F.abs(close - previous_close)).over(
                    trailing_window
                ),
                "scattered": has_history
                & (F.sum(F.nvl(error_reduction, F.lit(0.0))).over(trailing_window) > 0),
                "next_close": F.lead(close).over(window),
                "next_time": F.lead("datetime").over(window),
            }
        )

    return (
        build_bar_series(bars)
        .rolling(
            add_window_columns, before=average.period + _FEATURE_WINDOW_BARS, after=1
        )
        .frame
    )
