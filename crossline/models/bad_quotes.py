"""Detect bad quotes as anomalies against a per-ticker baseline profile.

The ``surprise`` of a close is the smaller of its deviations from the previous close and from the median
of its own open and the four previous closes. A spike therefore scores high, while the reversion after
a spike and the second bar after a level shift do not. There is no look-ahead, so a quote can be scored
on arrival. Profiles are built from quantiles, which makes them robust to the bad quotes themselves.

Profiles are fitted on historical data and saved. :func:`screen_quotes` applies them to live quotes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from crossline.functions.crossing import HOLD, Average
from crossline.functions.prices import is_finite
from crossline.functions.times import epoch_micros
from crossline.operators.averages import add_average_columns
from crossline.operators.bars import build_bar_series
from crossline.operators.signals import signals
from crossline.operators.skew import lookup_join, salted_join
from crossline.settings import PERIOD, SettingsError
from crossline.sources.table_set import Table, TableSet
from crossline.sources.workspace import stage

PROFILES = Table(
    "profiles",
    "ticker STRING, usual_close DOUBLE, usual_surprise DOUBLE, usual_volume DOUBLE, volume_spread DOUBLE",
)
BAD_PRICE_REASONS = ("nonpositive_close", "price_jump")
MAX_SCORE = 8.0
TRAIN_FRACTION = 0.8

_OUTPUT_COLUMNS = ("bar_id", "ticker", "datetime", "close", "expected_close", "volume")
_REFERENCE_CLOSE_COUNT = 4
_TICK_SIZE = 0.01
_QUANTILE_ACCURACY = 200
# Ratios to a ticker's median close: the range that is always accepted, and the limit of plausibility.
_NORMAL_PRICE_RATIO = 1.25
_IMPLAUSIBLE_PRICE_RATIO = 4.0
# Bounds in log units. They guard against unreliable estimates from a flat or very short history.
_BASELINE_SURPRISE_BOUNDS = (0.01, 0.1)
_VOLUME_SPREAD_BOUNDS = (0.5, 1.25)


def build_quote_features(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Return the usable bars with ``expected_close``, ``surprise`` (a log ratio) and ``raises_alert``."""
    average = Average(period)
    close = F.col("close")
    reference_prices = F.col("votes")

    def add_reference_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_closes = [
            F.lag(_valid_price_or_null(close), n).over(window)
            for n in range(1, _REFERENCE_CLOSE_COUNT + 1)
        ]
        sorted_prices = F.sort_array(
            F.array_compact(
                F.array(_valid_price_or_null(F.col("open")), *lagged_closes)
            )
        )
        return add_average_columns(
            df, window, [average], votes=sorted_prices, last_close=lagged_closes[0]
        )

    lower_median = F.get(
        reference_prices, F.floor((F.size(reference_prices) - 1) / 2).cast("int")
    )
    upper_median = F.get(
        reference_prices, F.floor(F.size(reference_prices) / 2).cast("int")
    )
    series = build_bar_series(bars).rolling(
        add_reference_prices, before=max(period, _REFERENCE_CLOSE_COUNT)
    )
    return series.with_columns(
        expected_close=lower_median,
        surprise=F.least(
            *map(_abs_log_ratio, (lower_median, upper_median, F.col("last_close")))
        ),
        raises_alert=average.status != HOLD,
    ).frame


def fit_profiles(features: DataFrame) -> DataFrame:
    """Compute each ticker's median close, 90th percentile surprise, and the median and IQR of its log volume."""
    quartiles = F.percentile_approx(
        _log_volume(), [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
    )
    surprise_p90 = F.percentile_approx("surprise", 0.9, _QUANTILE_ACCURACY)
    return features.groupBy("ticker").agg(
        F.percentile_approx(_valid_price_or_null(F.col("close")), 0.5).alias(
            "usual_close"
        ),
        _clamp(surprise_p90, _BASELINE_SURPRISE_BOUNDS).alias("usual_surprise"),
        quartiles[1].alias("usual_volume"),
        _clamp(quartiles[2] - quartiles[0], _VOLUME_SPREAD_BOUNDS).alias(
            "volume_spread"
        ),
    )


def fit_and_save_profiles(features: DataFrame, model_path: str) -> DataFrame:
    """Fit profiles on the quote features, save them as the current model at ``model_path``, and return them."""
    with TableSet(features.sparkSession, model_path).update() as transaction:
        return transaction.replace(PROFILES, fit_profiles(features))


def read_profiles(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the latest profiles saved at ``model_path``."""
    snapshot = TableSet(spark, model_path).current()
    if not snapshot.number:
        raise SettingsError(f"no quote profiles have been saved at {model_path}")
    return snapshot.read(PROFILES)


def screen_quotes(
    quotes: DataFrame, profiles: DataFrame, max_score: float = MAX_SCORE
) -> DataFrame:
    """Add a ``reason`` column that is null unless the close is suspect. Each quote is checked independently.

    A ``price_jump`` is a close outside its ticker's normal range that also deviates from its own bar's
    open by more than ``max_score`` times the baseline surprise. A ticker without a profile has no normal
    range and uses the widest bounds. A close at several times the median close, or at a small fraction
    of it when the open is missing, is ``off_level`` until the profiles are refitted.
    """
    log_ratio = F.log(_valid_price_or_null(F.col("close")) / F.col("usual_close"))
    in_normal_range = F.coalesce(
        F.abs(log_ratio) <= math.log(_NORMAL_PRICE_RATIO) + 1e-9, F.lit(False)
    )
    open_deviation = _abs_log_ratio(F.col("open"))
    reason = (
        F.when(F.col("close") <= 0, "nonpositive_close")
        .when(
            ~in_normal_range
            & (
                open_deviation
                > max_score * _baseline_surprise(_valid_price_or_null(F.col("open")))
            ),
            "price_jump",
        )
        .when(
            F.when(open_deviation.isNull(), F.abs(log_ratio)).otherwise(log_ratio)
            > math.log(_IMPLAUSIBLE_PRICE_RATIO),
            "off_level",
        )
    )
    with_profiles = lookup_join(
        quotes, profiles, ["ticker"], spread_by="update_id", how="left"
    )
    return with_profiles.select(*quotes.columns, reason.alias("reason"))


def flag_anomalous_quotes(
    features: DataFrame, profiles: DataFrame, max_score: float = MAX_SCORE
) -> DataFrame:
    """Return the quotes that have invalid values or an anomaly score above ``max_score``.

    An outlier close is a ``price_gap`` if its bar also opened near that price, as after a stock split,
    and a ``price_jump`` otherwise. Gaps are reported for review but do not count as bad prices.

    A ticker without a profile uses the widest bounds. ``raises_alert`` indicates whether the quote
    triggers a BUY or SELL if it is left in the series.
    """
    baseline = _baseline_surprise(F.col("expected_close"))
    scores = {
        "price_score": F.col("surprise") / baseline,
        "volume_score": (_log_volume() - F.col("usual_volume"))
        / F.col("volume_spread"),
    }
    is_near_open = _abs_log_ratio(F.col("open")) <= max_score * baseline
    reason = (
        F.when(F.col("close") <= 0, "nonpositive_close")
        .when(
            F.col("price_score") > max_score,
            F.when(is_near_open, "price_gap").otherwise("price_jump"),
        )
        .when(F.col("volume") < 0, "negative_volume")
        .when(F.col("volume_score") > max_score, "volume_spike")
    )
    return (
        lookup_join(features, profiles, ["ticker"], spread_by="bar_id", how="left")
        .withColumns(scores)
        .select(*_OUTPUT_COLUMNS, *scores, reason.alias("reason"), "raises_alert")
        .where(F.isnotnull("reason"))
    )


def detect_bad_quotes(
    bars: DataFrame,
    model_path: str,
    period: int = PERIOD,
    learning_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Fit and save profiles on the oldest ``learning_share`` of ``bars``, then use them to flag anomalies in all bars.

    Bars after the training cutoff are scored out of sample, as they would have been on arrival.
    """
    features = stage(
        build_quote_features(bars, period).select(
            *_OUTPUT_COLUMNS, "open", "surprise", "raises_alert"
        ),
        "observed",
    )
    event_time = epoch_micros(F.col("datetime"))
    cutoff = features.agg(F.percentile_approx(event_time, learning_share)).first()[0]
    return flag_anomalous_quotes(
        features,
        fit_and_save_profiles(features.where(event_time <= F.lit(cutoff)), model_path),
    )


def find_distorted_signals(
    bars: DataFrame, flagged: DataFrame, period: int = PERIOD
) -> DataFrame:
    """Return the bars whose ``status`` differs from ``screened_status``, the status with bad prices removed.

    A bad close stays in the moving average for a whole period, so it both raises false alerts and
    suppresses real ones. A bad bar itself has a null screened status and is included if it is an alert.
    """
    bad_prices = stage(
        flagged.where(F.col("reason").isin(*BAD_PRICE_REASONS)), "wrong-prices"
    )
    affected_bars = salted_join(
        bars, bad_prices.select("ticker").distinct(), ["ticker"], spread_by="bar_id"
    )
    raw_signals = signals(affected_bars, period, mark_last=False)
    screened_signals = signals(
        affected_bars.join(bad_prices, "bar_id", "left_anti"), period, mark_last=False
    )
    return (
        raw_signals.select("bar_id", "ticker", "datetime", "close", "status")
        .join(
            screened_signals.select("bar_id", F.col("status").alias("screened_status")),
            "bar_id",
            "left",
        )
        .where(F.col("status") != F.coalesce("screened_status", F.lit(HOLD)))
    )


def _baseline_surprise(price: Column) -> Column:
    """Return ``usual_surprise``, or its upper bound if null, floored at half a one-tick log return at ``price``."""
    baseline = F.coalesce("usual_surprise", F.lit(max(_BASELINE_SURPRISE_BOUNDS)))
    return F.greatest(baseline, F.log1p(_TICK_SIZE / price) / 2)


def _valid_price_or_null(value: Column) -> Column:
    return F.when(is_finite(value) & (value > 0), value)


def _abs_log_ratio(price: Column) -> Column:
    return F.abs(
        F.log(_valid_price_or_null(F.col("close")) / _valid_price_or_null(price))
    )


def _log_volume() -> Column:
    return F.when(F.col("volume") > 0, F.log("volume"))


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    return F.greatest(F.lit(bounds[0]), F.least(F.lit(bounds[1]), value))
