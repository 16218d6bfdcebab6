"""Streaming jobs that consume the live bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.crossing import Average, last_bar_status, is_alert
from crossline.models.bad_quotes import read_profiles, screen_quotes
from crossline.operators.bars import ARRIVAL_ORDER, filter_usable_bars
from crossline.operators.corrections import CORRECTIONS, alert_corrections
from crossline.operators.running import running_max
from crossline.operators.series import Series
from crossline.operators.skew import deduplicate_by_key, salted_join
from crossline.operators.updates import compute_signal_upserts, get_effective_updates
from crossline.operators.watchlists import explode_watchlists, with_validated_settings
from crossline.schemas import BAR_KEY
from crossline.settings import PERIOD
from crossline.sources.daily_bars import DailyBarStore
from crossline.sources.table_set import DraftVersion, Table
from crossline.sources.workspace import cached
from crossline.streaming.live_job import TableJob
from crossline.streaming.tails import SeriesTailState

_CLOSE_SCHEMA = "ticker STRING, datetime TIMESTAMP_NTZ, update_id BIGINT, close DOUBLE"
_RECEIVED_CLOSE_SCHEMA = f"{_CLOSE_SCHEMA}, received_at TIMESTAMP_NTZ"
_SIGNAL = f"{_CLOSE_SCHEMA}, mms DOUBLE, status STRING"

TAIL_STATE = SeriesTailState(_RECEIVED_CLOSE_SCHEMA)


def append_in_order_bars(
    updates: DataFrame, draft: DraftVersion, tail_state: SeriesTailState = TAIL_STATE
) -> Series:
    """Return the stored tails plus each update whose bar time is later than that of all prior arrivals.

    Late, duplicate and revised bars are dropped, so arrival order matches event-time order.
    """
    bar_time = F.col("datetime")
    arrivals = Series.of(
        tail_state.followed_by(filter_usable_bars(updates), draft),
        tail_state.keys,
        ["is_new", *ARRIVAL_ORDER],
    )
    with_prev_max = arrivals.running(
        newest_before=running_max(bar_time, include_current=False)
    )
    return with_prev_max.where(
        F.isnull("newest_before") | (bar_time > F.col("newest_before"))
    )


class _BarFeedJob(TableJob):
    input_schema = schemas.BAR_UPDATES_SCHEMA

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, period: int = PERIOD
    ) -> None:
        super().__init__(spark, inbox, output, period=period)
        self._average = Average(period)


class LiveSignals(_BarFeedJob):
    """Append the moving average and status of each new bar exactly once.

    NEUTRO is never emitted because a stream has no last bar.
    """

    SIGNALS = Table("signals", _SIGNAL)

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        with TAIL_STATE.label(
            append_in_order_bars(batch, draft), self._average, draft
        ) as signals:
            draft.add(self.SIGNALS, signals)

    def result(self) -> DataFrame:
        return self.tables.read(self.SIGNALS)


class ScreenedSignals(_BarFeedJob):
    """Like :class:`LiveSignals`, but quarantine anomalous prices before computing moving averages.

    Each quote is checked independently against the profiles saved at ``model_path``, so later quotes
    cannot change its classification. Every usable update is appended to ``quotes`` exactly once, with an
    average and a status if it was accepted. Suspect quotes are also written to ``quarantine`` with a reason.
    """

    QUOTES = Table(
        "quotes",
        "update_id BIGINT, ticker STRING, datetime TIMESTAMP_NTZ, close DOUBLE, suspect BOOLEAN, mms DOUBLE, "
        "status STRING, received_at TIMESTAMP_NTZ",
        daily="received_at",
    )
    QUARANTINE = Table("quarantine", f"{schemas.BAR_UPDATES_SCHEMA}, reason STRING")

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        model_path: str,
        period: int = PERIOD,
    ) -> None:
        super().__init__(spark, inbox, output, period)
        self._profiles = read_profiles(spark, model_path)

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        deduplicated = deduplicate_by_key(
            filter_usable_bars(batch), ["update_id", "ticker"]
        )
        new_quotes = deduplicated.join(
            draft.read_days_of(self.QUOTES, batch), "update_id", "left_anti"
        )
        with cached(
            screen_quotes(new_quotes, self._profiles).withColumn(
                "suspect", F.isnotnull("reason")
            )
        ) as quotes:
            draft.add(self.QUARANTINE, quotes.where("suspect"))
            with TAIL_STATE.label(
                append_in_order_bars(quotes.where("NOT suspect"), draft),
                self._average,
                draft,
            ) as signals:
                draft.add(
                    self.QUOTES,
                    quotes.join(
                        signals.select("update_id", "mms", "status"),
                        "update_id",
                        "left",
                    ),
                )

    def result(self) -> DataFrame:
        return self.tables.read(self.QUOTES).drop("received_at")


class RevisedSignals(_BarFeedJob):
    """Maintain a signal table, recomputing and upserting the rows affected by late or revised bars."""

    SIGNALS = Table(
        "signals",
        f"{_SIGNAL}, received_at TIMESTAMP_NTZ",
        key=BAR_KEY,
        daily="datetime",
    )
    _STORED = DailyBarStore(SIGNALS)

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        period = self._average.period
        surrounding_bars = self._STORED.around(draft, batch, reach=period + 1)
        self._STORED.upsert(
            draft,
            compute_signal_upserts(surrounding_bars, batch, period, mark_last=False),
            surrounding_bars,
        )

    def result(self) -> DataFrame:
        return self.tables.read(self.SIGNALS).drop("received_at")


class AlertCorrections(_BarFeedJob):
    """Write the alerts raised or retracted by each update to an outbox table.

    An update is applied only if it arrived after the stored version of its bar, so redelivery is a no-op.
    """

    OUTBOX = Table("outbox", CORRECTIONS)
    _STORED = DailyBarStore(
        Table("closes", _RECEIVED_CLOSE_SCHEMA, key=BAR_KEY, daily="datetime")
    )

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        period = self._average.period
        surrounding_bars = self._STORED.around(draft, batch, reach=period)
        draft.add(self.OUTBOX, alert_corrections(surrounding_bars, batch, period))
        self._STORED.upsert(
            draft, get_effective_updates(surrounding_bars, batch), surrounding_bars
        )

    def result(self) -> DataFrame:
        return self.tables.read(self.OUTBOX)


class StatusBoard(_BarFeedJob):
    """Maintain one row per ticker with its current status, latest alert time, and running MAE and RMSE."""

    BOARD = Table(
        "board",
        "ticker STRING, datetime TIMESTAMP_NTZ, close DOUBLE, mms DOUBLE, status STRING, "
        "last_alert_at TIMESTAMP_NTZ, bar_count BIGINT, absolute_error DOUBLE, squared_error DOUBLE",
        key=("ticker",),
    )

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        with TAIL_STATE.label(
            append_in_order_bars(batch, draft), self._average, draft
        ) as signals:
            draft.add(
                self.BOARD,
                self._changed_rows(draft.read_tickers_of(self.BOARD, signals), signals),
            )

    def result(self) -> DataFrame:
        bar_count = F.col("bar_count")
        metrics = {
            "mae": F.col("absolute_error") / bar_count,
            "rmse": F.sqrt(F.col("squared_error") / bar_count),
        }
        return (
            self.tables.read(self.BOARD)
            .withColumns(metrics)
            .drop("absolute_error", "squared_error")
        )

    @staticmethod
    def _changed_rows(board: DataFrame, signals: DataFrame) -> DataFrame:
        """Convert each new bar to a partial aggregate and merge with the existing board rows by ticker."""
        error = F.col("error")
        additive_cols = {
            "bar_count": F.lit(1),
            "absolute_error": F.abs(error),
            "squared_error": error * error,
        }
        partial_aggregates = signals.withColumns(
            {
                "status": last_bar_status(F.col("status")),
                "last_alert_at": F.when(is_alert(), F.col("datetime")),
                **additive_cols,
            }
        )
        return (
            partial_aggregates.select(*board.columns)
            .unionByName(board)
            .groupBy("ticker")
            .agg(
                F.max(F.struct("datetime", "close", "mms", "status")).alias("last"),
                F.max("last_alert_at").alias("last_alert_at"),
                *[F.sum(name).alias(name) for name in additive_cols],
            )
            .select("ticker", "last.*", "last_alert_at", *additive_cols)
        )


class WatchlistAlerts(TableJob):
    """Write alerts to an outbox table for every watchlist containing the ticker, using that watchlist's period.

    Each (ticker, period) series is computed once and shared across watchlists. The watchlists must not
    change for the lifetime of the output.
    """

    input_schema = schemas.BAR_UPDATES_SCHEMA

    OUTBOX = Table(
        "outbox",
        "watchlist_id BIGINT, ticker STRING, datetime TIMESTAMP_NTZ, status STRING, close DOUBLE, "
        "mms DOUBLE, periodo_mms INT",
    )
    _TAILS = SeriesTailState(
        f"{_RECEIVED_CLOSE_SCHEMA}, periodo_mms INT", ["ticker", "periodo_mms"]
    )

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, watchlists: DataFrame
    ) -> None:
        super().__init__(spark, inbox, output)
        valid_watchlists = with_validated_settings(watchlists).where(
            F.col("periodo_mms") >= 1
        )
        self._listed = explode_watchlists(
            valid_watchlists.select("watchlist_id", "tickers", "periodo_mms")
        )

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        series_keys = self._TAILS.keys
        watched_updates = salted_join(
            batch, self._listed.select(*series_keys).distinct(), ["ticker"], "update_id"
        )
        in_order_bars = append_in_order_bars(watched_updates, draft, self._TAILS)
        with self._TAILS.label(in_order_bars, Average("periodo_mms"), draft) as signals:
            alerts = signals.where(is_alert())
            draft.add(
                self.OUTBOX,
                salted_join(self._listed, alerts, series_keys, "watchlist_id"),
            )

    def result(self) -> DataFrame:
        return self.tables.read(self.OUTBOX)
