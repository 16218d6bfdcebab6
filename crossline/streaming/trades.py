"""Streaming jobs that consume the live trade feed."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.crossing import Average
from crossline.functions.times import (
    epoch_micros,
    microsecond,
    minutes,
    period_start,
    time_literal,
)
from crossline.operators.series import Series
from crossline.operators.skew import broadcast_if_small
from crossline.operators.trades import (
    TRADE_ORDER,
    bar_deadline,
    deduplicate_trades,
    is_valid_trade,
    resample_trades,
)
from crossline.schemas import BAR_KEY, PRICE_COLUMNS
from crossline.settings import GRACE_MINUTES, INTERVAL_MINUTES, PERIOD
from crossline.sources.table_set import DraftVersion, Table
from crossline.sources.workspace import cached
from crossline.streaming.live_job import WatermarkedJob, TableJob
from crossline.streaming.tails import SeriesTailState

_TRADE_POSITION_TYPE = "STRUCT<ts: TIMESTAMP_NTZ, seq: BIGINT>"


class _DeduplicatedTradesJob(TableJob):
    """Base class for jobs that process each trade exactly once, however late it or its duplicates arrive.

    Duplicates share the same ``received_at``, so the deduplication state is partitioned by that date,
    and each micro-batch is checked only against the time range it covers.
    """

    input_schema = schemas.TICKS_SCHEMA

    SEEN = Table(
        "seen_trades", "seq BIGINT, received_at TIMESTAMP_NTZ", daily="received_at"
    )

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        bounds = batch.agg(
            F.min("received_at").cast("string"), F.max("received_at").cast("string")
        ).first()
        seen = draft.read_days_of(self.SEEN, batch).where(
            F.col("received_at").between(*map(time_literal, bounds))
        )
        with cached(
            deduplicate_trades(batch).join(seen, "seq", "left_anti")
        ) as new_trades:
            draft.add(self.SEEN, new_trades)
            self.take(new_trades, draft)

    @abstractmethod
    def take(self, trades: DataFrame, draft: DraftVersion) -> None:
        """Apply new, deduplicated trades to the tables in ``draft``."""


class LiveBars(_DeduplicatedTradesJob):
    """Aggregate trades into OHLCV bars, updating bars for late trades and ignoring duplicates."""

    BARS = Table(
        "bars",
        f"{schemas.BAR_SCHEMA}, trade_count BIGINT, first {_TRADE_POSITION_TYPE}, last {_TRADE_POSITION_TYPE}",
        key=BAR_KEY,
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        interval_minutes: int = INTERVAL_MINUTES,
    ) -> None:
        super().__init__(spark, inbox, output, interval_minutes=interval_minutes)
        self._interval = interval_minutes

    def take(self, trades: DataFrame, draft: DraftVersion) -> None:
        per_trade_bars = trades.select(
            "ticker",
            period_start("ts", self._interval).alias("datetime"),
            *[F.col("price").alias(name) for name in PRICE_COLUMNS],
            F.col("size").alias("volume"),
            F.lit(1).alias("trade_count"),
            *[F.struct(*TRADE_ORDER).alias(name) for name in ("first", "last")],
        )
        with cached(self._merged(per_trade_bars)) as incoming_bars:
            existing_bars = draft.read_days_of(self.BARS, incoming_bars).join(
                incoming_bars, list(BAR_KEY), "left_semi"
            )
            draft.add(self.BARS, self._merged(incoming_bars.unionByName(existing_bars)))

    def result(self) -> DataFrame:
        return self.tables.read(self.BARS).drop("first", "last")

    @staticmethod
    def _merged(partial_bars: DataFrame) -> DataFrame:
        return partial_bars.groupBy(*BAR_KEY).agg(
            F.min_by("open", "first").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "last").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trade_count").alias("trade_count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )


class FeedDelays(_DeduplicatedTradesJob):
    """Track trade count, latency and the number of trades received after their bar closed, per arrival window.

    Use these metrics to tune the grace period of :class:`ClosedBarSignals`: ``late_count`` counts
    exactly the trades that job routes to ``late_trades``.
    """

    DELAYS = Table(
        "delays",
        "arrived_from TIMESTAMP_NTZ, trade_count BIGINT, late_count BIGINT, total_micros DECIMAL(38, 0), "
        "max_micros BIGINT",
        key=("arrived_from",),
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        interval_minutes: int = INTERVAL_MINUTES,
        grace_minutes: int = GRACE_MINUTES,
    ) -> None:
        super().__init__(
            spark,
            inbox,
            output,
            interval_minutes=interval_minutes,
            grace_minutes=grace_minutes,
        )
        self._interval = interval_minutes
        self._grace = grace_minutes

    def take(self, trades: DataFrame, draft: DraftVersion) -> None:
        received_at = F.col("received_at")
        delay_micros = epoch_micros(received_at) - epoch_micros(F.col("ts"))
        per_trade_metrics = trades.withColumn(
            "deadline", bar_deadline(self._interval, self._grace)
        ).select(
            period_start("received_at", self._interval).alias("arrived_from"),
            F.lit(1).alias("trade_count"),
            (received_at > F.col("deadline")).cast("long").alias("late_count"),
            delay_micros.cast("decimal(38, 0)").alias("total_micros"),
            delay_micros.alias("max_micros"),
        )
        incoming_metrics = self._merged(per_trade_metrics)
        existing_metrics = draft.read(self.DELAYS).join(
            incoming_metrics, "arrived_from", "left_semi"
        )
        draft.add(
            self.DELAYS, self._merged(incoming_metrics.unionByName(existing_metrics))
        )

    def result(self) -> DataFrame:
        return self.tables.read(self.DELAYS).select(
            "arrived_from",
            "trade_count",
            "late_count",
            (F.col("total_micros").cast("double") / F.col("trade_count") / 1e6).alias(
                "mean_delay_seconds"
            ),
            (F.col("max_micros") / 1e6).alias("max_delay_seconds"),
        )

    @staticmethod
    def _merged(partial_metrics: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("trade_count", "late_count", "total_micros")
        ]
        return partial_metrics.groupBy("arrived_from").agg(
            *sums, F.max("max_micros").alias("max_micros")
        )


class ClosedBarSignals(WatermarkedJob):
    """Aggregate trades into bars and emit a signal when each bar closes, ``grace_minutes`` after its end.

    Each bar is appended exactly once, when the watermark passes that deadline. Trades received after
    the deadline are routed to ``late_trades``. The state consists of a tail of closing prices per ticker
    and a buffer of trades for open bars. The buffer is append-only until a deadline passes, and trades
    are deduplicated only when their bar closes.
    """

    input_schema = schemas.TICKS_SCHEMA

    _CLOSED_BAR = (
        "ticker STRING, datetime TIMESTAMP_NTZ, close DOUBLE, trade_count BIGINT"
    )
    _TAILS = SeriesTailState(_CLOSED_BAR)
    _OPEN_TRADES = Table(
        "open_trades", f"{schemas.TICKS_SCHEMA}, deadline TIMESTAMP_NTZ"
    )
    SIGNALS = Table("signals", f"{_CLOSED_BAR}, mms DOUBLE, status STRING")
    LATE_TRADES = Table("late_trades", _OPEN_TRADES.schema, daily="received_at")

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        period: int = PERIOD,
        interval_minutes: int = INTERVAL_MINUTES,
        grace_minutes: int = GRACE_MINUTES,
    ) -> None:
        super().__init__(
            spark,
            inbox,
            output,
            period=period,
            interval_minutes=interval_minutes,
            grace_minutes=grace_minutes,
        )
        self._average = Average(period)
        self._interval = interval_minutes
        self._grace = grace_minutes

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        # Cache the micro-batch; otherwise every action rescans its files without column pruning.
        with cached(batch):
            super().update(batch, draft)

    def advance(
        self,
        batch: DataFrame,
        draft: DraftVersion,
        prev_watermark: Column,
        watermark: Column,
    ) -> None:
        deadline = F.col("deadline")
        valid_trades = batch.where(is_valid_trade()).withColumn(
            "deadline", bar_deadline(self._interval, self._grace)
        )
        is_late = F.col("received_at") > deadline
        late_trades = valid_trades.where(is_late)
        existing_late_trades = draft.read_days_of(self.LATE_TRADES, late_trades)
        draft.add(
            self.LATE_TRADES,
            deduplicate_trades(late_trades).join(
                existing_late_trades, "seq", "left_anti"
            ),
        )
        on_time_trades = valid_trades.where(
            ~is_late & F.coalesce(deadline >= prev_watermark, F.lit(True))
        )
        pending_trades = on_time_trades.unionByName(draft.read(self._OPEN_TRADES))
        trades_to_finalize = pending_trades.where(deadline < watermark)
        if trades_to_finalize.isEmpty():
            draft.add(self._OPEN_TRADES, on_time_trades)
        else:
            draft.replace(
                self._OPEN_TRADES, pending_trades.where(deadline >= watermark)
            )
            self._close_bars(trades_to_finalize, draft)

    def _close_bars(self, trades: DataFrame, draft: DraftVersion) -> None:
        closed_bars = resample_trades(deduplicate_trades(trades), self._interval)
        with cached(trades.select("ticker").distinct()) as tickers:
            # The series is bounded: even a hot ticker closes only one bar per interval covered by the micro-batch.
            series = Series.bounded(
                self._TAILS.followed_by(closed_bars, draft, tickers),
                ["ticker"],
                ["datetime"],
            )
            with self._TAILS.label(series, self._average, draft) as signals:
                draft.add(self.SIGNALS, signals)

    def all_final_at(self, draft: DraftVersion) -> DataFrame:
        return draft.read(self._OPEN_TRADES).agg(F.max("deadline") + microsecond())

    def result(self) -> DataFrame:
        return self.tables.read(self.SIGNALS)


class FeedSilences(WatermarkedJob):
    """Stretches of over ``silence_minutes`` without arrivals for a ticker while the market is open.

    A silence is appended when an arrival ends it or when the clock reaches the session's close. The
    state is one last arrival per ticker and open session. Between closes, only that of the tickers in
    a delivery is touched.
    """

    input_schema = schemas.TICKS_SCHEMA

    SILENCES = Table(
        "silences",
        "ticker STRING, silent_from TIMESTAMP_NTZ, silent_to TIMESTAMP_NTZ, session_date DATE, "
        "resumed BOOLEAN",
    )
    _LAST_ARRIVALS = Table(
        "last_arrivals",
        "ticker STRING, session_date DATE, closes_at TIMESTAMP_NTZ, silent_from TIMESTAMP_NTZ",
        key=("ticker", "session_date", "closes_at"),
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        sessions: DataFrame,
        silence_minutes: int = INTERVAL_MINUTES,
    ) -> None:
        super().__init__(spark, inbox, output, silence_minutes=silence_minutes)
        self._sessions = sessions
        self._silence = silence_minutes

    def advance(
        self,
        batch: DataFrame,
        draft: DraftVersion,
        prev_watermark: Column,
        watermark: Column,
    ) -> None:
        state = draft.read(self._LAST_ARRIVALS)
        has_closing_session = not state.where(F.col("closes_at") <= watermark).isEmpty()
        affected_state = (
            state
            if has_closing_session
            else draft.read_tickers_of(self._LAST_ARRIVALS, batch)
        )
        write_state = draft.replace if has_closing_session else draft.add
        prev_arrivals = affected_state.withColumnRenamed("silent_from", "received_at")
        new_arrivals = self._in_session(batch, prev_watermark).select(
            *prev_arrivals.columns
        )
        has_ended = F.col("resumed") | (F.col("closes_at") <= watermark)
        exceeds_threshold = F.col("silent_to") > F.col("silent_from") + minutes(
            self._silence
        )
        with cached(self._pauses(new_arrivals.unionByName(prev_arrivals))) as gaps:
            draft.add(self.SILENCES, gaps.where(has_ended & exceeds_threshold))
            write_state(self._LAST_ARRIVALS, gaps.where(~has_ended))

    def all_final_at(self, draft: DraftVersion) -> DataFrame:
        return draft.read(self._LAST_ARRIVALS).agg(F.max("closes_at"))

    def result(self) -> DataFrame:
        return self.tables.read(self.SILENCES)

    def _in_session(self, batch: DataFrame, prev_watermark: Column) -> DataFrame:
        """Return rows received during trading hours, dropping those before ``prev_watermark`` as redeliveries."""
        received_at = F.col("received_at")
        with_sessions = batch.withColumn("session_date", F.to_date(received_at)).join(
            broadcast_if_small(self._sessions), "session_date"
        )
        lower_bound = F.greatest("opens_at", prev_watermark)
        return with_sessions.where(
            (received_at >= lower_bound) & (received_at < F.col("closes_at"))
        )

    def _pauses(self, arrivals: DataFrame) -> DataFrame:
        """Return candidate gaps that may exceed ``silence_minutes``.

        Such a gap cannot fit inside a tumbling window of ``silence_minutes``, so each window is
        pre-aggregated to its first and last arrival before the shuffle. This leaves only a few rows
        per session, even for a hot ticker.
        """
        session_keys = ["ticker", "session_date", "closes_at"]
        next_arrival = F.lead("first").over(
            Window.partitionBy(*session_keys).orderBy("first")
        )
        return (
            arrivals.groupBy(*session_keys, period_start("received_at", self._silence))
            .agg(
                F.min("received_at").alias("first"),
                F.max("received_at").alias("silent_from"),
            )
            .select(
                *session_keys,
                "silent_from",
                F.coalesce(next_arrival, "closes_at").alias("silent_to"),
                next_arrival.isNotNull().alias("resumed"),
            )
        )
