"""Analyse all watchlists in a single job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline import schemas
from crossline.operators.watchlists import (
    compute_member_statuses,
    explode_watchlists,
    with_validated_settings,
)
from crossline.sources.table_set import Table, TableSet
from crossline.sources.workspace import cached

log = logging.getLogger(__name__)

ALERTS = Table(
    "alerts",
    "watchlist_id BIGINT, ticker STRING, datetime TIMESTAMP_NTZ, status STRING, close DOUBLE, "
    "mms DOUBLE, periodo_mms INT, bar_count BIGINT, alert_count BIGINT",
)
REJECTED_WATCHLISTS = Table(
    "rejected_lists", f"{schemas.WATCHLISTS_SCHEMA}, fault STRING"
)
SYMBOLS_WITHOUT_BARS = Table(
    "symbols_without_bars", "watchlist_id BIGINT, ticker STRING"
)


def run_watchlists(watchlists: DataFrame, bars: DataFrame, output: str) -> DataFrame:
    """Evaluate each watchlist's tickers with its own settings, then overwrite and return the alert table.

    Watchlists with a setting below 1, and symbols without bars in their watchlist's range, are reported
    in separate tables.
    """
    tables = TableSet(bars.sparkSession, output)
    validated_watchlists = with_validated_settings(watchlists)
    members = explode_watchlists(
        validated_watchlists.where(F.isnull("fault")).drop("fault")
    )
    with tables.update() as draft, cached(
        compute_member_statuses(bars, members)
    ) as statuses:
        alerts = draft.replace(ALERTS, statuses.where(F.isnotnull("bar_count")))
        draft.replace(SYMBOLS_WITHOUT_BARS, statuses.where(F.isnull("bar_count")))
        draft.replace(
            REJECTED_WATCHLISTS, validated_watchlists.where(F.isnotnull("fault"))
        )
    log.info("rows written to %s: %s", output, draft.written)
    return alerts
