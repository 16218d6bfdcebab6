"""Similarity and clustering of tickers that share a watchlist and have overlapping alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import BUY
from crossline.functions.times import epoch_micros
from crossline.operators.components import connected_components
from crossline.operators.similarity import find_similar_pairs
from crossline.operators.skew import salted_join
from crossline.operators.watchlists import explode_watchlists
from crossline.sources.workspace import stage

MIN_SHARED = 5
MIN_OVERLAP = 0.25


def find_linked_pairs(
    alerts: DataFrame,
    watchlists: DataFrame,
    min_shared: int = MIN_SHARED,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Return ticker pairs that share a watchlist and have similar alerts.

    A pair needs at least ``min_shared`` matching alerts and a Jaccard similarity of at least
    ``min_overlap``. Alerts match if they have the same time and status.
    """
    pairs = find_similar_pairs(
        _build_alert_sets(alerts),
        _get_watchlist_memberships(watchlists),
        min_shared,
        min_overlap,
    )
    return pairs.withColumnsRenamed(
        {"item_a": "ticker_a", "item_b": "ticker_b", "group_count": "watchlist_count"}
    )


def cluster_tickers(
    tickers: DataFrame,
    alerts: DataFrame,
    watchlists: DataFrame,
    min_shared: int = MIN_SHARED,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Label each distinct ticker with the smallest ticker and size of its connected component of linked pairs."""
    edges = find_similar_pairs(
        _build_alert_sets(alerts),
        _get_watchlist_memberships(watchlists),
        min_shared,
        min_overlap,
        only_connect=True,
    )
    components = stage(
        connected_components(edges.select("item_a", "item_b")), "components"
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_ticker"), F.count("*").alias("group_size")
    )
    assignments = salted_join(components, groups, ["component"], spread_by="node")
    return (
        tickers.select("ticker")
        .distinct()
        .join(assignments.withColumnRenamed("node", "ticker"), "ticker", "left")
        .select(
            "ticker",
            F.coalesce("group_ticker", "ticker").alias("group_ticker"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _build_alert_sets(alerts: DataFrame) -> DataFrame:
    time_and_status = epoch_micros(F.col("datetime")) * 2 + (
        F.col("status") == BUY
    ).cast("long")
    elements = alerts.select(
        F.col("ticker").alias("item"), time_and_status.alias("element")
    )
    return stage(elements.distinct(), "alert-sets")


def _get_watchlist_memberships(watchlists: DataFrame) -> DataFrame:
    return explode_watchlists(watchlists).selectExpr(
        "watchlist_id AS group", "ticker AS item"
    )
