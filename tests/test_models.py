"""Test the models for held-out accuracy and data leakage."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.times import days, time_literal
from crossline.models.bad_quotes import detect_bad_quotes, find_distorted_signals
from crossline.models.next_alert import evaluate_alert_model
from crossline.models.next_close import evaluate_close_model
from crossline.models.ticker_types import FEATURES, behaviour, cluster_tickers
from crossline.operators.bars import get_max_timestamp
from crossline.plans.shared_sql import BARS, LABELLED_BARS
from crossline.sources.tables import read_table
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, make_bar_rows, frame

LAST_WEEK_SQL = f"""(
    SELECT *, lead(close) OVER w AS next_close, lead(status <> 'HOLD') OVER w AS next_alert
    FROM {LABELLED_BARS} WINDOW w AS (PARTITION BY ticker ORDER BY pos)
    QUALIFY datetime > (SELECT max(datetime) FROM {BARS}) - INTERVAL 7 DAY)"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request, tiny_pieces):
    return request.getfixturevalue(request.param)


def test_forecast_beats_moving_average_and_is_comparable_to_last_close_baseline(
    spark, data_dir, tmp_path
):
    evaluation = evaluate_close_model(
        read_table(spark, data_dir, "bars"), str(tmp_path / "model")
    )
    sql = (
        f"SELECT bar_id, ticker, datetime, close, mms, next_close FROM {LAST_WEEK_SQL}"
    )
    assert_matches_sql(evaluation.scored.drop("forecast"), data_dir, sql)
    rows = evaluation.scored.collect()
    assert all(math.isfinite(row.forecast) for row in rows)
    errors = [
        abs(row.forecast - row.next_close) for row in rows if row.next_close is not None
    ]
    assert evaluation.metrics["forecast_mae"] == pytest.approx(np.mean(errors))
    assert np.mean(errors) < evaluation.metrics["mms_mae"]
    assert np.mean(errors) <= 1.1 * evaluation.metrics["close_mae"]


def test_forecast_beats_moving_average_on_iid_closes(spark, tmp_path):
    rng = Random(4)
    bars = frame(
        spark,
        make_bar_rows(A=[rng.lognormvariate(3, 1) for _ in range(3000)]),
        schemas.BARS,
    )
    metrics = evaluate_close_model(
        bars, str(tmp_path / "model"), holdout_days=21
    ).metrics
    assert metrics["forecast_mae"] < metrics["mms_mae"] < metrics["close_mae"]


def test_alert_probabilities_beat_constant_baseline(spark, data_dir, tmp_path):
    evaluation = evaluate_alert_model(
        read_table(spark, data_dir, "bars"), str(tmp_path / "model")
    )
    sql = f"SELECT bar_id, ticker, datetime, next_alert FROM {LAST_WEEK_SQL}"
    assert_matches_sql(evaluation.scored.drop("probability"), data_dir, sql)
    assert all(0 <= row.probability <= 1 for row in evaluation.scored.collect())
    assert evaluation.metrics["model_mse"] < evaluation.metrics["constant_mse"]


@pytest.mark.parametrize("evaluate", [evaluate_close_model, evaluate_alert_model])
def test_predictions_have_no_lookahead_bias(spark, small_dir, tmp_path, evaluate):
    bars = read_table(spark, small_dir, "bars")
    is_after_cutoff = F.col("datetime") > time_literal(get_max_timestamp(bars)) - days(
        6
    )
    perturbed_df = bars.withColumn(
        "close", F.col("close") * F.when(is_after_cutoff, 3).otherwise(1)
    )

    def predict_up_to_cutoff(bars_df, model_name):
        scored_df = evaluate(bars_df, str(tmp_path / model_name)).scored.where(
            ~is_after_cutoff
        )
        return [row[-1] for row in scored_df.orderBy("bar_id").collect()]

    baseline = predict_up_to_cutoff(bars, "honest")
    assert baseline
    assert predict_up_to_cutoff(perturbed_df, "tampered") == pytest.approx(
        baseline, rel=1e-9
    )


def test_clusters_are_compact_and_converged(spark, data_dir):
    clustered_df = cluster_tickers(behaviour(read_table(spark, data_dir, "bars")))
    features_sql = f"""
        SELECT ticker, avg((status <> 'HOLD')::INT) AS alert_share, avg((d > 0)::INT) AS above_share,
               avg(coalesce(u = previous_u, false)::INT) AS still_share
        FROM (SELECT *, lag(u) OVER (PARTITION BY ticker ORDER BY pos) AS previous_u
              FROM {LABELLED_BARS})
        GROUP BY ticker HAVING count(*) >= 20"""
    assert_matches_sql(clustered_df.drop("cluster_no"), data_dir, features_sql)

    table = np.array(clustered_df.select(*FEATURES, "cluster_no").collect())
    points = table[:, :3]
    cluster_ids = table[:, 3].astype(int)
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_points", [1, 4, 5])
def test_identical_points_share_a_cluster(spark, distinct_points):
    rows = [(f"T{i}", 0.1, 0.2, (i % distinct_points) / 7) for i in range(20)]
    features_df = frame(
        spark,
        rows,
        ", ".join(["ticker STRING", *(f"{feature} DOUBLE" for feature in FEATURES)]),
    )
    assignments = (
        cluster_tickers(features_df)
        .select("still_share", "cluster_no")
        .distinct()
        .collect()
    )
    assert len(assignments) == distinct_points
    assert {row.cluster_no for row in assignments} == set(
        range(min(distinct_points, 4))
    )


def test_distinguishes_injected_errors_from_valid_price_moves(spark, tmp_path):
    rng = Random(2)

    def generate_random_walk(price, volatility):
        return [
            price := round(price * math.exp(rng.gauss(0, volatility)), 2)
            for _ in range(200)
        ]

    stable_closes = generate_random_walk(50.0, 0.002)
    volatile_closes = generate_random_walk(50.0, 0.06)
    split_closes = [
        close / (2 if slot >= 100 else 1)
        for slot, close in enumerate(generate_random_walk(80.0, 0.004))
    ]
    penny_closes = [rng.choice([0.02] * 20 + [0.03]) for _ in range(200)]
    rows = [
        list(row)
        for row in make_bar_rows(
            CALM=stable_closes,
            WILD=volatile_closes,
            SPLIT=split_closes,
            CENTS=penny_closes,
        )
    ]
    # Inject synthetic price and volume errors.
    for bar_id, column_index, factor in [
        (0, 6, 10),
        (50, 6, 1.2),
        (90, 6, 0),
        (120, 7, 10**6),
        (250, 6, 0.1),
    ]:
        rows[bar_id][column_index] *= factor
    rows[260][7] = -100
    bars = frame(spark, rows, schemas.BARS)

    flagged_df = detect_bad_quotes(bars, str(tmp_path))
    assert dict(flagged_df.select("bar_id", "reason").collect()) == {
        0: "price_jump",
        50: "price_jump",
        90: "nonpositive_close",
        120: "volume_spike",
        250: "price_jump",
        260: "negative_volume",
        500: "price_gap",
    }

    def compute_statuses(bar_ids):
        labels = brute_force.label(
            [float(rows[bar_id][6]) for bar_id in bar_ids], 20, mark_last=False
        )
        return {bar_id: status for bar_id, (_, status) in zip(bar_ids, labels)}

    raw_statuses, screened_statuses = {}, {}
    for bar_ids in (range(200), range(200, 400)):
        raw_statuses |= compute_statuses(bar_ids)
        screened_statuses |= compute_statuses(
            [bar_id for bar_id in bar_ids if bar_id not in (0, 50, 90, 250)]
        )
    expected = [
        (n, raw_status, screened_statuses.get(n))
        for n, raw_status in raw_statuses.items()
        if raw_status != screened_statuses.get(n, "HOLD")
    ]
    distorted_df = find_distorted_signals(bars, flagged_df).select(
        "bar_id", "status", "screened_status"
    )
    assert expected
    assert_same_rows(distorted_df.collect(), expected)


def test_nonpositive_close_and_negative_volume_are_always_flagged(
    spark, data_dir, tmp_path
):
    flagged_df = detect_bad_quotes(read_table(spark, data_dir, "bars"), str(tmp_path))
    invalid_predicate = "close <= 0 OR volume < 0"
    sql = f"SELECT bar_id, status <> 'HOLD' AS raises_alert FROM {LABELLED_BARS} WHERE {invalid_predicate}"
    assert_matches_sql(
        flagged_df.where(invalid_predicate).select("bar_id", "raises_alert"),
        data_dir,
        sql,
    )
