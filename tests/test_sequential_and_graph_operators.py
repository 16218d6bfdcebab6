"""Compare the cooldown, similarity join and connected components operators against brute-force results."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest

from crossline.operators import cooldown, similarity
from crossline.operators.components import connected_components
from crossline.operators.series import Series
from tests.support import assert_same_rows, frame, slot_time


@pytest.mark.parametrize("folded_up_to", [2000, 6], ids=["folded", "pointer doubling"])
def test_cooldown_matches_sequential_reference(spark, monkeypatch, folded_up_to):
    monkeypatch.setattr(cooldown, "MAX_FOLDED_BURST", folded_up_to)
    rng = Random(5)
    alert_times = [("STEADY", slot_time(slot)) for slot in range(60)]
    alert_times += sorted(("BURSTY", slot_time(rng.randrange(300))) for _ in range(150))
    alerts = [
        (ticker, time, bar_id) for bar_id, (ticker, time) in enumerate(alert_times)
    ]
    suppressed_counts, last_sent = {}, {}
    for ticker, time, bar_id in alerts:
        if ticker not in last_sent or time >= last_sent[ticker][0] + timedelta(hours=2):
            last_sent[ticker], suppressed_counts[bar_id] = (time, bar_id), 0
        else:
            suppressed_counts[last_sent[ticker][1]] += 1

    alerts_df = frame(
        spark, alerts, "ticker STRING, datetime TIMESTAMP_NTZ, bar_id BIGINT"
    )
    series = Series.of(alerts_df, ["ticker"], ["datetime", "bar_id"])
    assert_same_rows(
        cooldown.apply_cooldown(series, ["bar_id"]).collect(), suppressed_counts.items()
    )


@pytest.mark.parametrize(
    ("tile_members", "min_shared", "min_overlap"),
    [(256, 5, 0.25), (4, 5, 0.25), (4, 1, 0.7)],
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, tile_members, min_shared, min_overlap
):
    monkeypatch.setattr(similarity, "TILE_MEMBERS", tile_members)
    rng = Random(11)
    base_sets = [rng.sample(range(150), size) for size in (6, 20, 20, 60)]
    sets = {
        f"I{i}": {e for e in rng.choice(base_sets) if rng.random() < 0.7}
        | {rng.randrange(150)}
        for i in range(60)
    }
    sets |= {"quarter": set(range(5)), "whole": set(range(20)), "twin": set(range(20))}
    groups = [
        list(sets),
        *(rng.sample(sorted(sets), size) for size in (2, 3, 4, 4, 20, 30)),
    ]
    cooccurrences = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    scored_pairs = [
        (
            a,
            b,
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
            count,
        )
        for (a, b), count in cooccurrences.items()
    ]
    expected = [
        pair
        for pair in scored_pairs
        if pair[2] >= min_shared and pair[3] >= min_overlap
    ]

    elements = [
        (item, element) for item, members in sets.items() for element in members
    ]
    memberships = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    pairs_df = similarity.find_similar_pairs(
        frame(spark, elements, "item STRING, element BIGINT"),
        frame(spark, memberships, "group BIGINT, item STRING"),
        min_shared,
        min_overlap,
    )
    assert expected
    assert_same_rows(pairs_df.collect(), expected)


def test_only_connect_links_duplicates_without_emitting_all_pairs(spark):
    duplicates = [f"C{i:03}" for i in range(200)]
    elements = [(item, element) for item in duplicates for element in range(10)]
    elements += [("NEAR", element) for element in range(3, 13)]
    pairs_df = similarity.find_similar_pairs(
        frame(spark, elements, "item STRING, element BIGINT"),
        frame(
            spark,
            [(1, item) for item in [*duplicates, "NEAR"]],
            "group BIGINT, item STRING",
        ),
        min_shared=5,
        min_overlap=0.25,
        only_connect=True,
    )
    expected = [("C000", other) for other in [*duplicates[1:], "NEAR"]]
    assert_same_rows(pairs_df.select("item_a", "item_b").collect(), expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(100)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = frame(spark, [*chain, *star, (-1, -2), (-2, -1)], "a INT, b INT")
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        [*range(101)],
        [*range(1000, 1100)],
    ]
