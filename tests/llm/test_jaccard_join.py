"""Tests that the metric-space similarity join finds exactly the same pairs as an all-pairs comparison."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from crossline.llm import queries
from crossline.llm.jaccard_join import find_near_duplicate_groups
from crossline.llm.shingles import JaccardSimilarity
from crossline.llm.voronoi import split_regions
from tests.llm.brute_force import jaccard_groups
from tests.llm.corpora import (
    WORDS,
    to_arrow_array,
    documents,
    replace_random_words,
    make_edge_case_df,
    make_edge_case_texts,
    prose,
    read_texts,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tangled() -> dict[int, str]:
    """Build a corpus with a dense cluster, a long chain, mixes of shared passages, templated pairs and singletons."""
    rng = Random(5)
    base_text = prose(rng, 100)
    template = prose(rng, 60)
    chain_words = prose(rng, 700).split()
    passages = [prose(rng, 24) for _ in range(12)]
    originals = [" ".join(rng.sample(passages, 6)) for _ in range(30)]
    originals += [f"{template} {prose(rng, 40)}" for _ in range(30)]
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 600, 6)]
    texts += originals + [
        replace_random_words(rng, text, rng.randint(0, 4)) for text in originals
    ]
    texts += [prose(rng, 50) for _ in range(30)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def collect_initial_cells(spark, texts, similarity=JaccardSimilarity()):
    corpus = documents(spark, texts).selectExpr(
        "0L AS region", "0L AS load", "true AS is_member", "*"
    )
    return split_regions(corpus.repartition(5, "doc_id"), 0, similarity).collect()


def test_skips_comparing_documents_that_only_share_a_template(spark):
    rng = Random(6)
    template = prose(rng, 88)
    texts = {
        doc_id: f"{template} {prose(rng, 40 if doc_id % 2 else 16)}"
        for doc_id in range(200)
    }
    assignments = collect_initial_cells(spark, texts)
    assert {assignment.doc_id for assignment in assignments} == set(range(0, 200, 2))
    assert not any(assignment.is_central for assignment in assignments)


def test_threshold_boundary_short_texts_and_case_folding(spark):
    texts = {1: " ".join(WORDS[:14]), 2: " ".join(WORDS[:12]), 3: " ".join(WORDS[3:14])}
    texts |= {
        4: "A b",
        5: "a\t\nB ",
        6: "b a",
        7: "É",
        8: "é",
        9: "a a a a a a a",
        10: "a a a a a",
        11: "a a a a",
    }
    groups = (
        find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.n_shingles for row in groups] == [10, 8, 7, *[1] * 8]
    assert [row.component_id for row in groups] == [1, 1, 3, 4, 4, 6, 7, 8, 9, 9, 11]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_cell_contains_all_neighbours_of_its_members(spark, tangled, percent):
    similarity = JaccardSimilarity(percent=percent)
    all_docs_mask = np.ones(len(tangled), bool)
    cells = defaultdict(set)
    home_cells = defaultdict(list)
    is_central = {}
    for assignment in collect_initial_cells(spark, tangled, similarity):
        cells[assignment.region].add(assignment.doc_id)
        home_cells[assignment.doc_id] += [assignment.region] * assignment.is_member
        is_central[assignment.doc_id] = assignment.is_central
    for doc_id, other_id in np.argwhere(
        similarity.links(to_arrow_array(tangled.values()), all_docs_mask, all_docs_mask)
    ):
        if doc_id != other_id:
            [home_cell] = home_cells[doc_id]
            assert other_id in cells[home_cell] and (
                is_central[doc_id] or is_central[other_id]
            )
    assert percent == 50 or max(map(len, cells.values())) < len(tangled) / 2


def test_cell_assignment_is_deterministic_on_task_retry(spark, tangled):
    assert_same_rows(
        collect_initial_cells(spark, tangled),
        collect_initial_cells(spark, dict(reversed(tangled.items()))),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count_links", [False, True])
def test_recursive_partitioning_and_tiling_match_brute_force(
    spark, tangled, count_links
):
    groups = find_near_duplicate_groups(
        documents(spark, tangled), count_links=count_links, tile_load=10_000
    )
    assert_same_rows(
        groups.collect(), [row[: 3 + count_links] for row in jaccard_groups(tangled)]
    )


def test_handles_edge_case_rows(spark):
    groups = find_near_duplicate_groups(
        make_edge_case_df(spark, make_edge_case_texts()), count_links=True
    )
    assert_same_rows(groups.collect(), jaccard_groups(make_edge_case_texts()))
    assert find_near_duplicate_groups(documents(spark, {})).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    expected = [row[:3] for row in jaccard_groups(read_texts(medium_dir))]
    assert_same_rows(queries.near_duplicates(spark, medium_dir).collect(), expected)
