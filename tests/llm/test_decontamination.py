"""Tests that decontamination detects benchmark leaks, even edited or widespread ones, without false positives."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossline.llm import queries
from crossline.llm.alignment import score_upper_bound, smith_waterman
from crossline.llm.decontamination import decontaminate, find_leaks
from tests.llm.brute_force import local_alignment_score
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_df,
    make_edge_case_texts,
    prose,
    read_texts,
)
from tests.support import assert_same_rows, frame

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def benchmark(spark, *items):
    return frame(spark, items, "item_id BIGINT, text STRING")


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_brute_force(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert score_upper_bound(
        np.array(item), np.array(passage)
    ) >= local_alignment_score(item, passage)


def test_detects_edited_copies_and_ignores_scattered_phrases(spark):
    rng = Random(6)
    item, prefix, suffix = (prose(rng, 40) for _ in range(3))
    words = item.split()
    texts = {
        1: f"{prefix} {item} {suffix}",
        2: "\n".join(words).upper().replace(".", " ;"),
        3: " ".join("other" if i % 5 == 3 else word for i, word in enumerate(words)),
        4: " ".join([*words[:10], "two", "more", *words[10:25], *words[28:]]),
        5: f" {prefix} ".join(" ".join(words[i : i + 4]) for i in range(0, 40, 4)),
        6: f"{prefix} {' '.join(words[:13])}",
        7: f"{prefix} {' '.join(words[:12])}",
        8: suffix,
    }
    leaks = (
        find_leaks(documents(spark, texts), benchmark(spark, (9, item)))
        .orderBy("doc_id")
        .collect()
    )
    assert leaks[0] == (1, 9, 80, 1.0, len(prefix) + 1, len(prefix) + len(item))
    assert [(row.doc_id, row.score) for row in leaks[1:]] == [
        (2, 80),
        (3, 2 * 32 - 8),
        (4, 2 * 37 - 5),
        (6, 26),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_removes_widespread_leak_and_ignores_shared_template(spark):
    rng = Random(7)
    template = "Which of the following is true about"
    items = [(item_id, f"{template} {prose(rng, 24)}") for item_id in range(30)]
    leaked_text = replace_random_words(rng, items[3][1], 3)
    texts = {
        doc_id: f"{prose(rng, 20)} {leaked_text if doc_id % 3 == 0 else template}"
        for doc_id in range(300)
    }
    clean_docs = decontaminate(documents(spark, texts), benchmark(spark, *items))
    assert dict(clean_docs.collect()) == {
        doc_id: text for doc_id, text in texts.items() if doc_id % 3
    }


def test_detects_long_item_excerpt_regardless_of_document_frequency(spark):
    rng = Random(8)
    item = prose(rng, 400)
    words = item.split()[100:]
    texts = {
        doc_id: f"{prose(rng, 24)} {' '.join(words[: 12 + doc_id % 2])}"
        for doc_id in range(100)
    }
    leaks = find_leaks(documents(spark, texts), benchmark(spark, (1, item)))
    assert sorted(row.doc_id for row in leaks.collect()) == list(range(1, 100, 2))


@pytest.mark.parametrize("copies", [20, 2000])
def test_detects_edited_excerpt_regardless_of_document_frequency(spark, copies):
    rng = Random(10)
    item = prose(rng, 59)
    words = item.split()
    excerpt = " ".join([*words[20:27], "other", *words[28:35]])
    texts = {doc_id: f"own{doc_id // 2} {excerpt} end" for doc_id in range(copies)}
    leaks = find_leaks(documents(spark, texts), benchmark(spark, (1, item)))
    assert_same_rows(
        leaks.select("doc_id", "score").collect(), [(doc_id, 27) for doc_id in texts]
    )


def test_handles_edge_case_rows(spark):
    texts = make_edge_case_texts()
    suffix = " ".join(texts[2**62].split()[-20:])
    items = benchmark(
        spark,
        (1, None),
        (2, ""),
        (3, "one"),
        (5, texts[-5]),
        (4, texts[-5]),
        (None, suffix),
    )
    leaks = find_leaks(make_edge_case_df(spark, texts), items).select(
        "doc_id", "item_id", "similarity"
    )
    assert_same_rows(leaks.collect(), [(-5, 4, 1.0), (-6, 4, 1.0), (2**62, None, 1.0)])
    assert find_leaks(documents(spark, {}), items).isEmpty()
    assert find_leaks(documents(spark, {1: suffix}), benchmark(spark)).isEmpty()


def test_query_detects_verbatim_leaks(spark, medium_dir):
    items = read_texts(medium_dir, "benchmark")
    texts = read_texts(medium_dir)
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    leaks = queries.benchmark_leaks(spark, medium_dir).collect()
    assert exact_matches and exact_matches <= {
        (row.doc_id, row.item_id) for row in leaks
    }
    assert len(leaks) <= 1.2 * len(exact_matches)
