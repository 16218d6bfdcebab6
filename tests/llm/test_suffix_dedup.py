"""Test suffix sorting and byte-level substring deduplication against a brute-force reference."""

from __future__ import annotations

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossline.llm import queries
from crossline.llm.anchors import AnchorSelector
from crossline.llm.suffix_dedup import remove_repeated_bytes
from crossline.llm.suffix_sort import HASH_BASE, sort_suffixes
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import (
    to_arrow_array,
    documents,
    make_edge_case_df,
    make_edge_case_texts,
    prose,
    read_texts,
)
from tests.support import assert_same_rows

# Force collisions: with this base, a prefix's hash depends only on its first byte.
COLLIDING_BASE = 1 << 32


def assert_matches_brute_force(docs, texts, window, **options):
    result_df = remove_repeated_bytes(docs, window, **options)
    rows = result_df.selectExpr(
        "doc_id", "size", "n_removed", "size(removed)", "text"
    ).collect()
    assert_same_rows(rows, without_repeated_bytes(texts, window))


@pytest.mark.parametrize("base", [HASH_BASE, COLLIDING_BASE])
def test_each_group_is_sorted_even_if_hashes_collide(base):
    suffixes = np.random.default_rng(0).integers(97, 99, (300, 9), dtype=np.uint8)
    group_sizes = np.array([1, 2, 37, 260])
    expected = sorted(
        zip(np.repeat(range(4), group_sizes), map(bytes, suffixes), range(300))
    )
    suffix_array = sort_suffixes(suffixes, group_sizes, base)
    assert np.argsort(suffix_array.ranks).tolist() == [row for _, _, row in expected]
    assert suffix_array.common.tolist() == [-1] + [
        (
            len(commonprefix([previous[1], current[1]]))
            if previous[0] == current[0]
            else -1
        )
        for previous, current in zip(expected, expected[1:])
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=8, max_size=50), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_anchored_suffixes_find_every_repeated_window(texts, num_candidates):
    selector = AnchorSelector(8, num_candidates)
    rows, segment_columns = selector.segments(to_arrow_array(texts))
    segments = sorted(
        zip(
            segment_columns["key"],
            rows,
            segment_columns["offset"],
            segment_columns["size"],
        )
    )
    contents = to_arrow_array(
        texts[row][offset : offset + size] for _, row, offset, size in segments
    )
    remaining_chars = [list(text) for text in texts]
    for segment_index, start, end in zip(
        *selector.repeated_spans(contents, np.sort(segment_columns["key"]))
    ):
        _, row, offset, _ = segments[segment_index]
        remaining_chars[row][offset + start : offset + end] = [""] * (end - start)
    expected = without_repeated_bytes(dict(enumerate(texts)), 8)
    assert ["".join(text).encode() for text in remaining_chars] == [
        row[-1] for row in expected
    ]


def test_removes_all_occurrences_including_overlaps_within_document_boundaries(spark):
    texts = {
        1: "xabcdy",
        2: "abcdabc",
        3: "zzzzz",
        4: "qqqq",
        5: "mn",
        6: "op",
        7: "mnop",
        8: "ÀéÈ",
        9: "ŀéÉ",
    }
    deduplicated = dict(
        remove_repeated_bytes(documents(spark, texts), 4)
        .select("doc_id", "text")
        .collect()
    )
    expected_changes = {1: b"xy", 2: b"abc", 3: b"", 8: b"\xc3\x88", 9: b"\xc5\x89"}
    assert (
        deduplicated
        == {doc_id: text.encode() for doc_id, text in texts.items()} | expected_changes
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_skewed_anchor_groups_are_split_without_losing_matches(spark):
    rng = Random(3)
    short_text = prose(rng, 8)
    long_text = prose(rng, 30)
    texts = [
        f"{prose(rng, 5)}{rng.choice([short_text, long_text])}{prose(rng, 5)}"
        for _ in range(150)
    ]
    texts = dict(enumerate([*texts, *[prose(rng, 20)] * 60, "a" * 3000, "abc" * 500]))
    assert_matches_brute_force(documents(spark, texts), texts, 56, max_group=12)


def test_deduplication_matches_brute_force_on_edge_cases(spark):
    texts = make_edge_case_texts()
    chunk_boundary_text = texts[2**62].encode()[131_000:131_500].decode(errors="ignore")
    assert_matches_brute_force(
        make_edge_case_df(spark, texts | {0: chunk_boundary_text}),
        texts | {0: chunk_boundary_text},
        100,
    )
    assert_matches_brute_force(documents(spark, {}), {}, 400)


def test_suffix_dedup_query_hashes_deduplicated_text(spark, small_dir):
    expected = without_repeated_bytes(read_texts(small_dir), 400)
    hashed_rows = [
        (*counts, sha256(deduplicated).hexdigest())
        for *counts, deduplicated in expected
    ]
    assert_same_rows(queries.suffix_dedup(spark, small_dir).collect(), hashed_rows)
