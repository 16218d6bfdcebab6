"""Tests that histogram-based packing matches packing one piece at a time and preserves every token."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from crossline.llm import queries
from crossline.llm.packing import assemble_sequences, pack_documents, pack_pieces
from crossline.llm.packing_plan import plan_packing
from crossline.llm.tokens import Vocabulary
from tests.llm.brute_force import token_ids_to_bytes, packed_sequence_lengths, token_ids
from tests.llm.corpora import (
    documents,
    make_edge_case_df,
    make_edge_case_texts,
    read_texts,
)
from tests.support import assert_same_rows, frame

PLACEMENT_COLUMNS = ("sequence_id", "offset", "length")


def get_lengths_by_sequence(placements) -> list[list[int]]:
    """Return the piece lengths in each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


def get_planned_lengths(lengths, capacity):
    return get_lengths_by_sequence(
        (
            slots.first_sequence + sequence_index,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_packing(Counter(lengths), capacity)
        for sequence_index, slot_index in (
            divmod(rank, slots.per_sequence)
            for rank in range(slots.end_rank - slots.first_rank)
        )
    )


def test_pairs_large_pieces_and_packs_small_pieces_by_best_fit():
    assert get_planned_lengths([12, 9, 7, 6, 5, 5, 5, 4, 3, 2, 1], 12) == [
        [12],
        [9, 3],
        [7, 5],
        [6, 5, 1],
        [5, 4, 2],
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_brute_force(lengths):
    sequences = get_planned_lengths(lengths, 30)
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert sorted(map(sum, sequences)) == packed_sequence_lengths(lengths, 30)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    assert (
        len(
            plan_packing(
                {length: 10**12 // (length + 7) for length in range(1, 4097)}, 4096
            )
        )
        < 10 * 4096
    )


def test_ranks_frequent_length_across_multiple_shards(spark):
    lengths = [7 if doc_id % 2 else doc_id % 50 + 1 for doc_id in range(1500)]
    pieces = frame(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        "doc_id INT, piece INT, length INT",
    )
    packed = (
        pack_pieces(pieces, capacity=50, shard_tokens=300)
        .select(*PLACEMENT_COLUMNS)
        .collect()
    )
    assert sorted(map(sum, get_lengths_by_sequence(packed))) == packed_sequence_lengths(
        lengths, 50
    )


def test_packs_each_piece_of_edge_case_rows_exactly_once(spark):
    texts = make_edge_case_texts() | {1: "a " * 255, 2: "a " * 256}
    vocabulary = Vocabulary.named(end_id=1)
    sequences = assemble_sequences(
        pack_documents(make_edge_case_df(spark, texts), vocabulary, 256)
    ).collect()
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, row.n_tokens])
        )
    ]
    tokens_by_doc = token_ids(texts, vocabulary)
    expected = [
        (doc_id, token_ids_to_bytes(tokens[i : i + 256]))
        for doc_id, tokens in tokens_by_doc.items()
        for i in range(0, len(tokens), 256)
    ]
    assert_same_rows(actual, expected)
    assert max(row.n_tokens for row in sequences) == 256
    assert pack_documents(documents(spark, {}), vocabulary).isEmpty()


def test_query_is_within_one_sequence_of_optimal(spark, small_dir):
    tokens_by_doc = token_ids(read_texts(small_dir), Vocabulary.named(end_id=1))
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(piece),
            zlib.crc32(token_ids_to_bytes(piece)),
        )
        for doc_id, tokens in tokens_by_doc.items()
        for start in range(0, len(tokens), 4096)
        for piece in [tokens[start : start + 4096]]
    ]
    packed = queries.sequence_packing(spark, small_dir)
    assert_same_rows(packed.drop("sequence_id", "offset").collect(), expected)
    sequence_lengths = list(
        map(sum, get_lengths_by_sequence(packed.select(*PLACEMENT_COLUMNS).collect()))
    )
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
    )
