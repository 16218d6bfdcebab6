"""Test encoding, token counts and token files against the reference tokenizer."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crossline.llm import queries, token_counts
from crossline.llm.bit_packing import TokenShard, pack_bits, unpack_bits, write_shard
from crossline.llm.token_files import read_token_files, write_token_files
from crossline.llm.tokens import DEFAULT_VOCABULARY, Vocabulary
from crossline.session import session_options
from tests.llm.brute_force import token_ids_to_bytes, token_ids
from tests.llm.corpora import (
    to_arrow_array,
    documents,
    make_edge_case_df,
    make_edge_case_texts,
    read_texts,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aZ9.,!'\"_ \t\n\x1c\x85\u00a0\u2000\u0301\u030cİΣJ\u0958文😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    vocabulary = Vocabulary.named(name)
    tokenizer = Tokenizer.from_file(vocabulary.path)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
                "".join
            ),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = vocabulary.encode(to_arrow_array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()


def test_length_histogram_yields_totals_quantiles_and_truncated_totals(spark):
    texts = make_edge_case_texts() | {count: "a " * count for count in (1, 5, 5000)}
    vocabulary = Vocabulary.named()
    lengths = sorted(map(len, token_ids(texts, vocabulary).values()))
    histogram = token_counts.compute_length_histogram(
        make_edge_case_df(spark, texts), vocabulary
    )
    limits = [0, 1, 4, 5, 4096, 10**9]

    assert token_counts.compute_corpus_totals(histogram) == token_counts.CorpusTotals(
        11, sum(lengths)
    )
    assert token_counts.compute_length_quantiles(histogram, [0, 0.5, 1]) == {
        0: 0,
        0.5: lengths[5],
        1: lengths[-1],
    }
    expected = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert token_counts.compute_truncated_totals(histogram, limits) == expected


def test_empty_corpus_has_zero_tokens(spark):
    histogram = token_counts.compute_length_histogram(
        documents(spark, {}), Vocabulary.named()
    )
    assert token_counts.compute_corpus_totals(histogram) == token_counts.CorpusTotals(
        0, 0
    )
    assert token_counts.compute_length_quantiles(histogram, [0.5]) == {0.5: None}
    assert token_counts.compute_truncated_totals(histogram, [8]) == {8: 0}


def test_token_counts_query_matches_brute_force(spark, small_dir):
    lengths = list(
        map(len, token_ids(read_texts(small_dir), Vocabulary.named()).values())
    )
    expected = [
        (
            bin_length,
            lengths.count(bin_length),
            bin_length * lengths.count(bin_length),
            sum(length >= bin_length for length in lengths),
            sum(length for length in lengths if length >= bin_length),
            sum(length <= bin_length for length in lengths) / len(lengths),
            sum(min(length, bin_length) for length in lengths),
        )
        for bin_length in set(lengths)
    ]
    assert_same_rows(queries.token_counts(spark, small_dir).collect(), expected)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=23), (1 << bits) - 1
    ).astype(np.uint32)
    packed = pack_bits(ids, bits)
    assert bytes(packed) == sum(
        int(token_id) << bits * index for index, token_id in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack_bits(packed, bits).tolist() == ids.tolist()


def test_shard_supports_random_access_and_rejects_invalid_data():
    ids = np.arange(100_003, dtype=np.uint32)
    stream = pa.BufferOutputStream()
    write_shard(
        stream, np.array([-4, 7, 9]), np.array([0, 5000, 5000, len(ids)]), ids, 17
    )
    content = stream.getvalue()
    shard = TokenShard(pa.BufferReader(content))

    for start, end in [(0, 0), (4095, 4097), (8192, 8192), (3, len(ids))]:
        assert shard.tokens(start, end).tolist() == list(range(start, end))
    assert (len(shard.document(-4)), len(shard.document(7)), shard.document(9)[0]) == (
        5000,
        0,
        5000,
    )
    with pytest.raises(KeyError):
        shard.document(8)
    with pytest.raises(ValueError, match="incomplete"):
        TokenShard(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="16 bits"):
        pack_bits(ids, 16)


def expected_token_rows(texts, vocabulary):
    tokens_by_doc = dict(sorted(token_ids(texts, vocabulary).items()))
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    return [
        (doc_id, start, len(tokens), token_ids_to_bytes(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]


@pytest.mark.parametrize("end_id", [None, 2**17])
def test_edge_case_rows_round_trip_across_many_shards(
    spark, small_dir, tmp_path, end_id
):
    texts = make_edge_case_texts() | read_texts(small_dir)
    vocabulary = Vocabulary.named(end_id=end_id)
    output_dir = tmp_path / "token files"
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(
            make_edge_case_df(spark, texts),
            vocabulary,
            str(output_dir),
            shard_tokens=5000,
        )
    (output_dir / "tokens-000000-0000-lost.bin").write_bytes(b"left by a lost task")

    assert manifest.count() > 20
    assert TokenShard(pa.memory_map(str(output_dir / manifest.first().file))).bits == (
        18 if end_id else 16
    )
    assert_same_rows(
        read_token_files(spark, str(output_dir)).collect(),
        expected_token_rows(texts, vocabulary),
    )


def test_empty_dataset_can_be_read_but_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, {}), Vocabulary.named(), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, {1: "a"}), Vocabulary.named(), str(tmp_path))


def test_token_export_query_checksums_exported_tokens(spark, small_dir):
    expected = expected_token_rows(read_texts(small_dir), Vocabulary.named(end_id=2))
    checksummed_rows = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    ]
    assert_same_rows(queries.token_export(spark, small_dir).collect(), checksummed_rows)
