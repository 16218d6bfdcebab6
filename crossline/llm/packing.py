"""Pack documents into training sequences by pairing large pieces and using best-fit decreasing for the rest.

Packing is global: the plan is computed from the histogram of all piece lengths, which has at most
``capacity`` rows. Each piece is then joined to its slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.llm import arrays
from crossline.llm.corpus import get_document_texts, materialise
from crossline.llm.packing_plan import SlotRange, plan_packing
from crossline.llm.tokens import ENCODING_BYTES, Vocabulary
from crossline.llm.totals import with_exclusive_prefix_sums
from crossline.operators.skew import estimate_partition_size

SEQUENCE_TOKENS = 4096

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SHARDS_PER_BAND = 256


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents, split those exceeding ``capacity`` and return ``doc_id, piece, start, length, ids``.

    ``ids`` holds token ids as little-endian unsigned 32-bit integers, and ``start`` is the piece's token
    offset in its document. Null or empty text yields only the end token, or no piece if the vocabulary
    has none. Long texts yield full pieces followed by any remainder. Identical texts are packed once per
    document id. See :mod:`crossline.llm.corpus` for the handling of null ids, duplicate ids and extra columns.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_batch_slices(batches, max_bytes=ENCODING_BYTES):
            token_ids, offsets = vocabulary.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = arrays.row_indices(piece_counts)
            piece_indices = arrays.concat_ranges(0, piece_counts)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": arrays.to_binary_array(token_ids, bounds),
                }
            )

    return get_document_texts(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_tokens: int = 1 << 18
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and are filled contiguously from
    offset 0. Pieces of equal length are ranked by a hash of ``doc_id`` and ``piece``, so the result is
    independent of row order. Ranking runs in shards of up to ``shard_tokens`` tokens, which avoids skew
    by distributing common lengths across many tasks. Empty input returns no rows.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"), "pieces", bulky=True)
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotRange._fields, plan.T)))
    )
    return (
        _rank_pieces_within_length(pieces, histogram, shard_tokens)
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with :func:`split_into_pieces` and assign the pieces to sequences with :func:`pack_pieces`."""
    return pack_pieces(split_into_pieces(docs, vocabulary, capacity), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces of each sequence and return ``sequence_id, n_tokens, ids, doc_ids, offsets``.

    ``offsets`` holds the start offset of each piece within the sequence.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _rank_pieces_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], shard_tokens: int
) -> DataFrame:
    """Return ``row, length, rank``, with each piece's zero-based rank among pieces of the same length."""
    spark = pieces.sparkSession
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    pieces_per_shard = np.minimum(
        shard_tokens // lengths, estimate_partition_size(spark, counts.sum()) // 2
    )
    shard_counts = counts // np.maximum(pieces_per_shard, 1) + 1
    shard_lookup = {
        "length": lengths,
        "shards": shard_counts,
        "first_shard": arrays.sizes_to_offsets(shard_counts)[:-1],
        "shorter_pieces": arrays.sizes_to_offsets(counts)[:-1],
    }
    sharded = (
        pieces.select(F.struct("*").alias("row"), "length")
        .join(F.broadcast(spark.createDataFrame(pa.table(shard_lookup))), "length")
        .withColumn(
            "shard",
            F.col("first_shard")
            + F.pmod(F.xxhash64("row.doc_id", "row.piece"), "shards"),
        )
    )
    shard_sizes = sharded.groupBy("shard").count()
    band = F.expr(f"shard DIV {_SHARDS_PER_BAND}")
    shard_offsets = with_exclusive_prefix_sums(
        shard_sizes, F.col("shard"), band, {"before": "count"}
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy("shard").orderBy("row.doc_id", "row.piece")
    )
    rank = F.col("before") - F.col("shorter_pieces") + shard_row_number - 1
    return sharded.join(shard_offsets, "shard").select(
        "row", "length", rank.alias("rank")
    )
