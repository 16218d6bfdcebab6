"""One step of the metric-space similarity join: partition regions into Voronoi cells around pivots.

**Pivots.** Unrelated documents are all at Jaccard distance 1 from each other, so a few sampled
documents would be equidistant from everything and useless as pivots. Instead, each document gets a
hash-based priority, and each shingle shared by several documents is assigned to the one with the
lowest value. The shingles assigned to one document form a pivot. The distance from a document to a
pivot is its Jaccard distance to the nearest subset of the pivot, which equals the fraction of its
shingles outside the pivot.

**Cells and windows.** A document is a member of its nearest pivot's cell, or of the outer cell if even
that pivot is beyond a fixed distance cutoff (the horizon). By the triangle inequality, the distances
from two matching documents to any pivot differ by at most the radius. A document is therefore
replicated into the window of each cell whose pivot is at most twice the radius farther than its
nearest, so every member finds all its matches in its own cell. A document farther than the radius from
the union of all pivots has no match and is not assigned to a cell.

**Data flow.** Each block of documents sends one claim per distinct shingle to that shingle's bucket,
so a frequent shingle costs one entry per block. Buckets respond only for shared shingles, and the
responses are grouped by block. Claims carry truncated hashes. A collision assigns two shingles to the
same pivot, which changes the cells but does not affect correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from crossline.llm import arrays
from crossline.llm.shingles import JaccardSimilarity

_MESSAGES_SCHEMA = "bucket BIGINT, block BIGINT, entries BINARY, documents BINARY"
_ASSIGNMENTS_SCHEMA = "region BIGINT, parent_load BIGINT, doc_id BIGINT, is_member BOOLEAN, is_central BOOLEAN, n_shingles BIGINT"

_CLAIM_DTYPE = np.dtype([("key", "<u4"), ("row", "<u2"), ("is_shared", "?")])
_RESPONSE_DTYPE = np.dtype([("key", "<u4"), ("row", "<u2"), ("pivot", "<u8")])
_FOLLOWER_DTYPE = np.dtype([("address", "<i8"), ("row", "<u2")])
_DOCUMENT_DTYPE = np.dtype(
    [
        ("region", "<i8"),
        ("load", "<i8"),
        ("doc_id", "<i8"),
        ("is_member", "?"),
        ("size", "<i8"),
    ]
)

_KEY_BITS = 32
_BLOCK_BYTES = 6 << 20
_CLAIMS_PER_BUCKET = 1 << 19
_HORIZON_MARGIN = 1 / 8
_ROUNDING_TOLERANCE = 1e-9


def split_regions(
    df: DataFrame, num_shingles: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Assign documents to the cells of their regions, as members or as window replicas.

    ``df`` has ``region, load, doc_id, is_member, text``, and about ``num_shingles`` shingles in total.
    The result has ``region, parent_load, doc_id, is_member, is_central, n_shingles``, with each cell as
    a new region. Only a member of a region can become a member of one of its cells.

    Shingles outside all pivots contribute additively to the distance between two documents. A document
    ``is_central`` if its contribution is at most half the radius, which holds for at least one document
    of every matching pair.
    """
    num_buckets = max(
        num_shingles // _CLAIMS_PER_BUCKET,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    step = _RegionSplitStep(similarity, num_buckets)
    # Sort so that a retried task produces the same blocks.
    claims = df.sortWithinPartitions("region", "doc_id").mapInArrow(
        step.claim, _MESSAGES_SCHEMA
    )
    responses = claims.groupBy("bucket").applyInArrow(_assign_pivots, _MESSAGES_SCHEMA)
    return responses.groupBy("block").applyInArrow(
        lambda messages: step.place(messages), _ASSIGNMENTS_SCHEMA
    )


@dataclass(frozen=True)
class _RegionSplitStep:
    similarity: JaccardSimilarity
    buckets: int

    def claim(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_batch_slices(batches, max_bytes=_BLOCK_BYTES):
            region_starts = np.flatnonzero(
                arrays.run_start_mask(batch["region"].to_numpy())
            )
            for start, end in pairwise([*region_starts, len(batch)]):
                yield from self._claims_of(batch[start:end])

    def place(self, messages: pa.Table) -> pa.Table:
        documents, rows, pivots, overlaps = _count_shingles_by_pivot(messages)
        sizes = documents["size"]
        radius = self.similarity.radius + _ROUNDING_TOLERANCE
        cutoff = (1 - self.similarity.radius) * (1 - _HORIZON_MARGIN)
        total_overlap = np.bincount(rows, overlaps, len(sizes))
        threshold_percent = self.similarity.percent
        can_match = 100 * total_overlap >= threshold_percent * sizes
        is_central = 100 * total_overlap >= threshold_percent * (
            2 * sizes - total_overlap
        )
        nearest_first = np.lexsort((-overlaps, rows))
        nearest_first = nearest_first[can_match[rows[nearest_first]]]
        rows = rows[nearest_first]
        pivots = pivots[nearest_first]

        distance = 1 - overlaps[nearest_first] / sizes[rows]
        is_nearest = arrays.run_start_mask(rows)
        min_distance = distance[is_nearest][np.cumsum(is_nearest) - 1]
        is_inner = (distance <= min_distance + 2 * radius) & (
            distance <= cutoff + radius
        )
        is_outer = is_nearest & (distance >= cutoff - radius)
        is_primary_cell = np.concatenate(
            [(is_nearest & (distance < cutoff))[is_inner], distance[is_outer] >= cutoff]
        )
        rows = np.concatenate([rows[is_inner], rows[is_outer]])
        assigned_docs = documents[rows]
        cells = np.concatenate([pivots[is_inner], np.zeros(is_outer.sum(), np.uint64)])
        return pa.table(
            {
                "region": arrays.mix64(
                    cells ^ assigned_docs["region"].astype(np.uint64)
                ).view(np.int64),
                "parent_load": assigned_docs["load"].copy(),
                "doc_id": assigned_docs["doc_id"].copy(),
                "is_member": assigned_docs["is_member"] & is_primary_cell,
                "is_central": is_central[rows],
                "n_shingles": assigned_docs["size"].copy(),
            }
        )

    def _claims_of(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the block's claims, then one metadata message with its documents and followers.

        A follower is a document containing a shingle that another document in the block claims.
        """
        shingles, sizes = self.similarity.shingle_sets(block["text"])
        columns = [
            block[name].to_numpy(zero_copy_only=False)
            for name in _DOCUMENT_DTYPE.names[:-1]
        ]
        documents = _build_records(_DOCUMENT_DTYPE, *columns, sizes).tobytes()
        block_id = xxh3_64_intdigest(documents) >> 1

        addresses = (shingles % (self.buckets << _KEY_BITS)).view(np.int64)
        order = np.argsort(addresses)
        addresses = addresses[order]
        rows = arrays.row_indices(sizes)[order]
        priorities = _hash_priorities(block_id, rows)
        min_priority, is_shared = _min_priority_per_key(addresses, priorities)
        leaders = np.flatnonzero(priorities == min_priority)
        followers = np.flatnonzero(priorities != min_priority)

        buckets = addresses[leaders] >> _KEY_BITS
        run_starts = np.flatnonzero(arrays.run_start_mask(buckets))
        yield _build_message_batch(
            buckets[run_starts],
            block_id,
            _build_records(
                _CLAIM_DTYPE, addresses[leaders], rows[leaders], is_shared[leaders]
            ),
            run_starts,
        )
        yield _build_message_batch(
            block_id % self.buckets,
            block_id,
            _build_records(_FOLLOWER_DTYPE, addresses[followers], rows[followers]),
            [0],
            documents,
        )


def _assign_pivots(messages: pa.Table) -> pa.Table:
    """Respond to each claim on a shared shingle with its pivot, and pass block metadata through."""
    metadata, claims, blocks = _open(messages, _CLAIM_DTYPE, "block")
    order = np.argsort(claims["key"])
    pivots = np.empty(len(claims), np.uint64)
    is_duplicate = np.empty(len(claims), bool)
    pivots[order], is_duplicate[order] = _min_priority_per_key(
        claims["key"][order], _hash_priorities(blocks, claims["row"])[order]
    )
    shared = np.flatnonzero(is_duplicate | claims["is_shared"])
    responses = _build_records(
        _RESPONSE_DTYPE, claims["key"][shared], claims["row"][shared], pivots[shared]
    )
    run_starts = np.flatnonzero(arrays.run_start_mask(blocks[shared]))
    response_batch = _build_message_batch(
        messages["bucket"][0].as_py(), blocks[shared][run_starts], responses, run_starts
    )
    return pa.concat_tables(
        [pa.table(response_batch), metadata.cast(response_batch.schema)]
    )


def _count_shingles_by_pivot(messages: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a block's documents and the row, pivot and shared shingle count of each overlapping row-pivot pair."""
    metadata, responses, buckets = _open(messages, _RESPONSE_DTYPE, "bucket")
    (block_metadata,) = metadata.to_pylist()
    followers = np.frombuffer(block_metadata["entries"], _FOLLOWER_DTYPE)
    addresses = buckets << _KEY_BITS | responses["key"]
    order = np.argsort(addresses)
    leaders = order[np.searchsorted(addresses[order], followers["address"])]
    pivots, pivot_indices = np.unique(responses["pivot"], return_inverse=True)
    rows = np.concatenate([responses["row"], followers["row"]]).astype(np.int64)
    pairs, overlaps = np.unique(
        rows << _KEY_BITS | np.concatenate([pivot_indices, pivot_indices[leaders]]),
        return_counts=True,
    )
    rows, pivot_indices = np.divmod(pairs, 1 << _KEY_BITS)
    return (
        np.frombuffer(block_metadata["documents"], _DOCUMENT_DTYPE),
        rows,
        pivots[pivot_indices],
        overlaps,
    )


def _hash_priorities(blocks: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
    return arrays.mix64(blocks ^ rows.astype(np.int64))


def _min_priority_per_key(
    keys: np.ndarray, priorities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of the sorted ``keys``, return its key's minimum priority and whether the key is duplicated."""
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    return np.repeat(np.minimum.reduceat(priorities, run_starts), counts), np.repeat(
        counts > 1, counts
    )


def _build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _build_message_batch(
    bucket: np.ndarray | int,
    block: np.ndarray | int,
    entries: np.ndarray,
    run_starts: np.ndarray,
    documents: bytes = b"",
) -> pa.RecordBatch:
    """Split ``entries`` at ``run_starts`` and build a batch with one message per run."""
    offsets = np.append(run_starts, len(entries)) * entries.itemsize
    return pa.record_batch(
        {
            "bucket": np.full(len(run_starts), bucket, np.int64),
            "block": np.full(len(run_starts), block, np.int64),
            "entries": arrays.to_binary_array(entries.view(np.uint8), offsets),
            "documents": pa.repeat(pa.scalar(documents, pa.binary()), len(run_starts)),
        }
    )


def _open(
    messages: pa.Table, dtype: np.dtype, sender_column: str
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the block metadata messages, the decoded entries of all other messages, and each entry's sender."""
    is_metadata = (
        np.diff(arrays.flatten_bytes(messages["documents"].combine_chunks())[1]) > 0
    )
    data_messages = messages.filter(~is_metadata)
    data, offsets = arrays.flatten_bytes(data_messages["entries"].combine_chunks())
    senders = np.repeat(
        data_messages[sender_column].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
    return messages.filter(is_metadata), data.view(dtype), senders
