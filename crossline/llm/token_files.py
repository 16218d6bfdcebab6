"""Write a corpus as files of bit-packed token ids in ``doc_id`` order, and read them back.

A dataset is a directory of shard files, in the format of :mod:`crossline.llm.bit_packing`, and a
Parquet ``manifest`` that lists them in order. Each task attempt uses unique file names, and only
successful tasks are recorded in the manifest, which is written last. Losing an executor can therefore
leave orphaned files behind, but cannot corrupt the dataset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.llm import arrays
from crossline.llm.bit_packing import TokenShard, write_shard
from crossline.llm.corpus import get_document_texts, materialise
from crossline.llm.tokens import ENCODING_BYTES, Vocabulary
from crossline.llm.totals import with_exclusive_prefix_sums
from crossline.sources.files import Folder
from crossline.sources.tables import read_parquet

_SHARD_SCHEMA = "file STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_docs BIGINT, n_tokens BIGINT"
_MANIFEST = "manifest"
_TOKENS_PER_READ = 1 << 20
_SHARDS_PER_TASK = 4


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, location: str, shard_tokens: int = 1 << 22
) -> DataFrame:
    """Tokenize all documents without truncation into a new dataset at ``location`` and return its manifest.

    A shard is flushed once it reaches ``shard_tokens`` tokens, and a task buffers one shard at a time.
    ``location`` must be a path or URI that all executors can write to through ``pyarrow.fs``.

    A null or empty text is stored as just the end-of-document token, if configured. Documents are
    never split, so a very long one produces a larger shard. Duplicate texts are stored once per id.
    Empty input produces an empty manifest. See :mod:`crossline.llm.corpus` for the handling of null
    ids, duplicate ids and extra columns.
    """
    folder = Folder(docs.sparkSession, location)
    if folder.has(_MANIFEST):
        raise FileExistsError(f"{location} already holds token files")
    folder.create()
    uri = folder.uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex[:8]
        for shard_index, (doc_ids, lengths, ids) in enumerate(
            _iter_shard_contents(batches, vocabulary, shard_tokens)
        ):
            file_name = f"tokens-{partition_id:06d}-{shard_index:04d}-{attempt_id}.bin"
            with filesystem.open_output_stream(f"{root}/{file_name}") as stream:
                write_shard(
                    stream,
                    doc_ids,
                    arrays.sizes_to_offsets(lengths),
                    ids,
                    vocabulary.bits,
                )
            manifest_entry = {
                "task": partition_id,
                "file": file_name,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_docs": len(doc_ids),
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    shards = materialise(
        get_document_texts(docs)
        .orderBy("doc_id")
        .mapInArrow(write_partition, f"task BIGINT, {_SHARD_SCHEMA}"),
        "shards",
    )
    manifest = with_exclusive_prefix_sums(
        shards, F.col("first_doc_id"), F.col("task"), {"start": "n_tokens"}
    )
    manifest.drop("task").write.parquet(folder.path(_MANIFEST))
    return read_manifest(docs.sparkSession, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read each shard's ``file, first_doc_id, last_doc_id, n_docs, n_tokens`` and global token offset ``start``."""
    return read_parquet(
        spark, Folder(spark, location).path(_MANIFEST), f"{_SHARD_SCHEMA}, start BIGINT"
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every stored document.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers.
    """
    uri = Folder(spark, location).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                    yield from _read_shard_documents(TokenShard(source), entry["start"])

    manifest = read_manifest(spark, location)
    num_partitions = max(
        manifest.count() // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    repartitioned = manifest.select("file", "start").repartitionByRange(
        num_partitions, "file"
    )
    return repartitioned.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _iter_shard_contents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document ids, document lengths and token ids of each shard."""
    chunks, buffered_tokens = [], 0
    for batch in arrays.iter_batch_slices(
        batches, max_bytes=min(ENCODING_BYTES, 2 * shard_tokens)
    ):
        ids, offsets = vocabulary.encode(batch["text"])
        chunks.append((np.array(batch["doc_id"]), np.diff(offsets), ids))
        buffered_tokens += len(ids)
        if buffered_tokens >= shard_tokens:
            shard = tuple(map(np.concatenate, zip(*chunks)))
            chunks = []
            buffered_tokens = 0
            yield shard
    if chunks:
        yield tuple(map(np.concatenate, zip(*chunks)))


def _read_shard_documents(
    shard: TokenShard, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        arrays.run_start_mask(shard.starts[:-1] // _TOKENS_PER_READ)
    )
    for start, end in zip(batch_starts, [*batch_starts[1:], len(shard.doc_ids)]):
        offsets = shard.starts[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:end],
                "start": offsets[:-1] + shard_offset,
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(
                    shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
