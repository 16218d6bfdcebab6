"""A shard file format that stores documents as bit-packed token ids of a fixed, minimal width.

All numbers are little-endian. A file contains these sections, in order:

================  ==============================================================================
header            magic ``TOKBITS1``; bits per id and ids per block (32-bit); document and token
                  counts (64-bit)
document ids      one signed 64-bit integer per document, ascending
document starts   the token offset of each document, then the total token count (64-bit)
block offsets     the byte offset of each block in the file, then the end of the last (64-bit)
blocks            the ids, lowest bit first, with the last block padded to a multiple of eight ids
================  ==============================================================================
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from crossline.llm.tokens import TOKEN_TYPE

BLOCK_TOKENS = 4096

_MAGIC = b"TOKBITS1"
_HEADER = struct.Struct("<8sIIQQ")
_INDEX_TYPE = np.dtype("<i8")
_LANES = 8
_GROUPS_PER_STEP = 1 << 13


def pack_bits(token_ids: np.ndarray, bit_width: int) -> np.ndarray:
    """Bit-pack token ids. Eight ids fill exactly ``bit_width`` bytes, so all such groups share a layout."""
    if int(token_ids.max(initial=0)) >> bit_width:
        raise ValueError(f"an id does not fit into {bit_width} bits")
    groups = np.pad(token_ids, (0, -len(token_ids) % _LANES)).reshape(-1, _LANES)
    packed = np.empty((len(groups), bit_width), np.uint8)
    for start in range(0, len(groups), _GROUPS_PER_STEP):
        chunk = slice(start, start + _GROUPS_PER_STEP)
        rows = np.zeros((len(groups[chunk]), bit_width + 8), np.uint8)
        for lane in range(_LANES):
            words, shift = _lane_view(rows, lane, bit_width)
            words |= groups[chunk, lane].astype(np.uint64) << shift
        packed[chunk] = rows[:, :bit_width]
    return packed.reshape(-1)


def unpack_bits(packed: np.ndarray, bit_width: int) -> np.ndarray:
    """Unpack the output of :func:`pack_bits` into token ids, including any padding."""
    groups = packed.reshape(-1, bit_width)
    token_ids = np.empty((len(groups), _LANES), TOKEN_TYPE)
    for start in range(0, len(groups), _GROUPS_PER_STEP):
        chunk = slice(start, start + _GROUPS_PER_STEP)
        rows = np.pad(groups[chunk], ((0, 0), (0, 8)))
        for lane in range(_LANES):
            words, shift = _lane_view(rows, lane, bit_width)
            token_ids[chunk, lane] = (words >> shift) & np.uint64((1 << bit_width) - 1)
    return token_ids.reshape(-1)


def write_shard(
    stream: pa.NativeFile,
    doc_ids: np.ndarray,
    doc_offsets: np.ndarray,
    token_ids: np.ndarray,
    bit_width: int,
) -> None:
    """Write a shard of documents with ascending ``doc_ids``, delimited in ``token_ids`` by ``doc_offsets``."""
    packed = pack_bits(token_ids, bit_width)
    block_offsets = np.append(
        np.arange(0, len(packed), BLOCK_TOKENS * bit_width // 8), len(packed)
    )
    index_bytes = _INDEX_TYPE.itemsize * (
        len(doc_ids) + len(doc_offsets) + len(block_offsets)
    )
    stream.write(
        _HEADER.pack(_MAGIC, bit_width, BLOCK_TOKENS, len(doc_ids), len(token_ids))
    )
    for index in (doc_ids, doc_offsets, block_offsets + _HEADER.size + index_bytes):
        stream.write(index.astype(_INDEX_TYPE).tobytes())
    stream.write(packed)


class TokenShard:
    """Random-access reader for an open shard, such as ``pyarrow.memory_map(path)``.

    Only the index is kept in memory.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        header = source.read_at(_HEADER.size, 0)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("not a file of bit-packed token ids")
        _, self.bits, self._block_tokens, n_docs, self.n_tokens = _HEADER.unpack(header)
        n_entries = 2 * n_docs + 2 - (-self.n_tokens // self._block_tokens)
        index = np.frombuffer(
            source.read_at(n_entries * _INDEX_TYPE.itemsize, _HEADER.size), _INDEX_TYPE
        )
        if len(index) < n_entries or index[-1] != source.size():
            raise ValueError("the file of token ids is incomplete")
        self.doc_ids, self.starts, self._blocks = np.split(
            index, [n_docs, 2 * n_docs + 1]
        )
        self._source = source

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"tokens {start} to {end} of {self.n_tokens}")
        start_block, offset_in_block = divmod(start, self._block_tokens)
        start_byte, end_byte = self._blocks[
            [start_block, -(-end // self._block_tokens)]
        ]
        packed = np.frombuffer(
            self._source.read_at(end_byte - start_byte, start_byte), np.uint8
        )
        return unpack_bits(packed, self.bits)[
            offset_in_block : offset_in_block + end - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of one document."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.starts[doc_index], self.starts[doc_index + 1])


def _lane_view(
    rows: np.ndarray, lane: int, bit_width: int
) -> tuple[np.ndarray, np.uint64]:
    """Return a view of the 64-bit word containing each row's id at index ``lane``, and the id's bit offset."""
    byte_offset, shift = divmod(lane * bit_width, 8)
    return np.ndarray(len(rows), "<u8", rows, byte_offset, rows.strides[:1]), np.uint64(
        shift
    )
