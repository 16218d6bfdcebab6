"""Encode texts without truncation, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crossline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_bounds,
    iter_text_slices,
)
from crossline.settings import SettingsError

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKEN_TYPE = np.dtype("<u4")
ENCODING_BYTES = 3 << 20

_MAX_CACHED_WORDS = 200_000
_MAX_CACHED_BYTES = 4 << 20
_WORDS_PER_LINE = 256
_BYTES_PER_CALL = 1 << 17

# With these normalizers and this pre-tokenizer, no token spans whitespace or the boundary between
# an ASCII letter and the punctuation that follows it.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_PUNCTUATION = '.,;:!?)"*#$%&'


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file readable by every executor, and an optional end-of-document token id."""

    path: str
    end_id: int | None = None

    @classmethod
    def named(
        cls, name: str = DEFAULT_VOCABULARY, end_id: int | None = None
    ) -> Vocabulary:
        """Resolve a vocabulary by file name in the directory set by the ``TOKENIZER_DIR`` environment variable."""
        if TOKENIZER_DIR_VARIABLE not in os.environ:
            raise SettingsError(
                f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
            )
        return cls(os.path.join(os.environ[TOKENIZER_DIR_VARIABLE], name), end_id)

    @property
    def bits(self) -> int:
        """The minimum bit width needed to store any token id."""
        return max(_get_encoder(self.path).largest_id, self.end_id or 0, 1).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        ids, offsets = flatten_ids(_get_encoder(self.path).encode(texts))
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def flatten_ids(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten binary rows of little-endian 32-bit ids into one array and return it with the row offsets."""
    data, offsets = flatten_bytes(rows)
    return data.view(TOKEN_TYPE), offsets // TOKEN_TYPE.itemsize


class _Encoder:
    """Encodes each text as a binary row of the tokenizer's exact ids, without adding special tokens.

    If the tokenizer encodes words independently, only distinct words are encoded, and the results
    are kept in a bounded cache across calls. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._wordwise = _is_wordwise(config)
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        if suffix := config["model"].get("end_of_word_suffix"):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._wordwise:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids, offsets = flatten_ids(
            self._encode_known(_split_trailing_punctuation(dict_encoded.dictionary))
        )
        ids, offsets = flatten_ids(
            to_binary_array(ids, offsets[::2]).take(dict_encoded.indices)
        )
        return to_binary_array(ids, offsets[words.offsets.to_numpy()])

    def _encode_known(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(dict_encoded.dictionary[num_cached:])]
        )
        _, cache_size = next(
            slice_bounds(
                dict_encoded.dictionary[:_MAX_CACHED_WORDS], _MAX_CACHED_BYTES, 0
            ),
            (0, 0),
        )
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:cache_size],
            ids[:cache_size],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words.

        For speed, alphabetic words are joined into long lines, encoded, then split at end-of-word tokens.
        """
        is_alpha = pc.utf8_is_alpha(words)
        alpha_words = words.filter(is_alpha)
        bounds = [*range(0, len(alpha_words), _WORDS_PER_LINE), len(alpha_words)]
        ids, _ = flatten_ids(
            self._encode_each(
                pc.binary_join(pa.ListArray.from_arrays(bounds, alpha_words), " ")
            )
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(alpha_words):
            return self._encode_each(words)
        non_alpha_ids = self._encode_each(words.filter(pc.invert(is_alpha)))
        encoded = pa.concat_arrays(
            [non_alpha_ids, to_binary_array(ids, np.concatenate([[0], word_ends]))]
        )
        return encoded.take(pc.sort_indices(pc.sort_indices(is_alpha)))

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        ids, sizes = array("I"), []
        for chunk in iter_text_slices(strings, _BYTES_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                sizes.append(len(encoding))
        return to_binary_array(np.asarray(ids, TOKEN_TYPE), sizes_to_offsets(sizes))


@lru_cache(maxsize=2)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: a stem and the trailing punctuation, if any, after an ASCII letter."""
    data, offsets = flatten_bytes(words)
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    can_split = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.if_else(
        can_split, pc.binary_length(stems), pc.binary_length(words)
    ).to_numpy()
    return to_binary_array(data, split_offsets).cast(pa.string())


def _is_wordwise(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
        == _WORDWISE_SPLITTER
        and not any(
            character.isspace() or character in _PUNCTUATION
            for character in added_token_chars
        )
    )
