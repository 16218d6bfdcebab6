"""Brute-force reference implementations of the corpus operators. Texts are keyed by document ID."""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from tokenizers import Tokenizer

from crossline.llm.tokens import Vocabulary

Texts = Mapping[int, str | None]

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def jaccard_groups(
    texts: Texts, shingle_size: int = 5, threshold_percent: int = 80
) -> list[tuple[int, int, int, int]]:
    """Return each document's ID, shingle count, component ID (smallest reachable ID) and number of neighbours."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = words_of((text or "").encode().lower().decode())
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    neighbours = {}
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        neighbours[doc_id] = [
            other_id
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= threshold_percent
            * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        ]
    component_ids = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbours[doc_id]),
        )
        for doc_id in texts
    ]


def without_repeated_bytes(
    texts: Texts, window: int
) -> list[tuple[int, int, int, int, bytes]]:
    """Remove repeated byte windows; return each document's ID, size, removed byte and span counts, and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[i : i + window]
        for data in encoded.values()
        for i in range(len(data) - window + 1)
    )
    rows = []
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(re.findall(b"x+", mask)),
                remaining,
            )
        )
    return rows


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def local_alignment_score(item: Sequence, passage: Sequence) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1][column - 1] + (
                2 if item_word == passage_word else -1
            )
            scores[row][column] = max(
                0, diagonal, scores[row - 1][column] - 1, scores[row][column - 1] - 1
            )
    return max(map(max, scores))


def packed_sequence_lengths(lengths: Sequence[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths after pairing large pieces and packing the rest with best-fit decreasing."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    totals = []
    while large:
        totals.append(large.pop())
        if paired_length := max(
            (length for length in large if length + totals[-1] <= capacity), default=0
        ):
            large.remove(paired_length)
            totals[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (total for total in totals if total + length <= capacity), default=0
        ):
            totals.remove(best_fit)
        totals.append(best_fit + length)
    return sorted(totals)


def token_ids(texts: Texts, vocabulary: Vocabulary) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    eos_ids = [] if vocabulary.end_id is None else [vocabulary.end_id]
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + eos_ids
        for doc_id, text in texts.items()
    }


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
