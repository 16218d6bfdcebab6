"""Detect verbatim and edited copies of benchmark items in training documents.

Matching uses seed-and-extend. Seeds are word n-grams that a document shares with an item. Any seed makes
the two a candidate pair, and the passages around the seeds are aligned with the item, which tolerates
word substitutions, insertions and deletions. Case, punctuation and whitespace are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.llm import arrays
from crossline.llm.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    Alignment,
    score_upper_bound,
    smith_waterman,
)
from crossline.llm.corpus import (
    get_document_texts,
    deduplicate_by_id,
    filter_documents,
    materialise,
    exclude_documents,
)
from crossline.llm.words import TokenizedTexts, tokenize_alphanumeric
from crossline.operators.skew import lookup_join, salted_join

_ITEMS_SCHEMA = "item BIGINT, item_id BIGINT, words BINARY, seeds ARRAY<BIGINT>, excerpts ARRAY<BIGINT>"
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_CELLS = 1 << 22


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for selecting candidate document-item pairs and classifying them as copies.

    A seed has ``seed_words`` words. One shared seed makes a candidate pair regardless of its document
    frequency, so each document's result is independent of the others. A seed found in more than
    ``template_items`` items is treated as template text, and is used only for items with no rarer seed.

    A copy must score the equivalent of matching ``min_similarity`` of the item's words, and at least
    ``min_words`` words, or all of a shorter item. The threshold is capped at ``enough_words`` words, so
    excerpts of long items also match. N-grams of that length are therefore seeds as well: they
    can be specific to an item even if all its shorter seeds are template text.
    """

    seed_words: int = 3
    template_items: int = 20
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.enough_words:
            raise ValueError("seed_words must be from 1 to enough_words")

    def passing_score(self, item_word_count: int) -> float:
        """Return the minimum alignment score that counts as a copy of an item of this length."""
        required_words = max(
            self.min_similarity * item_word_count, min(item_word_count, self.min_words)
        )
        return MATCH_SCORE * min(required_words, self.enough_words)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id, item_id, score, similarity, start, end`` for each document and item that it copies.

    ``similarity`` is 1 for a verbatim copy. ``start`` and ``end`` are the code point offsets of the best
    alignment, taking the first on ties. ``benchmark`` has ``item_id`` and ``text``, and may be
    of any size; items with identical texts are reported under their smallest id.

    A null or empty text, or one shorter than a seed, matches nothing on either side. Long texts are not
    truncated. Identical documents are each reported. If either table is empty, so is the result.
    Null ids, duplicate ids and extra columns in ``docs`` are handled as in :mod:`crossline.llm.corpus`.
    """
    texts = get_document_texts(docs)
    distinct_items = (
        benchmark.where("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )
    keyed_items = distinct_items.withColumn("item", F.xxhash64("text"))
    items = materialise(
        keyed_items.mapInArrow(partial(_hash_items, matching), _ITEMS_SCHEMA), "items"
    )
    candidate_pairs = materialise(
        _find_candidate_pairs(texts, _extract_item_seeds(items, matching), matching),
        "seeded",
    )
    items_by_doc = (
        salted_join(candidate_pairs, items, ["item"], spread_by="doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "words", "seeds")).alias("items"))
    )
    schema = "doc_id BIGINT, item_id BIGINT, score BIGINT, similarity DOUBLE, start BIGINT, end BIGINT"
    return (
        filter_documents(texts, candidate_pairs)
        .join(items_by_doc, "doc_id")
        .mapInArrow(partial(_align_candidates, matching), schema)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *extra_columns: str,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id, text`` and ``extra_columns`` for the documents not flagged by :func:`find_leaks`."""
    leaks = materialise(find_leaks(docs, benchmark, matching), "leaks")
    return exclude_documents(deduplicate_by_id(docs, *extra_columns), leaks)


def _extract_item_seeds(items: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return ``seed, item`` for seeds of both lengths, dropping template seeds where rarer ones exist."""
    seeds = items.selectExpr("item", "false AS is_excerpt", "explode(seeds) AS seed")
    seeds = seeds.union(items.selectExpr("item", "true", "explode(excerpts)"))
    seed_frequencies = seeds.groupBy("seed").agg(F.count("*").alias("items"))
    item_window = Window.partitionBy("item", "is_excerpt")
    max_frequency = F.greatest(
        F.min("items").over(item_window), F.lit(matching.template_items)
    )
    specific_seeds = (
        salted_join(seeds, seed_frequencies, ["seed"], "item")
        .withColumn("allowed", max_frequency)
        .where("items <= allowed")
    )
    return materialise(specific_seeds.select("seed", "item"), "seeds")


def _find_candidate_pairs(
    texts: DataFrame, seeds: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Return the distinct ``doc_id, item`` pairs that share at least one seed."""
    scan = partial(_scan_for_seeds, _broadcast_seed_filter(seeds), matching)
    hits = materialise(texts.mapInArrow(scan, "doc_id BIGINT, seed BIGINT"), "hits")
    seed_matches = lookup_join(hits, seeds, ["seed"], spread_by="doc_id")
    return seed_matches.select("doc_id", "item").distinct()


def _broadcast_seed_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a single-hash Bloom filter of the seeds, at most 32 MB. The join removes false positives."""
    n_cells = min(
        1 << (seeds.count() * _FILTER_BITS_PER_SEED // 64).bit_length(),
        _MAX_FILTER_CELLS,
    )
    nonzero_cells = (
        seeds.groupBy(F.expr(f"(seed >> 6) & {n_cells - 1}").alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(cells)


def _hash_items(
    matching: MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_slices(batches):
        words = tokenize_alphanumeric(batch["text"])
        yield pa.record_batch(
            {
                "item": batch["item"],
                "item_id": batch["item_id"],
                "words": arrays.to_binary_array(words.hashes, words.offsets),
                "seeds": _ngram_sets(words, matching.seed_words),
                "excerpts": _ngram_sets(words, matching.enough_words),
            }
        )


def _ngram_sets(words: TokenizedTexts, ngram_size: int) -> pa.Array:
    """Return the sorted, distinct n-gram hashes of each text."""
    rows, _, hashes = words.ngrams(ngram_size)
    rows, distinct_hashes = _deduplicate_pairs(rows, hashes.view(np.int64))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(words.offsets))), distinct_hashes
    )


def _scan_for_seeds(
    bitmap: Broadcast, matching: MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = bitmap.value
    for batch in arrays.iter_batch_slices(batches):
        words = tokenize_alphanumeric(batch["text"])
        for ngram_size in {matching.seed_words, matching.enough_words}:
            rows, _, hashes = words.ngrams(ngram_size)
            hashes = hashes.view(np.int64)
            hit_indices = np.flatnonzero(
                cells.take((hashes >> 6) & (len(cells) - 1)) >> (hashes & 63) & 1
            )
            rows, seeds = _deduplicate_pairs(rows[hit_indices], hashes[hit_indices])
            yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), "seed": seeds})


def _deduplicate_pairs(
    rows: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((seeds, rows))
    unique_indices = order[arrays.run_start_mask(rows[order], seeds[order])]
    return rows[unique_indices], seeds[unique_indices]


def _align_candidates(
    matching: MatchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_slices(batches):
        words = tokenize_alphanumeric(batch["text"])
        leaks = []
        rows, _, hashes = words.ngrams(matching.seed_words)
        ngrams = np.split(
            hashes.view(np.int64), np.searchsorted(rows, np.arange(1, len(batch)))
        )
        for row, (doc_id, items) in enumerate(
            zip(batch["doc_id"].to_pylist(), batch["items"])
        ):
            doc_slice = slice(*words.offsets[row : row + 2])
            text_offset = words.text_offsets[row]
            for item in items:
                item_words = np.frombuffer(item["words"].as_buffer(), np.uint64)
                seeds = item["seeds"].values.to_numpy()
                is_seed = (
                    seeds.take(np.searchsorted(seeds, ngrams[row]), mode="clip")
                    == ngrams[row]
                )
                min_score = matching.passing_score(len(item_words))
                best = _find_best_alignment(
                    item_words,
                    words.hashes[doc_slice],
                    np.flatnonzero(is_seed),
                    min_score,
                )
                if best.score >= min_score:
                    span = (
                        words.starts[doc_slice][best.start] - text_offset,
                        words.ends[doc_slice][best.end - 1] - text_offset,
                    )
                    leak = (
                        doc_id,
                        item["item_id"].as_py(),
                        best.score,
                        best.score / (MATCH_SCORE * len(item_words)),
                    )
                    leaks.append(dict(zip(_LEAK_SCHEMA.names, leak + span)))
        yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)


def _find_best_alignment(
    item: np.ndarray, document: np.ndarray, seed_positions: np.ndarray, min_score: float
) -> Alignment:
    """Align the item with the passage around each seed cluster and return the best alignment.

    Passages are wide enough to contain any alignment that passes through a seed. A passage is skipped
    only if no alignment in it can reach ``min_score``.
    """
    max_span = len(item) * (1 + MATCH_SCORE // -GAP_SCORE)
    best = Alignment(0, 0, 0)
    for cluster in np.split(
        seed_positions, np.flatnonzero(np.diff(seed_positions) > 2 * max_span) + 1
    ):
        passage_start = max(cluster[0] - max_span, 0)
        passage = document[passage_start : cluster[-1] + max_span]
        if score_upper_bound(item, passage) < min_score:
            continue
        score, start, end = smith_waterman(item, passage)
        if score > best.score:
            best = Alignment(score, passage_start + start, passage_start + end)
    return best
