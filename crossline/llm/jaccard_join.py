"""Exact near-duplicate similarity join using the Jaccard distance between shingle sets.

Documents with identical sets are deduplicated to the representative with the smallest id. Representatives
are partitioned into Voronoi regions with overlapping windows (:mod:`crossline.llm.voronoi`), and large
regions are split recursively until they stop shrinking. Each region is then joined exactly in tiles of
bounded size, and each tile emits only a spanning forest of its links (near-duplicate pairs).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from crossline.llm import arrays
from crossline.llm.corpus import (
    get_document_texts,
    deduplicate_by_id,
    filter_documents,
    materialise,
    exclude_documents,
)
from crossline.llm.shingles import JaccardSimilarity
from crossline.llm.voronoi import split_regions
from crossline.operators.components import connected_components
from crossline.operators.skew import lookup_join, estimate_partition_size

TILE_LOAD = 1 << 19

_MIN_BLOCK_DOCUMENTS = 24
_MAX_BLOCK_DOCUMENTS = 1280
_SPLIT_THRESHOLD = 0.75


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    count_links: bool = False,
    tile_load: int = TILE_LOAD,
) -> DataFrame:
    """Group near-duplicate documents and return ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id in the document's connected component. ``count_links`` adds
    ``n_links``, the number of other documents it matches. This requires comparing all pairs within each
    group, which grouping alone does not. ``tile_load`` limits the shingles on each side of a tile and
    does not affect the result.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated. The
    similarity threshold is inclusive, and identical texts match. Empty input returns no rows. See
    :mod:`crossline.llm.corpus` for the handling of null ids, duplicate ids and extra columns.
    """
    texts = get_document_texts(docs)
    fingerprints = materialise(_fingerprint_shingle_sets(texts, similarity), "sets")
    representatives = materialise(
        fingerprints.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "classes",
    )
    duplicate_digests = representatives.where("copies > 1").selectExpr(
        "digest", "doc_id AS representative"
    )
    duplicates = lookup_join(
        fingerprints, duplicate_digests, ["digest"], "doc_id"
    ).where("doc_id != representative")
    region_join = _RegionJoin(
        exclude_documents(texts, materialise(duplicates, "represented")),
        representatives,
        similarity,
        tile_load,
    )
    forests = region_join.all_links() if count_links else region_join.spanning_links()

    linked = representatives.join(_find_components(forests), "doc_id", "left").where(
        "copies > 1 OR component_id IS NOT NULL"
    )
    output_columns = [F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        linked = linked.join(
            forests.groupBy("doc_id").agg(F.sum("reached").alias("reached")),
            "doc_id",
            "left",
        )
        linked = linked.withColumn("n_links", F.greatest("reached", "copies") - 1)
        output_columns.append(F.zeroifnull("n_links").alias("n_links"))
    groups_by_digest = materialise(linked.select("digest", *output_columns), "outcomes")
    return lookup_join(
        fingerprints, groups_by_digest, ["digest"], "doc_id", "left"
    ).select("doc_id", "n_shingles", *output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    *extra_columns: str,
    similarity: JaccardSimilarity = JaccardSimilarity(),
) -> DataFrame:
    """Return ``doc_id, text`` and ``extra_columns`` for the document with the smallest id in each group."""
    duplicates = materialise(
        find_near_duplicate_groups(docs, similarity).where("doc_id != component_id"),
        "copies",
    )
    return exclude_documents(deduplicate_by_id(docs, *extra_columns), duplicates)


class _RegionJoin:
    """Region-partitioned similarity join over the representatives' initial Voronoi cells and candidate texts."""

    def __init__(
        self,
        texts: DataFrame,
        representatives: DataFrame,
        similarity: JaccardSimilarity,
        tile_load: int,
    ) -> None:
        self._similarity = similarity
        self._tile_load = tile_load
        corpus = texts.selectExpr(
            "0L AS region", "0L AS load", "true AS is_member", "*"
        )
        cells = self._split(corpus, _count_shingles(representatives))
        # Add a fixed load per document, on top of its shingles, so a block fits the estimated partition size.
        partition_size = estimate_partition_size(texts.sparkSession, cells.count())
        self._document_load = tile_load // min(
            max(partition_size, _MIN_BLOCK_DOCUMENTS), _MAX_BLOCK_DOCUMENTS
        )
        candidates = filter_documents(texts, cells).join(
            representatives.select("doc_id", "copies"), "doc_id"
        )
        self._cells = cells
        self._texts = materialise(candidates, "candidates", bulky=True)

    def all_links(self) -> DataFrame:
        """Compare each member with every document in its region."""
        return self._compare(self._final_regions(self._cells))

    def spanning_links(self) -> DataFrame:
        """Find links that yield the same connected components as :meth:`all_links` with fewer comparisons.

        Each link is probed only from its central endpoint, so pages that only share a template add no cost.
        A region that no pivot can split is then mostly a single near-duplicate group. One block of members
        is first compared with the whole region, after which only documents outside the largest component
        still need comparing.
        """
        regions = self._final_regions(
            self._cells.withColumn("is_member", F.expr("is_member AND is_central"))
        )
        in_first_block = F.col("is_member") & (self._block("member_load") == 0)
        forests = self._compare(
            regions.withColumns({"is_member": in_first_block, "member_load": F.lit(1)})
        )
        oversized = regions.where(F.col("member_load") > self._tile_load)
        if oversized.isEmpty():
            return forests

        labelled = oversized.join(_find_components(forests), "doc_id", "left")
        labelled = materialise(
            labelled.withColumn("component_id", F.coalesce("component_id", "doc_id")),
            "crowded",
        )
        sizes = labelled.groupBy("region", "component_id").count()
        largest_components = sizes.groupBy("region").agg(
            F.max(F.struct("count", "component_id"))["component_id"].alias("core")
        )
        second_pass = lookup_join(
            labelled, materialise(largest_components, "cores"), ["region"], "doc_id"
        )
        second_pass = second_pass.withColumn(
            "is_member", F.col("component_id") != F.col("core")
        )
        return forests.union(
            self._compare(self._with_loads(second_pass.drop("load", "member_load")))
        )

    def _final_regions(self, cells: DataFrame) -> DataFrame:
        """Split regions repeatedly until they fit in one tile or stop shrinking."""
        has_shrunk = (F.col("parent_load") == 0) | (
            F.col("load") <= _SPLIT_THRESHOLD * F.col("parent_load")
        )
        should_split = (F.col("load") > self._tile_load) & has_shrunk
        levels = [self._with_loads(cells)]
        while n_shingles := _count_shingles(
            oversized := levels[-1].where(should_split)
        ):
            levels.append(
                self._with_loads(
                    self._split(oversized.join(self._texts, "doc_id"), n_shingles)
                )
            )
        return reduce(DataFrame.unionByName, levels).where(~should_split)

    def _split(self, regions: DataFrame, n_shingles: int) -> DataFrame:
        return materialise(
            split_regions(regions, n_shingles, self._similarity), "cells"
        )

    def _with_loads(self, assignments: DataFrame) -> DataFrame:
        """Add each region's ``load`` and ``member_load``, and drop regions with nothing to compare."""
        load = F.col("n_shingles") + self._document_load
        loads = assignments.groupBy("region").agg(
            F.count("*").alias("documents"),
            F.sum(load).alias("load"),
            F.sum(F.when(F.col("is_member"), load)).alias("member_load"),
        )
        active_regions = materialise(
            loads.where("documents > 1 AND member_load > 0").drop("documents"), "loads"
        )
        return lookup_join(assignments, active_regions, ["region"], "doc_id")

    def _compare(self, regions: DataFrame) -> DataFrame:
        """Join all tiles and return ``doc_id, root, reached``.

        Each tile compares one block of a region's members with one block of all its documents.
        """

        def make_tile_key(row: Column, column: Column) -> Column:
            return F.struct(row.alias("tile_row"), column.alias("tile_column"))

        row = self._block("member_load")
        column = self._block("load")
        row_tiles = F.transform(
            F.sequence(F.lit(0), self._blocks("load") - 1),
            lambda block: make_tile_key(row, block),
        )
        column_tiles = F.transform(
            F.sequence(F.lit(0), self._blocks("member_load") - 1),
            lambda block: make_tile_key(block, column),
        )
        tiles = F.when(
            F.col("is_member"),
            F.concat(
                row_tiles, F.array_remove(column_tiles, make_tile_key(row, column))
            ),
        ).otherwise(column_tiles)
        side_flags = {
            "is_left": F.col("is_member") & (F.col("tile_row") == row),
            "is_right": F.col("tile_column") == column,
        }
        similarity = self._similarity
        forests = (
            regions.join(self._texts, "doc_id")
            .select("*", F.inline(tiles))
            .withColumns(side_flags)
            .select(
                "region",
                "tile_row",
                "tile_column",
                "doc_id",
                "text",
                "copies",
                *side_flags,
            )
            .groupBy("region", "tile_row", "tile_column")
            .applyInArrow(
                lambda tile: _join_tile(tile, similarity),
                "doc_id BIGINT, root BIGINT, reached BIGINT",
            )
        )
        return materialise(forests, "forests")

    def _blocks(self, load_column: str) -> Column:
        return F.ceil(F.col(load_column) / self._tile_load)

    def _block(self, load_column: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), self._blocks(load_column))


def _fingerprint_shingle_sets(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def fingerprint_batches(batches):
        for batch in arrays.iter_batch_slices(batches):
            shingles, sizes = similarity.shingle_sets(batch["text"])
            digests = [
                xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
            )

    return texts.mapInArrow(
        fingerprint_batches, "doc_id BIGINT, n_shingles BIGINT, digest BINARY"
    )


def _count_shingles(docs: DataFrame) -> int:
    return docs.agg(F.sum("n_shingles")).first()[0] or 0


def _find_components(forests: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for each linked document."""
    components = materialise(
        connected_components(forests.where("doc_id != root").select("doc_id", "root")),
        "components",
    )
    min_ids = materialise(
        components.groupBy("component").agg(F.min("node").alias("component_id")),
        "smallest",
    )
    return lookup_join(components, min_ids, ["component"], "node").select(
        F.col("node").alias("doc_id"), "component_id"
    )


def _join_tile(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Join the two sides of a tile and return ``doc_id, root, reached``.

    ``root`` is the smallest id in the document's component within this tile. For left-side documents,
    ``reached`` is the sum of ``copies`` over their right-side matches.
    """
    tile = tile.sort_by("doc_id")
    ids, copies, is_left, is_right = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "is_left", "is_right")
    )
    links = similarity.links(tile["text"].combine_chunks(), is_left, is_right)
    match_counts = np.zeros(len(ids), np.int64)
    match_counts[is_left] = links @ copies[is_right]
    endpoints = [
        np.flatnonzero(mask)[indices]
        for mask, indices in zip((is_left, is_right), np.nonzero(links))
    ]
    roots = ids[_find_component_roots(len(ids), *endpoints)]
    output_mask = (roots != ids) | (match_counts > 0)
    return pa.table(
        {
            "doc_id": ids[output_mask],
            "root": roots[output_mask],
            "reached": match_counts[output_mask],
        }
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(unmerged_edges := np.flatnonzero(left != right)):
        left = left[unmerged_edges]
        right = right[unmerged_edges]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
