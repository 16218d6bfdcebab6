"""Exact set-similarity join among items that share a group.

The filters produce no false negatives; each only prunes pairs that provably cannot qualify.

* **Size.** Sets of very different sizes cannot overlap enough.
* **Prefix.** With elements ordered rarest first, two similar sets share an element near the start
  of both (Chaudhuri, Ganti and Kaushik, 2006). Members of a large group are joined only on such elements.
* **Bitmap.** Hashing each set onto a fixed number of bits gives a lower bound on how many elements
  two sets differ in (Sandes, Teodoro and Melo, 2017). It is part of the join condition, so only the
  few pairs that pass it are emitted and have their elements counted.

Members are always compared in tiles of bounded size, regardless of group size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.operators.running import running_count
from crossline.operators.series import Series
from crossline.operators.skew import find_hot_keys, salted_join
from crossline.settings import require_positive
from crossline.sources.workspace import stage

TILE_MEMBERS = 256

_BITS_PER_ELEMENT = 16
# More words would make the join's generated method too long for the JVM to compile.
_MAX_BITMAP_WORDS = 24


def find_similar_pairs(
    sets: DataFrame,
    groups: DataFrame,
    min_shared: int,
    min_overlap: float,
    only_connect: bool = False,
) -> DataFrame:
    """Find same-group pairs with at least ``min_shared`` common elements and ``min_overlap`` Jaccard similarity.

    ``sets`` has distinct rows ``item, element`` with integer elements, and should be materialized,
    as it is read several times. ``groups`` has distinct rows ``group, item``; a group's members (but
    not its pairs) must fit in one task, which holds if they came from a single array.

    The result has ``item_a < item_b``, ``shared_count``, ``overlap`` and ``group_count``.

    With ``only_connect``, group members with identical sets are paired only with the first of them,
    which acts as their representative. This preserves the connected components while avoiding a
    quadratic number of pairs among duplicates.
    """
    require_positive(min_shared=min_shared, min_overlap=min_overlap)
    words = _choose_bitmap_word_count(sets)
    profiles = _profiles(sets, words).where(F.col("size") >= min_shared)
    entries = stage(_build_group_entries(groups, profiles, min_overlap), "entries")

    is_duplicate = F.col("item") != F.col("original") if only_connect else F.lit(False)
    is_large_group = F.col("group_size") > TILE_MEMBERS
    buckets = entries.where(~is_duplicate & ~is_large_group).withColumns(
        {"bucket": F.lit(0), "tiles": F.lit(1)}
    )
    large_group_entries = entries.where(~is_duplicate & is_large_group)
    if not large_group_entries.isEmpty():
        buckets = buckets.unionByName(
            _build_prefix_buckets(large_group_entries, sets, min_shared, min_overlap)
        )
    duplicate_pairs = entries.where(is_duplicate).selectExpr(
        "group", "original AS item_a", "item AS item_b", "2 * size AS both_sizes"
    )
    candidates = _generate_candidate_pairs(buckets, words, min_overlap).unionByName(
        duplicate_pairs
    )
    return _verify_candidate_pairs(candidates, sets, min_shared, min_overlap)


def _choose_bitmap_word_count(sets: DataFrame) -> int:
    element_count, item_count = sets.agg(F.count("*"), F.count_distinct("item")).first()
    target_words = math.ceil(
        _BITS_PER_ELEMENT * element_count / max(item_count, 1) / 64
    )
    return min(max(target_words, 1), _MAX_BITMAP_WORDS)


def _profiles(sets: DataFrame, words: int) -> DataFrame:
    bitmap_sql = ", ".join(
        f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(words)
    )
    return (
        sets.withColumn("bit", F.pmod(F.hash("element"), F.lit(64 * words)))
        .groupBy("item")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({bitmap_sql})").alias("bitmap"),
            F.bit_xor(F.xxhash64("element")).alias("digest"),
        )
    )


def _build_group_entries(
    groups: DataFrame, profiles: DataFrame, min_overlap: float
) -> DataFrame:
    """Keep members whose group has another member of a compatible size, and identify duplicate sets."""
    group_window = Window.partitionBy("group")
    size_window = group_window.orderBy("size")
    duplicate_window = Window.partitionBy("group", "size", "digest", "bitmap")
    size = F.col("size")
    passes_size_filter = (F.lag(size).over(size_window) / size >= min_overlap) | (
        size / F.lead(size).over(size_window) >= min_overlap
    )
    return (
        salted_join(groups, profiles, ["item"], spread_by="group")
        .withColumns(
            {
                "has_partner": passes_size_filter,
                "group_size": F.count("*").over(group_window),
            }
        )
        .where("has_partner")
        .withColumn("original", F.min("item").over(duplicate_window))
        .drop("has_partner", "digest")
    )


def _build_prefix_buckets(
    entries: DataFrame, sets: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    """Return one row per entry and prefix element, with the number of ``tiles`` in that bucket."""
    sizes = entries.select("item", "size").distinct()
    elements = salted_join(sets, sizes, ["item"], spread_by="element")
    frequencies = elements.groupBy("element").agg(F.count("*").alias("frequency"))
    with_frequencies = salted_join(
        elements, frequencies, ["element"], spread_by="item", sized_like=sets
    )
    ranked = Series.of(
        with_frequencies, ["item"], ["frequency", "element"], sized_like=sets
    ).running(rank=running_count())
    min_intersection = F.greatest(
        F.floor(F.col("size") * min_overlap), F.lit(min_shared)
    )
    prefixes = ranked.where(F.col("rank") <= F.col("size") - min_intersection + 1)
    bucket_size = F.count("*").over(Window.partitionBy("group", "bucket"))
    return (
        salted_join(entries.drop("size"), prefixes.frame, ["item"], spread_by="group")
        .select(*entries.columns, F.col("element").alias("bucket"))
        .withColumn("tiles", F.ceil(bucket_size / TILE_MEMBERS))
    )


def _generate_candidate_pairs(
    buckets: DataFrame, words: int, min_overlap: float
) -> DataFrame:
    def build_join_side(side: str, other_side: str) -> DataFrame:
        return buckets.selectExpr(
            "group",
            "bucket",
            f"pmod(hash(item), tiles) AS tile_{side}",
            f"explode(sequence(0, tiles - 1)) AS tile_{other_side}",
            f"item AS item_{side}",
            f"size AS size_{side}",
            *[f"coalesce(bitmap[{word}], 0) AS {side}{word}" for word in range(words)],
        )

    hamming_distance = F.expr(
        " + ".join(f"bit_count(a{word} ^ b{word})" for word in range(words))
    )
    total_size = F.col("size_a") + F.col("size_b")
    passes_bitmap_filter = hamming_distance <= F.ceil(
        total_size * ((1 - min_overlap) / (1 + min_overlap))
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["group", "bucket", "tile_a", "tile_b"])
        .where((F.col("item_a") < F.col("item_b")) & passes_bitmap_filter)
        .select("group", "item_a", "item_b", total_size.alias("both_sizes"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    shared_count = F.col("shared_count")
    group_count = F.count_distinct("group").alias("group_count")
    pairs = stage(
        candidates.groupBy("item_a", "item_b", "both_sizes").agg(group_count), "pairs"
    )
    # Each pair fans out to one row per element of its first item, so weight skew detection by set size.
    return (
        find_hot_keys(pairs, ["item_a"], weight="both_sizes")
        .join(pairs, sets.withColumnRenamed("item", "item_a"), spread_by=["item_b"])
        .join(sets.withColumnRenamed("item", "item_b"), ["item_b", "element"])
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared_count"))
        .withColumn("overlap", shared_count / (F.col("both_sizes") - shared_count))
        .where((shared_count >= min_shared) & (F.col("overlap") >= min_overlap))
        .select("item_a", "item_b", "shared_count", "overlap", "group_count")
    )
