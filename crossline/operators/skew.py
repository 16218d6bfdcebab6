"""Hot key detection, and skew-resistant joins and ranking."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.crossline.hotKeyMinRows"
MAX_BROADCAST_ROWS = 500_000

_DEFAULT_HOT_KEY_ROWS = 50_000
_MAX_HOT_KEYS = 20_000
_MAX_NAMED_KEYS = 200
_PIECES_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that are each too large for a shuffle partition; falsy if there are none.

    ``rows`` maps a hot key's hash to its row count. A hash collision only causes a non-hot key to be
    split unnecessarily. ``piece_rows``, the target chunk size, is at least a fixed fraction of all
    rows, so the number of chunks is bounded at any data size. ``names`` lists the key values
    themselves, if they are a small set of strings. ``ordinary_rows`` counts the rows of all other keys.
    """

    keys: tuple[str, ...]
    rows: Mapping[int, int]
    piece_rows: int
    names: tuple[str, ...] = ()
    ordinary_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.rows)

    def is_hot(self) -> Column:
        """Return a predicate matching hot key rows. With ``names``, it can be pushed down to a Parquet scan."""
        if self.names:
            return F.isnotnull(self.keys[0]) & F.col(self.keys[0]).isin(*self.names)
        return F.expr(self._among(self.rows))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, salting these hot keys. See :func:`salted_join`."""
        if not self:
            return rows.join(lookup, list(self.keys), how)
        num_salts = self._salt_count()
        salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def _salt_count(self) -> Column:
        """Return the number of salts per key, rounded up to a power of two to limit the CASE branches."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, row_count in self.rows.items():
            hashes_by_salt_count[
                2 ** (row_count // self.piece_rows).bit_length()
            ].append(key_hash)
        cases = [
            f"WHEN {self._among(hashes)} THEN {num_salts}"
            for num_salts, hashes in hashes_by_salt_count.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def _among(self, hashes: Iterable[int]) -> str:
        return f"{_key_hash_sql(self.keys)} IN ({', '.join(f'{value}L' for value in hashes)})"


def find_hot_keys(frame: DataFrame, keys: Sequence[str], weight: str = "1") -> HotKeys:
    """Detect hot keys by counting rows per key in one pre-aggregated pass over the key columns.

    A key is hot if its row count exceeds both ``spark.crossline.hotKeyMinRows`` and the average shuffle
    partition size, so there are fewer hot keys than partitions. If ``frame``
    already holds counts, ``weight`` names their column.
    """
    spark = frame.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    num_partitions = min(_get_shuffle_partitions(spark), _MAX_HOT_KEYS)
    key_counts = (
        frame.groupingSets([keys, []], *keys)
        .agg(F.sum(F.expr(weight)).alias("_rows"), F.grouping_id().alias("_level"))
        .where(F.col("_rows") > F.when(F.col("_level") == 0, min_rows).otherwise(0))
        .selectExpr(
            f"if(_level = 0, {_key_hash_sql(keys)}, NULL)", f"`{keys[0]}`", "_rows"
        )
        .orderBy(F.desc("_rows"))
        .take(num_partitions + 1)
    )
    total_rows = sum(count for key_hash, _, count in key_counts if key_hash is None)
    threshold = max(min_rows, total_rows // num_partitions)
    hot_counts = {
        key_hash: count
        for key_hash, _, count in key_counts
        if key_hash is not None and count > threshold
    }
    names = tuple(
        name
        for key_hash, name, _ in key_counts
        if key_hash in hot_counts and isinstance(name, str)
    )
    use_names = len(keys) == 1 and len(names) == len(hot_counts) <= _MAX_NAMED_KEYS
    chunk_size = max(1, threshold // _PIECES_PER_PARTITION)
    return HotKeys(
        tuple(keys),
        hot_counts,
        chunk_size,
        names if use_names else (),
        total_rows - sum(hot_counts.values()),
    )


def estimate_partition_size(spark: SparkSession, total: int) -> int:
    """Return the size of one shuffle partition if ``total`` is distributed evenly."""
    return total // _get_shuffle_partitions(spark)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their ``rows`` over many tasks.

    ``spread_by`` names a column of ``rows`` that varies within a key. Only the ``lookup`` rows of
    hot keys are replicated. ``sized_like`` is a cheaper DataFrame to count instead of ``rows``, with
    about as many rows per key.
    """
    hot_keys = find_hot_keys(rows if sized_like is None else sized_like, keys)
    return hot_keys.join(rows, lookup, [spread_by], how)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is small; otherwise its joins shuffle.

    Adaptive query execution also detects this, but only after it has started shuffling the large side.
    """
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow ``lookup``, using a broadcast join if its row count is small and a salted join otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)


def top_n_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, numbered from 1 in the ``rank`` column.

    Spark also applies limits of up to 1000 on the map side, so a hot key sends no more than
    ``count`` rows per task into the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return frame.withColumn(rank, F.row_number().over(window)).where(
        F.col(rank) <= count
    )


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the ``order`` columns."""
    descending = [F.desc(column) for column in order]
    return top_n_per_key(frame, keys, descending, 1, "_rank").drop("_rank")


def deduplicate_by_key(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key using map-side aggregation. Rows with equal keys must be exact duplicates."""
    aggregates = [
        F.first(name).alias(name) for name in frame.columns if name not in keys
    ]
    return frame.groupBy(*keys).agg(*aggregates) if aggregates else frame.distinct()


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL that hashes keys as strings, so equal keys match even if join sides differ in integer width."""
    return f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)})"


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)
