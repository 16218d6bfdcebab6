"""Corpus table schemas and the document normalisation rules shared by all operators.

A document is a row with a ``doc_id`` and a ``text``:

- A null text is treated as empty. Invalid UTF-8 bytes are replaced with U+FFFD.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``. If their texts differ, the lexicographically greatest is kept.
- Other columns are never read, so their names and null values have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.operators.skew import broadcast_if_small
from crossline.session import session_options, add_library_to_worker_path
from crossline.sources.tables import read_parquet, table_path
from crossline.sources.workspace import compact_partitions, stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}

_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch of texts is held off-heap, twice in the JVM and again in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of :data:`CORPUS_TABLES` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), CORPUS_TABLES[name])


def deduplicate_by_id(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``text`` and ``extra_columns``.

    The ids are checked for duplicates first, so that texts are shuffled only when necessary.
    """
    add_library_to_worker_path(docs.sparkSession)
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    valid_docs = docs.select(F.col("doc_id").cast("long"), text, *extra_columns).where(
        F.col("doc_id").isNotNull()
    )
    if not valid_docs.groupBy("doc_id").count().where("count > 1").count():
        return valid_docs
    max_row = F.max(F.struct("text", *extra_columns)).alias("row")
    return valid_docs.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def get_document_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply :func:`deduplicate_by_id` and replace null texts with empty strings."""
    return deduplicate_by_id(docs, *extra_columns).withColumn(
        "text", F.coalesce("text", F.lit(""))
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``doc_id`` with ``excluded_docs``, a materialised table."""
    return docs.join(
        broadcast_if_small(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    )


def filter_documents(docs: DataFrame, included_docs: DataFrame) -> DataFrame:
    """Semi-join ``docs`` on ``doc_id`` with ``included_docs``, a materialised table."""
    return docs.join(
        broadcast_if_small(included_docs.select("doc_id")), "doc_id", "left_semi"
    )


def materialise(df: DataFrame, label: str, bulky: bool = False) -> DataFrame:
    """Write ``df`` to the shared scratch directory, clean up its shuffle files, and read it back.

    Set ``bulky`` for a table about as large as the corpus text, to write it without compacting partitions.
    """
    with session_options(df.sparkSession, _MATERIALISE_CONF):
        return stage(df if bulky else compact_partitions(df), label)
