"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return the columns of ``documents``.

Every stage treats null text as empty, drops rows with a null ``doc_id``, deduplicates on ``doc_id``,
and drops columns outside the ``documents`` schema. Nulls in ``lang``, ``source`` and ``n_chars`` pass
through. Text is never truncated, regardless of length, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.cli import main
from crossline.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, materialise
from crossline.llm.decontamination import decontaminate
from crossline.llm.jaccard_join import drop_near_duplicates
from crossline.llm.packing import assemble_sequences, pack_documents
from crossline.llm.quality_attention import (
    ACCEPTANCE_THRESHOLD,
    fit_quality_classifier,
    score_quality,
)
from crossline.llm.queries import PACKING_END_ID
from crossline.llm.sanitisation import sanitise
from crossline.llm.tokens import Vocabulary

_PASSTHROUGH_COLUMNS = [
    name for name in DOCUMENT_COLUMNS if name not in ("doc_id", "text")
]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the attention classifier on the labelled documents, and keep documents scoring at least 0.7."""
    model = fit_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs, model, *_PASSTHROUGH_COLUMNS)
        .where(F.col("score") >= ACCEPTANCE_THRESHOLD)
        .drop("score")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's smallest id. Documents with no words are all kept."""
    return drop_near_duplicates(docs, *_PASSTHROUGH_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a verbatim or edited copy of a benchmark item."""
    return decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), *_PASSTHROUGH_COLUMNS
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and recompute ``n_chars`` where the text changed."""
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        sanitise(docs, *_PASSTHROUGH_COLUMNS)
        .withColumn("n_chars", n_chars)
        .drop("spans")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign each chunk of token ids an offset in a sequence of at most 4096 tokens."""
    packed = pack_documents(docs, Vocabulary.named(end_id=PACKING_END_ID))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = materialise(stage_fn(spark, docs, sf_dir), name, bulky=True)
    return docs


def build(spark: SparkSession, data: str, output: str) -> None:
    """Run all stages on a directory of tables, and write the training sequences as Parquet."""
    assemble_sequences(run(spark, data)).write.parquet(output)


if __name__ == "__main__":
    main(commands=[build])
