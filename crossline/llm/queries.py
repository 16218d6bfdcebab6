"""Named queries that run each corpus operator on a data directory with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.llm.corpus import read_corpus_table
from crossline.llm.decontamination import find_leaks
from crossline.llm.identifiers import IDENTIFIER_KINDS
from crossline.llm.jaccard_join import find_near_duplicate_groups
from crossline.llm.line_dedup import remove_duplicate_units
from crossline.llm.packing import split_into_pieces, pack_pieces
from crossline.llm.quality_attention import (
    ACCEPTANCE_THRESHOLD,
    fit_quality_classifier,
    score_quality,
)
from crossline.llm.quality_rules import apply_quality_rules, fit_ngram_model
from crossline.llm.sanitisation import TERM_KIND, sanitise
from crossline.llm.suffix_dedup import remove_repeated_bytes
from crossline.llm.token_counts import compute_length_histogram
from crossline.llm.token_files import read_token_files, write_token_files
from crossline.llm.tokens import Vocabulary
from crossline.llm.training import is_held_out
from crossline.sources.workspace import create_scratch_folder

PACKING_END_ID = 1
FILE_END_ID = 2


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the offsets of removed spans."""
    deduplicated = remove_duplicate_units(read_corpus_table(spark, data_dir))
    return deduplicated.withColumnRenamed("size", "n_chars")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal identifiers, disclosing terms and sanitised text.

    ``spans`` lists ``kind:start:end`` ordered by kind and start. ``base_sha256`` hashes only the identifier spans.
    """

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(*IDENTIFIER_KINDS), 256).alias("base_sha256"),
        format_spans(*IDENTIFIER_KINDS, TERM_KIND).alias("spans"),
        "text",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir), Vocabulary.named(end_id=PACKING_END_ID)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token length histogram, with quantiles and the tokens retained at each context limit."""
    return compute_length_histogram(
        read_corpus_table(spark, data_dir), Vocabulary.named()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the attention classifier and flag whether its label was held out."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality_classifier(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 80% Jaccard similarity on five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back each document's position and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        Vocabulary.named(end_id=FILE_END_ID),
        output_dir,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a hash of the remaining text."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition metrics, with the results of the rule and n-gram filters."""
    docs = read_corpus_table(spark, data_dir)
    scored = apply_quality_rules(
        docs, fit_ngram_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored.select(*scored.drop("probability").columns, "probability")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains a verbatim or edited copy of the item."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
