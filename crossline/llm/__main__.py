"""Corpus command-line interface: ``python -m crossline.llm <command> --option value``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from crossline.cli import main
from crossline.llm import queries
from crossline.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from crossline.llm.token_files import write_token_files
from crossline.llm.tokens import Vocabulary
from crossline.plans.catalog import discover_queries
from crossline.settings import resolve_choice


def query(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a named corpus query over a folder of tables, and write its result as Parquet."""
    resolve_choice(discover_queries([queries]), name)(spark, data).write.parquet(output)


def export_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int | None = None,
) -> None:
    """Write a Parquet table of documents as files of bit-packed token ids."""
    write_token_files(
        spark.read.parquet(documents), Vocabulary(tokenizer, end_id), output
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> None:
    """Pack a Parquet table of documents into training sequences, and write them as Parquet."""
    packed = pack_documents(
        spark.read.parquet(documents), Vocabulary(tokenizer, end_id), capacity
    )
    assemble_sequences(packed).write.parquet(output)


COMMANDS = [query, export_tokens, pack]

if __name__ == "__main__":
    main(commands=COMMANDS)
