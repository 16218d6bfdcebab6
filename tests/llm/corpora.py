"""Helpers for building small test corpora. All texts, names and numbers in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.llm.corpus import CORPUS_TABLES
from tests.llm.brute_force import Texts
from tests.support import arrow_table, frame

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
WORDS = [
    "".join(letters) for letters in product("bdgklmnprst", "aeioué", "lmnrs", "aeioü")
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "start end rank score spans row key length offset region load count size masked digest label ids"


def prose(random: Random, words: int) -> str:
    """Generate ``words`` random words, grouped into eight-word sentences."""
    sampled_words = random.choices(WORDS, k=words)
    return " ".join(
        " ".join(sampled_words[i : i + 8]).capitalize() + "."
        for i in range(0, words, 8)
    )


def junk(random: Random, words: int) -> str:
    """Generate low-quality text: all caps, a navigation menu, or symbol-heavy words."""
    format_word = random.choice(
        [lambda word: f"{word.upper()}!!", "{} |".format, "{}$$#".format]
    )
    return " ".join(map(format_word, random.choices(WORDS, k=words)))


def replace_random_words(random: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in random.sample(range(len(words)), n_edits):
        words[i] = f"x{random.choice(WORDS)}"
    return " ".join(words)


def make_edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, one-word, duplicate, non-Latin and very long texts, keyed by negative and very large IDs."""
    duplicate = prose(Random(1), 90)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        duplicate,
        duplicate,
        "ΟΔΟΣ İz\u00a0e\u0301 \U0001f600 文字。\x00",
    ]
    return {-i: text for i, text in enumerate(texts, 1)} | {
        2**62: prose(Random(2), 110_000)
    }


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    return frame(spark, texts.items(), TEXTS_SCHEMA)


def make_edge_case_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a DataFrame of ``texts`` plus duplicate IDs, null IDs and conflicting columns that must not affect results."""
    duplicate_rows = [(doc_id, None) for doc_id in list(texts)[::2]] + list(
        texts.items()
    )[::3]
    df = frame(
        spark,
        [*texts.items(), *duplicate_rows, (None, "no id"), (None, None)],
        TEXTS_SCHEMA,
    )
    return df.withColumns(
        dict.fromkeys(
            _CONFLICTING_COLUMNS.split(), F.create_map(F.lit("a"), F.lit(None))
        )
    )


def to_arrow_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))
