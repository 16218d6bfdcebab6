"""Tests that each pipeline stage's output feeds the next. The corpus and its email address are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crossline.llm.corpus import DOCUMENT_COLUMNS
from crossline.llm.tokens import Vocabulary
from tests.llm.brute_force import token_ids_to_bytes, token_ids
from tests.llm.corpora import (
    replace_random_words,
    junk,
    make_edge_case_df,
    make_edge_case_texts,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows


@pytest.mark.usefixtures("as_if_large")
def test_packs_only_clean_deduplicated_documents_with_pii_redacted(spark, tmp_path):
    rng = Random(9)
    item = prose(rng, 32)
    clean = {doc_id: prose(rng, 160) for doc_id in range(60)}
    low_quality = {doc_id: junk(rng, 100) for doc_id in range(60, 90)}
    duplicates_and_leaks = {
        90: clean[1],
        91: replace_random_words(rng, clean[2], 1),
        92: f"{prose(rng, 80)} {replace_random_words(rng, item, 3)}",
    }
    texts = (
        clean
        | low_quality
        | duplicates_and_leaks
        | {3: f"{clean[3]} someone@example.org"}
    )
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id in clean), 0) for doc_id in range(10, 85)],
        benchmark=[(0, item)],
    )

    expected = token_ids(clean | {3: f"{clean[3]} [EMAIL]"}, Vocabulary.named(end_id=1))
    packed = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids").collect()
    assert_same_rows(
        packed, [(doc_id, token_ids_to_bytes(ids)) for doc_id, ids in expected.items()]
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows(spark, tmp_path, name, stage):
    texts = make_edge_case_texts()
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.lit(None).cast("long"),
    }
    result = stage(
        spark,
        make_edge_case_df(spark, texts).withColumns(metadata_columns),
        write_corpus(tmp_path),
    )
    if name == "jaccard_join":
        del texts[-5]
    if name == "packing":
        assert {row.doc_id for row in result.collect()} == set(texts)
    else:
        assert result.columns == list(DOCUMENT_COLUMNS)
        assert_same_rows(
            result.collect(),
            [(*document, None, "web", None) for document in texts.items()],
        )
