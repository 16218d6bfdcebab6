"""Tests that duplicate lines, paragraphs and passages are removed, keeping the first occurrence."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from crossline.llm.line_dedup import (
    UnitSettings,
    remove_duplicate_units,
    find_duplicate_units,
)
from tests.llm.corpora import (
    WORDS,
    documents,
    make_edge_case_df,
    make_edge_case_texts,
    prose,
    read_texts,
)
from tests.support import assert_same_rows

LINE = "The quick brown fox jumps"


def deduplicate_texts(docs, *args, **kwargs):
    return dict(
        remove_duplicate_units(docs, *args, **kwargs).select("doc_id", "text").collect()
    )


def test_ignores_case_and_punctuation_and_reports_original_offsets(spark):
    docs = documents(
        spark, {1: f"ok\n{LINE}\n{LINE}", 2: "é😀\n THE quick, brown fox  jumps!\r\nok"}
    )
    assert_same_rows(
        find_duplicate_units(docs).collect(),
        [(1, 29, 54, 1, 3), (2, 3, 34, 1, 3), (2, 34, 36, 1, 0)],
    )
    assert_same_rows(
        remove_duplicate_units(docs).collect(),
        [(1, 54, 25, [(29, 54)], f"ok\n{LINE}\n"), (2, 36, 33, [(3, 36)], "é😀\n")],
    )


def test_deduplicates_short_lines_and_keeps_lines_without_words(spark):
    texts = {
        1: "Read more\n\n---\nHome",
        2: "Own words\n\n---\nREAD MORE!\nhome\n",
        3: "Home",
    }
    assert deduplicate_texts(documents(spark, texts)) == {
        1: texts[1],
        2: "Own words\n\n---\n",
        3: "",
    }


def test_deduplicates_copy_wrapped_into_short_lines(spark):
    words = Random(4).sample(WORDS, 90)
    texts = {
        1: " ".join(words),
        2: "\n".join(" ".join(words[i : i + 3]) for i in range(0, 90, 3)),
    }
    result = deduplicate_texts(documents(spark, texts))
    assert result[1] == texts[1] and len(result[2].split()) < 50


def test_rank_determines_which_occurrence_is_kept(spark):
    docs = documents(spark, dict.fromkeys([1, 2, 3], LINE))
    assert deduplicate_texts(docs, rank=F.when(F.col("doc_id") > 1, 7)) == {
        1: "",
        2: LINE,
        3: "",
    }


def test_compares_whole_paragraphs_ignoring_line_wrapping(spark):
    texts = {
        1: f"{LINE}\nover it\n\nend",
        2: "The quick brown\nfox jumps over it\n \nend",
        3: f"{LINE}\nunder it",
    }
    settings = UnitSettings(paragraphs=True, passage_words=None)
    assert deduplicate_texts(documents(spark, texts), settings) == texts | {2: ""}


def test_removes_duplicate_passage_within_line(spark):
    passage, *unique_texts = (prose(Random(seed), 56) for seed in range(5))
    texts = {
        1: f"{unique_texts[0]} {passage} {unique_texts[1]}",
        2: f"{unique_texts[2]} {passage} {unique_texts[3]}",
        3: f"Hello. {passage}\nBye.",
    }
    assert deduplicate_texts(documents(spark, texts)) == {
        1: texts[1],
        2: f"{unique_texts[2]} {unique_texts[3]}",
        3: "Hello. \nBye.",
    }


@pytest.mark.parametrize("separators", [[" "], [" ", " ", "\n"], [" "] * 39 + [". "]])
def test_leaves_no_fifty_word_duplicate_regardless_of_punctuation(spark, separators):
    rng = Random(3)

    def generate_words(count):
        return [
            word + separators[i % len(separators)]
            for i, word in enumerate(rng.choices(WORDS, k=count))
        ]

    passages = {
        passage_id: generate_words(50 + 4 * passage_id) for passage_id in range(40)
    }
    texts = {
        100 * copy_index
        + passage_id: "".join(
            generate_words(rng.randrange(70))
            + passage
            + generate_words(rng.randrange(70))
        )
        for passage_id, passage in passages.items()
        for copy_index in range(2)
    }
    result = deduplicate_texts(documents(spark, texts))
    for passage_id, passage in passages.items():
        prefix, _, suffix = texts[100 + passage_id].partition("".join(passage))
        remaining = result[100 + passage_id]
        assert result[passage_id] == texts[passage_id]
        assert remaining.startswith(prefix) and remaining.endswith(suffix)
        assert not any(
            "".join(passage[i : i + 50]) in remaining for i in range(len(passage) - 49)
        )


def test_periodic_text_yields_few_units_regardless_of_batch_contents(spark):
    periodic_text = "la " * 2000
    baseline, *other_results = (
        sorted(
            find_duplicate_units(
                documents(spark, {1: "x " * n_preceding, 2: periodic_text}).coalesce(1)
            ).collect()
        )
        for n_preceding in (0, 7)
    )
    assert other_results == [baseline] and len(baseline) < 100
    assert len(deduplicate_texts(documents(spark, {2: periodic_text}))[2].split()) < 50


@pytest.mark.usefixtures("tiny_pieces")
def test_matches_sequential_deduplication_with_hot_key(spark, small_dir):
    texts = {
        doc_id: f"{LINE}\n{text}\n{LINE}"
        for doc_id, text in read_texts(small_dir).items()
    }
    seen, expected = set(), dict.fromkeys(texts, "")
    for doc_id in sorted(texts):
        for line in re.findall(r"[^\n]*\n?", texts[doc_id]):
            words = tuple(re.findall(r"[^\W_]+", line.lower()))
            expected[doc_id] += "" if words and words in seen else line
            seen.add(words)
    assert (
        deduplicate_texts(documents(spark, texts), UnitSettings(passage_words=None))
        == expected
    )


def test_handles_edge_case_rows(spark):
    texts = make_edge_case_texts()
    assert deduplicate_texts(make_edge_case_df(spark, texts)) == texts | {
        -1: "",
        -5: "",
    }
    assert deduplicate_texts(documents(spark, {})) == {}
