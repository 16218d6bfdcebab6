"""Test vectorised word tokenizers against plain Python, and the shared document cleaning rules."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from crossline.llm.corpus import deduplicate_by_id
from crossline.llm.words import tokenize_alphanumeric, tokenize_on_whitespace
from tests.llm.brute_force import words_of
from tests.llm.corpora import to_arrow_array
from tests.support import assert_same_rows, frame

BATCHES = st.lists(
    st.text("aAb.é\x00\u00a0\u0301文\U0001d400 \n\x0b", max_size=40), max_size=5
)


def assert_hashes_match_words_one_to_one(hashes, words):
    assert len(hashes) == len(words)
    assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))


@settings(deadline=None)
@given(BATCHES)
def test_whitespace_tokenizer_splits_on_ascii_whitespace(texts):
    words = tokenize_on_whitespace(to_arrow_array(["sliced off", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert_hashes_match_words_one_to_one(words.hashes, sum(expected, []))
    assert_hashes_match_words_one_to_one(
        words.ngrams(2)[2],
        [bigram for doc_words in expected for bigram in zip(doc_words, doc_words[1:])],
    )


@settings(deadline=None)
@given(BATCHES)
def test_alphanumeric_tokenizer_ignores_case_and_punctuation_and_preserves_offsets(
    texts,
):
    words = tokenize_alphanumeric(to_arrow_array(texts))
    expected = [
        word for text in texts for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text)
    ]
    assert [
        "".join(texts)[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert_hashes_match_words_one_to_one(
        words.hashes, [word.lower() for word in expected]
    )


def test_deduplicate_by_id_keeps_one_row_per_id_and_drops_null_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", None),
        (1, None, "z"),
        (2, None, "y"),
        (2, None, "y"),
        (None, "c", "x"),
    ]
    docs = frame(spark, rows, "doc_id INT, text STRING, lang STRING")
    assert_same_rows(
        deduplicate_by_id(docs, "lang").collect(), [(1, "b", None), (2, None, "y")]
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    # The invalid byte is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert deduplicate_by_id(docs).toArrow()["text"].to_pylist() == ["a\ufffdb"]
