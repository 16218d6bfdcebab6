"""Test quality rules against a brute-force reference and both quality models on held-out documents."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossline.llm import queries
from crossline.llm.corpus import read_corpus_table
from crossline.llm.ngram_model import NgramModel
from crossline.llm.quality_attention import (
    AttentionModel,
    ForwardPass,
    fit_quality_classifier,
    initialise_weights,
    score_quality,
)
from crossline.llm.quality_rules import apply_quality_rules, fit_ngram_model
from crossline.llm.training import (
    ConstantScorer,
    SampleLimits,
    is_held_out,
    sample_labelled_texts,
)
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpora import (
    WORDS,
    to_arrow_array,
    documents,
    junk,
    make_edge_case_df,
    make_edge_case_texts,
    prose,
    read_texts,
)
from tests.support import assert_same_rows, frame

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def examples(seed: int, count: int):
    rng, labels = Random(seed), np.arange(count) % 2.0
    return (
        to_arrow_array((prose if label else junk)(rng, 60) for label in labels),
        labels,
    )


def test_sample_respects_limits_and_excludes_held_out_and_invalid_labels(spark):
    docs = documents(spark, {doc_id: f"{doc_id:04d}" for doc_id in range(200)})
    invalid_labels = [(0, None), (1, 7), (2, 0), (2, 1), (None, 1), (999, 1)]
    labels = frame(
        spark,
        [*invalid_labels, *[(doc_id, doc_id % 2) for doc_id in range(3, 200)] * 2],
        LABELS_SCHEMA,
    )

    texts, sampled_labels = sample_labelled_texts(docs, labels, SampleLimits())
    expected = [doc_id for doc_id in range(3, 200) if not held_out(doc_id)]
    assert list(zip(map(int, texts.to_pylist()), sampled_labels)) == [
        (doc_id, doc_id % 2) for doc_id in expected
    ]
    assert len(sample_labelled_texts(docs, labels, SampleLimits(documents=20))[0]) == 20
    assert (
        len(sample_labelled_texts(docs, labels, SampleLimits(text_bytes=43))[0]) == 10
    )


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_ngram_model])
@pytest.mark.parametrize(("labels", "score"), [([], 1.0), ([(0, 0), (1, 0)], 0.0)])
def test_fit_returns_constant_scorer_when_a_class_is_missing(spark, fit, labels, score):
    assert fit(
        documents(spark, {0: "a", 1: None}), frame(spark, labels, LABELS_SCHEMA)
    ) == ConstantScorer(score)


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = initialise_weights(5, rng)
    features = rng.normal(size=(8, 5))
    sizes = np.array([3, 1, 4])
    labels = np.array([1.0, 0.0, 0.0])

    def perturb_and_compute_loss(param, delta):
        param += delta
        return -np.log(
            np.abs(1 - labels - ForwardPass(weights, features, sizes).probabilities)
        ).mean()

    for param, grad in zip(
        weights, ForwardPass(weights, features, sizes).gradient(labels)
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        assert perturb_and_compute_loss(param, step) - perturb_and_compute_loss(
            param, -step
        ) == pytest.approx((grad * step).sum(), rel=1e-3)


def test_attention_locates_bad_passage_using_only_document_labels():
    rng = Random(4)

    def make_document(bad_index: int | None, num_passages: int = 8) -> str:
        return " ".join(
            junk(rng, 32) if index == bad_index else prose(rng, 64)
            for index in range(num_passages)
        )

    bad_indices = [rng.randrange(8) if i % 2 else None for i in range(300)]
    model = AttentionModel.fit(
        to_arrow_array(map(make_document, bad_indices)),
        np.array([float(index is None) for index in bad_indices]),
    )
    assert model.attention(make_document(0)).argmax() == 0
    clean_score, bad_ending_score = model.probabilities(
        to_arrow_array([make_document(None, 12), make_document(11, 12)])
    )
    assert clean_score > 0.9 and bad_ending_score < 0.3


def test_ngram_probabilities_are_calibrated_under_noisy_labels():
    texts, labels = examples(0, 1200)
    flip_mask = np.random.default_rng(0).random(len(labels)) < 0.2
    probabilities = NgramModel.fit(texts, np.abs(labels - flip_mask)).probabilities(
        examples(1, 200)[0]
    )
    assert probabilities[1::2].mean() == pytest.approx(0.8, abs=0.05)
    assert probabilities[::2].mean() == pytest.approx(0.2, abs=0.05)


@pytest.mark.parametrize("kind", [AttentionModel, NgramModel])
def test_edge_case_rows_are_scored_independently(spark, kind):
    model = kind.fit(*examples(0, 40))
    texts = make_edge_case_texts()
    scores = dict(
        score_quality(make_edge_case_df(spark, texts), model)
        .select("doc_id", "score")
        .collect()
    )
    unbatched_scores = {
        doc_id: model.probabilities(to_arrow_array([text or ""]))[0]
        for doc_id, text in texts.items()
    }
    assert scores == pytest.approx(unbatched_scores, abs=1e-5)
    assert all(0 <= score <= 1 for score in scores.values())
    assert score_quality(documents(spark, {}), model).isEmpty()


@pytest.mark.parametrize("kind", [AttentionModel, NgramModel])
def test_fit_accepts_two_empty_examples(kind):
    model = kind.fit(to_arrow_array(["", ""]), np.array([0.0, 1.0]))
    assert model.probabilities(to_arrow_array([""]))[0] == pytest.approx(0.5, abs=0.1)


def test_quality_thresholds_are_inclusive(spark):
    half_repeated = " ".join(["a"] * 25 + WORDS[:25])
    docs = documents(
        spark, {1: half_repeated, 2: f"a {half_repeated}", 3: " ".join(WORDS[:49])}
    )
    for probability, expected_kept in [(0.5, True), (0.49, False)]:
        result_df = apply_quality_rules(docs, ConstantScorer(probability)).select(
            "doc_id", "base_failed", "kept"
        )
        assert_same_rows(
            result_df.collect(),
            [(1, False, expected_kept), (2, True, False), (3, True, False)],
        )


def test_text_metrics_match_brute_force_on_edge_cases(spark):
    texts = make_edge_case_texts() | {
        1: "a b c\n \n \na b c\na b c\r\n<é>",
        2: "\x1c\n\x1c\na a a a",
        3: "A a a a",
    }
    metric_rows = apply_quality_rules(
        make_edge_case_df(spark, texts), ConstantScorer(1.0)
    ).collect()
    assert compute_text_metrics(texts[1]) == (10, 12, 2, 1, 9)
    assert_same_rows(
        [row[:6] for row in metric_rows],
        [(doc_id, *compute_text_metrics(text)) for doc_id, text in texts.items()],
    )
    assert apply_quality_rules(documents(spark, {}), ConstantScorer(1.0)).isEmpty()


def held_out_recalls(result_df, data_dir, prediction_col):
    labels = read_corpus_table(result_df.sparkSession, data_dir, "labels")
    held_out_df = result_df.join(labels, "doc_id").where(is_held_out(F.col("doc_id")))
    return dict(
        held_out_df.groupBy("quality")
        .agg(F.expr(f"avg(int(int({prediction_col}) = quality))"))
        .collect()
    )


def test_quality_scores_query_has_high_held_out_recall(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir)
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scored_df.collect()
    )
    recalls = held_out_recalls(scored_df, medium_dir, "predicted")
    assert recalls[0] >= 0.9 and recalls[1] >= 0.95


def test_quality_rules_query_has_exact_metrics_and_high_held_out_recall(
    spark, medium_dir
):
    result_df = queries.quality_rules(spark, medium_dir)
    expected = [
        (doc_id, *compute_text_metrics(text))
        for doc_id, text in read_texts(medium_dir).items()
    ]
    assert_same_rows([row[:6] for row in result_df.collect()], expected)
    recalls = held_out_recalls(result_df.where("n_words >= 50"), medium_dir, "kept")
    assert recalls[0] >= 0.9 and recalls[1] >= 0.95
