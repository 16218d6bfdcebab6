"""Test redaction of identifiers and disclosing terms. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from crossline.llm import queries
from crossline.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from crossline.llm.sanitisation import DisclosureSettings, sanitise
from tests.llm.brute_force import identifiers
from tests.llm.corpora import (
    documents,
    make_edge_case_df,
    make_edge_case_texts,
    read_texts,
)

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@.+-_ (1a😀\n",
    "255",
    "256",
    "007",
    ".1",
    "a@b.c",
    "1.2.3.4",
    "+1 (555) 010-9999",
    CARD,
    "0" * 8,
]


def detect_identifiers(spark, texts):
    rows = (
        documents(spark, dict(enumerate(texts)))
        .select("doc_id", find_identifiers(F.col("text")))
        .collect()
    )
    return [
        sorted((span.kind, span.start, span.end) for span in spans)
        for _, spans in sorted(rows)
    ]


def sanitise_texts(docs, **settings):
    return dict(
        sanitise(docs, disclosure=DisclosureSettings(**settings))
        .select("doc_id", "text")
        .collect()
    )


def test_detected_identifiers_match_reference_patterns(spark):
    rng = Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(5000)]
    texts += [
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        f"{CARD} 0000",
        "0000000000001.2.3.4",
        "1.2.3.99999999999",
    ]
    assert detect_identifiers(spark, texts) == [
        sorted(identifiers(text)) for text in texts
    ]


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "7" * 400_000,
        "a@b" + ".c" * 200_000,
        "é a@b.c " * 30_000,
    ]
    assert list(map(len, detect_identifiers(spark, texts))) == [0, 0, 0, 1, 30_000]


@pytest.mark.usefixtures("as_if_large")
def test_disclosing_terms_are_generalised_or_removed_even_when_entity_is_absent(spark):
    texts = dict.fromkeys(range(100), "the market is open")
    texts |= {
        doc_id: f"Marlowe, Quixley: the {'m' if doc_id % 2 else 'M'}@example.org"
        for doc_id in range(4)
    }
    texts |= {4: "Marlowe is out", 5: "Zed alone has z@example.org"}
    masked = dict.fromkeys(range(4), "Marlowe, [REMOVED]: the [EMAIL]") | {
        5: "Zed alone has [EMAIL]"
    }

    # "Marlowe" discloses log(20) / log(25), or 93%, of the address's information. It shares a stem with "market".
    assert sanitise_texts(documents(spark, texts), threshold=0.94) == texts | masked
    generalised = dict.fromkeys(range(4), "Mar*, [REMOVED]: the [EMAIL]") | {
        4: "Mar* is out"
    }
    assert (
        sanitise_texts(documents(spark, texts), threshold=0.93)
        == texts | masked | generalised
    )


def test_name_in_heading_discloses_email_in_signature(spark):
    body = "the market is open " * 50
    texts = dict.fromkeys([1, 2], f"Quixley\n{body}\nq@example.org") | {3: body}
    assert sanitise_texts(documents(spark, texts)) == texts | dict.fromkeys(
        [1, 2], f"[REMOVED]\n{body}\n[EMAIL]"
    )


def test_whole_terms_are_counted_once_per_document_and_entity(spark):
    texts = {
        1: "far a@b.c d@e.f",
        2: "far near a@b.c d@e.f g@h.i",
        3: "near nearly g@h.i nearly g@h.i",
        4: "other",
    }
    assert sanitise_texts(documents(spark, texts)) == texts | {
        1: "[REMOVED] [EMAIL] [EMAIL]",
        2: "[REMOVED] [REMOVED] [EMAIL] [EMAIL] [EMAIL]",
        3: "[REMOVED] nearly [EMAIL] nearly [EMAIL]",
    }


def test_sanitise_handles_edge_cases_and_overlapping_identifiers(spark):
    texts = make_edge_case_texts()
    long_text = texts.pop(2**62)
    extra_texts = {
        1: f"{long_text} {CARD}.",
        2: "\ufeff😀 +10.20.30.40 x\ufeff",
        3: "+15550109999@b.c",
    }
    expected = {
        1: f"{long_text} [CARD].",
        2: "\ufeff😀 [PHONE] x\ufeff",
        3: "[PHONE][EMAIL]",
    }
    assert (
        sanitise_texts(make_edge_case_df(spark, texts | extra_texts))
        == texts | expected
    )
    assert sanitise_texts(documents(spark, {})) == {}


def test_personal_data_query_lists_identifiers_without_python_udfs(
    spark, medium_dir, capsys
):
    result_df = queries.personal_data(spark, medium_dir)
    texts = read_texts(medium_dir)
    rows = result_df.collect()
    for row in rows:
        expected = identifiers(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in IDENTIFIER_KINDS
        )
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and (
            row.text == texts[row.doc_id]
        ) == (not expected)
    assert len(rows) == len(texts) and any("term:" in row.spans for row in rows)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
