"""Tests for the PII rules and the semi-Markov model, using brute force and held-out text. All PII is synthetic."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, create_df, prose, with_conflicting_columns
from tests.support import collect_rows
from wearline.llm.pii import BASE_KINDS, BASE_RULES, fit_pii
from wearline.llm.pii_examples import example, generate_synthetic_examples
from wearline.llm.semi_markov import Segments, find_best_segmentation, compute_marginals
from wearline.llm.spans import SPANS_TYPE, summarise_spans

CARD_NUMBER = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return fit_pii(
        generate_synthetic_examples(
            documents(spark, [None, *(prose(rng, 100) for _ in range(20))])
        )
    )


@pytest.mark.parametrize("seed", range(10))
def test_dynamic_programming_matches_brute_force(seed):
    bounds = [
        (start, stop)
        for start in range(5)
        for stop in range(start + 1, min(start + 3, 5) + 1)
    ]
    segments = Segments(*np.array(bounds).T, np.arange(len(bounds))[:, None])
    weights = np.random.default_rng(seed).normal(size=(len(bounds), 2))

    def enumerate_segmentations(first_token: int) -> list[list[tuple[int, int]]]:
        candidates = [
            (index, stop)
            for index, (start, stop) in enumerate(bounds)
            if start >= first_token
        ]
        return [[]] + [
            [(i, label), *rest]
            for i, stop in candidates
            for label in (0, 1)
            for rest in enumerate_segmentations(stop)
        ]

    scored_segmentations = [
        (sum(weights[segment] for segment in segmentation), segmentation)
        for segmentation in enumerate_segmentations(0)
    ]
    assert find_best_segmentation([segments], weights) == [
        (*bounds[index], label) for index, label in max(scored_segmentations)[1]
    ]
    expected = np.zeros_like(weights)
    for score, segmentation in scored_segmentations:
        for segment in segmentation:
            expected[segment] += np.exp(score)
    np.testing.assert_allclose(
        compute_marginals(segments, weights),
        expected / sum(np.exp(score) for score, _ in scored_segmentations),
    )


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(d) * factor, 10))
            for d, factor in zip(digits[::-1], itertools.cycle((1, 2)))
        )
        % 10
        == 0
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._- +(é01", "b.c", "1.2", "256", "00007", "+1 555 0100 ", CARD_NUMBER]
        ),
        max_size=14,
    )
)
def test_rules_match_reference_regexes(fragments):
    text = "".join(fragments)
    reference_rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda matched_text, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda matched_text, digits: max(map(int, matched_text.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda matched_text, digits: 14 <= len(digits) <= 19
            and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda matched_text, digits: 10 <= len(digits) <= 15,
        ),
    }
    assert [span for rule in BASE_RULES for span in rule.spans(text)] == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in reference_rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_held_out_precision_and_recall(model):
    rng = random.Random("held out")
    words = prose(rng, 2000, "fr").split()
    true_positives = 0
    num_predicted = 0
    for text, (expected_span,) in (example(rng, words) for _ in range(500)):
        spans = [
            span._replace(kind=span.kind.removeprefix("likely_"))
            for span in model.find(text)
        ]
        true_positives = true_positives + (expected_span in spans)
        num_predicted = num_predicted + len(spans)
    assert true_positives / 500 > 0.96 and true_positives / num_predicted > 0.96


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Write to kim [at] example [dot] org today.",
            [("likely_email", "kim [at] example [dot] org")],
        ),
        (
            "Call (202) 555-0143, or +1 (202) 555-0199.",
            [("likely_phone", "(202) 555-0143"), ("phone", "+1 (202) 555-0199")],
        ),
        (
            "We met Dr. Robin Example at 12 Sample Street once.",
            [("name", "Robin Example"), ("address", "12 Sample Street")],
        ),
        (
            "They were born on 3 May 1980 and moved on 4 June 1999.",
            [("birthdate", "3 May 1980")],
        ),
        ("Number 000-12-3456 paid $1,250.00 in 2019.", [("ssn", "000-12-3456")]),
        (
            "Licensed under version 3. See pages 120-134 and order 4111111111111112 at 10:30:00.",
            [],
        ),
    ],
)
def test_model_detects_pii_missed_by_rules(model, text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in model.find(text)
    ] == expected


def test_detects_and_redacts_pii_in_edge_case_rows(spark, model):
    prefix_length = 2_000_000
    rows = [
        (None, f"😀 {CARD_NUMBER}"),
        (1, None),
        (2, ""),
        (3, "@"),
        (4, "x" * prefix_length + " 192.0.2.1"),
    ]
    rows += [(5, "a@example.org")] * 2
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (6, "7" * 50_000), (7, "1 and " * 5000)]),
        "found",
        "spans",
    )
    summary = collect_rows(
        summarise_spans(docs, model.spans("text"), BASE_KINDS), "doc_id", "spans"
    )
    expected = [
        "card:2:21",
        "",
        "",
        "",
        f"ip:{prefix_length + 1}:{prefix_length + 10}",
        "email:0:13",
        "email:0:13",
        "",
        "",
    ]
    assert [spans for _, spans in summary] == expected
    redacted = collect_rows(
        create_df(spark, rows[:3]).withColumn("text", model.redact("text"))
    )
    assert redacted == [(None, "😀 [CARD]"), (1, None), (2, "")]


def test_handles_empty_tables(spark):
    assert generate_synthetic_examples(documents(spark, []), count=10).count() == 10
    rules_only_model = fit_pii(
        create_df(
            spark, [(None, None), ("7", None)], f"text string, spans {SPANS_TYPE}"
        )
    )
    assert rules_only_model.find("192.0.2.1 or (202) 555-0143") == [("ip", 0, 9)]
    assert documents(spark, []).select(rules_only_model.spans("text")).collect() == []
