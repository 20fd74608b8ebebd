"""Tests for PPM code lengths against a reference implementation, and for language predictions on held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
)
from wearline.llm.frames import read_table, sample_per_label
from wearline.llm.jobs import language_predictions
from wearline.llm.language import fit_languages

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, prose(random.Random(seed), 60, lang))
    for lang in SYLLABLES
    for seed in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING_ROWS,
        TRAINING_ROWS[0],
        (None, "no label"),
        ("xx", None),
        ("yy", ""),
    ]
    return fit_languages(
        with_conflicting_columns(
            create_df(spark, rows, LABELLED_SCHEMA), "label", "bytes"
        ),
        order=3,
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def get_byte_contexts(text: str) -> list[tuple[list[bytes], int]]:
        padded = b"\xff" * order + text.lower().encode()
        return [
            ([padded[i - n : i] for n in range(order, -1, -1)], padded[i])
            for i in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in get_byte_contexts(training_text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in get_byte_contexts(text):
        excluded = set()
        for byte_counts in (
            counts_by_context[context]
            for context in contexts
            if context in counts_by_context
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [
        "",
        "t",
        "Ωmega 😀\x00",
        TRAINING_ROWS[0][1],
        prose(random.Random(9), 40, "fr").upper(),
    ]
    expected = [
        [
            reference_code_length(
                [
                    training_text
                    for label, training_text in TRAINING_ROWS
                    if label == lang
                ],
                text,
                3,
            )
            for lang in sorted(SYLLABLES)
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(texts), expected)


@pytest.mark.parametrize("context", [b"the", b"qqq", b"q t", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = np.arange(256, dtype=np.uint64) + (int.from_bytes(context) << 8)
    assert np.exp2(-model.trees["en"].bits(ngrams)).sum() == pytest.approx(1)


def test_predictions_for_edge_case_texts(spark, model):
    rng = random.Random(7)
    texts = [
        None,
        "",
        "123 … 456",
        "EINUNG",
        "EINUNG",
        prose(rng, 2000) + (" " + prose(rng, 1000, "fr")) * 400,
    ]
    predictions = [
        row.found
        for row in documents(spark, texts)
        .select(model.predict("text").alias("found"))
        .collect()
    ]
    assert [prediction.lang for prediction in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "de",
        "fr",
    ]
    assert [tuple(prediction)[1:] for prediction in predictions[:3]] == [
        (0.0, None)
    ] * 3
    assert all(0.5 < prediction.score <= 1 for prediction in predictions[3:])
    assert documents(spark, []).select(model.predict("text")).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("b", "same"), ("a", "same")], ("a", 0.5))]
)
def test_handles_empty_training_set_and_tied_languages(spark, rows, expected):
    prediction_col = fit_languages(create_df(spark, rows, LABELLED_SCHEMA)).predict(
        "text"
    )
    assert (
        documents(spark, ["some text"]).select(prediction_col).first()[0][:2]
        == expected
    )


def test_sample_per_label_is_bounded_and_keeps_rare_labels(spark):
    rows = [("common", f"{i:010}") for i in range(2000)] + [("rare", "x" * 50_000)]
    sample_df = sample_per_label(
        create_df(spark, rows, "label string, text string"), 1000
    )
    label_counts = Counter(row.label for row in sample_df.collect())
    assert 40 <= label_counts["common"] <= 50 and label_counts["rare"] == 1
    assert set(
        sample_per_label(
            create_df(spark, rows[::-1] * 2, sample_df.schema), 1000
        ).collect()
    ) == set(sample_df.collect())


def test_held_out_accuracy(spark, sample):
    docs = read_table(spark, sample, "documents")
    held_out_df = (
        language_predictions(spark, sample).where("held_out").join(docs, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
