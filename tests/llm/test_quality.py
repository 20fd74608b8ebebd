"""Tests for the compression-based quality classifier on held-out labels and edge cases. Junk texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import documents, create_df, prose, with_conflicting_columns
from tests.support import collect_rows
from wearline.llm.frames import read_table
from wearline.llm.jobs import quality_scores
from wearline.llm.quality import fit_quality

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng: random.Random, words: int) -> str:
    return "!! ".join(prose(rng, words).upper().split())


def test_held_out_scores_are_accurate_and_calibrated(spark, sample):
    held_out_df = (
        quality_scores(spark, sample)
        .where("held_out")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    score, predicted, quality = np.array(
        held_out_df.select("score", "predicted", "quality").collect()
    ).T
    assert (
        predicted[quality == 1].mean() > 0.97 and predicted[quality == 0].mean() < 0.1
    )
    assert (
        np.mean((score - quality) ** 2) < 0.02
        and abs(score.mean() - quality.mean()) < 0.02
    )


def test_handles_edge_case_documents_and_labels(spark):
    rng = random.Random(0)
    rows = [(doc_id, (junk, prose)[doc_id % 2](rng, 150)) for doc_id in range(60)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)]
    docs = create_df(spark, [*rows, rows[0], (None, "no id"), (60, None), (61, "")])
    dirty_labels = create_df(
        spark, [*labels, labels[1], (None, 1), (2, None), (3, 7)], LABELS_SCHEMA
    )
    model = fit_quality(
        with_conflicting_columns(docs, "label", "quality"),
        with_conflicting_columns(dirty_labels, "text"),
    )
    assert model == fit_quality(
        create_df(spark, rows[::-1]), create_df(spark, labels, LABELS_SCHEMA)
    )

    good_text = prose(rng, 100)
    unseen_texts = [
        None,
        " \n",
        good_text,
        good_text,
        junk(rng, 100),
        prose(rng, 200_000),
        good_text + junk(rng, 200_000),
    ]
    filtered_df = model.keep_good(
        with_conflicting_columns(documents(spark, unseen_texts), "score")
    )
    assert collect_rows(filtered_df, "doc_id", "score") == [
        (2, "clash"),
        (3, "clash"),
        (5, "clash"),
    ]
    assert model.keep_good(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3), ([(0, 0), (0, 1)], 0.5)],
)
def test_uninformative_labels_yield_smoothed_class_prior(spark, labels, score):
    docs = documents(spark, ["a", "some other text"])
    scores = docs.select(
        fit_quality(docs, create_df(spark, labels, LABELS_SCHEMA)).score("text")
    ).collect()
    assert [row[0] for row in scores] == pytest.approx([score] * 2)
