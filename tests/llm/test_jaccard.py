"""Tests for the Jaccard similarity join and its helpers against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, create_df, prose, with_conflicting_columns
from tests.support import collect_rows
from wearline.llm.components import connected_components
from wearline.llm.divide_skip import InvertedIndex
from wearline.llm.jaccard import JaccardJoin
from wearline.llm.shingles import compute_shingle_sets


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_components(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [reference_shingles(text, width) for _, text in rows]

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * (overlap := len(a & b)) >= percent * (
            len(a) + len(b) - overlap
        )

    adjacency = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    labels, previous_labels = [doc_id for doc_id, _ in rows], None
    while labels != previous_labels:
        previous_labels, labels = labels, [
            min(labels[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    return sorted(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            labels,
            map(len, adjacency),
            strict=True,
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashed_shingle_overlap_matches_reference(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    reference_sets = [reference_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("density", [0.1, 0.5, 0.95])
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(density):
    rng = np.random.default_rng(1)
    for _ in range(100):
        membership = rng.random((rng.integers(1, 60), 40)) < density
        membership[:, 0] = True
        query = np.flatnonzero(rng.random(45) < density)
        overlap = membership[:, query[query < 40]].sum(axis=1)
        min_overlap = np.maximum(
            int(np.median(overlap)) + rng.integers(-1, 3, len(membership)), 1
        )
        candidate_mask = rng.random(len(membership)) < 0.8
        matches = InvertedIndex([np.flatnonzero(row) for row in membership]).search(
            query, min_overlap, candidate_mask
        )
        assert (
            matches.tolist()
            == np.flatnonzero(candidate_mask & (overlap >= min_overlap)).tolist()
        )


@pytest.mark.parametrize("edges_per_task", [3, 1_000])
def test_connected_components_of_chain_and_star_graphs(spark, edges_per_task):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 130), 999]
    ]
    assert (
        collect_rows(
            connected_components(
                create_df(spark, edges, "node long, other long"), edges_per_task
            )
        )
        == expected
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    base_words = prose(rng, 90).split()
    template = prose(rng, 48)
    long_text = prose(rng, 40_000)
    boilerplate = prose(rng, 30)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
        long_text,
        long_text + " end",
        template,
    ]
    for _ in range(40):
        replacements = {
            rng.randrange(len(base_words)): rng.choice(["x", "y", prose(rng, 1)])
            for _ in range(rng.randint(0, 3))
        }
        texts.append(
            " ".join(
                replacements.get(position, word)
                for position, word in enumerate(base_words)
            )
        )
    sliding_window_words = prose(rng, 150).split()
    texts += [
        " ".join(sliding_window_words[start : start + 49]) for start in range(0, 100, 5)
    ]
    texts += [f"{template} serial{i}" for i in range(8)]
    texts += [f"{template} {prose(rng, 9)}" for _ in range(3)]
    texts += [
        f"{boilerplate} {prose(rng, num_words)}" for num_words in (5, 5, 30, 30, 30)
    ]
    texts += [prose(rng, 20)] * 50
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    return [*rows, rows[3], rows[20], (rows[9][0], "another text under a used id")]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_profiles=4, batch_bytes=2000),
        JaccardJoin(2, 50, block_shingles=500),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        create_df(spark, rows), "n_shingles", "profile", "head", "_salt"
    )
    assert collect_rows(join.components(docs)) == brute_force_components(
        rows, join.width, join.percent
    )


def test_components_without_link_counts_match_brute_force(spark):
    rows = make_edge_case_rows()
    components_df = JaccardJoin(block_profiles=2).components(
        create_df(spark, rows), count_links=False
    )
    assert collect_rows(components_df) == [
        row[:3] for row in brute_force_components(rows)
    ]


def test_deduplicate_keeps_one_row_per_component(spark):
    rng = random.Random(4)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a + " more"),
        (7, b),
        (None, c),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "head", "row")
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (5, a),
        (7, b),
        (8, None),
        (9, ""),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_null_or_empty_texts(spark, texts):
    assert collect_rows(
        JaccardJoin().components(documents(spark, texts))
    ) == brute_force_components(list(enumerate(texts)))
