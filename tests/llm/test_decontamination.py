"""Tests for pigeonhole matching and Myers' edit distance against a dynamic programming reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, create_df, prose, with_conflicting_columns
from tests.support import collect_rows
from wearline.llm.decontamination import Decontaminator
from wearline.llm.edit_distance import PigeonholeMatcher, substring_distance

ITEMS_SCHEMA = "item_id long, text string"


def reference_substring_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        previous_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    previous_row[i] + (text_char != pattern_char),
                    previous_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def mutate(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "c"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@settings(max_examples=300, deadline=None)
@given(st.text("abé", max_size=80), st.text("abé", max_size=100))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize("percent", [0, 8, 25, 60])
def test_finds_all_matches_within_edit_distance_threshold(percent):
    rng = random.Random(percent)
    for _ in range(150):
        patterns = ["".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(3)]
        text = "".join(
            mutate(rng, pattern, rng.randrange(6))
            for pattern in rng.choices(patterns, k=2)
        )
        distances = dict(
            enumerate(
                reference_substring_distance(pattern, text) for pattern in patterns
            )
        )
        expected = {
            i: distance
            for i, distance in distances.items()
            if distance <= len(patterns[i]) * percent // 100
        }
        assert PigeonholeMatcher(patterns, percent).distances(text) == expected


@pytest.mark.parametrize("block_chars", [150, 4_000_000])
def test_reports_and_drops_contaminated_documents_regardless_of_block_size(
    spark, block_chars
):
    rng = random.Random(1)
    item_a, item_b = (prose(rng, 40)[:99] + "." for _ in range(2))
    benchmark_df = create_df(
        spark,
        [(1, item_a), (1, item_a), (2, item_b), (3, item_b), (4, None), (5, "the")],
        ITEMS_SCHEMA,
    )
    rows = [
        (None, item_a.upper().replace(" ", "\n ")),
        (1, None),
        (2, ""),
        (3, f"{prose(rng, 200_000)} {item_b} and {item_a}"),
        *[(4, item_a[:50] + "#" * 8 + item_a[50:])] * 2,
        (5, item_a[:50] + "#" * 9 + item_a[50:]),
        (6, prose(rng, 500)),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "matches", "row")
    decontaminator = Decontaminator(block_chars=block_chars)
    no_match = (False, 0, [], None)
    assert collect_rows(
        decontaminator.report(docs, with_conflicting_columns(benchmark_df, "doc_id"))
    ) == [
        (None, True, 1, [1], 0),
        *[(1, *no_match), (2, *no_match), (3, True, 3, [1, 2, 3], 0)],
        *[(4, True, 1, [1], 8)] * 2,
        *[(5, *no_match), (6, *no_match)],
    ]
    clean_df = decontaminator.keep_clean(docs, benchmark_df)
    assert clean_df.columns == docs.columns and collect_rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]


def test_handles_empty_tables(spark):
    assert (
        Decontaminator()
        .keep_clean(documents(spark, ["text"]), create_df(spark, [], ITEMS_SCHEMA))
        .count()
        == 1
    )
    assert (
        Decontaminator()
        .report(documents(spark, []), create_df(spark, [(1, "x" * 30)], ITEMS_SCHEMA))
        .collect()
        == []
    )
