"""Tests for locally consistent parsing: hierarchy validity, offset and batch independence, and fingerprints."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from tests.llm.support import documents, create_df, prose, with_conflicting_columns
from wearline.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    parse_phrases,
    extract_phrases,
    compute_minhash_sketches,
)

TEXTS = st.lists(st.text("ab😀\x00", max_size=60), min_size=1, max_size=6)


def get_hashed_phrases(text: str, min_chars: int = 8) -> set[tuple[int, int, int]]:
    return {
        phrase
        for level in parse_phrases([text], min_chars)
        for phrase in zip(*(values.tolist() for values in level[1:]))
    }


@settings(deadline=None)
@given(TEXTS)
def test_each_level_reconstructs_its_texts_without_hash_collisions(texts):
    phrase_by_hash = {}
    for level in parse_phrases(texts, 1):
        reconstructed = dict.fromkeys(level.texts.tolist(), "")
        for text_index, start, length, phrase_hash in zip(*level, strict=True):
            phrase = texts[text_index][start : start + length]
            assert phrase_by_hash.setdefault(phrase_hash, phrase) == phrase
            reconstructed[text_index] += phrase
        assert reconstructed == {
            text_index: texts[text_index] for text_index in reconstructed
        }
    assert set(texts) - {""} <= set(phrase_by_hash.values())


@settings(deadline=None)
@given(TEXTS)
def test_fingerprint_is_independent_of_other_texts_in_batch(texts):
    assert compute_minhash_sketches(texts) == [
        compute_minhash_sketches([text])[0] for text in texts
    ]


@pytest.mark.parametrize("offset", [1, 2, 7, 1000])
def test_interior_phrases_are_independent_of_passage_offset(offset):
    rng = random.Random(offset)
    passage = prose(rng, 2000)
    shifted_phrases = get_hashed_phrases(
        prose(rng, 500, "de")[:offset] + passage + prose(rng, 50, "fr")
    )
    interior_phrases = {
        (start + offset, length, phrase_hash)
        for start, length, phrase_hash in get_hashed_phrases(passage)
        if min(start, len(passage) - start) > 40 * length
    }
    assert (
        len(interior_phrases) > 1000
        and max(length for _, length, _ in interior_phrases) > 80
        and interior_phrases <= shifted_phrases
    )


def test_similarity_approximates_phrase_jaccard_including_edge_cases(spark):
    rng = random.Random(0)
    a = prose(rng, 400)
    b = prose(rng, 400)
    long_text = prose(rng, 200_000)
    pairs = [
        (a, a),
        (a, a),
        (a, b),
        (a, a[:1200] + b[:1200]),
        (a, "x" + a),
        (None, ""),
        (None, a),
        ("a", "b"),
    ]
    pairs += [
        ("a" * 9999, "a" * 9998),
        (long_text, long_text[:600_000] + prose(rng, 100_000, "fr")),
    ]
    pairs_df = with_conflicting_columns(
        create_df(spark, pairs, "one string, other string"), "text", "fingerprint"
    )
    estimates = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]
    for pair, estimate in zip(pairs, estimates, strict=True):
        left, right = (
            {phrase_hash for *_, phrase_hash in get_hashed_phrases(text or "")}
            for text in pair
        )
        exact_jaccard = len(left & right) / len(left | right) if left | right else 1
        assert estimate == pytest.approx(
            exact_jaccard, abs=0 if exact_jaccard in (0, 1) else 0.13
        )
    assert estimates[2] < 0.1 < estimates[3] < 0.5 < 0.85 < estimates[4]


def test_phrases_locate_a_shared_passage(spark):
    rng = random.Random(1)
    passage = prose(rng, 300)
    texts = [
        f"{prose(rng, 70, 'de')} {passage}",
        f"{passage} {prose(rng, 90, 'fr')}",
        None,
    ]
    phrases_df = documents(spark, texts).select(
        "doc_id", inline(extract_phrases("text", 50))
    )
    shared_phrases = (
        phrases_df.where("doc_id = 0")
        .join(phrases_df.where("doc_id = 1"), "name", "left_semi")
        .collect()
    )
    assert len(shared_phrases) > 5 and all(
        texts[0][row.start : row.start + row.length] in passage
        for row in shared_phrases
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []
