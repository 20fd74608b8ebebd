"""Document fingerprints using locally consistent parsing (Cole and Vishkin, 1986; Mehlhorn, Sundar and Uhrig, 1997).

Each text is split into short phrases, each phrase is hashed, and the hashes are parsed recursively until one remains.
A phrase boundary depends only on a few neighbouring symbols, so a passage has the same interior phrases at any position
in any document.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    try_divide,
    when,
    zip_with,
)

from wearline.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    apply_text_udf,
    concat_ranges,
    run_start_mask,
    mix64,
    whole_text,
)

MIN_CHARS = 8
NUM_SLOTS = 128
# Small enough for the arrays of one parse level to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10
# Four rounds reduce 64-bit hashes to six colours, whose local minima are at most ten symbols apart.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(np.arange(1, 17, dtype=np.uint64)) | 1
_RUN_MULTIPLIER = 0x9E3779B97F4A7C15
_EMPTY_SLOT_HEX = "0" * 8
_EMPTY_SLOT_HASH = np.iinfo(np.uint64).max


class Phrases(NamedTuple):
    """Phrases of one parse level as parallel arrays: text index, start and length in code points, hash (`names`)."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    names: np.ndarray


def compute_fingerprints(
    *texts: Column | str, slots: int = NUM_SLOTS, min_chars: int = MIN_CHARS
) -> Column:
    """Return an array with a one-permutation MinHash of each full text's phrase hashes, as eight hex digits per slot.

    Identical texts get identical fingerprints regardless of other rows and columns, and are parsed once per batch.
    Null is treated as an empty string, whose fingerprint is all zeros.
    """

    def fingerprint_batch(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        parts = (
            encoded.dictionary[chunk].to_pylist()
            for chunk in iter_chunk_slices(encoded.dictionary, _CHUNK_BYTES)
        )
        sketches = pa.array(
            [
                sketch
                for part in parts
                for sketch in compute_minhash_sketches(part, slots, min_chars)
            ],
            pa.string(),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(rows.value_lengths().to_numpy()),
            sketches.take(encoded.indices),
        )

    return arrow_udf(fingerprint_batch, "array<string>")(
        F.array(*map(whole_text, texts))
    )


def fingerprint(
    text: Column | str, slots: int = NUM_SLOTS, min_chars: int = MIN_CHARS
) -> Column:
    """Return the fingerprint of a single text column. See `compute_fingerprints`."""
    return compute_fingerprints(text, slots=slots, min_chars=min_chars)[0]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two fingerprints' phrase sets, or 1 if both are empty or null."""

    def compare_slots(a: Column, b: Column) -> Column:
        """Return `=` for a match, `x` for a mismatch, or null if both slots are empty."""
        return when(
            (a != _EMPTY_SLOT_HEX) | (b != _EMPTY_SLOT_HEX),
            when(a == b, "=").otherwise("x"),
        )

    def match_ratio(flags: Column) -> Column:
        return coalesce(
            try_divide(length(replace(flags, lit("x"))), length(flags)), lit(1.0)
        )

    slots = (
        regexp_extract_all(coalesce(side, lit("")), lit(".{8}"), 0)
        for side in (left, right)
    )
    # Bind the match flags to a lambda variable so they are evaluated only once.
    return transform(
        F.array(array_join(zip_with(*slots, compare_slots), "")), match_ratio
    )[0]


def extract_phrases(text: Column | str, min_chars: int = MIN_CHARS) -> Column:
    """Return the (start, length, name) phrases of a fingerprint. Join on `name`, the hash, to find shared passages."""
    return_type = "array<struct<start long, length long, name long>>"
    return apply_text_udf(
        text, lambda: partial(_list_phrases, min_chars=min_chars), return_type
    )


def parse_phrases(texts: Sequence[str], min_chars: int) -> Iterator[Phrases]:
    """Yield, for each parse level, the phrases that have at least `min_chars` code points or span a whole text."""
    text_bounds = lengths_to_offsets([len(text) for text in texts])
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") + np.uint64(1)
    # For each symbol, plus an end sentinel: its offset in the concatenated texts and whether it starts a text.
    offsets = np.arange(len(symbols) + 1, dtype=np.uint32)
    is_start = np.zeros(len(symbols) + 1, bool)
    is_start[text_bounds] = True
    finished = np.zeros(len(texts), bool)
    while len(symbols):
        runs = np.flatnonzero(np.append(run_start_mask(symbols), True) | is_start)
        symbols = (
            symbols[runs[:-1]] + (np.diff(runs) - 1).view(np.uint64) * _RUN_MULTIPLIER
        )
        bounds = np.flatnonzero(_find_landmarks(symbols, is_start[runs]))
        symbols *= _POSITION_MULTIPLIERS[
            concat_ranges(np.zeros(len(bounds) - 1, np.int64), np.diff(bounds))
        ]
        symbols = mix64(np.add.reduceat(symbols, bounds[:-1]))
        offsets = offsets[runs[bounds]]
        is_start = is_start[runs[bounds]]

        lengths = np.diff(offsets)
        is_whole_text = is_start[:-1] & is_start[1:]
        selected = np.flatnonzero(is_whole_text | (lengths >= min_chars))
        text_ids = np.searchsorted(text_bounds, offsets[selected], "right") - 1
        selected = selected[~finished[text_ids]]
        text_ids = text_ids[~finished[text_ids]]
        yield Phrases(
            text_ids,
            offsets[selected] - text_bounds[text_ids],
            lengths[selected],
            symbols[selected],
        )
        finished[text_ids[is_whole_text[selected]]] = True
        if is_whole_text.all():
            return


def _find_landmarks(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a boolean mask of phrase starts. Adjacent symbols within a text must be distinct.

    Uses deterministic coin tossing: each round recolours a symbol with the index and value of the lowest bit that
    differs from its predecessor. Neighbours stay distinct while the number of colours shrinks exponentially.
    """
    colours = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[is_text_start[:-1]] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    is_phrase_start = is_text_start.copy()
    is_phrase_start[1:-2] |= (
        (colours[1:-1] < colours[:-2])
        & (colours[1:-1] < colours[2:])
        & ~is_text_start[2:-1]
    )
    return is_phrase_start


def compute_minhash_sketches(
    texts: Sequence[str], slots: int = NUM_SLOTS, min_chars: int = MIN_CHARS
) -> list[str]:
    """Return the hex-encoded MinHash fingerprint of each text."""
    min_hashes = np.full(len(texts) * slots, _EMPTY_SLOT_HASH)
    for level in parse_phrases(texts, min_chars):
        np.minimum.at(
            min_hashes,
            level.texts * slots + (level.names % slots).view(np.int64),
            level.names,
        )
    slot_values = np.where(
        min_hashes == _EMPTY_SLOT_HASH, 0, mix64(min_hashes) | 1
    ).astype(">u4")
    return [row.tobytes().hex() for row in slot_values.reshape(-1, slots)]


def _list_phrases(texts: Sequence[str], min_chars: int) -> list[list[tuple]]:
    phrases_by_text = [[] for _ in texts]
    for *span_arrays, hashes in parse_phrases(texts, min_chars):
        for text_id, *phrase in zip(
            *(array.tolist() for array in (*span_arrays, hashes.view(np.int64))),
            strict=True
        ):
            phrases_by_text[text_id].append(tuple(phrase))
    return phrases_by_text
