"""Tests for cached tokenization and round-robin scheduling against references, and for packing round trips."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import create_df, prose, with_conflicting_columns
from tests.support import collect_rows
from wearline.llm.packing import MixturePacker
from wearline.llm.round_robin import PARTS, RoundRobin
from wearline.llm.tokens import CachingEncoder, default_tokenizer

DOCS_SCHEMA = "doc_id long, source string, text string"
FRAGMENTS = [
    *" \n\t\r'.,!1aé😀\xa0\x1c\x85\x00_",
    "  ",
    "\n\n",
    "'s",
    "'re",
    "the",
    "Ing",
    "<|endoftext|>",
    "中",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_caching_encoder_matches_tokenizer(plain_ids):
    rng = random.Random(0)
    encoder = CachingEncoder(Path(default_tokenizer()).read_text())
    for batch_size in (1, 3000, 3000):
        texts = [
            "",
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
                for _ in range(batch_size - 1)
            ),
        ]
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == [plain_ids(text) for text in texts]


def simulate_round_robin(
    lengths: list[int], weights: list[int], window: int, chunk_size: int
) -> list[int]:
    """Simulate deficit round-robin and return the queue index of each token in the output stream."""
    remaining = list(lengths)
    deficits = [0] * len(lengths)
    stream = []
    while any(remaining):
        active_weights = np.where(remaining, weights, 0.0)
        for queue, quantum in enumerate(
            np.ceil(active_weights / active_weights.sum() * window * PARTS)
        ):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= chunk_size * PARTS:
                stream += [queue] * min(chunk_size, remaining[queue])
                remaining[queue] -= min(chunk_size, remaining[queue])
                deficits[queue] -= chunk_size * PARTS
    return stream


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.integers(1, 50)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
    st.sampled_from([1, 3, 16]),
)
def test_schedule_matches_simulated_round_robin(queues, window, chunk_size):
    lengths, weights = zip(*queues, strict=True)
    schedule = RoundRobin(lengths, weights, window, chunk_size)
    stream = simulate_round_robin(lengths, weights, window, chunk_size)
    for queue in np.flatnonzero(lengths):
        doc_starts = np.arange(0, lengths[queue], 23)
        doc_indices, offsets, stream_starts = schedule.cut(
            queue, doc_starts, np.diff(doc_starts, append=lengths[queue])
        )
        sizes = np.diff(doc_starts[doc_indices] + offsets, append=lengths[queue])
        positions = [
            position
            for start, size in zip(stream_starts, sizes, strict=True)
            for position in range(start, start + size)
        ]
        assert positions == [
            position
            for position, source_queue in enumerate(stream)
            if source_queue == queue
        ]


@pytest.mark.parametrize(
    "options", [{}, {"window": 64, "grain": 8, "max_queues": 2, "shares": {"s1": 1.0}}]
)
def test_every_token_is_packed_once_without_gaps(spark, plain_ids, options):
    rng = random.Random(1)
    packer = MixturePacker(**options)
    rows = [
        (doc_id, f"s{doc_id % 7 % 4}", prose(rng, rng.randrange(200)))
        for doc_id in range(40)
    ]
    rows += [
        (40, None, None),
        (41, "s0", ""),
        (None, "s1", "no id"),
        (42, "s2", prose(rng, 30_000)),
        rows[5],
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "ids", "queue", "draw", "offset"
    )
    pieces = packer.pieces(docs).orderBy("sequence_id", "offset").collect()

    token_ids_by_doc, position = defaultdict(list), 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, packer.window)
        assert (
            0 < piece.length <= packer.window - piece.offset
            and len(piece.ids) == 4 * piece.length
        )
        assert piece.start == len(token_ids_by_doc[piece.doc_id]) % piece.doc_tokens
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        position += piece.length
    assert token_ids_by_doc == {
        doc_id: [*plain_ids(text), 1] * (2 if doc_id == 5 else 1)
        for doc_id, _, text in rows
    }
    assert (
        packer.pieces(docs.repartition(5)).orderBy("sequence_id", "offset").collect()
        == pieces
    )


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark):
    rng = random.Random(2)
    target_shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    docs = create_df(
        spark,
        [(doc_id, "abc"[doc_id % 3], prose(rng, 100)) for doc_id in range(90)],
        DOCS_SCHEMA,
    )
    counts_by_window = defaultdict(Counter)
    for piece in MixturePacker(128, {"a": 0.6, "b": 0.3}).pieces(docs).collect():
        counts_by_window[piece.sequence_id][piece.source] += piece.length
    mixed_windows = [
        counts_by_window[i]
        for i in range(max(i for i in counts_by_window if counts_by_window[i]["a"]) - 1)
    ]
    assert len(mixed_windows) > 50
    for source, target_share in target_shares.items():
        deviations = np.array(
            [window[source] - 128 * target_share for window in mixed_windows]
        )
        assert np.abs(deviations).max() < 3 and np.abs(deviations.cumsum()).max() < 3


@pytest.mark.parametrize("words, last", [(10, 8), (11, 4)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, plain_ids, words, last
):
    packer, text = MixturePacker(8), " the" * words
    sequences = collect_rows(
        packer.sequences(packer.pieces(create_df(spark, [(3, "a", text)], DOCS_SCHEMA)))
    )
    padded_ids = [*plain_ids(text), 1, *[0] * 8]
    assert sequences == [
        (0, 8, [3], [0], padded_ids[:8]),
        (1, words - 7, [3], [0], padded_ids[8 : 8 + last]),
    ]


def test_handles_empty_input_and_rejects_invalid_shares(spark):
    assert (
        MixturePacker()
        .sequences(MixturePacker().pieces(create_df(spark, [], DOCS_SCHEMA)))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="shares"):
        MixturePacker(shares={"a": 0.7, "b": 0.7})
