"""Static byte-level PPM (prediction by partial matching) statistics, stored in sorted arrays per context order.

An n-gram is a byte and its preceding bytes, packed into one integer with the most recent byte least significant.
Shifting it gives its context, and masking it gives a lower-order n-gram, so the tree needs no pointers.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wearline.llm.batches import lengths_to_offsets, binary_search

_BLOCK_BYTES = 2 << 20
# Pads the start of each text. This byte never occurs in valid UTF-8.
_START_PADDING = b"\xff"


def iter_ngram_blocks(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte and the index of its source text, in blocks of bounded size."""
    data = np.frombuffer(
        b"".join(_START_PADDING * order + text for text in texts), np.uint8
    )
    offsets = lengths_to_offsets([order + len(text) for text in texts])
    for start in range(order, len(data), _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, len(data))
        ngrams = np.zeros(stop - start, np.uint64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : stop - lag]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        is_text_byte = data[start:stop] != _START_PADDING[0]
        yield ngrams[is_text_byte], text_indices[is_text_byte]


class _NgramLevel(NamedTuple):
    """The n-grams of one length, with their counts and contexts.

    Per context, `totals` is its occurrence count and `kinds` is the number of distinct bytes that follow it.
    `ruled_out` is the count of those bytes in the next lower-order context, where they are excluded after an escape.
    """

    mask: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    ruled_out: np.ndarray


class ContextTree:
    """A tree of contexts of up to `order` bytes, built from the counts of one or more distinct full-length n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_NgramLevel] = []
        for length in range(1, order + 2):
            mask = (1 << 8 * length) - 1
            level_ngrams, inverse_indices = np.unique(
                ngrams & mask, return_inverse=True
            )
            level_counts = np.bincount(inverse_indices, counts)
            contexts, starts, distinct_counts = np.unique(
                level_ngrams >> 8, return_index=True, return_counts=True
            )
            # The empty context backs off to the uniform distribution, in which every byte has a count of 1.
            backoff_counts = np.ones(len(level_ngrams))
            if self._levels:
                lower_level = self._levels[-1]
                backoff_counts = lower_level.counts[
                    np.searchsorted(lower_level.grams, level_ngrams & lower_level.mask)
                ]
            totals = np.add.reduceat(level_counts, starts)
            excluded_counts = np.add.reduceat(backoff_counts, starts)
            self._levels.append(
                _NgramLevel(
                    mask,
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    distinct_counts,
                    excluded_counts,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        probability = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        for level in reversed(self._levels):
            query_ngrams = ngrams[pending] & level.mask
            context_indices, context_found = binary_search(
                level.contexts, query_ngrams >> 8
            )
            ngram_indices, ngram_found = binary_search(level.grams, query_ngrams)
            escape_counts = level.kinds[context_indices]
            level_probability = np.where(
                ngram_found, level.counts[ngram_indices], escape_counts
            ) / (level.totals[context_indices] - excluded_counts + escape_counts)
            probability[pending] *= np.where(context_found, level_probability, 1.0)
            pending = pending[~ngram_found]
            excluded_counts = np.where(
                context_found, level.ruled_out[context_indices], 0.0
            )[~ngram_found]
        probability[pending] /= 256 - excluded_counts
        return -np.log2(probability)
