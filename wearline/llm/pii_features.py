"""Generate candidate PII segments from text and extract their segment-level features."""

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np

from wearline.llm.batches import lengths_to_offsets, mix64
from wearline.llm.semi_markov import NUM_FEATURES, Segments

MAX_TOKENS = 16
# Every entity contains the last character of an anchor match: a digit, an at sign, or the initial after a title or cue.
ANCHOR = re.compile(
    r"[0-9@]|\[at|\(at(?=\))|(?:Mrs?|Ms|Mx|Dr|Prof)\.? [A-Z]|name is [A-Z]"
)
_TOKEN = re.compile(r"[^\W_]+|\S")
_CONTEXT_TOKENS = 3
_STARTS_PER_BLOCK = 2048
_SPELLED_SYMBOLS = ("at", "dot")
_HASH_MULTIPLIERS = mix64(np.arange(1, MAX_TOKENS + 1, dtype=np.uint64)).view(np.int64)
# Luhn lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_TOKEN_FEATURES_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in "word kind shape spaced is_sign is_word digits is_octet luhn luhn_shifted".split()
    ]
)


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in the text as integers."""
    return [int(char) for char in text if "0" <= char <= "9"]


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(digits[::-2]) + sum(_LUHN_DOUBLED[digit] for digit in digits[-2::-2])


class Lattice:
    """A lattice of candidate segments over the tokens near a text's anchors.

    Other tokens cannot be part of a candidate, so dropping them does not affect the result.
    """

    def __init__(self, text: str) -> None:
        anchors = [match.end() - 1 for match in ANCHOR.finditer(text)]
        token_spans = (
            match.span() for match in _TOKEN.finditer(text if anchors else "")
        )
        extents = np.fromiter(token_spans, (np.int64, 2))
        is_anchor = np.zeros(len(extents), bool)
        is_anchor[np.searchsorted(extents[:, 0], anchors, "right") - 1] = True
        near_anchor = _any_in_window(
            is_anchor, MAX_TOKENS + _CONTEXT_TOKENS, MAX_TOKENS + _CONTEXT_TOKENS
        )
        self.extents = extents[near_anchor].tolist()
        self._is_anchor = is_anchor[near_anchor]
        self._text = text

    def blocks(self) -> Iterator[Segments]:
        """Yield candidates in blocks of bounded size. A candidate has up to `MAX_TOKENS` tokens, including an anchor."""
        if not self.extents:
            return
        text = self._text
        padding = _extract_token_features("", True)
        token_features = [
            _extract_token_features(
                text[start:end], not start or text[start - 1].isspace()
            )
            for start, end in self.extents
        ]
        # Negative indices wrap around, so the trailing padding also serves as left context for the first tokens.
        token_features = np.array(
            token_features + [padding] * (MAX_TOKENS + _CONTEXT_TOKENS),
            _TOKEN_FEATURES_DTYPE,
        )
        is_anchor = np.append(self._is_anchor, np.zeros(MAX_TOKENS, bool))
        all_starts = np.flatnonzero(_any_in_window(self._is_anchor, 0, MAX_TOKENS - 1))
        for offset in range(0, len(all_starts), _STARTS_PER_BLOCK):
            windows = all_starts[offset : offset + _STARTS_PER_BLOCK, None] + np.arange(
                MAX_TOKENS
            )
            is_candidate = (is_anchor[windows].cumsum(axis=1) > 0) & (
                token_features["is_sign"][windows] == 0
            )
            if is_candidate.any():
                yield _build_segments(token_features, windows, is_candidate)


def _any_in_window(mask: np.ndarray, before: int, after: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(mask)
    indices = np.arange(len(mask))
    return prefix_sums.take(indices + after + 1, mode="clip") > prefix_sums.take(
        indices - before, mode="clip"
    )


def _extract_token_features(token: str, space_before: bool) -> tuple[int, ...]:
    digits = [] if token.isalpha() else extract_digits(token)
    if not token.isalnum() or token in _SPELLED_SYMBOLS:
        kind = shape = token
    elif len(digits) == len(token):
        kind, shape = "number", f"number{min(len(digits), 20)}"
    elif digits and token.isupper():
        kind, shape = (
            "code",
            f"code{token[:2].isalpha()}{token[2:4].isdigit()}{min(len(token) // 5, 6)}",
        )
    else:
        kind = shape = "Word" if token[0].isupper() else "word"
    is_octet = kind == "number" and len(digits) <= 3 and int(token) <= 255
    hashes = (crc32(value.encode()) for value in (token.lower(), kind, shape))
    is_word = kind in ("word", "Word")
    luhn_sums = (luhn_sum(digits), luhn_sum([*digits, 0]))
    return (
        *hashes,
        space_before,
        not token.isalnum(),
        is_word,
        0 if is_word else len(digits),
        is_octet,
        *luhn_sums,
    )


def _build_segments(
    token_features: np.ndarray, windows: np.ndarray, is_candidate: np.ndarray
) -> Segments:
    """Build a segment with hashed features for each token window prefix selected by `is_candidate`."""
    starts = windows[np.nonzero(is_candidate)[0], 0]
    last_indices = windows[is_candidate]
    word, kind, shape, space_before = (
        token_features[name] for name in ("word", "kind", "shape", "spaced")
    )

    def sum_per_segment(values: np.ndarray) -> np.ndarray:
        return values.cumsum(axis=1)[is_candidate]

    inner_spaces = space_before[windows] * (np.arange(MAX_TOKENS) > 0)
    kind_hashes, shape_hashes = (
        sum_per_segment((values[windows] + inner_spaces) * _HASH_MULTIPLIERS)
        for values in (kind, shape)
    )
    n_words, n_digits, n_octets = (
        sum_per_segment(token_features[name][windows])
        for name in ("is_word", "digits", "is_octet")
    )
    is_odd_prefix = token_features["digits"][windows].cumsum(axis=1) % 2 == 1
    luhn = token_features["luhn"][windows]
    luhn_shifted = token_features["luhn_shifted"][windows]
    luhn_odd = sum_per_segment(np.where(is_odd_prefix, luhn, luhn_shifted))
    luhn_even = sum_per_segment(np.where(is_odd_prefix, luhn_shifted, luhn))
    has_card_format = (n_digits >= 14) & (n_digits <= 19) & (n_words == 0)
    passes_luhn = has_card_format & (
        np.where(n_digits % 2, luhn_odd, luhn_even) % 10 == 0
    )
    kind_with_spacing = kind + space_before
    n_tokens = last_indices - starts + 1
    templates = [
        (0 * n_tokens,),
        (kind_hashes,),
        (shape_hashes,),
        (kind_hashes, n_octets),
        (kind_hashes, passes_luhn),
        (passes_luhn,),
        (n_digits.clip(0, 30), n_words > 0),
        (n_octets, n_tokens),
        (n_words, sum_per_segment(inner_spaces)),
        (
            shape[starts],
            space_before[starts],
            kind[starts - 1] * (1 - space_before[starts]),
        ),
        (shape[last_indices], space_before[last_indices + 1]),
        (space_before[starts], kind_with_spacing[starts - 1], kind[starts - 2]),
        (kind_with_spacing[last_indices + 1], kind_with_spacing[last_indices + 2]),
        (word[last_indices],),
        (word[starts - 1],),
        (word[starts - 2], kind[starts - 1]),
        (word[starts - 2], word[starts - 1], kind_hashes),
    ]
    feature_hashes = [
        template_id + _HASH_MULTIPLIERS[: len(parts)] @ np.array(parts, np.int64)
        for template_id, parts in enumerate(templates)
    ]
    return Segments(
        starts,
        last_indices + 1,
        (mix64(np.array(feature_hashes).view(np.uint64)) % NUM_FEATURES)
        .astype(np.int32)
        .T,
    )
