"""Approximate substring search using a pigeonhole filter for candidates and Myers' bit-vector algorithm to verify."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between the pattern and any substring of the text.

    Follows Myers (JACM 1999): each column of the distance matrix is encoded as two bit vectors holding its positive and
    negative vertical deltas.
    """
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks[char]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos))
        vert_neg = full_mask & horiz_pos & diag_zero
    return min_distance


class PigeonholeMatcher:
    """Finds patterns that occur in a text with at most `error_percent` edits per 100 pattern characters.

    A pattern that allows k edits is split into k + 1 segments, so at least one segment of any match occurs exactly.
    """

    def __init__(self, patterns: Sequence[str], error_percent: int) -> None:
        self._patterns, self._cuts = patterns, []
        refs_by_segment = defaultdict(list)
        for pattern_id, pattern in enumerate(patterns):
            n_segments = len(pattern) * error_percent // 100 + 1
            self._cuts.append(
                [
                    segment_idx * len(pattern) // n_segments
                    for segment_idx in range(n_segments + 1)
                ]
            )
            for segment_idx, (start, stop) in enumerate(pairwise(self._cuts[-1])):
                refs_by_segment[pattern[start:stop]].append((pattern_id, segment_idx))
        self._pieces = ahocorasick.Automaton()
        for segment, refs in refs_by_segment.items():
            self._pieces.add_word(segment, refs)
        self._pieces.make_automaton()

    def distances(self, text: str) -> dict[int, int]:
        """Return the minimum edit distance, keyed by pattern index, of each pattern matching within its edit limit."""
        matches, cache = {}, {}
        for end_idx, refs in self._pieces.iter(text) if self._patterns else ():
            for pattern_id, segment_idx in refs:
                if matches.get(pattern_id) == 0:
                    continue
                pattern = self._patterns[pattern_id]
                bounds = self._cuts[pattern_id]
                offset = end_idx + 1 - bounds[segment_idx + 1]
                for low, high in _iter_enclosing_ranges(segment_idx, len(bounds) - 1):
                    max_edits = high - low - 1
                    key = (pattern_id, low, high)
                    if cache.get(key, (None,))[0] != offset:
                        window = text[
                            max(offset + bounds[low] - max_edits, 0) : offset
                            + bounds[high]
                            + max_edits
                        ]
                        cache[key] = offset, substring_distance(
                            pattern[bounds[low] : bounds[high]], window
                        )
                    if (distance := cache[key][1]) > max_edits:
                        break
                else:
                    matches[pattern_id] = min(
                        distance, matches.get(pattern_id, distance)
                    )
        return matches


def _iter_enclosing_ranges(
    segment_idx: int, n_segments: int
) -> Iterator[tuple[int, int]]:
    """Iterate over the bisection ranges that contain a segment, from the smallest to the whole pattern.

    If j segments match with fewer than j edits, the same property holds for one of their halves (Navarro and
    Baeza-Yates, 1999). Bottom-up verification therefore misses no match and rejects false positives after a few
    characters.
    """
    ranges = [(0, n_segments)]
    low = 0
    high = n_segments
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if segment_idx < middle else (middle, high)
        if high - low > 1:
            ranges.append((low, high))
    return reversed(ranges)
