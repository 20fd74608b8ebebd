"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, ICDE 2008).

Near-duplicates produce posting lists that are identical or contain almost every id. Identical lists are therefore
deduplicated and weighted, and the heap merges runs of consecutive ids instead of individual ids.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from wearline.llm.batches import (
    lengths_to_offsets,
    binary_search,
    concat_ranges,
    run_start_mask,
    mix64,
)

# Cost of a binary search probe relative to a merge step, from the paper. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Index over non-empty integer sets that maps each element to the sorted ids of the sets containing it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
        starts = np.flatnonzero(run_start_mask(elements[order]))
        list_hashes = np.add.reduceat(mix64(ids.astype(np.uint64) + 1), starts)
        _, unique_idx, self._list_of = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._elements = elements[order[starts]]
        self._lengths = np.diff(starts, append=len(ids))[unique_idx]

        # Store all posting lists in one sorted array, with a stride large enough that no run spans two lists.
        self._stride = len(sets) + 1
        ids = ids[concat_ranges(starts[unique_idx], self._lengths)]
        self._entries = (
            np.repeat(np.arange(len(unique_idx)) * self._stride, self._lengths) + ids
        )
        is_run_start = run_start_mask(self._entries - np.arange(len(ids)))
        self._run_starts = ids[is_run_start].tolist()
        self._run_ends = (ids[np.roll(is_run_start, -1)] + 1).tolist()
        self._first_run = lengths_to_offsets(is_run_start)[
            lengths_to_offsets(self._lengths)
        ].tolist()

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Return the ids of candidate sets that share at least their `min_overlap` (>= 1) elements with the query."""
        no_matches = np.empty(0, np.int64)
        if not is_candidate.any():
            return no_matches
        threshold = int(min_overlap[is_candidate].min())
        positions, is_indexed = binary_search(self._elements, query)
        if is_indexed.sum() < threshold:
            return no_matches
        list_ids, weights = np.unique(
            self._list_of[positions[is_indexed]], return_counts=True
        )
        longest_first = np.argsort(-self._lengths[list_ids])
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]

        max_long_weight = min(
            threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1),
            threshold - 1,
        )
        is_long = np.cumsum(weights) <= max_long_weight
        short_lists = dict(
            zip(list_ids[~is_long].tolist(), weights[~is_long].tolist(), strict=True)
        )
        runs = list(
            self._merge_skip(
                short_lists,
                threshold - int(weights[is_long].sum()),
                int(is_candidate.argmax()),
            )
        )
        if not runs:
            return no_matches
        starts, lengths, counts = np.array(runs).T
        ids = concat_ranges(starts, lengths)
        counts = np.repeat(counts, lengths)
        can_match = is_candidate[ids] & (
            counts + weights[is_long].sum() >= min_overlap[ids]
        )
        ids, counts = ids[can_match], counts[can_match]
        _, in_long_list = binary_search(
            self._entries, list_ids[is_long, None] * self._stride + ids
        )
        return ids[counts + weights[is_long] @ in_long_list >= min_overlap[ids]]

    def _merge_skip(
        self, weights: dict[int, int], threshold: int, cursor: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (first id, length, weight) for id runs from `cursor` on whose total list weight meets the threshold."""
        starts = self._run_starts
        ends = self._run_ends
        first_run = self._first_run
        pending = []
        active = sorted((cursor, list_id) for list_id in weights)
        weight = sum(weights.values())
        while True:
            # Advance lists that are behind the cursor, skipping ids that can no longer reach the threshold.
            while active and active[0][0] <= cursor:
                _, list_id = heappop(active)
                weight -= weights[list_id]
                run = bisect_right(
                    ends, cursor, first_run[list_id], first_run[list_id + 1]
                )
                if run < first_run[list_id + 1]:
                    heappush(pending, (starts[run], ends[run], list_id))
            while pending and (weight < threshold or pending[0][0] <= cursor):
                start, end, list_id = heappop(pending)
                cursor = max(cursor, start)
                weight += weights[list_id]
                heappush(active, (end, list_id))
            if weight < threshold:
                return
            if active[0][0] > cursor:
                stop = min(active[0][0], pending[0][0]) if pending else active[0][0]
                yield cursor, stop - cursor, weight
                cursor = stop
