"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004) over hashed segment-level features.

A segmentation is a set of non-overlapping candidate segments, each with a label. Its score is the sum of their feature
weights; tokens outside all segments contribute zero.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

NUM_FEATURES = 1 << 18
_LEARNING_RATE = 0.5
_GRADIENT_TOLERANCE = 1e-4


class Segments(NamedTuple):
    """Candidate segments as token ranges [`starts`, `stops`), each with a row of hashed feature indices."""

    starts: np.ndarray
    stops: np.ndarray
    features: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per candidate and one column per label."""
        return weights[self.features.T].sum(axis=0)


def find_best_segmentation(
    blocks: Iterable[Segments], weights: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the best-scoring segmentation as (start, stop, label) tuples, by dynamic programming over segment ends."""
    # Prune segments with non-positive scores, since leaving their tokens unlabelled scores at least as well.
    candidates = []
    for segments in blocks:
        scores = segments.scores(weights)
        columns = (
            segments.stops,
            segments.starts,
            scores.argmax(axis=1),
            scores.max(axis=1),
        )
        candidates += zip(
            *(column[columns[-1] > 0].tolist() for column in columns), strict=True
        )

    # One entry per new best score, ordered by stop: (stop, total score, backpointer, start, label).
    best_paths = [(0, 0.0, 0, 0, 0)]
    for stop, start, label, score in sorted(candidates):
        backpointer = bisect_right(best_paths, start, key=lambda path: path[0]) - 1
        if (total_score := best_paths[backpointer][1] + score) > best_paths[-1][1]:
            best_paths.append((stop, total_score, backpointer, start, label))
    segmentation, index = [], len(best_paths) - 1
    while index:
        stop, _, index, start, label = best_paths[index]
        segmentation.append((start, stop, label))
    return segmentation[::-1]


def compute_marginals(segments: Segments, weights: np.ndarray) -> np.ndarray:
    """Compute the marginal probability of each (candidate, label) pair with the forward-backward algorithm."""
    scores = segments.scores(weights)
    n_tokens = segments.stops.max()
    starts = np.concatenate([segments.starts, np.arange(n_tokens)])
    stops = np.concatenate([segments.stops, np.arange(n_tokens) + 1])
    edge_scores = np.concatenate(
        [np.logaddexp.reduce(scores, axis=1), np.zeros(n_tokens)]
    )
    forward = _log_path_sums(starts, stops, edge_scores)
    backward = _log_path_sums(n_tokens - stops, n_tokens - starts, edge_scores)[::-1]
    return np.exp(
        scores
        + (forward[segments.starts] + backward[segments.stops] - forward[-1])[:, None]
    )


def _log_path_sums(
    starts: np.ndarray, stops: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    log_sums = [0.0] + [-math.inf] * stops.max()
    for start, stop, score in sorted(
        zip(starts.tolist(), stops.tolist(), scores.tolist(), strict=True)
    ):
        current = log_sums[stop]
        incoming = log_sums[start] + score
        log_sums[stop] = max(current, incoming) + math.log1p(
            math.exp(-abs(current - incoming))
        )
    return np.array(log_sums)


def train(
    examples: Sequence[tuple[Segments, np.ndarray]], n_labels: int, epochs: int
) -> np.ndarray:
    """Maximise the conditional likelihood with AdaGrad. Each example pairs candidates with a binary label matrix."""
    weights = np.zeros((NUM_FEATURES, n_labels), np.float32)
    squared_grad_sums = np.full_like(weights, 0.1)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for segments, targets in (examples[i] for i in rng.permutation(len(examples))):
            errors = targets - compute_marginals(segments, weights)
            segment_ids, label_ids = np.nonzero(np.abs(errors) > _GRADIENT_TOLERANCE)
            weight_indices, inverse = np.unique(
                (
                    segments.features[segment_ids] * n_labels + label_ids[:, None]
                ).ravel(),
                return_inverse=True,
            )
            gradient = np.bincount(
                inverse,
                np.repeat(errors[segment_ids, label_ids], segments.features.shape[1]),
            )
            squared_grad_sums.flat[weight_indices] += gradient**2
            weights.flat[weight_indices] += (
                _LEARNING_RATE
                * gradient
                / np.sqrt(squared_grad_sums.flat[weight_indices])
            )
    return weights
