"""Deficit round-robin (Shreedhar and Varghese, SIGCOMM 1995) over token queues, in closed form for any round.

In each round, every non-empty queue receives a quantum of credit, sends as many whole blocks of `grain` tokens as its
credit covers, and carries over the remainder as its deficit. The quanta sum to one window and change only when a queue
is exhausted. Credit is therefore a piecewise linear function of the round, so each task can compute the deficits at its
own stream offset without waiting for earlier tasks.
"""

from collections.abc import Sequence

import numpy as np

from wearline.llm.batches import concat_ranges, run_start_mask

# Fixed-point credit units per token. Keeps the arithmetic exact and supports up to 1.4e14 tokens per queue.
PARTS = 1 << 16


class RoundRobin:
    """Maps tokens from queues with the given lengths and positive weights to offsets in one interleaved stream."""

    def __init__(
        self, lengths: Sequence[int], weights: Sequence[float], window: int, grain: int
    ) -> None:
        self._lengths = np.array(lengths, np.int64)
        self._grain = grain
        required_credit = -(-self._lengths // grain) * grain * PARTS
        phases = []
        first_round = 0
        credit = np.zeros_like(required_credit)
        while (is_active := credit < required_credit).any():
            active_weights = np.where(is_active, weights, 0.0)
            quanta = np.ceil(
                active_weights / active_weights.sum() * window * PARTS
            ).astype(np.int64)
            phases.append((first_round, credit, quanta))
            n_rounds = (
                -((credit - required_credit)[is_active] // quanta[is_active])
            ).min()
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        self._rounds, self._credit, self._quanta = (
            np.array([phase[i] for phase in phases]) for i in range(3)
        )

    def cut(
        self, queue: int, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split non-empty token ranges of a queue at round boundaries.

        Returns the range index, the offset within that range and the stream offset of each chunk, in order.
        """
        min_round_tokens = (
            max(self._quanta[0, queue] // PARTS // self._grain, 1) * self._grain
        )
        n_probes = (lengths - 1) // min_round_tokens + 2
        range_ids = np.repeat(np.arange(len(starts)), n_probes)
        probe_offsets = np.minimum(
            concat_ranges(np.zeros_like(n_probes), n_probes) * min_round_tokens,
            lengths[range_ids] - 1,
        )
        rounds = self._round_of(queue, starts[range_ids] + probe_offsets)
        is_new_chunk = run_start_mask(rounds) | run_start_mask(range_ids)
        range_ids = range_ids[is_new_chunk]
        rounds = rounds[is_new_chunk]

        chunk_starts = np.maximum(self._sent(queue, rounds - 1), starts[range_ids])
        stream_offsets = chunk_starts.copy()
        for other_queue in range(len(self._lengths)):
            if other_queue != queue:
                stream_offsets += self._sent(
                    other_queue, rounds if other_queue < queue else rounds - 1
                )
        return range_ids, chunk_starts - starts[range_ids], stream_offsets

    def _sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens the queue has sent after each of the given rounds."""
        phase = np.searchsorted(self._rounds, rounds, "right") - 1
        credit = (
            self._credit[phase, queue]
            + (rounds - self._rounds[phase]) * self._quanta[phase, queue]
        )
        return np.minimum(
            credit // (PARTS * self._grain) * self._grain, self._lengths[queue]
        )

    def _round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the 1-based round in which the queue sends the token at each offset."""
        required_credit = (token_offsets // self._grain + 1) * self._grain * PARTS
        phase = np.searchsorted(self._credit[:, queue], required_credit) - 1
        return (
            self._rounds[phase]
            - (self._credit[phase, queue] - required_credit)
            // self._quanta[phase, queue]
        )
