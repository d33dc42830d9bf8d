"""Closed-form deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1995).

In each round, every queue receives a quantum of credit and sends as many whole packets as its
credit covers. The remainder (its deficit) carries over. After any number of rounds, a queue has
therefore sent its cumulative credit rounded down to whole packets, so a task can resume the
schedule at any point with the same deficits as a sequential run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Credit units per token. Fixed-point arithmetic keeps results identical across tasks.
UNIT = 1 << 14


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A schedule for queues of ``totals`` tokens, with a new phase whenever a queue is exhausted.

    For each phase and queue, it stores the ``credits`` accumulated so far and the per-round ``quanta``.
    """

    totals: np.ndarray
    packet: int
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls, totals: np.ndarray, shares: np.ndarray, window: int, packet: int
    ) -> RoundRobinSchedule:
        """Build a schedule that splits ``window`` tokens per round among active queues by ``shares``.

        Queues with a zero share are scheduled only after all others are exhausted.
        """
        required = -(-totals // packet) * packet * UNIT
        credits = [np.zeros(len(totals), np.int64)]
        quanta = []
        while (is_active := credits[-1] < required).any():
            cum_weights = np.cumsum(
                is_active * (shares if shares[is_active].any() else totals)
            )
            boundaries = np.rint(cum_weights / cum_weights[-1] * window * UNIT).astype(
                np.int64
            )
            quantum = np.diff(boundaries, prepend=0)
            rounds = (
                -((credits[-1] - required)[quantum > 0] // quantum[quantum > 0])
            ).min()
            quanta.append(quantum)
            credits.append(credits[-1] + rounds * quantum)
        return cls(totals, packet, np.array(credits[:-1]), np.array(quanta))

    def locate(
        self, queues: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's merged-stream position and the tokens remaining in its queue's turn."""
        required = (positions // self.packet + 1) * self.packet * UNIT
        phases = (self.credits[:, queues] < required).sum(axis=0) - 1
        rounds = (required - self.credits[phases, queues] - 1) // self.quanta[
            phases, queues
        ]
        credits = self.credits[phases] + rounds[:, None] * self.quanta[phases]
        before = self._sent(credits)
        after = self._sent(credits + self.quanta[phases])
        is_served = np.arange(len(self.totals)) < queues[:, None]
        queue_idx = np.arange(len(queues)), queues
        stream_pos = (
            np.where(is_served, after, before).sum(axis=1)
            + positions
            - before[queue_idx]
        )
        return stream_pos, after[queue_idx] - positions

    def _sent(self, credits: np.ndarray) -> np.ndarray:
        return np.minimum(credits // (self.packet * UNIT) * self.packet, self.totals)
