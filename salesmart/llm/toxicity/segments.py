"""Maximal scoring segments of a sequence (Ruzzo and Tompa, 1999) and their significance (Karlin and Altschul, 1990)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open token range ``[start, end)`` and its total score."""

    start: int
    end: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in linear time using the Ruzzo-Tompa algorithm."""
    positive_indices = np.flatnonzero(scores > 0)
    if not len(positive_indices):
        return []
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])

    # Each candidate holds its start, end, the prefix sums at both, and the index of the last candidate that starts lower.
    candidates: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, prev_index = start + 1, len(candidates) - 1
        while prev_index >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = candidates[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_index:]
            prev_index = back_pointer
        candidates.append((start, end, low, high, prev_index))
    return [Segment(start, end, high - low) for start, end, low, high, _ in candidates]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model: a clean text of n tokens averages ``rate * n * exp(-decay * s)`` segments scoring at least s.

    The maximum score therefore follows a Gumbel distribution whose location grows with log(n).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, num_tokens: int, num_segments: int, total_excess: float, floor: float
    ) -> "ExtremeValueLaw":
        """Estimate rate and decay from the clean-text segments scoring at least ``floor`` and their total excess over it.

        One pseudo-segment with excess 1 encodes the theoretical prior for log-odds. The decay is capped at its
        theoretical bound of 1.
        """
        decay = min((num_segments + 1) / (total_excess + 1), 1.0)
        return cls(
            (num_segments + 1) * math.exp(decay * floor) / (num_tokens + 1), decay
        )

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the negative log of the expected number of segments reaching ``score`` in a clean text of this length."""
        return self.decay * score - math.log(self.rate * num_tokens)

    def p_value(self, score: float, num_tokens: int) -> float:
        """Return the probability that a clean text of this length has a segment reaching ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, num_tokens)))
