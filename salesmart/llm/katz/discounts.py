"""Good-Turing discounting for Katz backoff: small counts are discounted, and larger counts are treated as reliable."""

from collections.abc import Mapping, Sequence

import numpy as np


def good_turing_ratios(
    count_of_counts: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Return the discount ratios for counts 0 to ``max_discounted``, followed by the ratio for all larger counts.

    ``count_of_counts[r]`` is the number of n-grams with count ``r``. If these frequencies are too irregular to give a
    ratio between 0 and 1, the count is not discounted.
    """
    ratios = [1.0] * (max_discounted + 2)
    singletons = count_of_counts.get(1, 0)
    cutoff_mass = (max_discounted + 1) * count_of_counts.get(max_discounted + 1, 0)
    if singletons <= cutoff_mass:
        return ratios
    for count in range(1, max_discounted + 1):
        if count_of_counts.get(count):
            turing_ratio = (
                (count + 1)
                * count_of_counts.get(count + 1, 0)
                / (count * count_of_counts[count])
            )
            ratio = (turing_ratio - cutoff_mass / singletons) / (
                1 - cutoff_mass / singletons
            )
            ratios[count] = ratio if 0 < ratio < 1 else 1.0
    return ratios


def discount_counts(counts: np.ndarray, ratios: Sequence[float]) -> np.ndarray:
    """Multiply each count by its discount ratio."""
    return counts * np.take(ratios, counts, mode="clip")


def compute_denominators(
    totals: np.ndarray, discounted_totals: np.ndarray
) -> np.ndarray:
    """Return each history's denominator. If nothing was discounted, add one to reserve mass for unseen words."""
    return totals + (discounted_totals >= totals)
