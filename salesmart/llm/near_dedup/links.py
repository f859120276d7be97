"""Link near duplicates within a candidate block: filter by signature distance, then verify on full shingle sets."""

import numpy as np
import pandas as pd
import pyarrow as pa

from salesmart.llm.arrays import lengths_to_offsets, concat_ranges
from salesmart.llm.near_dedup.signatures import Scheme

LINK_SCHEMA = "component long, linked_to long"


def link_candidate_block(block: pa.Table, scheme: Scheme) -> pa.Table:
    """Map each component in a block of ``text`` and ``component`` rows to the smallest component connected to it.

    Unchanged components are omitted. Already connected documents are skipped, so each duplicate costs one comparison.
    """
    initial_labels = block["component"].to_numpy()
    shingle_sets = scheme.shingle_sets(block["text"].combine_chunks())
    signatures = scheme.signatures(shingle_sets)
    overlaps = _SetOverlapCounter(shingle_sets)
    labels = initial_labels.copy()
    for row in range(len(shingle_sets) - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        distances = (signatures[candidates] != signatures[row]).sum(
            axis=1, dtype=np.uint16
        )
        candidates = candidates[distances <= scheme.radius]
        if len(candidates):
            intersection_sizes, union_sizes = overlaps.of(row, candidates)
            linked_labels = np.append(
                labels[
                    candidates[100 * intersection_sizes >= scheme.percent * union_sizes]
                ],
                labels[row],
            )
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    links = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table({"component": links[0], "linked_to": links[1]})


class _SetOverlapCounter:
    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._offsets = lengths_to_offsets(self._sizes)
        self._codes, distinct_shingles = pd.factorize(np.concatenate(shingle_sets))
        self._is_member = np.zeros(len(distinct_shingles), bool)

    def of(self, row: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``row`` with each candidate. The sets must be non-empty."""
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._is_member[row_codes] = True
        is_shared = self._is_member[
            self._codes[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._is_member[row_codes] = False
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, len(row_codes) + sizes - intersection_sizes
