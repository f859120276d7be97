"""Sort, count and search rows of word ids stored in columnar form."""

from collections.abc import Iterable, Iterator

import numpy as np

from salesmart.llm.arrays import run_offsets

Columns = list[np.ndarray]

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def as_unsigned(column: np.ndarray) -> np.ndarray:
    """Reinterpret a column as unsigned integers of the same width."""
    return column.view(f"u{column.itemsize}")


def hash_rows(columns: Columns, num_buckets: int) -> np.ndarray:
    """Hash each row to a bucket from 0 to ``num_buckets - 1``."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += as_unsigned(column)
        hashes *= _GOLDEN_RATIO
    hashes >>= 32
    hashes *= num_buckets
    hashes >>= 32
    return hashes.astype(np.int32)


def argsort_rows(columns: Columns) -> np.ndarray:
    """Return the indices that stably sort the rows, comparing values as unsigned.

    This is a radix sort with very wide digits. Each pass sorts a digit with the row index packed into the low bits,
    because NumPy's sort is ten times faster than its argsort.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    row_bits = len(row_indices).bit_length()
    order = None
    for digits in _radix_digits(columns, 63 - row_bits):
        keys = digits if order is None else digits.take(order)
        keys <<= row_bits
        keys |= row_indices
        keys.sort()
        keys &= (1 << row_bits) - 1
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return order


def _radix_digits(columns: Columns, digit_bits: int) -> Iterator[np.ndarray]:
    """Split the used bits of all columns into digits of ``digit_bits`` bits, least significant first."""
    digits = np.zeros(len(columns[0]), np.uint64)
    filled_bits = 0
    for column in reversed(columns):
        remaining = as_unsigned(column)
        bit_width = int(remaining.max(initial=0)).bit_length()
        digits |= np.left_shift(remaining, filled_bits, dtype=np.uint64)
        while filled_bits + bit_width > digit_bits:
            digits &= (1 << digit_bits) - 1
            yield digits
            remaining = remaining >> (digit_bits - filled_bits)
            bit_width = bit_width - (digit_bits - filled_bits)
            digits = remaining.astype(np.uint64)
            filled_bits = 0
        filled_bits += bit_width
    yield digits


def take_rows(columns: Iterable[np.ndarray], indices: np.ndarray) -> Columns:
    """Select the rows at ``indices`` from each column."""
    return [column.take(indices) for column in columns]


def count_rows(columns: Columns, weights: np.ndarray | None = None) -> Columns:
    """Return the sorted distinct rows, with an extra column holding each row's count or the sum of its weights."""
    order = argsort_rows(columns)
    columns = take_rows(columns, order)
    offsets = run_offsets(*columns)
    counts = (
        np.diff(offsets)
        if weights is None
        else np.add.reduceat(weights.take(order), offsets[:-1])
    )
    return [*take_rows(columns, offsets[:-1]), counts]


def merge_counts(batches: Iterable[Columns], key_width: int) -> Columns:
    """Group and sort the rows of all batches by their first ``key_width`` columns, summing the next column.

    Any remaining columns must be functionally dependent on the key. Buffered batches are merged once they outgrow the
    accumulated result, so memory scales with the number of distinct keys.
    """
    buffer: list[Columns] = []
    for batch in batches:
        if buffer and sum(len(part[0]) for part in buffer[1:]) > 2 * len(buffer[0][0]):
            buffer = [_merge_parts(buffer, key_width)]
        buffer.append(batch)
    return _merge_parts(buffer, key_width)


def _merge_parts(parts: list[Columns], key_width: int) -> Columns:
    columns = list(map(np.concatenate, zip(*parts)))
    parts.clear()
    order = argsort_rows(columns[:key_width])
    starts = run_offsets(*take_rows(columns[:key_width], order))[:-1]
    sums = np.add.reduceat(columns[key_width].take(order), starts)
    first_indices = order[starts]
    return [
        sums if index == key_width else column.take(first_indices)
        for index, column in enumerate(columns)
    ]


class SortedRows:
    """A trie-like index over sorted, distinct rows that uses one binary search per column.

    Each level's keys combine the column value with the index of the first row that shares the preceding columns.
    """

    def __init__(self, columns: Columns, id_bits: int, parents: np.ndarray | int = 0):
        self._bits = id_bits
        self._levels = [parents << id_bits | columns[0]]
        for column in columns[1:]:
            offsets = run_offsets(self._levels[-1])
            self._levels.append(
                np.repeat(offsets[:-1], np.diff(offsets)) << id_bits | column
            )

    def find(self, columns: Columns, parents: np.ndarray | int = 0) -> np.ndarray:
        """Return the index of each given row, or -1 if it is not found."""
        if not len(self._levels[0]):
            return np.full(len(columns[0]), -1)
        indices = parents
        for level, column in zip(self._levels, columns):
            keys = indices << self._bits | column
            indices = np.searchsorted(level, keys)
            indices[level.take(indices, mode="clip") != keys] = -1
        return indices
