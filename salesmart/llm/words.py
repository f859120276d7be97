"""Vectorized word splitting and hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesmart.llm.arrays import lengths_to_offsets, run_offsets, mix64

# Per-row overhead, so that a chunk of empty texts is also bounded in size.
_ROW_BYTES = 64

# Strings up to this length use vectorized hashing, eight bytes at a time. Longer ones are hashed individually.
_SHORT_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    strings: pa.StringArray
    offsets: np.ndarray


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``max_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        chunk_offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes)
        for start, end in zip(chunk_offsets, chunk_offsets[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    data, byte_offsets = raw_bytes(word_lists.flatten())
    # Leading or trailing whitespace produces an empty string.
    empty_indices = np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return Words(
        string_array(data, np.delete(byte_offsets, empty_indices)),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of ``raw_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = raw_bytes(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    hashes = mix64(
        uint64_windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    for block_offset in range(8, _SHORT_BYTES, 8):
        active_rows = np.flatnonzero(lengths > block_offset)
        blocks = (
            uint64_windows[starts[active_rows] + block_offset]
            & _BYTE_MASKS[np.minimum(lengths[active_rows] - block_offset, 8)]
        )
        hashes[active_rows] = mix64(mix64(hashes[active_rows]) ^ blocks)
    for row in np.flatnonzero(lengths > _SHORT_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return hashes
