"""Shingle sets and their b-bit MinHash signatures (Li and Koenig, 2010).

A signature stores one 8-bit symbol per MinHash value. The Hamming distance between two signatures is the number of
symbols that differ. Symbols are packed into chunks of six, each stored as a long.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesmart.llm.arrays import to_list_array, lengths_to_offsets, run_offsets, mix64
from salesmart.llm.words import chunks, hash_strings, split_words

SYMBOL_BITS = 8
CHUNK_SYMBOLS = 6
MAX_CHUNKS = 256

SKETCH_SCHEMA = "doc_id long, text_key long, n_shingles long, set_digest binary, signature array<long>"

_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Scheme:
    """A MinHash scheme, defined by its shingle size, similarity threshold and signature length."""

    shingle_words: int
    percent: int
    chunks: int

    @classmethod
    def for_threshold(
        cls, shingle_words: int, percent: int, miss_probability: float
    ) -> "Scheme":
        """Choose the shortest signature whose false negative rate at the threshold is at most ``miss_probability``."""
        mismatch_probability = (1 - percent / 100) * (1 - 2.0**-SYMBOL_BITS)
        for scheme in (
            cls(shingle_words, percent, n_chunks)
            for n_chunks in range(1, MAX_CHUNKS + 1)
        ):
            if (
                _binomial_tail(scheme.symbols, mismatch_probability, scheme.radius)
                <= miss_probability
            ):
                return scheme
        raise ValueError(
            f"A similarity of {percent}% is too low for a miss probability of {miss_probability}"
        )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * CHUNK_SYMBOLS

    @property
    def radius(self) -> int:
        """The maximum Hamming distance that guarantees a chunk with at most one differing symbol."""
        return 2 * self.chunks - 1

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words(pc.ascii_lower(texts))
        shingle_size = self.shingle_words
        word_counts = np.diff(words.offsets)
        # Pad short, non-empty texts to one full shingle.
        padding = np.where(
            word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0
        )
        word_hashes = np.insert(
            hash_strings(words.strings), np.repeat(words.offsets[1:], padding), 0
        )
        shingles = word_hashes
        for shift in range(1, shingle_size):
            shingles = mix64(shingles[:-1]) + word_hashes[shift:]
        offsets = lengths_to_offsets(word_counts + padding).tolist()
        sorted_shingles = (
            np.sort(shingles[start : max(start, end - shingle_size + 1)])
            for start, end in zip(offsets, offsets[1:])
        )
        return [values[run_offsets(values)[:-1]] for values in sorted_shingles]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of MinHash symbols per set. Rows for empty sets are undefined."""
        hashes = (
            mix64(np.concatenate([*shingle_sets, np.zeros(1, np.uint64)]))
            >> np.uint64(32)
        ).astype(np.uint32)
        offsets = lengths_to_offsets(
            np.array([len(shingles) for shingles in shingle_sets])
        )
        multipliers = mix64(np.arange(1, self.symbols + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(hashes)
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), offsets)
            for multiplier in multipliers
        ]
        return mix64(np.stack(min_hashes, axis=1)[:-1]).astype(np.uint8)

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of ``doc_id``, ``text_key`` and ``text`` to batches matching ``SKETCH_SCHEMA``."""
        for batch in chunks(batches, _CHUNK_BYTES):
            shingle_sets = self.shingle_sets(batch["text"])
            packed_chunks = np.zeros((len(shingle_sets) * self.chunks, 8), np.uint8)
            packed_chunks[:, :CHUNK_SYMBOLS] = self.signatures(shingle_sets).reshape(
                -1, CHUNK_SYMBOLS
            )
            sketches = {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": to_list_array(
                    packed_chunks.view("<i8").ravel(),
                    np.arange(len(shingle_sets) + 1) * self.chunks,
                ),
            }
            yield pa.record_batch(sketches)


def _binomial_tail(trials: int, probability: float, threshold: int) -> float:
    if probability <= 0:
        return 0.0
    successes = np.arange(trials + 1)
    log_coefficients = np.concatenate(
        [[0.0], np.cumsum(np.log((trials - successes[:-1]) / successes[1:]))]
    )
    pmf = np.exp(
        log_coefficients
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )
    return float(pmf[threshold + 1 :].sum())
