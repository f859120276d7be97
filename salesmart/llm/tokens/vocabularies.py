"""Load tokenizer files and cache per-word encodings."""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.words import raw_bytes
from salesmart.sources import files
from salesmart.sources.task_files import open_file

# Tokenizer files are broadcast, so their size is limited.
MAX_TOKENIZER_BYTES = 128 << 20

_WORDS_PER_CALL = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return files.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. Executors receive the contents by broadcast and do not need access to ``path``."""
    with open_file(path) as file:
        if file.size() > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} has more than {MAX_TOKENIZER_BYTES} bytes")
        return file.read()


class WordCache:
    """Cache of token ids per distinct word, limited to about ``max_bytes`` of memory.

    When full, it evicts the most recently added words (LIFO), since frequent words tend to appear early.
    """

    _ENTRY_BYTES = 128

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int,
    ):
        self._encode_words = encode_words
        self._free_bytes = max_bytes
        self._ids_of: dict[str, bytes] = {}

    def encode(
        self, words: pa.StringArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text ``offsets`` converted from word to token positions."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(list(map(self._ids_of.get, distinct_words)), pa.binary())
        is_miss = packed_ids.is_null()
        packed_ids = pc.replace_with_mask(
            packed_ids,
            is_miss,
            self._learn(distinct_words[np.asarray(is_miss)].tolist()),
        )
        data, byte_offsets = raw_bytes(packed_ids.take(dict_encoded.indices))
        return data.view(np.int32), byte_offsets[offsets].astype(np.int64) // 4

    def _learn(self, words: list[str]) -> pa.BinaryArray:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        packed_ids = [
            array("i", ids).tobytes()
            for batch in batches
            for ids in self._encode_words(batch)
        ]
        self._ids_of.update(zip(words, packed_ids))
        self._free_bytes -= (
            self._ENTRY_BYTES * len(words)
            + sum(map(len, words))
            + sum(map(len, packed_ids))
        )
        while self._free_bytes < 0:
            self._free_bytes += self._ENTRY_BYTES + sum(
                map(len, self._ids_of.popitem())
            )
        return pa.array(packed_ids, pa.binary())
