"""Tokenization into hashed terms: each token's full word and its prefix stems."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.arrays import mix64
from salesmart.llm.words import hash_strings, raw_bytes, split_words, string_array

# Prefix stems let inflections missing from the labelled data be scored like related forms.
STEM_LETTERS = (4, 6)

_SEPARATORS = (string.whitespace + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Non-ASCII quotation marks, dashes and other punctuation to strip from both ends of a word.
_STRIP_CHARS = "«»‘’‚“”„…–—¡¿\N{NO-BREAK SPACE}"


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts. Each code indexes a column of word and stem hashes in ``terms``."""

    terms: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.StringArray) -> Tokens:
    """Split texts on whitespace and punctuation into case-insensitive tokens."""
    data, offsets = raw_bytes(texts)
    raw_words = split_words(
        string_array(
            np.frombuffer(data.tobytes().translate(_TO_SPACES), np.uint8), offsets
        )
    )
    encoded = raw_words.strings.dictionary_encode()
    words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _STRIP_CHARS)
    stems = [
        mix64(hash_strings(pc.utf8_slice_codeunits(words, 0, size)) + np.uint64(size))
        for size in STEM_LETTERS
    ]
    return Tokens(
        np.stack([hash_strings(words), *stems]).view(np.int64),
        encoded.indices.to_numpy(),
        raw_words.offsets,
    )


def token_spans(text: bytes) -> list[tuple[int, int]]:
    """Return the start and end byte offsets of each token in ``text``."""
    return [
        token.span() for token in re.finditer(rb"[^ ]+", text.translate(_TO_SPACES))
    ]
