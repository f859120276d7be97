"""Batch text encoders backed by the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.tokens.vocabularies import WordCache
from salesmart.llm.words import split_words

_PROBE_TEXT = " Two  words,\tthen\r\n3 more: it's déjà vu \n"


class TextEncoder:
    """Encodes whole texts. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        token_ids = self._encode_each(texts.to_pylist())
        return np.fromiter(
            chain.from_iterable(token_ids), np.int32
        ), lengths_to_offsets(np.array([len(ids) for ids in token_ids]))

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class WordEncoder(TextEncoder):
    """Caches encodings per distinct word. The tokenizer must discard whitespace and not pre-split runs of letters."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = WordCache(self._encode_words, max_bytes=160 << 20)
        if [
            list(chain.from_iterable(self._encode_words(_PROBE_TEXT.split())))
        ] != self._encode_each([_PROBE_TEXT]):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        return self._cache.encode(words.strings, words.offsets)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Call the normalizer, pre-tokenizer and model directly to skip the offsets and masks of a full encoding."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        joined = " ".join(words)
        normalized = joined if normalizer is None else normalizer.normalize_str(joined)
        has_added_token = any(
            token in joined or token in normalized for token in self._added
        )
        if (
            pre_tokenizer is None
            or has_added_token
            or normalized.count(" ") != len(words) - 1
        ):
            return self._encode_each(words)

        pre_tokenize = pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(word)]
                if word.isascii() and word.isalpha() and word.islower()
                else [
                    token.id
                    for part, _ in pre_tokenize(word)
                    for token in tokenize(part)
                ]
            )
            for word in normalized.split(" ")
        ]
