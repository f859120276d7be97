"""SentencePiece model wrapper that runs normalization and segmentation separately to track source offsets."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from salesmart.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from salesmart.llm.tokens.normalizer import SPACE, SPACE_MARK, CharacterMap, Normalizer
from salesmart.llm.tokens.vocabularies import WordCache
from salesmart.llm.words import raw_bytes, string_array

# Field numbers in the model's protocol buffer.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_WHITESPACE_AS_SUFFIX = 24
_USER_DEFINED_SYMBOLS = 31
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# Appending this normalizer spec to a model clears the character map and disables both whitespace rules.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


class PieceModel:
    """Encoder that produces the same ids as ``sentencepiece``, plus the source byte span of each piece."""

    def __init__(self, serialized: bytes):
        self.library = SentencePieceProcessor(model_proto=serialized)
        self._normalizer = _parse_normalizer(serialized)
        self._segmenter = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZATION
        )
        self._cache = WordCache(self._segment, max_bytes=32 << 20)

        ids = list(range(self.library.vocab_size()))
        pieces = [
            piece.encode().replace(SPACE_MARK, b" ")
            for piece in self.library.id_to_piece(ids)
        ]
        self._widths = np.where(
            self.library.is_byte(ids), 1, [len(piece) for piece in pieces]
        )
        self._pieces_span_words = any(re.search(rb"[^ ] ", piece) for piece in pieces)

    def encode(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token ids, their start and end UTF-8 byte offsets, and per-text offsets into the ids."""
        source, source_offsets = raw_bytes(texts)
        normalized, offset_map = zip(
            *map(self._normalizer.normalize, np.split(source, source_offsets[1:-1]))
        )
        text_offsets = lengths_to_offsets(np.array([len(text) for text in normalized]))
        normalized_bytes = np.concatenate(normalized)
        split_points = self._cuts(normalized_bytes, text_offsets)
        ids, offsets = self._cache.encode(
            string_array(normalized_bytes, split_points),
            np.searchsorted(split_points, text_offsets),
        )

        is_unknown = ids < 0
        widths = np.where(is_unknown, -ids, self._widths.take(ids, mode="clip"))
        # Each text's offset map has one entry per normalized byte, plus one for the end.
        ends = np.cumsum(widths) + offsets_to_parent_indices(offsets)
        offset_map = np.concatenate(offset_map, dtype=np.int32)
        return (
            np.where(is_unknown, self.library.unk_id(), ids),
            offset_map[ends - widths],
            offset_map[ends],
            offsets,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Split ``ids`` at ``offsets`` and decode each sequence to text."""
        return [
            self.library.decode(text_ids) if len(text_ids) else ""
            for text_ids in np.split(ids, offsets[1:-1])
        ]

    def _cuts(self, text: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that no piece can cross: text boundaries and, for most models, word ends."""
        is_boundary = np.zeros(len(text) + 1, bool)
        if not self._pieces_span_words:
            is_boundary[1:-1] = (text[1:] == SPACE) & (text[:-1] != SPACE)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, words: list[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Unknown pieces vary in width, so they are encoded as their negated width."""
        unk_id = self._segmenter.unk_id()
        for word, ids in zip(words, self._segmenter.encode(words, num_threads=1)):
            if unk_id in ids:
                surfaces = self._segmenter.encode(word, out_type=str)
                widths = (
                    len(surface.encode().replace(SPACE_MARK, b" "))
                    for surface in surfaces
                )
                ids = [
                    -width if piece_id == unk_id else piece_id
                    for piece_id, width in zip(ids, widths)
                ]
            yield ids


def _parse_normalizer(serialized: bytes) -> Normalizer:
    fields = list(_parse_fields(serialized))
    trainer_spec, normalizer_spec = (
        dict(
            _parse_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
    )
    precompiled_charsmap = normalizer_spec.get(_CHARACTER_MAP)
    if trainer_spec.get(_WHITESPACE_AS_SUFFIX) or not normalizer_spec.get(
        _ESCAPE_WHITESPACES, True
    ):
        raise ValueError(
            "Only models that mark a space at the start of a piece are supported"
        )
    if precompiled_charsmap and _USER_DEFINED_SYMBOLS in trainer_spec:
        raise ValueError(
            "Models that exempt user-defined symbols from their character map are not supported"
        )
    return Normalizer(
        CharacterMap(precompiled_charsmap) if precompiled_charsmap else None,
        bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
        bool(normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, True)),
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    if message[position] < 0x80:
        return message[position], position + 1
    high_bits, end = _read_varint(message, position + 1)
    return high_bits << 7 | message[position] & 0x7F, end
