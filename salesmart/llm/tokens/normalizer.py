"""SentencePiece text normalization that tracks the source offset of each normalized byte."""

from dataclasses import dataclass

import numpy as np

from salesmart.llm.arrays import concat_ranges

SPACE = ord(" ")
SPACE_MARK = "\u2581".encode()


class CharacterMap:
    """A model's precompiled character map: a double-array trie over UTF-8, followed by null-terminated replacements."""

    def __init__(self, precompiled_charsmap: bytes):
        trie_bytes = int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._has_leaf = (units & 0x100) > 0
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(
            precompiled_charsmap, np.uint8, offset=4 + trie_bytes
        )
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replace the longest matching prefix at each position, left to right.

        Returns the output bytes, their source offsets, and the source offsets of deleted sequences.
        """
        starts = np.flatnonzero(_is_character_start(source))
        lengths = np.diff(starts, append=len(source))
        match_lengths, replacement_offsets = self._longest_matches(source, starts)
        is_segment_start = np.ones(len(starts), bool)
        for i in np.flatnonzero(match_lengths > lengths):
            if is_segment_start[i]:
                is_segment_start[
                    i + 1 : np.searchsorted(starts, starts[i] + match_lengths[i])
                ] = False
        starts = starts[is_segment_start]
        lengths = lengths[is_segment_start]
        replacement_offsets = replacement_offsets[is_segment_start]
        is_replaced = match_lengths[is_segment_start] > 0

        replacement_lengths = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        lengths = np.where(is_replaced, replacement_lengths, lengths)
        positions = concat_ranges(
            np.where(is_replaced, replacement_offsets, starts), lengths
        )
        from_map = np.repeat(is_replaced, lengths)
        text = np.where(
            from_map,
            self._replacements.take(positions, mode="clip"),
            source.take(positions, mode="clip"),
        )
        return text, np.repeat(starts, lengths), starts[lengths == 0]

    def _longest_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all ``starts`` at once and return match lengths in bytes and replacement offsets."""
        match_lengths = np.zeros_like(starts)
        replacement_offsets = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offset[0])
        depth = 0
        null_terminated = np.append(source, np.uint8(0))
        while len(active):
            labels = null_terminated[starts[active] + depth]
            nodes ^= labels
            has_transition = (self._label[nodes] == labels) & (labels != 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            has_leaf = self._has_leaf[nodes]
            nodes ^= self._offset[nodes]
            match_lengths[active[has_leaf]] = depth
            replacement_offsets[active[has_leaf]] = self._value[nodes[has_leaf]]
        return match_lengths, replacement_offsets


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's optional character map and its whitespace rules."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def normalize(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized UTF-8 bytes and their source offsets, including a final end offset.

        All bytes of a character or replacement map to the start of its source sequence. The model's whitespace marker
        (U+2581) is emitted as a plain space, since the model treats them as equivalent.
        """
        if self.character_map:
            text, source_offsets, deleted_offsets = self.character_map.apply(source)
        else:
            text = source
            source_offsets = _character_starts(source)
            deleted_offsets = ()
        source_offsets = np.append(source_offsets, len(source))
        if self.remove_extra_whitespaces:
            is_space = text == SPACE
            text, source_offsets = _delete_positions(
                text,
                source_offsets,
                np.flatnonzero(is_space & np.append(True, is_space)[:-1]),
            )
        if SPACE_MARK in text.tobytes():
            text, source_offsets = _replace_space_marks(text, source_offsets)
        if self.remove_extra_whitespaces:
            trimmed_length = len(text.tobytes().rstrip(b" "))
            text = text[:trimmed_length]
            source_offsets = source_offsets[: trimmed_length + 1]
        if self.add_dummy_prefix and len(
            text if self.remove_extra_whitespaces else source
        ):
            text = np.append(np.uint8(SPACE), text)
            source_offsets = np.append(
                min([source_offsets[0], *deleted_offsets[:1]]), source_offsets
            )
        return text, source_offsets


def _is_character_start(text: np.ndarray) -> np.ndarray:
    return (text & 0xC0) != 0x80


def _character_starts(text: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character containing each byte."""
    offsets = np.arange(len(text))
    continuations = np.flatnonzero(~_is_character_start(text))
    for _ in range(3):
        offsets[continuations] = offsets[continuations - 1]
    return offsets


def _replace_space_marks(
    text: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    windows = np.lib.stride_tricks.sliding_window_view(text, len(SPACE_MARK))
    marker_starts = np.flatnonzero(
        (windows == np.frombuffer(SPACE_MARK, np.uint8)).all(axis=1)
    )
    text = text.copy()
    text[marker_starts] = SPACE
    return _delete_positions(
        text, source_offsets, np.concatenate([marker_starts + 1, marker_starts + 2])
    )


def _delete_positions(
    text: np.ndarray, source_offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(text, positions), np.delete(source_offsets, positions)
