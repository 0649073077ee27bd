"""SentencePiece normalisation with byte-level alignment to the source text.

A model's precompiled character map is a double-array trie over UTF-8 followed by the replacement strings. Text is
rewritten left to right using the longest matching rule, then whitespace is normalised. Each step is vectorised over
a batch of texts and tracks the source character offset of every output byte.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from roadpulse.llm.arrays import lengths_to_offsets, offsets_after_removal, ranges

SPACE = ord(" ")
SPACE_MARK = "▁"
_MARK_BYTES = SPACE_MARK.encode()


@dataclass(frozen=True)
class AlignedBytes:
    """A flattened batch of texts in which byte i is aligned to the source bytes starting at ``origin[i]``.

    ``source_ends`` holds the end offset of each source text, excluding any stripped trailing spaces.
    """

    data: np.ndarray
    offsets: np.ndarray
    origin: np.ndarray
    source_ends: np.ndarray

    def without(self, drop_idx: np.ndarray) -> AlignedBytes:
        if not len(drop_idx):
            return self
        offsets = offsets_after_removal(self.offsets, drop_idx)
        return AlignedBytes(
            np.delete(self.data, drop_idx),
            offsets,
            np.delete(self.origin, drop_idx),
            self.source_ends,
        )


@dataclass(frozen=True)
class Normaliser:
    """Normaliser settings of a SentencePiece model. An empty ``character_map`` means no replacement rules."""

    character_map: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> AlignedBytes:
        """Normalise a batch of valid UTF-8 texts. The vocabulary's space marker is output as a plain space."""
        text, is_space = _apply_character_map(
            AlignedBytes(data, offsets, _character_starts(data), offsets[1:]),
            self.character_map,
        )
        if self.remove_extra_whitespaces:
            text = _strip_trailing_spaces(_replace_space_marks(_collapse_spaces(text)))
            non_space_idx = np.flatnonzero(~is_space)
            needs_prefix = np.diff(text.offsets) > 0
            source_starts = non_space_idx[
                np.searchsorted(non_space_idx, offsets[:-1][needs_prefix])
            ]
        else:
            text = _replace_space_marks(text)
            needs_prefix = np.diff(offsets) > 0
            source_starts = offsets[:-1][needs_prefix]
        return (
            _prefix_space(text, needs_prefix, source_starts)
            if self.add_dummy_prefix
            else text
        )


def _character_starts(data: np.ndarray) -> np.ndarray:
    starts = np.arange(len(data), dtype=np.int32)
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    for _ in range(3):
        starts[continuation_idx] = starts[continuation_idx - 1]
    return starts


def _apply_character_map(
    text: AlignedBytes, character_map: bytes
) -> tuple[AlignedBytes, np.ndarray]:
    """Apply the replacement rules. Return the new text and a mask of the input bytes that map to a single space."""
    is_space = text.data == SPACE
    if not character_map:
        return text, is_space
    trie_bytes = int.from_bytes(character_map[:4], "little")
    trie = np.frombuffer(character_map, "<u4", trie_bytes // 4, 4).astype(np.int64)
    pool = np.frombuffer(character_map, np.uint8, offset=4 + trie_bytes)
    starts, lengths, pool_offsets = _drop_overlapping_matches(
        *_longest_matches(text, trie)
    )
    terminators = np.flatnonzero(pool == 0)
    new_lengths = terminators[np.searchsorted(terminators, pool_offsets)] - pool_offsets

    repeats = np.ones(len(text.data), np.int64)
    repeats[ranges(starts, lengths)] = 0
    repeats[starts] = new_lengths
    data = np.repeat(text.data, repeats)
    new_offsets = lengths_to_offsets(repeats)
    data[ranges(new_offsets[starts], new_lengths)] = pool[
        ranges(pool_offsets, new_lengths)
    ]
    is_space[ranges(starts, lengths)] = np.repeat(
        (new_lengths == 1) & (pool[pool_offsets] == SPACE), lengths
    )
    return (
        AlignedBytes(
            data,
            new_offsets[text.offsets],
            np.repeat(text.origin, repeats),
            text.source_ends,
        ),
        is_space,
    )


def _longest_matches(
    text: AlignedBytes, trie: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search the trie from all characters at once. Return each longest match's start, length and replacement offset."""
    # Unit layout in the public darts-clone format: label, leaf flag and child offset.
    label = trie & 0x800000FF
    has_leaf = trie >> 8 & 1 == 1
    child_offset = trie >> 10 << (trie >> 6 & 8)
    lengths, pool_offsets = np.zeros((2, len(text.data)), np.int64)
    starts = np.flatnonzero(text.data & 0xC0 != 0x80)
    ends = text.offsets[np.searchsorted(text.offsets, starts, "right")]
    state = np.full(len(starts), child_offset[0])
    depth = 0
    while len(starts):
        byte = text.data[starts + depth]
        unit, depth = state ^ byte, depth + 1
        state = unit ^ child_offset[unit]
        has_transition = label[unit] == byte
        is_match = has_transition & has_leaf[unit]
        lengths[starts[is_match]], pool_offsets[starts[is_match]] = (
            depth,
            trie[state[is_match]] & 0x7FFFFFFF,
        )
        is_active = has_transition & (starts + depth < ends)
        starts = starts[is_active]
        ends = ends[is_active]
        state = state[is_active]
    starts = np.flatnonzero(lengths)
    return starts, lengths[starts], pool_offsets[starts]


def _drop_overlapping_matches(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop matches that start inside an earlier selected match."""
    ends = starts + lengths
    is_selected = np.ones(len(starts), bool)
    for i in np.flatnonzero(ends[:-1] > starts[1:]):
        if is_selected[i]:
            is_selected[i + 1 : np.searchsorted(starts, ends[i])] = False
    return starts[is_selected], lengths[is_selected], values[is_selected]


def _collapse_spaces(text: AlignedBytes) -> AlignedBytes:
    space_idx = np.flatnonzero(text.data == SPACE)
    return text.without(
        space_idx[
            (text.data[space_idx - 1] == SPACE) | np.isin(space_idx, text.offsets)
        ]
    )


def _replace_space_marks(text: AlignedBytes) -> AlignedBytes:
    mark_idx = np.flatnonzero(text.data == _MARK_BYTES[0])
    mark_idx = mark_idx[
        (text.data[mark_idx + 1] == _MARK_BYTES[1])
        & (text.data[mark_idx + 2] == _MARK_BYTES[2])
    ]
    if not len(mark_idx):
        return text
    text = text.without((mark_idx[:, None] + (1, 2)).ravel())
    text.data[mark_idx - 2 * np.arange(len(mark_idx))] = SPACE
    return text


def _strip_trailing_spaces(text: AlignedBytes) -> AlignedBytes:
    non_space_ends = np.append(0, np.flatnonzero(text.data != SPACE) + 1)
    ends = np.maximum(
        non_space_ends[np.searchsorted(non_space_ends, text.offsets[1:], "right") - 1],
        text.offsets[:-1],
    )
    source_ends = text.source_ends.copy()
    is_trimmed = ends < text.offsets[1:]
    source_ends[is_trimmed] = text.origin[ends[is_trimmed]]
    return replace(
        text.without(ranges(ends, text.offsets[1:] - ends)), source_ends=source_ends
    )


def _prefix_space(
    text: AlignedBytes, needs_prefix: np.ndarray, source_starts: np.ndarray
) -> AlignedBytes:
    starts = text.offsets[:-1][needs_prefix]
    data = np.insert(text.data, starts, SPACE)
    origin = np.insert(text.origin, starts, source_starts)
    return AlignedBytes(
        data, text.offsets + lengths_to_offsets(needs_prefix), origin, text.source_ends
    )
