"""Multi-pattern approximate string matching, with a maximum edit distance per item.

If an item occurs with at most k edits, one of its k + 1 pieces matches exactly, so one pass of an Aho-Corasick
automaton built from the pieces finds every candidate position. By the same pigeonhole argument, some group of g
adjacent pieces has fewer than g edits. Each hit is therefore verified first against its group, which fits in a
machine word, and only then against the whole item (Navarro and Baeza-Yates, "Very fast and simple approximate string
matching", 1999). Both steps use Myers' bit-parallel edit distance, and neither produces false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import batched, chain, pairwise
from typing import Any, NamedTuple, TypeVar

import ahocorasick
import numpy as np

from mapflow.llm.text import code_points, normalize_text

# Number of character classes in the group prefilter. Collisions can only cause false positives.
_CLASSES = 64
_WORD_BITS = 62
_GROUP_CHARS = 40
_HITS_AT_ONCE = 1 << 14

Bits = TypeVar("Bits", int, np.ndarray)


class Item(NamedTuple):
    """A normalized text, its maximum edit distance, and the IDs of the test items that normalize to it."""

    text: str
    budget: int
    ids: list[Any]


class _PieceIndex(NamedTuple):
    """Piece lookup tables. The automaton maps a piece to index n, with postings ``uses[first_use[n]:first_use[n + 1]]``.

    A posting holds a group index and the offset of the piece's last character in the item. A group holds its item
    index, offset in the item, length and maximum edit distance. ``masks`` has its position bitmask per character class.
    """

    automaton: ahocorasick.Automaton
    first_use: np.ndarray
    uses: np.ndarray
    groups: np.ndarray
    masks: np.ndarray


class ItemSearch:
    """Approximate matcher for (ID, text) items. The index is built lazily, in the process that uses it."""

    def __init__(
        self, items: Iterable[tuple[Any, str]], error_rate: float, min_chars: int
    ):
        ids_by_text = defaultdict(list)
        for item_id, text in items:
            ids_by_text[normalize_text(text)].append(item_id)
        self._items = [
            Item(text, int(len(text) * error_rate), ids)
            for text, ids in ids_by_text.items()
            if len(text) >= min_chars
        ]

    def find(self, texts: Sequence[str]) -> list[list[tuple[Any, int]]]:
        """For each text, return the ID and minimum edit distance of every item that matches within its edit limit."""
        results = [[] for _ in texts]
        texts = [normalize_text(text) for text in texts] if self._items else []
        for (text_idx, item_idx), starts in self._candidates(texts).items():
            item = self._items[item_idx]
            distance = _min_edit_distance(item, texts[text_idx], sorted(starts))
            if distance <= item.budget:
                results[text_idx] += [(item_id, distance) for item_id in item.ids]
        return results

    def _candidates(self, texts: Sequence[str]) -> dict[tuple[int, int], set[int]]:
        """Return item start offsets for hits that pass the group prefilter, assuming no edits before the matched piece."""
        candidates = defaultdict(set)
        if not (joined_text := "\n".join(texts)):
            return candidates
        index = self._pieces
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        char_classes = code_points(joined_text).astype(np.uint8) % _CLASSES
        for ends, posting_indices in self._hits(joined_text):
            group_indices, offsets = index.uses[posting_indices].T
            item_indices, group_offsets, lengths, max_edits = np.ascontiguousarray(
                index.groups[group_indices].T
            )
            window_starts, mask_offsets = (
                ends - offsets + group_offsets - max_edits,
                group_indices * _CLASSES,
            )
            steps = range((lengths + 2 * max_edits).max())
            match_masks = (
                index.masks.take(
                    mask_offsets + char_classes.take(window_starts + step, mode="clip")
                )
                for step in steps
            )
            passed = (
                reduce(np.minimum, edit_distances(match_masks, lengths)) <= max_edits
            )
            text_indices = np.searchsorted(text_starts, ends[passed], side="right") - 1
            starts = (ends - offsets)[passed] - text_starts[text_indices]
            for text_idx, item_idx, start in zip(
                text_indices.tolist(), item_indices[passed].tolist(), starts.tolist()
            ):
                candidates[text_idx, item_idx].add(start)
        return candidates

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and posting indices of exact piece matches, in batches of bounded size."""
        posting_offsets = self._pieces.first_use
        for hits in batched(
            chain.from_iterable(self._pieces.automaton.iter(text)), 2 * _HITS_AT_ONCE
        ):
            ends, piece_indices = np.array(hits).reshape(-1, 2).T
            cumulative_counts = np.cumsum(
                posting_offsets[piece_indices + 1] - posting_offsets[piece_indices]
            )
            for start in range(0, cumulative_counts[-1], _HITS_AT_ONCE):
                positions = np.arange(
                    start, min(start + _HITS_AT_ONCE, cumulative_counts[-1])
                )
                hit_indices = np.searchsorted(
                    cumulative_counts, positions, side="right"
                )
                yield ends[hit_indices], posting_offsets[
                    piece_indices[hit_indices] + 1
                ] - (cumulative_counts[hit_indices] - positions)

    @cached_property
    def _pieces(self) -> _PieceIndex:
        postings = defaultdict(list)
        groups = []
        masks = []
        for item_idx, (text, max_edits, _) in enumerate(self._items):
            spans = list(pairwise(_even_split_offsets(len(text), max_edits + 1)))
            pieces_per_group = max(1, _GROUP_CHARS * len(spans) // len(text))
            for first, last in pairwise(
                _even_split_offsets(len(spans), -(-len(spans) // pieces_per_group))
            ):
                for start, end in spans[first:last]:
                    postings[text[start:end]].append((len(groups), end - 1))
                group_text = text[spans[first][0] : spans[last - 1][1]][:_WORD_BITS]
                groups.append(
                    (item_idx, spans[first][0], len(group_text), last - first - 1)
                )
                position_masks = _build_position_masks(
                    ord(char) % _CLASSES for char in group_text
                )
                masks.append(
                    np.array(
                        [
                            position_masks.get(char_class, 0)
                            for char_class in range(_CLASSES)
                        ]
                    )
                )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings):
            automaton.add_word(piece, piece_idx)
        automaton.make_automaton()
        posting_offsets = np.cumsum([0, *map(len, postings.values())])
        return _PieceIndex(
            automaton,
            posting_offsets,
            np.array([*chain(*postings.values())]),
            np.array(groups),
            np.array(masks),
        )


def edit_distances(matches: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """For each text position, yield the minimum edit distance between the pattern and a substring ending there.

    ``matches`` gives, for each text character, a bitmask of its positions in the pattern. Pass integers for one
    pattern of any length, or arrays to vectorize over many short ones (Myers, "A fast bit-vector algorithm for
    approximate string matching based on dynamic programming", 1999).
    """
    high_bit = length - 1
    full_mask = (1 << length) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = length
    for match_mask in matches:
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance
            + (horizontal_pos >> high_bit & 1)
            - (horizontal_neg >> high_bit & 1)
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        yield distance


def _min_edit_distance(item: Item, text: str, starts: Sequence[int]) -> int:
    """Return the item's minimum edit distance near ``starts``, which must be ascending. Overlapping windows are merged."""
    windows = []
    for start in starts:
        low, high = max(0, start - item.budget), start + len(item.text) + item.budget
        if windows and low <= windows[-1][1]:
            windows[-1][1] = high
        else:
            windows.append([low, high])
    position_masks = _build_position_masks(item.text)
    min_distance = len(item.text)
    for low, high in windows:
        for distance in edit_distances(
            (position_masks.get(char, 0) for char in text[low:high]), len(item.text)
        ):
            if distance == 0:
                return 0
            min_distance = min(min_distance, distance)
    return min_distance


def _build_position_masks(symbols: Iterable[Any]) -> dict[Any, int]:
    masks = defaultdict(int)
    for position, symbol in enumerate(symbols):
        masks[symbol] |= 1 << position
    return masks


def _even_split_offsets(length: int, parts: int) -> list[int]:
    return [length * i // parts for i in range(parts + 1)]
