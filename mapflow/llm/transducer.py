"""A finite-state transducer for byte-pair encoding (BPE), and an incremental UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair. A
nondeterministic transducer can therefore guess token boundaries and validate each token against the previous one.
The deterministic form tracks all viable candidates and emits a token once they agree on it, which requires a
lookahead that depends only on the vocabulary (Berglund, Martens and van der Merwe, "Constructing a
BPE tokenization DFA", 2024). The full automaton is far too large to build, so transitions are computed lazily.
"""

from __future__ import annotations

import marshal
import sys
from collections.abc import Mapping
from math import inf

# Maximum number of cached transitions per process (about 55 MB).
MAX_MOVES = 1 << 18
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

# This marshal format version has no back-references, so equal states serialize to identical bytes.
_PLAIN_FORMAT = 2
_BYTES = [bytes([value]) for value in range(256)]
# UTF-8 restricts the second byte after these lead bytes, to rule out overlong forms, surrogates and overflow.
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}
_CONTINUATIONS = range(0x80, 0xC0)
_LEADS = range(0xC2, 0xF5)

# Token ids are stored as the code points of a string, which is compact and fast to concatenate and compare.
Tokens = str
# Candidate tokenizations of the bytes consumed but not yet emitted, as (complete tokens, partial token) pairs.
# The last candidate has no partial token, so it is the correct one at end of input.
State = tuple[tuple[Tokens, bytes], ...]

START: State = (("", b""),)


class Transducer:
    """Streaming BPE encoder, equivalent to repeatedly merging the lowest-ranked pair."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if (
            not all(byte in ranks for byte in _BYTES)
            or max(ranks.values()) > sys.maxunicode
        ):
            raise ValueError(
                f"a vocabulary must hold all 256 bytes, and no rank above {sys.maxunicode}"
            )
        self._ranks = dict(ranks)
        self._halves = {
            rank: self._last_merge(token)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self._merges = {pair: rank for rank, pair in self._halves.items()}
        self._beginnings = {
            token[:length]: token[:length]
            for token in ranks
            for length in range(len(token))
        }
        # A state's number is its index times 256. Transitions are keyed by state number plus input byte.
        # States are stored serialized, which takes a quarter of the memory of tuples.
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._moves: dict[int, tuple[Tokens, int]] = {}

    def feed(self, state: State, data: bytes) -> tuple[Tokens, State]:
        """Consume more bytes. Return the finalized tokens, which later input can't change, and the new state."""
        emitted = []
        get_transition = self._moves.get
        number = self._number(state)
        for value in data:
            tokens, number = get_transition(number + value) or self._determinise(
                number, value
            )
            emitted.append(tokens)
        return "".join(emitted), marshal.loads(self._states[number >> 8])

    def encode(self, data: bytes) -> Tokens:
        emitted, state = self.feed(START, data)
        return emitted + state[-1][0]

    def _determinise(self, number: int, value: int) -> tuple[Tokens, int]:
        state, candidates, complete = marshal.loads(self._states[number >> 8]), [], None
        for tokens, partial_token in state:
            partial_token += _BYTES[value]
            if partial_token in self._beginnings:
                candidates.append((tokens, self._beginnings[partial_token]))
            if complete is None and partial_token in self._ranks:
                if not tokens or self._may_follow(
                    ord(tokens[-1]), self._ranks[partial_token]
                ):
                    complete = tokens + chr(self._ranks[partial_token])
        candidates.append((complete, b""))

        common_prefix = complete
        for tokens, _ in candidates:
            while not tokens.startswith(common_prefix):
                common_prefix = common_prefix[:-1]
        if common_prefix:
            candidates = [
                (tokens[len(common_prefix) :], partial_token)
                for tokens, partial_token in candidates
            ]
        if len(self._moves) >= MAX_MOVES:
            for cache in (self._states, self._numbers, self._moves):
                cache.clear()
            number = self._number(state)
        transition = self._moves[number + value] = common_prefix, self._number(
            tuple(candidates)
        )
        return transition

    def _number(self, state: State) -> int:
        serialized = marshal.dumps(state, _PLAIN_FORMAT)
        number = self._numbers.setdefault(serialized, len(self._states) << 8)
        if len(self._numbers) > len(self._states):
            self._states.append(serialized)
        return number

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE would produce both adjacent tokens without merging across their boundary.

        Undoes their merges in reverse order. At each step, the two subtokens at the boundary must not have a
        merge that would apply before either is consumed. Merges of equal rank apply from left to right.
        """
        merge_pairs = self._halves
        left_parent_rank = inf
        right_parent_rank = inf
        while True:
            boundary_rank = self._merges.get((left, right))
            if (
                boundary_rank is not None
                and boundary_rank < left_parent_rank
                and boundary_rank <= right_parent_rank
            ):
                return False
            if right in merge_pairs and (right >= left or left not in merge_pairs):
                right_parent_rank = right
                right = merge_pairs[right][0]
            elif left in merge_pairs:
                left_parent_rank = left
                left = merge_pairs[left][1]
            else:
                return True

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """Return the ranks of the pair that forms ``token``, found by applying lower-ranked merges to its bytes."""
        parts = [_BYTES[value] for value in token]
        while len(parts) > 2:
            rank, index = min(
                (self._ranks.get(parts[i] + parts[i + 1], inf), i)
                for i in range(len(parts) - 1)
            )
            if rank >= self._ranks[token]:
                raise ValueError(
                    f"{token!r} is not a merge of two tokens of lower rank"
                )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return self._ranks[parts[0]], self._ranks[parts[1]]


def feed_utf8(pending: bytes, data: bytes) -> tuple[str, bytes]:
    """Decode UTF-8 incrementally. The decoder state, ``pending``, is the valid prefix of an incomplete character.

    Returns the decoded characters and the new state. Each invalid sequence is replaced with one U+FFFD.
    """
    characters = []
    for value in data:
        if pending:
            valid_range = (
                _SECOND_BYTES.get(pending[0], _CONTINUATIONS)
                if len(pending) == 1
                else _CONTINUATIONS
            )
            if value in valid_range:
                pending += _BYTES[value]
                if len(pending) == 2 + (pending[0] >= 0xE0) + (pending[0] >= 0xF0):
                    characters.append(pending.decode())
                    pending = b""
                continue
            characters.append(REPLACEMENT)
        pending = _BYTES[value] if value in _LEADS else b""
        if not pending:
            characters.append(chr(value) if value < 0x80 else REPLACEMENT)
    return "".join(characters), pending
