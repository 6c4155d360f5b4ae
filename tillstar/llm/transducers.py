"""Finite-state machines compiled from a SentencePiece model. Each is vectorised over a batch of bytes."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillstar.llm.hashing import splitmix64

_CACHE_SLOTS = 1 << 20


class Arcs(NamedTuple):
    """Arcs of a lattice whose states are byte positions. Each consumes ``start`` to ``end`` and emits ``piece``."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class CharacterNormaliser:
    """Applies a model's character normalisation rules using longest-match replacement.

    The model stores the rules as a double-array trie, followed by their null-terminated replacement strings.
    """

    def __init__(self, rules: bytes):
        trie_size = int.from_bytes(rules[:4], "little")
        units = np.frombuffer(rules, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._accepts = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._offsets = units >> 10 << ((units & 0x200) >> 6)
        self._outputs = rules[4 + trie_size :]

    def __call__(self, text: bytes) -> bytes:
        data, matches = np.frombuffer(text, np.uint8), {}
        start = end = np.arange(len(data))
        state = np.full(len(data), self._offsets[0])
        while len(start):
            unit = state ^ data[end]
            is_match = self._labels[unit] == data[end]
            start, end, unit = start[is_match], end[is_match] + 1, unit[is_match]
            state, final = unit ^ self._offsets[unit], self._accepts[unit]
            matches.update(
                zip(
                    start[final].tolist(),
                    zip(end[final].tolist(), self._values[state[final]].tolist()),
                )
            )
            start, end, state = (
                values[end < len(data)] for values in (start, end, state)
            )
        parts, cursor = [], 0
        for match_start, (match_end, offset) in sorted(matches.items()):
            if match_start >= cursor:
                parts += [
                    text[cursor:match_start],
                    self._outputs[offset : self._outputs.index(0, offset)],
                ]
                cursor = match_end
        return b"".join([*parts, text[cursor:]])


class Lexicon:
    """Byte-to-piece transducer: a trie whose final states emit a piece and return to the start state."""

    def __init__(self, pieces: Mapping[bytes, int]):
        transitions, outputs = {}, {}
        self._adjacent = np.zeros(1 << 16, bool)
        for token, piece_id in pieces.items():
            state = -1
            for byte in token:
                # A state's id is the index of its only incoming transition.
                state = transitions.setdefault(state << 8 | byte, len(transitions))
            outputs[state] = piece_id
        self._adjacent[
            [
                left << 8 | right
                for token in pieces
                for left, right in zip(token, token[1:])
            ]
        ] = True
        self._transitions = pd.Index(list(transitions), np.int32)
        self._outputs = np.array(
            [outputs.get(state, -1) for state in range(len(transitions))], np.int32
        )

    def can_span(self, data: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent bytes occurs in any piece."""
        return self._adjacent.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def compose(
        self, data: np.ndarray, starts: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[Arcs]:
        """Yield arcs for all pieces that match at ``starts`` without crossing a boundary, shortest first."""
        ends = starts
        states = np.full(len(starts), -1, np.int32)
        while len(starts):
            states = self._transitions.get_indexer(
                states << 8 | data.take(ends)
            ).astype(np.int32)
            ends = ends + 1
            pieces = self._outputs.take(states)
            is_match = states >= 0
            final = np.flatnonzero(is_match & (pieces >= 0))
            yield Arcs(starts.take(final), ends.take(final), pieces.take(final))
            active = np.flatnonzero(is_match & ~is_boundary.take(ends))
            starts = starts.take(active)
            ends = ends.take(active)
            states = states.take(active)


class MergeFilter:
    """Acceptor for the piece sequences that byte-pair encoding (BPE) can produce. Its state is the previous piece.

    A sequence is a valid encoding if and only if every adjacent pair is the encoding of its own text. Composing a
    lattice with this filter therefore leaves one path of finite weight. Transitions are computed lazily and cached.
    """

    def __init__(self, pieces: Mapping[str, int], ranks: np.ndarray):
        self._size = len(ranks)
        merges = {
            (pieces[text[:split]], pieces[text[split:]]): piece
            for text, piece in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        self._merges = pd.Index(
            [left * self._size + right for left, right in merges], np.int64
        )
        self._merge_ranks = np.append(ranks[list(merges.values())], np.inf)
        char_ids = {
            piece: [pieces.get(char, piece) for char in text]
            for text, piece in pieces.items()
        }
        traces = [
            list(_trace_merges(char_ids.get(piece, [piece]), merges, ranks))
            for piece in range(self._size)
        ]
        self._first_step = np.cumsum([0, *map(len, traces)])
        steps = (step for trace in traces for step in trace)
        self._leftmost, self._rightmost, self._next_rank = map(np.array, zip(*steps))
        self.can_form = self._leftmost[self._first_step[1:] - 1] == np.arange(
            self._size
        )
        self._cache = None

    def weights(self, previous: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return transition weights: 0 where ``piece`` may follow ``previous``, otherwise infinity."""
        if self._cache is None:
            self._cache = np.full(_CACHE_SLOTS, -1)
        pair_keys = previous.astype(np.int64) * self._size + piece
        slots = splitmix64(pair_keys.view(np.uint64)).view(np.int64) & _CACHE_SLOTS - 1
        entries = self._cache.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                previous[misses], piece[misses]
            )
            self._cache[slots[misses]] = entries[misses]
        return np.where(entries & 1, 0.0, np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces and return True where no merge is applied across their boundary."""
        is_valid = np.ones(len(left), bool)
        indices = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(indices):
            boundary_keys = self._rightmost[left] * self._size + self._leftmost[right]
            boundary_rank = self._merge_ranks[self._merges.get_indexer(boundary_keys)]
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[indices[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < np.inf)
            advance_left = left_rank <= right_rank
            indices = indices[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_valid


def _trace_merges(
    symbols: list[int], merges: Mapping[tuple[int, int], int], ranks: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield the first symbol, last symbol and next merge rank at each BPE step. Ties use the leftmost pair."""
    while candidates := [
        (ranks[merges[pair]], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        rank, i = min(candidates)
        yield symbols[0], symbols[-1], rank
        symbols = [*symbols[:i], merges[symbols[i], symbols[i + 1]], *symbols[i + 2 :]]
    yield symbols[0], symbols[-1], np.inf
