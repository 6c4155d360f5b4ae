"""Batch encoding and decoding with a compiled SentencePiece model, using lattice composition and shortest paths."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import (
    to_binary_array,
    expand_run_lengths,
    to_list_array,
    counts_to_offsets,
    find_run_starts,
    chunk_ranges_by_size,
    utf8_bytes,
)
from tillstar.llm.transducers import Arcs, Lexicon, MergeFilter, CharacterNormaliser

SPACE_MARKER = "▁"
_LATTICE_BYTES = 1 << 16


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A unigram model, or a BPE model if ``merge_filter`` is set. The space marker is stored as a plain space.

    Attributes:
        weights, spellings, opens_word: each token's arc weight, bytes, and whether it starts with the space marker.
        fallback: token id for each byte of an out-of-vocabulary character; ``unknown`` unless ``has_bytes`` is set.
    """

    rewriter: CharacterNormaliser | None
    adds_space: bool
    squeezes_spaces: bool
    lexicon: Lexicon
    merge_filter: MergeFilter | None
    weights: np.ndarray
    spellings: pa.Array
    opens_word: np.ndarray
    unknown: int
    has_bytes: bool
    fallback: np.ndarray
    fallback_weight: float

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = utf8_bytes(self._normalise(texts.fill_null("")))
        # Every path visits the states that no piece spans, so the segments between them can be encoded independently.
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = ~self.lexicon.can_span(data) & _is_utf8_start_byte(
            data[1:]
        )
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        segments = to_binary_array(data, split_points).dictionary_encode()
        unique_segments = segments.dictionary
        chunk_ranges = chunk_ranges_by_size(
            pc.binary_length(unique_segments).to_numpy(), _LATTICE_BYTES
        )
        paths = [
            self._shortest_paths(*utf8_bytes(unique_segments[start:stop]))
            for start, stop in chunk_ranges
        ]
        paths = (
            pa.chunked_array(paths, pa.list_(pa.int32()))
            .combine_chunks()
            .take(segments.indices)
        )
        ids = paths.flatten().to_numpy()
        token_offsets = paths.offsets.to_numpy()[np.searchsorted(split_points, offsets)]
        if not self.has_bytes:
            ids, token_offsets = self._merge_unknown(ids, token_offsets)
        return pa.ListArray.from_arrays(
            pa.array(token_offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten()
        ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings))),
            ids,
            self.unknown,
        )
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        token_offsets = counts_to_offsets(counts)
        data, offsets = utf8_bytes(self.spellings.take(ids))
        starts = offsets[token_offsets[:-1]]
        stops = offsets[token_offsets[1:]]
        if self.adds_space or self.squeezes_spaces:
            starts[counts > 0] += self.opens_word[
                ids.take(token_offsets[:-1][counts > 0]).fill_null(self.unknown)
            ]
        texts = [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in zip(starts, stops)
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self.rewriter:
            texts = pa.array(
                [self.rewriter(text.encode()) for text in texts.to_pylist()],
                pa.string(),
            )
        if self.squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARKER,
            )
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefixed = pc.binary_join_element_wise(
            "", texts, " " if self.adds_space else ""
        )
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[Arcs, np.ndarray]:
        """Build the arcs and weights for a batch of segments. Out-of-vocabulary characters get one arc per byte."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_char_start = _is_utf8_start_byte(data)
        char_index = np.cumsum(np.append(is_char_start, True)) - 1
        piece_arcs = Arcs(
            *map(
                np.concatenate,
                zip(
                    *self.lexicon.compose(
                        data, np.flatnonzero(is_char_start), is_boundary
                    )
                ),
            )
        )
        is_piece = np.zeros(char_index[-1], bool)
        is_piece[
            char_index[
                piece_arcs.start[
                    char_index[piece_arcs.end] - char_index[piece_arcs.start] == 1
                ]
            ]
        ] = True
        oov_positions = np.flatnonzero(~is_piece[char_index[:-1]])
        arcs = Arcs(
            *map(
                np.concatenate,
                zip(
                    piece_arcs,
                    (
                        oov_positions,
                        oov_positions + 1,
                        self.fallback[data[oov_positions]],
                    ),
                ),
            )
        )
        return arcs, np.append(
            self.weights[piece_arcs.piece],
            self.fallback_weight * is_char_start[oov_positions],
        )

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the piece ids on each segment's shortest (Viterbi) path.

        Arcs that start at the same byte offset are relaxed together across all segments.
        """
        arcs, weights = self._lattice(data, offsets)
        segment_index, byte_offset = expand_run_lengths(np.diff(offsets))
        byte_offset = byte_offset.astype(np.min_scalar_type(byte_offset.max()))[
            arcs.start
        ]
        order = np.argsort(byte_offset, kind="stable")
        # Shift positions by the segment index so a segment's final state differs from the next one's start state.
        sources, targets = (
            (positions + segment_index[arcs.start])[order]
            for positions in (arcs.start, arcs.end)
        )
        pieces = arcs.piece[order]
        weights = weights[order]
        start_states = offsets + np.arange(len(offsets))

        distance = np.full(start_states[-1], np.inf)
        backpointers = np.full(start_states[-1], -1)
        last_piece = np.full(start_states[-1], self.unknown, np.int32)
        distance[start_states[:-1]] = 0
        for span in itertools.starmap(
            slice,
            itertools.pairwise(
                [*find_run_starts(byte_offset[order]).tolist(), len(order)]
            ),
        ):
            source = sources[span]
            target = targets[span]
            piece = pieces[span]
            new_distance = distance[source] + weights[span]
            if self.merge_filter:
                new_distance += self.merge_filter.weights(last_piece[source], piece)
            improved = np.flatnonzero(new_distance < distance[target])
            target = target[improved]
            distance[target], backpointers[target], last_piece[target] = (
                new_distance[improved],
                source[improved],
                piece[improved],
            )

        on_path = np.zeros(start_states[-1], bool)
        states = start_states[1:] - 1
        while len(states := states[backpointers[states] >= 0]):
            on_path[states], states = True, backpointers[states]
        return to_list_array(
            last_piece[on_path], counts_to_offsets(on_path)[start_states]
        )

    def _merge_unknown(
        self, ids: np.ndarray, token_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens into one, for models without byte fallback."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)
        keep_mask[token_offsets] = True
        return ids[keep_mask[:-1]], counts_to_offsets(keep_mask)[token_offsets]


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
