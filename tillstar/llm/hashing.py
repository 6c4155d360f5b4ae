"""Vectorised tokenisation and hashing of words and word sequences."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import expand_run_lengths, utf8_bytes

# Two independent bases for polynomial hashes. Both are odd, so they are invertible modulo 2^64.
HASH_BASES = (0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_NON_WHITESPACE_BYTES = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class WordSpans(NamedTuple):
    """The words in a batch of texts, as byte spans of ``data``. Text n has words ``first[n]`` up to ``first[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = _NON_WHITESPACE_BYTES
) -> WordSpans:
    """Split texts into maximal runs of the bytes set in ``word_bytes``; by default, all except ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, a bijective mixing function on 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all the bytes in each span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    span_indices, chunk_indices = expand_run_lengths((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[span_indices]
    offsets = starts[span_indices] + 8 * (chunk_indices + 1)
    chunks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        splitmix64(chunks + splitmix64(chunk_indices.view(np.uint64))),
    )
    return splitmix64(hashes + lengths.view(np.uint64))


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute the polynomial hash of ``values[start:end]`` for each range, modulo 2^64 and mixed with SplitMix64.

    The rolling hash is computed as a difference of two prefix sums, so each range takes constant time.
    """
    powers, inverse_powers = (
        np.cumulative_prod(
            np.full(len(values), factor, np.uint64), include_initial=True
        )
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.cumulative_sum(values * inverse_powers[1:], include_initial=True)
    return splitmix64((prefix_sums[ends] - prefix_sums[starts]) * powers[ends])
