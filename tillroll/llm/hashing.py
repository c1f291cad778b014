"""Vectorized word splitting and 64-bit hashing that is deterministic across machines."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.ragged import flat_values, lengths_to_offsets, concat_ranges, row_sums

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix 64-bit integers bijectively. Seeds 0, 1, 2, ... give a pseudorandom stream per value."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * GOLDEN_GAMMA % 2**64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return odd weights that make a weighted sum of hashes an order-sensitive hash."""
    return mix64(np.arange(count)) | np.uint64(1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        position_salt = remaining.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
        return mix64(
            (windows[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]) + position_salt
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
    )
    hashes[long_spans] += row_sums(tail_hashes, lengths_to_offsets(tail_counts))
    return hashes


class HashedWords(NamedTuple):
    """Word hashes and lengths for a batch of texts, in order. Text ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Split on ASCII whitespace and hash each word. The only normalization is lowercasing A-Z."""
    data, offsets = flat_values(texts)
    lowercased = data + in_range(data, "A", "Z") * np.uint8(32)
    in_word = (data != ord(" ")) & ~in_range(data, "\t", "\r")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return HashedWords(
        hash_spans(lowercased, starts, lengths),
        lengths,
        np.searchsorted(starts, offsets),
    )


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)
