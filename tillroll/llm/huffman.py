"""Vectorized canonical, length-limited Huffman coding for token ids."""

from typing import NamedTuple

import numpy as np

from tillroll.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
)

# A code plus any end-of-row padding must fit in a single 32-bit read or write.
MAX_CODE_BITS = 24
# Checkpoint interval within a row. This value is part of the file format.
IDS_PER_CHECKPOINT = 256

_LENGTH_BITS = 5


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for the given symbol counts.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level merges the symbols with the
    paired items of the level below, in ascending weight order. The first ``2n - 2`` items of the
    top level are selected, and a symbol's code length is the number of levels that select it.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} symbols cannot have codes limited to {max_bits} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    frequency_order = np.argsort(counts, kind="stable")
    weights = counts[frequency_order]
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_symbol in reversed(levels):
        num_symbols = is_symbol[:num_selected].sum()
        lengths[frequency_order[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


def checkpoint_counts(id_counts: np.ndarray) -> np.ndarray:
    """Return the number of checkpoints in each row, given its token count."""
    return -(-id_counts // IDS_PER_CHECKPOINT)


class EncodedRows(NamedTuple):
    """Byte-aligned encoded rows, with checkpoints as bit offsets from the start of each row."""

    payload: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray


class HuffmanCode:
    """Canonical Huffman code, with codes assigned in order of code length, then token id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = ids[order].astype(np.int64)
        lengths = lengths[order].astype(np.int64)
        self._width = int(lengths.max(initial=1))
        # Lookup table indices are as wide as the longest code; a code fills every index it prefixes.
        entry_counts = 1 << (self._width - lengths)
        self._table = np.repeat(
            (ids << _LENGTH_BITS | lengths).astype(np.uint32), entry_counts
        )
        self._lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._lengths[ids] = lengths
        self._top_aligned = np.zeros(len(self._lengths), np.uint64)
        codes = lengths_to_offsets(entry_counts)[:-1].astype(np.uint64)
        self._top_aligned[ids] = codes << np.uint64(64 - self._width)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedRows:
        """Encode rows of token ids, most significant bit first."""
        lengths = self._lengths.take(ids)
        id_counts = np.diff(offsets)
        if not lengths.all():
            raise ValueError("an id has no code")
        row_bits = row_sums(lengths, offsets, np.int64)
        lengths[offsets[1:][id_counts > 0] - 1] += (
            -row_bits[id_counts > 0] % 8
        ).astype(np.uint8)
        bit_offsets = lengths_to_offsets(lengths)

        # Each code fits in the 64 bits starting at its 32-bit word, and every word contains a code.
        word_indices = bit_offsets[:-1] >> 5
        shifted_codes = self._top_aligned.take(ids) >> (bit_offsets[:-1] & 31).view(
            np.uint64
        )
        word_ends = np.flatnonzero(np.diff(word_indices, append=-1))
        word_sums = np.diff(np.cumsum(shifted_codes)[word_ends], prepend=np.uint64(0))
        stream = np.zeros(len(word_sums) + 1, np.uint32)
        stream[:-1] = word_sums >> np.uint64(32)
        stream[1:] |= word_sums.astype(np.uint32)

        num_checkpoints = checkpoint_counts(id_counts)
        row_starts = np.repeat(offsets[:-1], num_checkpoints)
        checkpoint_indices = row_starts + IDS_PER_CHECKPOINT * concat_ranges(
            0, num_checkpoints
        )
        checkpoints = bit_offsets[checkpoint_indices] - bit_offsets[row_starts]
        return EncodedRows(
            stream.astype(">u4").view(np.uint8), bit_offsets[offsets] >> 3, checkpoints
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, id_counts: np.ndarray
    ) -> np.ndarray:
        """Decode token ids, given per-row counts and checkpoints as bit offsets into the payload.

        All checkpoints advance in lockstep; each table lookup returns an id and its code length.
        """
        num_checkpoints = checkpoint_counts(id_counts)
        remaining = id_counts[
            parent_indices(num_checkpoints)
        ] - IDS_PER_CHECKPOINT * concat_ranges(0, num_checkpoints)
        num_steps = min(IDS_PER_CHECKPOINT, remaining.max(initial=0))
        padded = payload + bytes(4 * IDS_PER_CHECKPOINT)
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        positions = checkpoints.astype(np.int64)
        entries = np.empty((num_steps, len(positions)), np.uint32)
        for entry in entries:
            window = lookahead.take(positions >> 3) << (positions & 7).astype(np.uint32)
            entry[:] = self._table.take(window >> np.uint32(32 - self._width))
            positions += entry & np.uint32(2**_LENGTH_BITS - 1)
        return entries.T[np.arange(num_steps) < remaining[:, None]] >> np.uint32(
            _LENGTH_BITS
        )
