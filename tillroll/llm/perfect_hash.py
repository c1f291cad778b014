"""Minimal perfect hashing of 256-bit digests with multi-level bit arrays (Limasset et al., 2017)."""

from collections.abc import Sequence

import numpy as np

from tillroll.llm.hashing import mix64

# Bits allocated per remaining key at each level. A value of 2 totals about 3.3 bits per key.
_BITS_PER_KEY = 2


def build_levels(keys: np.ndarray) -> list[bytes]:
    """Build the perfect hash levels for distinct ``keys``, given as rows of four 64-bit words.

    A bit is set when exactly one key hashes to it; colliding keys move on to the next level.
    """
    levels = []
    while len(keys):
        num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
        positions = _bit_positions(keys, len(levels), num_bits)
        is_singleton = np.bincount(positions, minlength=num_bits) == 1
        if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels.append(np.packbits(is_singleton).tobytes())
        keys = keys[~is_singleton[positions]]
    return levels


def look_up_slots(levels: Sequence[bytes], keys: np.ndarray) -> np.ndarray:
    """Return each key's slot, which is the rank of its bit among all set bits.

    The ``n`` original keys map to ``0 .. n - 1``. Any other key maps to -1 or to an original key's
    slot, so callers must check the value stored in the slot.
    """
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    rank_offset = 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)
        ranks = np.cumsum(bits)
        positions = _bit_positions(keys[pending], level, len(bits))
        found = bits[positions]
        slots[pending[found]] = rank_offset + ranks[positions[found]] - 1
        pending = pending[~found]
        rank_offset = rank_offset + ranks[-1]
    return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = mix64(hashes ^ word, level)
    return (hashes % np.uint64(num_bits)).view(np.int64)
