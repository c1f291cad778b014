"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.hashing import hash_words, mix64, odd_multipliers
from tillroll.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
)

MAX_SLOTS = 256

_EMPTY_SLOT = np.iinfo(np.int64).max
_FRACTION_BITS = 32
# Bounds memory use: each element in a batch needs a permutation of one byte per slot.
_ELEMENT_BATCH_SIZE = 1 << 15


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, plus row offsets.

    A text with fewer than ``shingle_size`` words forms a single shingle, or none if it has no words.
    """
    words = hash_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text's window does not overlap the next text.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    window_hashes = sum(
        padded_hashes[shift : shift + padded_offsets[-1]] * multiplier
        for shift, multiplier in enumerate(odd_multipliers(shingle_size))
    )
    counts = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    shingles = mix64(window_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        row_sums(is_first_occurrence, offsets, np.int64)
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element assigns every slot a rank from its own random permutation plus a random fraction,
    and each slot keeps the minimum. Since one element cannot rank low in many slots, the slots
    sample a set almost without replacement, giving lower variance than independent hashes.
    """
    if not 1 <= n_slots <= MAX_SLOTS:
        raise ValueError(f"a signature has 1 to {MAX_SLOTS} slots, not {n_slots}")
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT)
    set_ids = parent_indices(np.diff(offsets))
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            elements[batch], set_ids[batch] - first, signatures[first : last + 1]
        )
    return signatures


def _update_signatures(
    elements: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Update signatures in place, advancing all permutations one Fisher-Yates step at a time.

    Ranks are drawn in ascending order, so a set stops early once all its slots hold ranks below
    the next one.
    """
    n_slots = signatures.shape[1]
    permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(elements))
    perm_offsets = np.arange(len(elements)) * n_slots
    for rank in range(n_slots):
        random_bits = mix64(elements, rank)
        fraction = (random_bits & np.uint64(2**_FRACTION_BITS - 1)).view(np.int64)
        swap_offsets = (random_bits >> np.uint64(32)).view(np.int64) * (
            n_slots - rank
        ) >> 32
        swap_indices = perm_offsets + rank + swap_offsets
        slot = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * n_slots + slot,
            (rank << _FRACTION_BITS) + fraction,
        )

        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
        if not is_active.any():
            return
        if not is_active.all():
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            perm_offsets = perm_offsets[is_active]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each of ``n_bands`` equal-sized LSH bands to a key. Keys are not shared across bands."""
    weighted = mix64(signatures) * odd_multipliers(signatures.shape[1])
    return weighted.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
