"""Represent texts as bags of hashed character n-grams (Bojanowski et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.hashing import GOLDEN_GAMMA
from tillroll.llm.ragged import (
    to_binary_array,
    flat_values,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

NGRAM_SIZES = range(4, 8)
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

# Treat ASCII punctuation and control characters as word separators, like whitespace.
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class SubwordBags:
    """Bags of n-grams over dictionary-encoded words, so each distinct word is split only once."""

    words: np.ndarray
    word_offsets: np.ndarray
    ngrams: np.ndarray
    ngram_offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SubwordBags":
        """Lowercase each word, wrap it as ``<word>`` and hash its n-grams into buckets."""
        data, offsets = flat_values(pc.utf8_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_offsets = word_lists.offsets.to_numpy()
        ngrams, ngram_offsets = _hash_ngrams(
            pc.binary_join_element_wise("<", encoded.dictionary, ">", "")
        )
        sizes = row_sums(np.diff(ngram_offsets)[word_ids], word_offsets)
        return cls(word_ids, word_offsets, ngrams, ngram_offsets, sizes)

    def means(self, ngram_values: np.ndarray) -> np.ndarray:
        """Average ``ngram_values`` over each text's n-grams, returning 0 for texts with none."""
        word_sums = row_sums(ngram_values[self.ngrams], self.ngram_offsets)
        return row_sums(word_sums[self.words], self.word_offsets) / np.maximum(
            self.sizes, 1
        )

    def totals(self, text_values: np.ndarray, n_ngrams: int) -> np.ndarray:
        """Sum ``text_values`` by n-gram, adding a text's value once per occurrence."""
        occurrence_values = np.repeat(text_values, np.diff(self.word_offsets))
        word_sums = np.bincount(
            self.words, occurrence_values, len(self.ngram_offsets) - 1
        )
        return np.bincount(
            self.ngrams, np.repeat(word_sums, np.diff(self.ngram_offsets)), n_ngrams
        )

    def restricted(self, buckets: np.ndarray) -> "SubwordBags":
        """Keep only the n-grams in the sorted ``buckets``, reindexed by their position in it.

        Dropped n-grams still count towards ``sizes``.
        """
        is_selected = np.zeros(BUCKETS, bool)
        is_selected[buckets] = True
        ngram_mask = is_selected[self.ngrams]
        ngram_counts = row_sums(ngram_mask, self.ngram_offsets, np.int64)
        word_mask = ngram_counts[self.words] > 0
        return replace(
            self,
            words=self.words[word_mask],
            word_offsets=lengths_to_offsets(
                row_sums(word_mask, self.word_offsets, np.int64)
            ),
            ngrams=np.searchsorted(buckets, self.ngrams[ngram_mask]),
            ngram_offsets=lengths_to_offsets(ngram_counts),
        )

    def without_repeated_words(self) -> "SubwordBags":
        stride = len(self.ngram_offsets)
        text_indices = np.arange(len(self.word_offsets))
        keys = np.sort(
            np.repeat(text_indices[:-1] * stride, np.diff(self.word_offsets))
            + self.words
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return replace(
            self,
            words=keys % stride,
            word_offsets=keys.searchsorted(text_indices * stride),
        )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram buckets and per-word offsets, using a rolling hash over code points."""
    lengths = pc.utf8_length(words).to_numpy()
    padded_text = flat_values(words)[0].tobytes().decode() + " " * NGRAM_SIZES[-1]
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    remaining_chars = -concat_ranges(-lengths, lengths)

    hashes = np.zeros(len(remaining_chars), np.uint64)
    buckets = np.empty((len(remaining_chars), len(NGRAM_SIZES)), np.int32)
    for size in range(1, NGRAM_SIZES.stop):
        hashes += code_points[size - 1 : size - 1 + len(hashes)]
        hashes *= np.uint64(GOLDEN_GAMMA)
        if size in NGRAM_SIZES:
            buckets[:, NGRAM_SIZES.index(size)] = hashes >> np.uint64(64 - BUCKET_BITS)
    ngrams_per_position = np.clip(
        remaining_chars - NGRAM_SIZES.start + 1, 0, len(NGRAM_SIZES)
    )
    ngram_counts = row_sums(ngrams_per_position, lengths_to_offsets(lengths))
    return buckets[remaining_chars[:, None] >= NGRAM_SIZES], lengths_to_offsets(
        ngram_counts
    )
