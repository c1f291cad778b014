"""Feature extraction for the quality model: hashed words, text statistics and metadata."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.hashing import HashedWords, hash_words, in_range, mix64, hash_spans
from tillroll.llm.ragged import (
    flat_values,
    lengths_to_offsets,
    parent_indices,
    row_sums,
)

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return row_sums(
            matrix.take(self.columns, axis=0) * self.values[:, None], self.offsets
        )

    def squared(self) -> "SparseRows":
        return self._replace(values=self.values**2)

    def transposed(self, n_columns: int) -> "SparseRows":
        return SparseRows.of(
            self.columns, parent_indices(np.diff(self.offsets)), self.values, n_columns
        )

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a matrix from coordinate (COO) entries, which may be in any order."""
        order = np.argsort(rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
        return cls(columns[order], values[order].astype(np.float32), offsets)


class Features(NamedTuple):
    """Hashed features in COO format (``rows``, ``buckets``, ``values``) plus dense statistics."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    statistics: np.ndarray


def extract_quality_features(texts: pa.Array, metadata: pa.ListArray) -> Features:
    """Extract features, weighting words by sqrt(relative term frequency) and metadata tags by 1."""
    words = hash_words(texts)
    word_counts = np.diff(words.offsets)
    rows, buckets, term_counts = _count_hashes_per_text(
        words.hashes, word_counts, BUCKET_BITS
    )
    term_freqs = term_counts / word_counts[rows]

    tags, tag_offsets = flat_values(metadata.flatten())
    tag_buckets = hash_spans(tags, tag_offsets[:-1], np.diff(tag_offsets)) % np.uint64(
        BUCKETS
    )
    return Features(
        np.concatenate([rows, parent_indices(metadata.value_lengths().to_numpy())]),
        np.concatenate([buckets, tag_buckets.view(np.int64)]),
        np.concatenate([np.sqrt(term_freqs), np.ones(len(tag_buckets))]),
        np.column_stack(
            [*_character_shares(texts), *_word_statistics(words, rows, term_freqs)]
        ),
    )


def _count_hashes_per_text(
    hashes: np.ndarray, lengths: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Group by text and top ``bits`` hash bits, returning text indices, buckets and counts."""
    keys = np.sort(
        parent_indices(lengths) << bits
        | (hashes >> np.uint64(64 - bits)).view(np.int64)
    )
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return (
        keys[starts] >> bits,
        keys[starts] & (1 << bits) - 1,
        np.diff(starts, append=len(keys)),
    )


def _character_shares(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flat_values(texts)
    is_upper = in_range(data, "A", "Z")
    is_digit = in_range(data, "0", "9")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_symbol = in_range(data, "!", "~") & ~(
        is_upper | is_digit | is_punct | in_range(data, "a", "z")
    )
    byte_lengths = np.maximum(np.diff(offsets), 1)
    masks = is_upper, is_digit, is_punct, is_symbol, data == ord("\n")
    return [row_sums(mask, offsets, np.int32) / byte_lengths for mask in masks]


def _word_statistics(
    words: HashedWords, rows: np.ndarray, term_freqs: np.ndarray
) -> list[np.ndarray]:
    """Compute word count, word length and unigram/bigram repetition statistics for each text."""
    counts = np.diff(words.offsets)
    n_words = np.maximum(counts, 1)
    next_hashes = np.roll(words.hashes, -1)
    next_hashes[words.offsets[1:][counts > 0] - 1] = 0
    bigram_rows, _, _ = _count_hashes_per_text(
        mix64(words.hashes) + next_hashes, counts, 32
    )
    word_metrics = (
        np.minimum(words.lengths, 50),
        words.lengths <= 3,
        words.hashes == next_hashes,
    )
    return [
        np.log1p(counts),
        1 / np.sqrt(n_words),
        *(
            row_sums(metric, words.offsets, np.int64) / n_words
            for metric in word_metrics
        ),
        np.bincount(rows, minlength=len(counts)) / n_words,
        np.bincount(bigram_rows, minlength=len(counts)) / n_words,
        np.sqrt(np.bincount(rows, term_freqs**2, len(counts))),
    ]
