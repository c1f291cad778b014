"""Task-local cosine similarity for sparse unit vectors stored as ``codes`` and ``weights``."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Limits each matrix in a task to 32 MB.
MAX_MATRIX_ENTRIES = 4_000_000


def compute_cosine_similarities(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Return pairwise dot products of the rows, accumulated over their shared codes in chunks."""
    shared_codes = np.intersect1d(
        *(np.concatenate(list(side["codes"])) for side in (left, right))
    )
    chunk_size = max(1, MAX_MATRIX_ENTRIES // max(len(left), len(right)))
    similarities = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_codes), chunk_size):
        codes = shared_codes[start : start + chunk_size]
        similarities += _to_dense_matrix(left, codes) @ _to_dense_matrix(right, codes).T
    return similarities


def find_cells_within_radius(
    vectors: pd.DataFrame, pivots: pd.DataFrame, radii: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the pivot indices of each vector's own Voronoi cell and of nearby cells.

    A cell is nearby if the bisector of its pivot and the nearest pivot is within the vector's radius.
    """
    chunk_size = max(1, MAX_MATRIX_ENTRIES // len(pivots))
    for start in range(0, len(vectors), chunk_size):
        similarities = compute_cosine_similarities(
            vectors.iloc[start : start + chunk_size], pivots
        )
        nearest_pivots, inverse = np.unique(
            similarities.argmax(axis=1), return_inverse=True
        )
        pivot_distances = np.sqrt(
            np.maximum(
                2
                - 2 * compute_cosine_similarities(pivots.iloc[nearest_pivots], pivots),
                1e-12,
            )
        )
        boundary_distances = (
            similarities.max(axis=1, keepdims=True) - similarities
        ) / pivot_distances[inverse]
        boundary_distances[np.arange(len(inverse)), nearest_pivots[inverse]] = -np.inf
        yield from map(
            np.flatnonzero, boundary_distances < radii[start : start + chunk_size, None]
        )


def _to_dense_matrix(vectors: pd.DataFrame, codes: np.ndarray) -> np.ndarray:
    flat_codes, weights = (
        np.concatenate(list(vectors[name])) for name in ("codes", "weights")
    )
    row_indices = np.repeat(np.arange(len(vectors)), vectors["codes"].map(len))
    mask = np.isin(flat_codes, codes)
    matrix = np.zeros((len(vectors), len(codes)))
    matrix[row_indices[mask], np.searchsorted(codes, flat_codes[mask])] = weights[mask]
    return matrix
