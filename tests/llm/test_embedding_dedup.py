"""Test the grid order join against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_matches,
    reference_components,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.embedding_dedup import near_duplicate_vectors
from tillroll.llm.grid_order import candidate_block_pairs, candidate_leaf_pairs
from tillroll.sources.tables import create_small_table
from tillroll.sources.workspace import measured


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(create_small_table(spark, rows, schema))


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches(
        jobs.find_similar_vectors(spark, sample_dir),
        jobs.SIMILAR_VECTORS_SQL,
        sample_dir,
    )


@pytest.mark.parametrize("dimensions, block_vectors", [(5, 30), (24, 400)])
def test_near_duplicates_match_brute_force(
    spark, as_if_large, dimensions, block_vectors
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))
    vectors = centroids[rng.integers(60, size=1200)] + rng.normal(
        0, 0.27, (1200, dimensions)
    )
    vectors[::3] = vectors[1]
    labels = (rng.random(1200) < 0.2).astype(int)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_components(
        range(1200), np.argwhere(np.triu(is_similar)).tolist()
    )

    embeddings_df = make_embeddings_df(
        spark, zip(range(1200), vectors.tolist(), labels.tolist())
    )
    result_df = near_duplicate_vectors(embeddings_df, 0.93, "label", block_vectors)
    assert collect_sorted_rows(result_df) == [
        (
            vec_id,
            is_similar[vec_id].sum() - 1,
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in components
    ]


def test_prunes_distant_intervals(spark):
    points = [(0, n, [float(n)]) for n in range(300)]
    points_df = create_small_table(
        spark, points, "space int, block long, place array<double>"
    )
    expected_pairs = [(0, a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    assert (
        collect_sorted_rows(candidate_block_pairs(points_df, 1, 1.5, measured))
        == expected_pairs
    )

    full_range = slice(0, 4096)
    leaf_pairs = candidate_leaf_pairs(
        np.arange(4096.0)[:, None], full_range, full_range, 1.5
    )
    assert len(list(leaf_pairs)) == 32 + 31


def test_handles_edge_case_rows(spark):
    similar_vectors = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e298], [1e-300, 0.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            [*similar_vectors, *invalid_vectors, *invalid_vectors, [1.0, 0, 0]]
        )
    ]
    unlabelled_rows = [(20, similar_vectors[0], None), (21, similar_vectors[0], None)]
    embeddings_df = make_embeddings_df(
        spark, [*rows, *unlabelled_rows, rows[0], (None, similar_vectors[0], 1)]
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(embeddings_df, 0.93, "label")
    ) == [
        *((vec_id, 3, 0, vec_id == 0) for vec_id in range(4)),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in [*rows[4:], *unlabelled_rows]),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, []), 0.93).isEmpty()
