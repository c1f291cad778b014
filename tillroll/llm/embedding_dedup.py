"""Find near-duplicate embeddings with an exact epsilon grid order join on their principal axes."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    lit,
    size,
    struct,
    transform,
)

from tillroll.llm.components import connected_components, union_find
from tillroll.llm.corpus import deduplicate_by_id
from tillroll.llm.grid_order import candidate_block_pairs, candidate_leaf_pairs
from tillroll.llm.ragged import (
    matrix_to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import RangeWindow
from tillroll.sources.workspace import measured, scratch

GRID_AXES = 8
VECTORS_PER_BLOCK = 2048
# PCA uses at most this many leading dimensions. Any orthonormal axes give the same matches.
MAX_PCA_DIMENSIONS = 1024
# Added to epsilon so that rounding errors cannot prune a pair that is exactly at the threshold.
_TOLERANCE = 1e-6


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Link all pairs of rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and
    ``kept``. Similarity is computed in double precision. If ``within`` is set, only rows with the
    same value in that column are compared.

    Identical vectors are collapsed into one row with a count before the join. The distinct vectors
    are sorted by grid cell and split into blocks, so a skewed label or cell is spread over many
    tasks. Each task joins two blocks and returns link counts and a spanning forest instead of all
    pairs. The join is exact, but pruning depends on the data: few block pairs can be skipped when
    vectors are distributed uniformly in all directions.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null ``within`` value. Vectors of different lengths are never linked. Rows with a null id are
    dropped, duplicate ids resolve to the greatest embedding, and empty input gives an empty result.
    """
    epsilon = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    label = col(within) if within else lit(0)
    columns = col("vec_id").cast("long"), col("embedding").cast("array<double>")
    df = deduplicate_by_id(
        vectors.select(*columns, label.alias("label")), "vec_id", "embedding"
    )
    space = struct("label", size("embedding").alias("length")).alias("space")
    valid_vectors = df.filter(
        col("label").isNotNull() & _is_finite_nonzero(col("embedding"))
    )
    valid_vectors = valid_vectors.select("vec_id", space, "embedding")

    def join_blocks(block_pair: pa.Table) -> pa.Table:
        return _join_blocks(block_pair, threshold, epsilon)

    with scratch(vectors.sparkSession) as materialize:
        aggregates = F.min("vec_id").alias("first"), count("*").alias("copies")
        distinct_vectors = materialize(
            valid_vectors.groupBy("space", "embedding").agg(*aggregates)
        )
        points = _assign_grid_order(distinct_vectors, epsilon, vectors_per_block)
        pairs = candidate_block_pairs(points, GRID_AXES, epsilon, materialize)

        exploded_pairs = pairs.withColumn(
            "block", explode(array_distinct(array("left", "right")))
        )
        grouped = points.join(exploded_pairs, ["space", "block"]).groupBy(
            "space", "left", "right"
        )
        edges = materialize(
            grouped.applyInArrow(join_blocks, "a long, b long, links long")
        )
        components = connected_components(
            edges.filter(col("a") != col("b")), materialize
        )
        link_counts = edges.groupBy(col("a").alias("first")).agg(
            F.sum("links").alias("links")
        )

        repeated_vectors = distinct_vectors.filter(col("copies") > 1)
        duplicates = valid_vectors.join(
            repeated_vectors, ["space", "embedding"]
        ).select("vec_id", "first", "copies")
        return measured(
            _propagate_to_duplicates(
                df.select("vec_id"), duplicates, link_counts, components
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _assign_grid_order(
    vectors: DataFrame, epsilon: float, vectors_per_block: int
) -> DataFrame:
    """Add each vector's projection (``place``), its ``position`` in grid order and its ``block``."""
    schema = vectors.withColumn("place", col("embedding")).schema
    projected = vectors.mapInArrow(
        partial(_project_batches, _compute_principal_axes(vectors)), schema
    )
    cells = transform("place", lambda value: floor(value / epsilon))
    window = RangeWindow(projected, order_by=["space", cells, col("place")[0], "first"])
    points = window.select(*projected.columns, window.position().alias("position"))
    return points.withColumn("block", floor(col("position") / vectors_per_block))


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the unit vectors from moments aggregated on the executors."""
    width = min(vectors.agg(F.max("space.length")).first()[0] or 1, MAX_PCA_DIMENSIONS)
    partial_sums = vectors.select("embedding").mapInArrow(
        partial(_compute_moments, width), "cell long, sum double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))[1][:, ::-1][
        :, :GRID_AXES
    ]
    return np.pad(axes, [(0, 0), (0, GRID_AXES - axes.shape[1])])


def _compute_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the unit vectors' outer products, appending a 1 to also get their sum and count."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        augmented = np.column_stack(
            [_normalise_vectors(batch["embedding"], width), np.ones(len(batch))]
        )
        moments += augmented.T @ augmented
    cells = np.flatnonzero(moments)
    yield pa.record_batch({"cell": cells, "sum": moments.flat[cells]})


def _project_batches(
    axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        projections = _normalise_vectors(batch["embedding"], len(axes)) @ axes
        yield batch.append_column("place", matrix_to_list_array(projections))


def _normalise_vectors(column: pa.Array, width: int) -> np.ndarray:
    """L2-normalise the vectors, then truncate or zero-pad them to ``width``.

    Neither truncation nor padding can increase the distance between two vectors.
    """
    values = column.flatten().to_numpy()
    lengths = column.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    row = parent_indices(lengths)
    dim = concat_ranges(0, lengths)
    # Scale by the largest absolute value first to keep the squares within the range of a double.
    values = values / np.maximum.reduceat(np.abs(values), offsets[:-1])[row]
    values /= np.sqrt(row_sums(values**2, offsets))[row]
    matrix = np.zeros((len(lengths), width))
    in_bounds = dim < width
    matrix[row[in_bounds], dim[in_bounds]] = values[in_bounds]
    return matrix


def _join_blocks(block_pair: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Run the similarity join on a pair of blocks.

    Returns each matched vector ``a``, its root ``b`` and its link count, weighted by ``copies``.
    """
    block_pair = block_pair.sort_by("position")
    embeddings = block_pair["embedding"].combine_chunks()
    unit_vectors = _normalise_vectors(embeddings, len(embeddings[0]))
    projections = (
        block_pair["place"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(block_pair), -1)
    )
    ids, copies, blocks = (
        block_pair[name].to_numpy() for name in ("first", "copies", "block")
    )
    left = slice(0, int(np.sum(blocks == blocks[0])))
    right = slice(int(np.sum(blocks != blocks[-1])), len(block_pair))

    link_counts = np.zeros(len(block_pair), np.int64)
    roots = np.arange(len(block_pair))
    for left_leaf, right_leaf in candidate_leaf_pairs(
        projections, left, right, epsilon
    ):
        is_match = unit_vectors[left_leaf] @ unit_vectors[right_leaf].T >= threshold
        if left_leaf == right_leaf:
            is_match = np.triu(is_match, 1)
        if is_match.any():
            link_counts[left_leaf] += is_match @ copies[right_leaf]
            link_counts[right_leaf] += copies[left_leaf] @ is_match
            a, b = np.nonzero(is_match & (roots[left_leaf, None] != roots[right_leaf]))
            roots = union_find(
                len(block_pair), roots[left_leaf][a], roots[right_leaf][b]
            )[roots]
    return pa.table({"a": ids, "b": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _propagate_to_duplicates(
    ids: DataFrame, duplicates: DataFrame, link_counts: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each distinct vector's result to its duplicates, which also link to each other."""
    members = ids.join(duplicates, "vec_id", "left").withColumn(
        "first", coalesce("first", "vec_id")
    )
    members = lookup_join(members, link_counts, ["first"], "left")
    members = members.join(
        components.withColumnRenamed("node", "first"), "first", "left"
    )
    n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("component_id", "first")
    return members.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )
