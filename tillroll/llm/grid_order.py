"""Epsilon grid order join (Böhm et al., 2001), across blocks in Spark and within blocks in NumPy.

Points are sorted by their cell in a grid of width epsilon. Two intervals of the sorted points are
joined by recursive splitting, and pruned if their bounding boxes are more than epsilon apart.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, shiftright

from tillroll.sources.workspace import Materializer

# Spark splits an interval 2**4 ways per step; within a task, intervals are halved to leaf size.
_SPLIT_BITS = 4
LEAF_POINTS = 128


def candidate_block_pairs(
    points: DataFrame, num_dims: int, epsilon: float, materialize: Materializer
) -> DataFrame:
    """Return block pairs ``left <= right`` per ``space`` that may contain points within epsilon.

    ``points`` has the columns ``space``, ``block`` (the block index in sort order) and ``place``
    (``num_dims`` coordinates). Each iteration expands all interval pairs by one level.
    """

    def box_corner(agg_func: Column, col_name: str) -> Column:
        return array(*(agg_func(col(col_name)[axis]) for axis in range(num_dims)))

    bounds = box_corner(F.min, "place").alias("low"), box_corner(F.max, "place").alias(
        "high"
    )
    blocks = materialize(points.groupBy("space", "block").agg(*bounds))
    max_block = blocks.agg(F.max("block")).first()[0] or 0

    def child_intervals(level: int, side: str) -> DataFrame:
        interval = shiftright("block", level).alias("interval")
        boxes = blocks.groupBy("space", interval).agg(
            box_corner(F.min, "low").alias(f"{side}_low"),
            box_corner(F.max, "high").alias(f"{side}_high"),
        )
        parent = shiftright("interval", _SPLIT_BITS)
        return boxes.withColumn(side, parent).withColumnRenamed(
            "interval", f"{side}_child"
        )

    pairs = (
        blocks.select("space").distinct().withColumns({"left": lit(0), "right": lit(0)})
    )
    for level in reversed(range(0, max(1, max_block.bit_length()), _SPLIT_BITS)):
        pairs = materialize(
            pairs.join(child_intervals(level, "left"), ["space", "left"])
            .join(child_intervals(level, "right"), ["space", "right"])
            .filter(col("left_child") <= col("right_child"))
            .filter(_squared_gap(num_dims) <= epsilon**2)
            .select(
                "space",
                col("left_child").alias("left"),
                col("right_child").alias("right"),
            )
        )
    return pairs


def candidate_leaf_pairs(
    coords: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the leaf interval pairs to compare. The input intervals must be equal or disjoint."""
    left_pts, right_pts = coords[left], coords[right]
    gaps = np.maximum(
        left_pts.min(axis=0) - right_pts.max(axis=0),
        right_pts.min(axis=0) - left_pts.max(axis=0),
    )
    if np.square(gaps[gaps > 0]).sum() > epsilon**2:
        return
    if max(len(left_pts), len(right_pts)) <= LEAF_POINTS:
        yield left, right
        return
    if left == right:
        first, second = _split_interval(left)
        child_pairs = [(first, first), (first, second), (second, second)]
    elif len(left_pts) >= len(right_pts):
        child_pairs = [(half, right) for half in _split_interval(left)]
    else:
        child_pairs = [(left, half) for half in _split_interval(right)]
    for pair in child_pairs:
        yield from candidate_leaf_pairs(coords, *pair, epsilon)


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def _squared_gap(num_dims: int) -> Column:
    def axis_gap(axis: int) -> Column:
        above = col("left_low")[axis] - col("right_high")[axis]
        below = col("right_low")[axis] - col("left_high")[axis]
        return greatest(above, below, lit(0.0))

    return reduce(
        lambda acc, axis: acc + axis_gap(axis) ** 2, range(num_dims), lit(0.0)
    )
