"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll.llm.tokenizing import ID_TYPE, count_packed_ids
from tillroll.sources.workspace import measured

PIECES_PER_SHARD = 50_000

_PLACEMENT_COLUMNS = "sequence_id", "offset"
_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]
_NO_FIT = np.iinfo(np.int64).max


def split_into_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split each document into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A document that fits is one
    piece. For a longer one, the first piece holds any remainder and the rest are full length.
    Documents with null or empty ``ids`` produce no pieces.
    """
    id_bytes = ID_TYPE.itemsize
    num_tokens = count_packed_ids(col("ids"))
    num_pieces = ceil(num_tokens / capacity).cast("int")
    end = num_tokens - (num_pieces - 1 - col("piece")).cast("long") * capacity
    start = greatest(end - capacity, lit(0))
    length = end - start
    ids = col("ids").substr(
        (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    return (
        encoded.filter(num_tokens > 0)
        .select(
            "doc_id", "ids", explode(sequence(lit(0), num_pieces - 1)).alias("piece")
        )
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are hash-partitioned into shards, so all shards have the same length distribution
    regardless of source or document skew. Each shard is packed by one task. Columns other than
    ``doc_id``, ``piece`` and ``length`` also go through the shuffle, so drop ``ids`` if only the
    plan is needed. Existing placement columns are replaced.

    Ties are broken by id, duplicate rows are placed separately, and pieces with a null or zero
    length are dropped. Empty input produces no sequences.
    """
    pieces = measured(pieces.drop(*_PLACEMENT_COLUMNS).filter(col("length") > 0))
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_LONGEST_FIRST)
        bins, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        packed = shard.append_column(
            "sequence_id", pa.array((key[0].as_py() << 32) + bins)
        )
        return packed.append_column("offset", pa.array(offsets))

    grouped = pieces.groupBy(pmod(xxhash64("doc_id", "piece"), lit(num_shards)))
    return grouped.applyInArrow(pack_shard, schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset.

    Let ``n[g]`` be the number of open bins with free space ``g``. Each item goes into the bin that
    minimizes the sum of all ``n[g] ** 2``, with ties broken by best fit. A new bin is a candidate
    until the bin count reaches the lower bound set by the total length. After that, a bin is
    opened only when an item fits nowhere else, since there will be no later items to fill it.
    """
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} ids does not fit a sequence of {capacity}"
        )
    min_bins = math.ceil(lengths.sum() / capacity)
    num_bins = 0
    gap_counts = np.zeros(capacity, np.int64)
    open_bins = [[] for _ in range(capacity)]
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for item_idx, length in enumerate(lengths.tolist()):
        # Indexed by the free space after placement; full bins do not contribute to the cost.
        cost_delta = 2 * gap_counts[: capacity - length + 1] + 1
        cost_delta[0] = 0
        fit_counts = gap_counts[length:]
        cost_delta[:-1] = np.where(
            fit_counts > 0, cost_delta[:-1] - 2 * fit_counts + 1, _NO_FIT
        )
        if num_bins >= min_bins:
            cost_delta[-1] = _NO_FIT - 1
        remaining = int(cost_delta.argmin())

        gap = remaining + length
        if gap == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = open_bins[gap].pop()
            gap_counts[gap] -= 1
        if remaining:
            open_bins[remaining].append(bin_id)
            gap_counts[remaining] += 1
        bins[item_idx], offsets[item_idx] = bin_id, capacity - gap
    return bins, offsets
