"""Near-duplicate document detection using SuperMinHash LSH banding and exact verification."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    size,
    struct,
)

from tillroll.llm.components import connected_components
from tillroll.llm.corpus import apply_dedup_decisions, deduplicate_by_id, prepare_texts
from tillroll.llm.hashing import mix64
from tillroll.llm.ragged import (
    to_binary_array,
    to_list_array,
    matrix_to_list_array,
    row_sums,
    split_batches,
)
from tillroll.llm.set_filters import (
    has_multiple_components,
    prefix_shingles,
    find_cross_group_pairs,
    parity_bitmaps,
    meets_threshold,
)
from tillroll.llm.superminhash import (
    MAX_SLOTS,
    compute_band_keys,
    hash_shingles,
    compute_signatures,
)
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.sources.workspace import Materializer, measured, scratch

BANDS = 32
# Maximum probability that a pair exactly at the threshold shares no band. It drops fast above that.
MAX_FALSE_NEGATIVE_RATE = 1e-4


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Group documents linked, directly or transitively, by Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.

    1. Compute all signatures in one scan, and collapse documents with identical shingle sets.
    2. Compare each document in an LSH bucket with that bucket's most central document.
    3. For buckets that still span several groups, use exact filters (`set_filters`) to find pairs
       that could merge two groups. Verify each document's nearest candidate first, then the rest.

    Buckets are therefore never capped or expanded into all pairs. Every edge is verified against
    the full sets of 64-bit shingle hashes, and the threshold is inclusive.

    Null, empty and blank texts have no shingles and match nothing. Rows with a null id are
    dropped, and rows that share an id are deduplicated by keeping the greatest text. Empty input
    returns an empty result.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), threshold, shingle_words
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `near_duplicates` group, with all columns."""
    docs = deduplicate_by_id(docs)
    return apply_dedup_decisions(
        docs, _find_duplicate_groups(docs, threshold, shingle_words)
    )


def slots_per_band(threshold: float) -> int:
    """Return the largest (most selective) band width that satisfies `MAX_FALSE_NEGATIVE_RATE`."""
    widths = range(1, MAX_SLOTS // BANDS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** BANDS <= MAX_FALSE_NEGATIVE_RATE
    ]
    if not valid_widths or threshold > 1:
        raise ValueError(
            f"{BANDS} bands cannot find pairs at a similarity of {threshold}"
        )
    return max(valid_widths)


def _find_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    docs = prepare_texts(docs)
    similarity = Fraction(threshold).limit_denominator(10_000)
    signature_func = partial(
        _compute_signatures, shingle_words, BANDS * slots_per_band(threshold)
    )
    with scratch(docs.sparkSession) as materialize:
        schema = "doc_id long, size long, fingerprint binary, buckets array<long>"
        signatures = materialize(docs.mapInArrow(signature_func, schema))
        exact_edges = materialize(_link_identical_sets(signatures))
        members = materialize(
            _get_shared_bucket_members(signatures, exact_edges, materialize)
        )

        candidate_ids = broadcast_if_small(
            materialize(members.select("doc_id").distinct())
        )
        shingle_func = partial(_compute_shingles, shingle_words)
        schema = "doc_id long, shingles array<long>, parity array<long>"
        sets = materialize(
            docs.join(candidate_ids, "doc_id", "semi").mapInArrow(shingle_func, schema)
        )

        edges = _verified(
            _pairs_with_centres(members, similarity, materialize), sets, similarity
        )
        groups = connected_components(edges.unionByName(exact_edges), materialize)
        groups = _merge_remaining_groups(groups, members, sets, similarity, materialize)

        grouped = _with_component_id(
            signatures.select("doc_id", col("size").alias("n_shingles")), groups
        )
        return measured(
            grouped.withColumn("kept", col("doc_id") == col("component_id"))
        )


def _compute_signatures(
    width: int, slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingles, offsets = hash_shingles(batch["text"], width)
        fingerprints = np.stack(
            [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)], axis=1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "fingerprint": to_binary_array(
                    fingerprints.ravel(), 2 * np.arange(len(offsets))
                ),
                "buckets": matrix_to_list_array(
                    compute_band_keys(
                        compute_signatures(shingles, offsets, slots), BANDS
                    )
                ),
            }
        )


def _compute_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingles, offsets = hash_shingles(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": to_list_array(shingles.view(np.int64), offsets),
                "parity": matrix_to_list_array(parity_bitmaps(shingles, offsets)),
            }
        )


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return edges from each duplicate ``a`` to the smallest id ``b`` with its 128-bit set hash."""
    non_empty = signatures.filter(col("size") > 0).select(
        "fingerprint", col("doc_id").alias("a")
    )
    canonical = non_empty.groupBy("fingerprint").agg(
        F.min("a").alias("b"), count("*").alias("copies")
    )
    edges = lookup_join(
        non_empty, canonical.filter(col("copies") > 1), ["fingerprint"], "inner"
    )
    return edges.filter(col("a") != col("b")).select("a", "b")


def _get_shared_bucket_members(
    signatures: DataFrame, exact_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the members of buckets with multiple distinct sets; ``crowd`` is the bucket size."""
    duplicate_ids = broadcast_if_small(exact_edges.select(col("a").alias("doc_id")))
    deduplicated = signatures.filter(col("size") > 0).join(
        duplicate_ids, "doc_id", "anti"
    )
    members = deduplicated.select("doc_id", "size", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    return members.join(broadcast_if_small(materialize(bucket_sizes)), "bucket")


def _pairs_with_centres(
    members: DataFrame, similarity: Fraction, materialize: Materializer
) -> DataFrame:
    """Pair each member with its bucket's centre, the member with most collisions across all bands.

    Among edited copies the centre is the original, which matches many that do not match each other.
    """
    collisions = F.sum("crowd").over(Window.partitionBy("doc_id"))
    ranked = members.withColumn("rank", struct(-collisions, col("doc_id")))
    centre = min_by(struct("doc_id", "size"), "rank")
    centres = ranked.groupBy("bucket").agg(
        centre["doc_id"].alias("b"), centre["size"].alias("m")
    )
    return (
        members.join(broadcast_if_small(materialize(centres)), "bucket")
        .filter(col("doc_id") != col("b"))
        .filter(meets_threshold(least("size", "m"), greatest("size", "m"), similarity))
        .select(col("doc_id").alias("a"), "b")
        .distinct()
    )


def _merge_remaining_groups(
    groups: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    similarity: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Merge groups by verifying the remaining candidate pairs from multi-group buckets."""
    prefixes = materialize(
        prefix_shingles(
            _find_unresolved_documents(members, groups, sets, materialize), similarity
        )
    )

    def select_nearest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(min_by("b", "distance").alias("b"))

    def select_all(pairs: DataFrame) -> DataFrame:
        return pairs.select("a", "b").distinct()

    for select_pairs in (select_nearest, select_all):
        pairs = materialize(
            select_pairs(
                find_cross_group_pairs(_with_component_id(prefixes, groups), similarity)
            )
        )
        if pairs.count() == 0:
            break
        candidate_ids = broadcast_if_small(
            pairs.select(explode(array("a", "b")).alias("doc_id"))
        )
        edges = materialize(
            _verified(pairs, sets.join(candidate_ids, "doc_id", "semi"), similarity)
        )
        if edges.count() > 0:
            groups = connected_components(
                edges.unionByName(groups.toDF("a", "b")), materialize
            )
    return groups


def _find_unresolved_documents(
    members: DataFrame, groups: DataFrame, sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the shingle set and group of each document that shares a bucket with another group."""
    members = _with_component_id(members, groups)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(has_multiple_components().alias("mixed"))
        .filter("mixed")
    )
    unresolved = lookup_join(members, mixed_buckets, ["bucket"], "semi").select(
        "doc_id", "component_id"
    )
    return sets.join(broadcast_if_small(materialize(unresolved.distinct())), "doc_id")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Filter pairs by exact Jaccard similarity. Adaptive query execution handles skew on ``b``."""
    sets = sets.select("doc_id", "shingles")
    intersection_size = size(array_intersect("set_a", "set_b")).cast("long")
    total_size = size("set_a").cast("long") + size("set_b")
    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .filter(
            meets_threshold(
                intersection_size, total_size, similarity / (1 + similarity)
            )
        )
        .select("a", "b")
    )


def _with_component_id(df: DataFrame, groups: DataFrame) -> DataFrame:
    component_lookup = broadcast_if_small(groups.withColumnRenamed("node", "doc_id"))
    joined = df.join(component_lookup, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
