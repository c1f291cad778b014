"""Exact deduplication using a minimal perfect hash index of previously seen digests."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from tillroll.llm.corpus import apply_dedup_decisions, deduplicate_by_id, text_or_empty
from tillroll.llm.perfect_hash import build_levels, look_up_slots
from tillroll.llm.ragged import flat_values
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.sources.workspace import Materializer, measured, scratch, write_table

DIGESTS_PER_SHARD = 50_000
# Target duplicates per salt bucket, to limit skew. The canonical text is sent once per bucket.
REPEATS_PER_CHECK = 1_000

_SHARD_SCHEMA = "shard long, levels array<binary>, digests binary, winners binary"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DedupHistory:
    """Previously seen documents and an index of their distinct digests.

    The index has one row per shard, holding the ``levels`` of its perfect hash and, for each slot,
    the full digest and the canonical document id used to look up the text in ``documents``.
    """

    documents: DataFrame
    index: DataFrame


def index_history(
    docs: DataFrame,
    path: str,
    digests_per_shard: int = DIGESTS_PER_SHARD,
    digest: Callable[[Column], Column] = sha256,
) -> DedupHistory:
    """Build and write a digest index of a corpus for deduplicating later batches.

    Reload it with ``DedupHistory(docs, spark.read.parquet(path))``.
    """
    docs = _select_texts(deduplicate_by_id(docs.select("doc_id", "text")))
    with scratch(docs.sparkSession) as materialize:
        index = _build_index(
            _compute_digests(docs, digest), digests_per_shard, materialize
        )
        return DedupHistory(docs, write_table(index, path))


def exact_duplicates(
    docs: DataFrame,
    history: DedupHistory | None = None,
    digests_per_shard: int = DIGESTS_PER_SHARD,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Map each document to the canonical document among those with byte-identical text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (within ``docs``), ``kept``, ``digest`` and
    ``in_history``. A text already in the history maps to its canonical document there. The
    remaining documents are grouped by text, and the largest id is kept. If no history is given, an
    index is built from the upper half of the id range, so the largest id is always kept.

    To guard against hash collisions, a document's text is compared with the canonical text before
    it is marked as a duplicate. Mismatches are regrouped by their full text.

    Null and empty texts are treated as equal. Rows with a null id are dropped, duplicate ids
    resolve to the row with the greatest text, and empty input gives an empty result. An id must not
    refer to different documents in ``docs`` and the history.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return _compute_dedup_decisions(
        _select_texts(docs), history, digests_per_shard, digest
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Drop the duplicates found by `exact_duplicates`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return apply_dedup_decisions(
        docs,
        _compute_dedup_decisions(
            _select_texts(docs), history, DIGESTS_PER_SHARD, sha256
        ),
    )


def _compute_dedup_decisions(
    docs: DataFrame,
    history: DedupHistory | None,
    digests_per_shard: int,
    digest: Callable[[Column], Column],
) -> DataFrame:
    with scratch(docs.sparkSession) as materialize:
        digests = materialize(_compute_digests(docs, digest))
        if history:
            index, known = history.index, docs.unionByName(
                _select_texts(history.documents)
            )
        else:
            min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
            seed_digests = digests.filter(
                col("doc_id") >= ((min_id or 0) + (max_id or 0)) // 2
            )
            index, known = (
                materialize(_build_index(seed_digests, digests_per_shard, materialize)),
                docs,
            )

        canonical_ids = _find_canonical_ids(
            materialize(_aggregate_by_digest(digests)), index, digests_per_shard
        )
        matches = materialize(digests.join(canonical_ids, "digest"))
        collisions = materialize(
            _find_hash_collisions(matches, docs, known, materialize)
        )
        if not collisions.isEmpty():
            matches = _resolve_hash_collisions(matches, collisions)
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        columns = "doc_id", "keep_id", "group_size", is_kept, "digest", "in_history"
        return measured(matches.select(*columns))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def _compute_digests(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    return docs.select("doc_id", digest(col("text")).alias("digest"))


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    """Aggregate to one row per digest. Duplicates are counted map-side, which avoids skew."""
    aggregates = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    return digests.groupBy("digest").agg(*aggregates)


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_shards))


def _build_index(
    digests: DataFrame, digests_per_shard: int, materialize: Materializer
) -> DataFrame:
    distinct_digests = materialize(_aggregate_by_digest(digests))
    num_shards = max(1, math.ceil(distinct_digests.count() / digests_per_shard))
    grouped = distinct_digests.withColumn("shard", _shard_id(num_shards)).groupBy(
        "shard"
    )
    return grouped.applyInArrow(_build_shard, _SHARD_SCHEMA).withColumn(
        "shards", lit(num_shards)
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _digest_keys(rows)
    levels = build_levels(keys)
    slot_order = np.argsort(look_up_slots(levels, keys))
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "levels": [levels],
            "digests": [keys[slot_order].tobytes()],
            "winners": [rows["keep_id"].to_numpy()[slot_order].astype("<i8").tobytes()],
        }
    )


def _find_canonical_ids(
    distinct_digests: DataFrame, index: DataFrame, digests_per_shard: int
) -> DataFrame:
    """Look up the canonical id of each distinct digest in its index shard.

    If the batch is larger than the history, each shard is replicated and its lookups are split.
    """
    num_shards = index.agg(F.max("shards")).first()[0] or 1
    parts_per_shard = max(
        1, math.ceil(distinct_digests.count() / (num_shards * digests_per_shard))
    )
    part_ids = sequence(
        col("shard"), lit(num_shards * parts_per_shard - 1), lit(num_shards)
    )
    grouped_digests = distinct_digests.withColumn(
        "part", _shard_id(num_shards * parts_per_shard)
    ).groupBy("part")
    grouped_index = index.withColumn("part", explode(part_ids)).groupBy("part")
    schema = "digest binary, keep_id long, group_size long, in_history boolean"
    return grouped_digests.cogroup(grouped_index).applyInArrow(
        _look_up_in_shard, schema
    )


def _look_up_in_shard(rows: pa.Table, shard: pa.Table) -> pa.Table:
    keep_ids = rows["keep_id"].to_numpy().copy()
    in_history = np.zeros(len(rows), bool)
    if len(rows) and len(shard):
        keys, (shard_row,) = _digest_keys(rows), shard.to_pylist()
        slots = look_up_slots(shard_row["levels"], keys)
        digests = np.frombuffer(shard_row["digests"], "<u8").reshape(-1, 4)
        in_history = (slots >= 0) & (digests[slots] == keys).all(axis=1)
        keep_ids[in_history] = np.frombuffer(shard_row["winners"], "<i8")[
            slots[in_history]
        ]
    return pa.table(
        {
            "digest": rows["digest"],
            "keep_id": keep_ids,
            "group_size": rows["group_size"],
            "in_history": in_history,
        }
    )


def _digest_keys(rows: pa.Table) -> np.ndarray:
    words, _ = flat_values(rows["digest"].combine_chunks(), np.uint64)
    return words.reshape(len(rows), 4)


def _find_hash_collisions(
    matches: DataFrame, docs: DataFrame, known: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find candidate duplicates whose text differs from that of their canonical document.

    If their ids are small enough to broadcast, only the duplicate and canonical texts are shuffled.
    Otherwise, all texts are shuffled by id to select them.
    """
    salt = pmod(xxhash64("doc_id"), ceil(col("group_size") / REPEATS_PER_CHECK))
    duplicates = matches.filter(col("doc_id") != col("keep_id"))
    duplicates = duplicates.select("doc_id", "keep_id", salt.alias("salt"))
    salted_keys = broadcast_if_small(
        materialize(duplicates.select("keep_id", "salt").distinct())
    )
    canonical_texts = known.toDF("keep_id", "original").join(salted_keys, "keep_id")
    return (
        docs.join(broadcast_if_small(duplicates), "doc_id")
        .join(canonical_texts, ["keep_id", "salt"], "left")
        .filter(~col("text").eqNullSafe(col("original")))
        .select("doc_id", "text")
        .distinct()
    )


def _resolve_hash_collisions(matches: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup colliding documents by their full text and recompute all group sizes."""
    canonical_ids = collisions.groupBy("text").agg(F.max("doc_id").alias("own_winner"))
    reassigned = lookup_join(collisions, canonical_ids, ["text"], "inner").drop("text")
    corrections = {
        "keep_id": coalesce("own_winner", "keep_id"),
        "in_history": col("in_history") & col("own_winner").isNull(),
    }
    matches = (
        matches.join(reassigned, "doc_id", "left")
        .withColumns(corrections)
        .drop("group_size")
    )
    group_sizes = matches.groupBy("keep_id").agg(count("*").alias("group_size"))
    return lookup_join(matches, group_sizes, ["keep_id"], "inner")
