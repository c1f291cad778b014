"""Read and write Huffman-encoded token ids, sorted by document id.

A dataset is a directory of two tables, so Spark handles the commits and any file system works:

``code``
    ``token_id`` and its code length, ``bits``. The canonical codes are derived from the lengths.
``blocks``
    Runs of whole documents, sorted within and across files. ``payload`` holds the encoded ids, with
    each document byte-aligned; ``checkpoints`` holds the bit offset of every 256th id of each
    document; ``doc_ids`` and ``id_counts`` list the documents; ``start`` is the block's global
    token offset. Blocks decode independently given the code table, and checkpoints allow random
    access to individual documents.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from tillroll.llm.huffman import HuffmanCode, checkpoint_counts, limited_code_lengths
from tillroll.llm.ragged import (
    to_binary_array,
    flat_values,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)
from tillroll.llm.tokenizing import ID_TYPE, count_packed_ids
from tillroll.operators.ordering import RangeWindow
from tillroll.sources.workspace import scratch, write_table

# A decoding table of 2**18 entries takes one megabyte.
CODE_BITS = 18
IDS_PER_FILE = 1 << 24
BLOCK_BYTES = 1 << 19
# Spark numbers part files with five digits, so cap the file count and write larger files instead.
MAX_FILES = 100_000

_CODE_SCHEMA = "token_id long, bits long"
_ENCODED_SCHEMA = """
    file int, file_start long, doc_id long, id_count long,
    checkpoints array<long>, payload binary"""
_BLOCK_SCHEMA = """
    first_doc_id long, last_doc_id long, start long, doc_ids array<long>, id_counts array<long>,
    checkpoints array<long>, payload binary"""
_FULL_ID_RANGE = -(2**63), 2**63 - 1


def write_token_files(
    tokenized_docs: DataFrame,
    path: str,
    code_bits: int = CODE_BITS,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Write ``doc_id`` and ``ids`` using a Huffman code built from the token frequencies.

    Documents are encoded before sorting, so the only shuffle of the corpus moves about one byte
    per token. Null ``ids`` are written as an empty document, rows with a null ``doc_id`` are
    dropped, and rows with a duplicate ``doc_id`` are all written consecutively. An empty table
    reads back as empty.
    """
    spark = tokenized_docs.sparkSession
    ids = coalesce("ids", lit(b""))
    docs = tokenized_docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        ids.alias("ids"),
        count_packed_ids(ids).alias("id_count"),
    )
    with scratch(spark, compression="zstd") as materialize:
        docs = materialize(docs)
        code = _compute_code_lengths(docs, code_bits)
        first_docs, file_starts = _compute_file_bounds(docs, ids_per_file)
        blocks = (
            docs.mapInArrow(
                partial(_encode_documents, code, first_docs, file_starts),
                _ENCODED_SCHEMA,
            )
            .repartitionById(max(1, len(first_docs)), "file")
            .sortWithinPartitions("doc_id", "payload")
            .mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
        )
        write_table(blocks, f"{path}/blocks")
        write_table(
            spark.createDataFrame(code, _CODE_SCHEMA).coalesce(1), f"{path}/code"
        )


def read_token_files(
    spark: SparkSession, path: str, doc_range: tuple[int, int] = _FULL_ID_RANGE
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids``, optionally limited to an inclusive ``doc_range``.

    The scan prunes blocks outside the range, and checkpoints let the decoder skip out-of-range
    documents within a block.
    """
    code = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    overlaps_range = (col("last_doc_id") >= doc_range[0]) & (
        col("first_doc_id") <= doc_range[1]
    )
    decode = partial(_decode_blocks, code, doc_range)
    return blocks.filter(overlaps_range).mapInArrow(
        decode, "doc_id long, start long, ids binary"
    )


def _compute_code_lengths(docs: DataFrame, code_bits: int) -> pa.Table:
    """Return the code length of each distinct token id. The vocabulary size bounds the result."""
    partial_counts = docs.select("ids").mapInArrow(
        _count_ids, "token_id long, uses long"
    )
    counts = partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses"))
    counts = counts.toArrow().sort_by("token_id")
    lengths = limited_code_lengths(counts["uses"].to_numpy(), code_bits)
    return pa.table({"token_id": counts["token_id"], "bits": lengths})


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in split_batches(batches, "ids"):
        new_counts = np.bincount(
            flat_values(batch["ids"], ID_TYPE)[0], minlength=len(counts)
        )
        new_counts[: len(counts)] += counts
        counts = new_counts
    token_ids = np.flatnonzero(counts)
    yield pa.record_batch({"token_id": token_ids, "uses": counts[token_ids]})


def _compute_file_bounds(
    docs: DataFrame, ids_per_file: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first document id and the global token offset of each file."""
    doc_sizes = docs.groupBy("doc_id").agg(F.sum("id_count").alias("id_count"))
    total_ids = docs.agg(F.sum("id_count")).first()[0] or 0
    target_ids_per_file = max(ids_per_file, math.ceil((total_ids + 1) / MAX_FILES))
    window = RangeWindow(doc_sizes, order_by=["doc_id"])
    start = window.running_sum(col("id_count")) - col("id_count")
    doc_starts = window.select("doc_id", start.alias("start"))
    files = doc_starts.groupBy(floor(col("start") / target_ids_per_file)).agg(
        F.min("doc_id").alias("doc_id"), F.min("start").alias("start")
    )
    bounds = files.toArrow().sort_by("doc_id")
    return bounds["doc_id"].to_numpy(), bounds["start"].to_numpy()


def _build_huffman_code(code: pa.Table) -> HuffmanCode:
    return HuffmanCode(code["token_id"].to_numpy(), code["bits"].to_numpy())


def _encode_documents(
    code: pa.Table,
    first_docs: np.ndarray,
    file_starts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    huffman = _build_huffman_code(code)
    for batch in split_batches(batches, "ids", 1 << 18):
        ids, offsets = flat_values(batch["ids"], ID_TYPE)
        encoded = huffman.encode(ids, offsets)
        file_indices = (
            np.searchsorted(first_docs, batch["doc_id"].to_numpy(), side="right") - 1
        )
        checkpoint_offsets = lengths_to_offsets(checkpoint_counts(np.diff(offsets)))
        yield pa.record_batch(
            {
                "file": file_indices.astype(np.int32),
                "file_start": file_starts[file_indices],
                "doc_id": batch["doc_id"],
                "id_count": batch["id_count"],
                "checkpoints": to_list_array(encoded.checkpoints, checkpoint_offsets),
                "payload": to_binary_array(encoded.payload, encoded.byte_offsets),
            }
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one file's encoded documents into blocks. The input must already be sorted."""
    start = None
    for docs in split_batches(batches, "payload", BLOCK_BYTES):
        if start is None:
            start = docs["file_start"][0].as_py()
        payload, byte_offsets = flat_values(docs["payload"])
        id_counts = docs["id_count"].to_numpy()
        doc_bit_offsets = np.repeat(8 * byte_offsets[:-1], checkpoint_counts(id_counts))
        yield pa.record_batch(
            {
                "first_doc_id": docs["doc_id"][:1],
                "last_doc_id": docs["doc_id"][-1:],
                "start": [start],
                "doc_ids": [docs["doc_id"].to_numpy()],
                "id_counts": [id_counts],
                "checkpoints": [
                    docs["checkpoints"].flatten().to_numpy() + doc_bit_offsets
                ],
                "payload": [payload.tobytes()],
            }
        )
        start += int(id_counts.sum())


def _decode_blocks(
    code: pa.Table, doc_range: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    huffman = _build_huffman_code(code)
    for block in (block for batch in batches for block in batch.to_struct_array()):
        doc_ids, id_counts, checkpoints = (
            block[name].values.to_numpy()
            for name in ("doc_ids", "id_counts", "checkpoints")
        )
        doc_starts = block["start"].as_py() + lengths_to_offsets(id_counts)[:-1]
        in_range = (doc_ids >= doc_range[0]) & (doc_ids <= doc_range[1])
        checkpoints = checkpoints[np.repeat(in_range, checkpoint_counts(id_counts))]
        ids = huffman.decode(block["payload"].as_py(), checkpoints, id_counts[in_range])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[in_range],
                "start": doc_starts[in_range],
                "ids": to_binary_array(
                    ids.astype(ID_TYPE, copy=False),
                    lengths_to_offsets(id_counts[in_range]),
                ),
            }
        )
