"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document stores a `SegmentTree` whose leaves are spans of complete pre-tokens. An edit
re-encodes only the affected leaves and updates the sums on their paths to the root.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from tillroll.llm.corpus import prepare_texts
from tillroll.llm.ragged import (
    flat_values,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
    split_batches,
)
from tillroll.llm.segment_tree import CHARS, TOKENS, SegmentTree
from tillroll.llm.tokenizing import ID_TYPE, ChunkEncoder, WorkerCache, library_encoder

# Spans are split evenly into leaves of at least this many pre-tokens, but fewer than twice as many.
LEAF_CHUNKS = 16
EDITS_TYPE = "array<struct<position: long, deleted: long, inserted: string>>"

_TOKEN_COUNTS_SCHEMA = (
    "doc_id long, text string, tree binary, n_tokens long, encoded_chars long"
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build the token counts table to store for later incremental updates.

    Returns ``doc_id``, ``text``, ``tree``, ``n_tokens`` and ``encoded_chars``. Null text is treated
    as empty and has no tokens. Each input row produces one output row, even if its ID is duplicated
    or null. No shuffle is required.
    """
    null_columns = {"tree": lit(None).cast("binary"), "edits": lit(None)}
    return apply_edits(
        docs.select("doc_id", "text").withColumns(null_columns), tokenizer_path
    )


def with_edits(counts_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a log of ``doc_id, edit_no, position, deleted, inserted``.

    All edits for a document are collected into one row, so split very long logs across runs.
    Ties on ``edit_no`` are broken by the other columns. Edits to unknown documents are ignored.
    """
    entry = struct("edit_no", struct("position", "deleted", "inserted").alias("edit"))
    edits = sort_array(collect_list(entry))["edit"].alias("edits")
    return counts_df.drop("edits").join(
        edits_df.groupBy("doc_id").agg(edits), "doc_id", "left"
    )


def apply_edits(counts_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits`` in order and return the updated `count_tokens` table.

    An edit replaces ``deleted`` characters at ``position`` with ``inserted``. Positions are
    zero-based and refer to the text after all preceding edits. Ranges are clamped to the text.
    Null numbers default to 0, null strings to empty, and a null edit or edit list is a no-op.
    A tree is rebuilt if it is null or its length does not match the text. ``encoded_chars`` is the
    number of characters encoded in this step.
    """
    encoder = WorkerCache(counts_df.sparkSession, tokenizer_path, library_encoder)
    prepared_df = prepare_texts(counts_df, "tree", col("edits").cast(EDITS_TYPE))
    return prepared_df.mapInArrow(
        partial(_apply_edits_to_batches, encoder), _TOKEN_COUNTS_SCHEMA
    )


@dataclass
class _Document:
    text: str
    tree: SegmentTree | None
    edits: Iterator[dict]
    encoded_chars: int = 0

    def edit(
        self, position: int | None, deleted: int | None, inserted: str | None
    ) -> tuple:
        """Edit the text and return the first and last leaf indices to replace, plus their new text."""
        start = min(max(position or 0, 0), len(self.text))
        end = min(start + max(deleted or 0, 0), len(self.text))
        # Include an unchanged character on each side so the span's ends stay pre-token boundaries.
        first_leaf, span_start, _ = self.tree.locate(start - 1)
        last_leaf, _, span_end = self.tree.locate(end)
        span = self.text[span_start:start] + (inserted or "") + self.text[end:span_end]
        self.text = self.text[:span_start] + span + self.text[span_end:]
        self.encoded_chars += len(span)
        return first_leaf, last_leaf, span


def _apply_edits_to_batches(
    encoder: WorkerCache[ChunkEncoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        docs = _load_documents(encoder.get(), batch)
        # Batch the encoding across documents: all first edits, then all second edits, and so on.
        pending = docs
        while next_edits := [
            (doc, edit) for doc in pending if (edit := next(doc.edits, None))
        ]:
            pending = [doc for doc, _ in next_edits]
            first_leaves, last_leaves, spans = zip(
                *(doc.edit(**edit) for doc, edit in next_edits)
            )
            for doc, *replacement in zip(
                pending, first_leaves, last_leaves, _build_leaves(encoder.get(), spans)
            ):
                doc.tree.replace(*replacement)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": [doc.text for doc in docs],
                "tree": [doc.tree.to_bytes() for doc in docs],
                "n_tokens": [doc.tree.total(TOKENS) for doc in docs],
                "encoded_chars": [doc.encoded_chars for doc in docs],
            }
        )


def _load_documents(encoder: ChunkEncoder, batch: pa.RecordBatch) -> list[_Document]:
    """Load a batch's documents, rebuilding trees that are missing or do not match the text length."""
    rows = zip(*(batch[name].to_pylist() for name in ("text", "tree", "edits")))
    docs = [
        _Document(
            text,
            SegmentTree.from_bytes(tree) if tree else None,
            filter(None, edits or ()),
        )
        for text, tree, edits in rows
    ]
    to_rebuild = [
        doc for doc in docs if not doc.tree or doc.tree.total(CHARS) != len(doc.text)
    ]
    for doc, leaves in zip(
        to_rebuild, _build_leaves(encoder, [doc.text for doc in to_rebuild])
    ):
        doc.tree, doc.encoded_chars = SegmentTree.of_leaves(leaves), len(doc.text)
    return docs


def _build_leaves(encoder: ChunkEncoder, spans: list[str]) -> list[np.ndarray]:
    """Split each text span into leaves and return their character and token counts."""
    column = pa.array(spans, pa.string())
    chunks = encoder.chunks(column)
    chunk_counts = np.diff(chunks.firsts)
    leaf_counts = np.maximum(chunk_counts // LEAF_CHUNKS, np.minimum(chunk_counts, 1))
    span_ids = parent_indices(leaf_counts)
    relative_offsets = (
        concat_ranges(0, leaf_counts) * chunk_counts[span_ids] // leaf_counts[span_ids]
    )
    leaf_offsets = np.append(
        chunks.firsts[span_ids] + relative_offsets, chunks.firsts[-1]
    )

    is_char_start = flat_values(column)[0] & 0xC0 != 0x80
    char_counts = row_sums(is_char_start, chunks.cuts[leaf_offsets], np.int64)
    token_counts = np.diff(flat_values(chunks.ids, ID_TYPE)[1][leaf_offsets])
    return np.split(
        np.stack([char_counts, token_counts], axis=1),
        lengths_to_offsets(leaf_counts)[1:-1],
    )
