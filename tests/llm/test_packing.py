"""Test that packing preserves token IDs, is contiguous and follows the sum-of-squares heuristic."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    library_ids,
    packed,
    read_sample_texts,
    unpacked,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from tillroll.sources.tables import create_small_table


def sequence_lengths(plan_df, capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        plan_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def expected_pieces(texts: dict[int, str], vocabulary: str) -> list[tuple]:
    pieces = []
    for doc_id, text in sorted(texts.items()):
        ids = [*library_ids(vocabulary, text), jobs.EOS_TOKEN_ID]
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            pieces.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    end - start,
                    zlib.crc32(packed(ids[start:end])),
                )
            )
    return pieces


def test_bin_assignment_minimises_sum_of_squares():
    def sum_of_squares(gaps: list[int], bin_id: int, length: int) -> int:
        updated_gaps = [
            gap - length * (n == bin_id) for n, gap in enumerate([*gaps, 20])
        ]
        return sum(
            count**2 for gap, count in Counter(updated_gaps).items() if 0 < gap < 20
        )

    lengths, gaps = np.random.default_rng(3).integers(1, 21, 400), []
    for length, bin_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        candidates = [n for n, gap in enumerate(gaps) if gap >= length]
        if not candidates or len(gaps) < lengths.sum() / 20:
            candidates.append(len(gaps))
        assert bin_id in candidates
        assert sum_of_squares(gaps, bin_id, length) == min(
            sum_of_squares(gaps, n, length) for n in candidates
        )
        gaps += [20] * int(bin_id == len(gaps))
        assert offset == 20 - gaps[bin_id]
        gaps[bin_id] -= length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        pack_sum_of_squares(np.array([9]), 8)


def test_job_packs_all_tokens_near_optimally(spark, sample_dir, byte_vocabulary):
    plan_df = jobs.pack_documents(spark, sample_dir)
    expected = expected_pieces(read_sample_texts(sample_dir), byte_vocabulary)
    assert collect_sorted_rows(plan_df.drop("sequence_id", "offset")) == expected
    lengths = sequence_lengths(plan_df, 1024)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 1024)


def test_sharded_packing_preserves_all_documents(spark, as_if_large):
    docs = {n: list(range(100 * n, 100 * n + n % 19)) for n in range(200)}
    rows = [*((n, packed(ids)) for n, ids in docs.items()), (200, None)]
    pieces_df = split_into_pieces(
        create_small_table(spark, rows, "doc_id long, ids binary"), 8
    )
    plan_df = pack_pieces(with_conflicting_columns(pieces_df), 8, pieces_per_shard=50)
    sequence_lengths(plan_df, 8)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(plan_df), "sequence_id", "ids")
    )
    ids_by_doc = defaultdict(list)
    placements = collect_sorted_rows(
        plan_df, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        ids_by_doc[doc_id] += unpacked(sequences[sequence_id])[offset : offset + length]
    assert ids_by_doc == {n: ids for n, ids in docs.items() if ids}


def test_handles_edge_case_rows(awkward_docs, no_docs, byte_vocabulary):
    plan_df = jobs.build_packing_plan(awkward_docs)
    expected = expected_pieces(dict(enumerate(EDGE_CASE_TEXTS)), byte_vocabulary)
    assert collect_sorted_rows(plan_df.drop("sequence_id", "offset")) == expected
    sequence_lengths(plan_df, 1024)
    assert jobs.build_packing_plan(no_docs).isEmpty()
