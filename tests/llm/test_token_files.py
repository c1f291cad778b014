"""Test that length-limited Huffman codes are optimal and token files round-trip losslessly."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    library_ids,
    packed,
    read_sample_texts,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.huffman import HuffmanCode, checkpoint_counts, limited_code_lengths
from tillroll.llm.ragged import lengths_to_offsets
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.sources.tables import create_small_table

SKEWED_COUNTS = st.integers(1, 12).map(lambda n: 3**n // 7 + 1)


def make_encoded_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, ids binary")
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(SKEWED_COUNTS, min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_length):
    lengths = limited_code_lengths(np.array(counts), max_length)
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    assert lengths.max() <= max_length and (0.5**lengths).sum() <= 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError, match="cannot have codes"):
        limited_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([9, 5, 7, 2]), np.array([1, 3, 2, 3]))
    encoded = code.encode(np.array([9, 7, 2, 5]), np.array([0, 4]))
    assert encoded.payload[:2].tolist() == [0b0_10_110_11, 0b1_0000000]


@pytest.mark.parametrize("symbols, limit", [(1, 1), (2, 5), (40, 24), (3000, 12)])
def test_decodes_rows_from_checkpoints(symbols, limit):
    counts = 2 ** np.minimum(np.arange(symbols), 40)
    code = HuffmanCode(3 * np.arange(symbols), limited_code_lengths(counts, limit))
    id_counts = np.array([0, 1, 255, 256, 0, 257, 3000, 0])
    ids = 3 * np.random.default_rng(0).integers(symbols, size=id_counts.sum())
    encoded = code.encode(ids, lengths_to_offsets(id_counts))
    row_bit_offsets = np.repeat(
        8 * encoded.byte_offsets[:-1], checkpoint_counts(id_counts)
    )
    decoded = code.decode(
        encoded.payload.tobytes(), encoded.checkpoints + row_bit_offsets, id_counts
    )
    assert np.array_equal(decoded, ids)


def test_multi_file_round_trip_preserves_doc_id_order(spark, output_dir, as_if_large):
    rng = np.random.default_rng(1)
    lengths = [*rng.integers(0, 3000, 150).tolist(), 900_000, 0, 5]
    docs = [
        (3 * n - 100, packed(rng.zipf(1.3, size) % 50_000))
        for n, size in enumerate(lengths)
    ]
    write_token_files(
        make_encoded_df(spark, docs[::-1]), output_dir, ids_per_file=40_000
    )

    expected = [
        (n, start, ids) for (n, ids), start in zip(docs, accumulate(lengths, initial=0))
    ]
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected
    assert (
        collect_sorted_rows(read_token_files(spark, output_dir, (-40, 20)))
        == expected[20:41]
    )

    files = sorted(Path(output_dir, "blocks").glob("*.parquet"))
    stored_doc_ids = [
        n
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for n in ids
    ]
    assert len(files) > 5 and stored_doc_ids == [n for n, _ in docs]
    assert sum(file.stat().st_size for file in files) < sum(lengths)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, None)], [(1, 0, b"")]),
        (
            [(2, packed([7])), (None, packed([8])), (2, packed([7])), (3, None)],
            [(2, 0, packed([7])), (2, 1, packed([7])), (3, 2, b"")],
        ),
    ],
)
def test_handles_edge_case_rows(spark, output_dir, rows, expected):
    write_token_files(make_encoded_df(spark, rows), output_dir)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected


def test_exported_ids_match_reference_tokenizer(spark, sample_dir, byte_vocabulary):
    docs = sorted(read_sample_texts(sample_dir).items())
    all_ids = [
        [*library_ids(byte_vocabulary, text), jobs.EOS_TOKEN_ID] for _, text in docs
    ]
    start_offsets = accumulate(map(len, all_ids), initial=0)
    assert collect_sorted_rows(jobs.export_token_files(spark, sample_dir)) == [
        (n, start, len(ids), zlib.crc32(packed(ids)))
        for (n, _), start, ids in zip(docs, start_offsets, all_ids)
    ]
