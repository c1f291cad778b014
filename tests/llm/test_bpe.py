"""Test byte-pair encoding and the chunked encoder against the ``tokenizers`` library."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    library_ids,
    library_tokenizer,
    packed,
    generate_text,
    read_sample_texts,
    unpacked,
)
from tillroll.llm import jobs
from tillroll.llm.bpe import BytePairCodec, decode_ids, encode_texts, merge_symbols
from tillroll.llm.tokenizing import ChunkEncoder, library_encoder, get_tokenizer_path
from tillroll.sources.tables import create_small_table

FRAGMENTS = [
    *" \n\t,.!'#-/sSaé×1\x85\xa0\u0301\u2003\u3000",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=[jobs.WORD_VOCABULARY, jobs.BYTE_VOCABULARY])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path) -> BytePairCodec:
    return BytePairCodec(Path(path).read_text("utf-8"))


@pytest.fixture(scope="module")
def chunked(path) -> ChunkEncoder:
    return library_encoder(Path(path).read_text("utf-8"))


def test_merges_lowest_rank_first_then_leftmost():
    ranks = {(2, 3): 0, (1, 2): 1, (1, 1): 2, (1, 23): 3}
    merged_ids = [23, 12, 11, 123]
    assert merge_symbols([1, 2, 3], ranks, merged_ids) == [123]
    assert merge_symbols([1, 1, 1], ranks, merged_ids) == [11, 1]
    assert merge_symbols([], ranks, merged_ids) == []


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(path, codec, chunked, texts):
    text_array = pa.array(texts, pa.string())
    expected = [library_ids(path, text) for text in texts]
    encoded = codec.encode(text_array)
    assert list(map(unpacked, encoded.to_pylist())) == expected
    assert chunked.encode(text_array)[0].tolist() == sum(expected, [])
    decode = library_tokenizer(path).decode
    assert codec.decode(encoded).to_pylist() == [decode(ids, False) for ids in expected]


def test_full_cache_does_not_change_token_ids():
    encoder = ChunkEncoder(lambda text: list(text.encode()), capacity=800)
    for text in (generate_text(15, seed) for seed in [1, 2, 1, 1]):
        assert encoder.encode(pa.array([text]))[0].tolist() == list(text.encode())


def test_rejects_tokenizer_that_crosses_word_boundaries():
    with pytest.raises(ValueError, match="does not split"):
        ChunkEncoder(lambda text: [len(text)])


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    path = get_tokenizer_path(jobs.WORD_VOCABULARY)

    def compute_count_and_digests(ids: list[int]) -> tuple:
        payloads = packed(ids), library_tokenizer(path).decode(ids, False).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_count_and_digests(library_ids(path, text)))
        for doc_id, text in read_sample_texts(sample_dir).items()
    ]
    assert collect_sorted_rows(jobs.encode_and_decode(spark, sample_dir)) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(awkward_docs, no_docs, path):
    actual = [
        (doc_id, unpacked(ids))
        for doc_id, ids in encode_texts(awkward_docs, path).collect()
    ]
    expected = [
        (doc_id, library_ids(path, text))
        for doc_id, text in collect_sorted_rows(awkward_docs, "doc_id", "text")
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert encode_texts(no_docs, path, with_decoded=True).isEmpty()


def test_decodes_null_empty_and_invalid_token_ids(spark, path):
    sequences = [[], [158, 159], [64, 999_999, 65]]
    encoded_df = create_small_table(
        spark, enumerate([None, *map(packed, sequences)]), "doc_id long, ids binary"
    )
    expected = ["", *(library_tokenizer(path).decode(ids, False) for ids in sequences)]
    assert collect_sorted_rows(decode_ids(encoded_df, path)) == list(
        enumerate(expected)
    )
