"""Test exact deduplication and its underlying minimal perfect hash."""

import numpy as np
import pytest
from pyspark.sql.functions import substring

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_matches, make_corpus_df
from tillroll.llm import exact_dedup, jobs
from tillroll.llm.exact_dedup import (
    DedupHistory,
    drop_exact_duplicates,
    exact_duplicates,
    index_history,
    sha256,
)
from tillroll.llm.perfect_hash import build_levels, look_up_slots


def random_digests(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 30_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = random_digests(count)
    keys[:, :3] = 7
    levels = build_levels(keys)
    assert sorted(look_up_slots(levels, keys)) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 4 * count + 256


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        build_levels(random_digests(5)[[0, 1, 1]])


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.find_exact_duplicates(spark, sample_dir)
    assert_matches(result_df, jobs.EXACT_DUPLICATES_SQL, sample_dir)


def test_handles_skewed_input_with_hot_key(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(exact_dedup, "REPEATS_PER_CHECK", 10)
    texts = {
        doc_id: "hot" if doc_id % 3 == 0 else f"text {doc_id % 410}"
        for doc_id in range(-300, 300)
    }
    ids_by_text = {
        text: [doc_id for doc_id in texts if texts[doc_id] == text]
        for text in texts.values()
    }
    result_df = exact_duplicates(
        make_corpus_df(spark, texts.items()), digests_per_shard=40
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id", "group_size") == [
        (doc_id, max(ids_by_text[text]), len(ids_by_text[text]))
        for doc_id, text in texts.items()
    ]


def test_stored_history_takes_precedence_over_new_batch(spark, output_dir):
    history_df = make_corpus_df(spark, [(1, "old"), (2, "old"), (3, "other")])
    index_history(history_df, output_dir)
    history = DedupHistory(history_df, spark.read.parquet(output_dir))
    batch_df = make_corpus_df(
        spark, [(10, "old"), (11, "new"), (12, "new"), (13, "Old")]
    )
    result_df = exact_duplicates(batch_df, history, digests_per_shard=1)
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "kept", "in_history"
    ) == [
        (10, 2, False, True),
        (11, 12, False, False),
        (12, 12, True, False),
        (13, 13, True, False),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = make_corpus_df(spark, enumerate(["ax", "ay", "ax", "bx", "az", "az"]))
    # Hash only the first character to force collisions between distinct texts.
    result_df = exact_duplicates(
        docs, digest=lambda text: sha256(substring(text, 1, 1))
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id", "group_size") == [
        (0, 2, 2),
        (1, 1, 1),
        (2, 2, 2),
        (3, 3, 1),
        (4, 5, 2),
        (5, 5, 2),
    ]


def test_handles_edge_case_rows(awkward_docs):
    deduplicated_df = drop_exact_duplicates(awkward_docs)
    assert deduplicated_df.columns == awkward_docs.columns
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text")
        == list(enumerate(EDGE_CASE_TEXTS))[1:]
    )


def test_handles_empty_input(no_docs):
    assert exact_duplicates(no_docs).isEmpty()
