"""Test near-deduplication against brute force, plus its signatures and connected components."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches,
    make_corpus_df,
    reference_components,
    words,
)
from tillroll.llm import jobs, near_dedup
from tillroll.llm.components import connected_components
from tillroll.llm.hashing import mix64
from tillroll.llm.near_dedup import drop_near_duplicates, near_duplicates
from tillroll.llm.ragged import lengths_to_offsets
from tillroll.llm.superminhash import hash_shingles, compute_signatures
from tillroll.sources.tables import create_small_table
from tillroll.sources.workspace import measured


def reference_shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force_near_duplicates(texts: dict[int, str], threshold: str) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    components = reference_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), components[n], components[n] == n) for n in shingles
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified on their full shingle sets in each pass."""
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    return pair_counts


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\x00 \n\x0b\xa0", max_size=60), min_size=1, max_size=4))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, offsets = hash_shingles(pa.array(texts), 5)
    shingle_sets = [
        (set(hashes[a:b]), reference_shingles(t))
        for (a, b), t in zip(pairwise(offsets), texts)
    ]
    for hashed_a, raw_a in shingle_sets:
        assert all(
            len(hashed_a & hashed_b) == len(raw_a & raw_b)
            for hashed_b, raw_b in shingle_sets
        )


def test_early_termination_does_not_change_signatures():
    def compute_slot_values(elements: np.ndarray, num_slots: int) -> np.ndarray:
        rows = np.arange(len(elements))
        order = np.tile(np.arange(num_slots), (len(elements), 1))
        values = np.zeros_like(order)
        for rank in range(num_slots):
            high_bits, fraction = np.divmod(mix64(elements, rank), np.uint64(2**32))
            swap_idx = rank + high_bits.astype(int) * (num_slots - rank) // 2**32
            order[rows, rank], order[rows, swap_idx] = (
                order[rows, swap_idx],
                order[rows, rank],
            )
            values[rows, order[:, rank]] = rank * 2**32 + fraction
        return values

    offsets = lengths_to_offsets([1, 3, 40, 40_000, 700])
    elements = mix64(np.arange(offsets[-1]))
    expected = [
        compute_slot_values(elements[a:b], 64).min(axis=0) for a, b in pairwise(offsets)
    ]
    assert np.array_equal(compute_signatures(elements, offsets, 64), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(2000 * 40)).reshape(2000, 40)
    subsets = unions[:, :30], unions[:, 10:]
    left, right = (
        compute_signatures(subset.ravel(), 30 * np.arange(2001), 128)
        for subset in subsets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(1)
    chain = list(pairwise(range(-60, 60)))
    star = [(1000, n) for n in range(100, 200)]
    edges = (
        chain
        + star
        + [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    )
    result_df = connected_components(
        create_small_table(spark, edges, "a long, b long"), measured, 40
    )
    assert dict(result_df.collect()) == reference_components(
        {n for edge in edges for n in edge}, edges
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches(
        jobs.find_near_duplicates(spark, sample_dir),
        jobs.NEAR_DUPLICATES_SQL,
        sample_dir,
    )


@pytest.mark.parametrize(
    "threshold, centres", [("0.8", True), ("0.85", True), ("0.85", False)]
)
def test_skewed_buckets_match_brute_force(
    spark, as_if_large, monkeypatch, threshold, centres
):
    if not centres:
        # Bucket centres find almost every match, so disable them to test the exact filters alone.
        empty_pairs_df = create_small_table(spark, [], "a long, b long")
        monkeypatch.setattr(
            near_dedup, "_pairs_with_centres", lambda *_: empty_pairs_df
        )

    rng = random.Random(2)
    original = words(150, 1)
    prefix = words(70, 2)
    window_source = words(400, 3)
    texts = [original] * 150
    for n in range(120):
        edited = list(original)
        for _ in range(rng.randint(1, 5)):
            edited[rng.randrange(0, 150, 10)] = rng.choice(["x", "y", f"z{n}"])
        texts.append(edited)
    texts += [prefix + words(rng.randint(3, 40), 100 + n) for n in range(100)]
    texts += [
        window_source[start : start + 100] for start in rng.sample(range(300), 70)
    ]
    # Add pairs with Jaccard similarity exactly at and just below each threshold.
    for seed, num_shared in enumerate([85, 84, 80, 79], start=10):
        texts += [words(104, seed), words(num_shared + 4, seed)]
    rng.shuffle(texts)

    docs = dict(enumerate(map(" ".join, texts)))
    result_df = near_duplicates(make_corpus_df(spark, docs.items()), float(threshold))
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        docs, threshold
    )


def test_avoids_all_pairs_comparison_just_below_threshold(spark, compared):
    rng = random.Random(3)
    original = words(150)
    docs = {}
    for n in range(400):
        edit_positions = rng.sample(range(150), 1 + n % 2)
        docs[n] = " ".join(
            f"z{n}" if i in edit_positions else word for i, word in enumerate(original)
        )

    assert collect_sorted_rows(
        near_duplicates(make_corpus_df(spark, docs.items()), 0.85)
    ) == brute_force_near_duplicates(docs, "0.85")
    assert compared[0] <= near_dedup.BANDS * len(docs) and sum(compared[1:]) <= len(
        docs
    )


def test_handles_edge_case_rows(awkward_docs):
    deduplicated_df = drop_near_duplicates(awkward_docs)
    assert deduplicated_df.columns == awkward_docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        row for row in enumerate(EDGE_CASE_TEXTS) if row[0] != 4
    ]


def test_handles_empty_corpus(no_docs):
    assert near_duplicates(no_docs).isEmpty()


def test_rejects_threshold_too_low_for_lsh_bands(no_docs):
    with pytest.raises(ValueError, match="cannot find pairs"):
        near_duplicates(no_docs, 0.1)
