"""Test that incremental token counts match a full re-encoding of the edited text."""

import random

from pyspark.sql.functions import lit, replace

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_corpus_df, library_ids, generate_text
from tillroll.llm.token_counts import apply_edits, count_tokens, with_edits
from tillroll.sources.tables import create_small_table
from tillroll.sources.workspace import measured

# Synthetic fragments that shift token boundaries: whitespace, contractions, a split special token.
FRAGMENTS = [
    *"  \n\n,.!'sé1\xa0\U0001f600",
    " the",
    " word",
    "'ll",
    "<|endof",
    "text|>",
]


def make_edits_df(spark, rows):
    schema = "doc_id long, edit_no int, position long, deleted long, inserted string"
    return create_small_table(spark, rows, schema)


def test_counts_match_full_recount_after_random_edit_batches(spark, byte_vocabulary):
    rng = random.Random(4)

    def make_random_text(num_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=num_fragments))

    texts = {n: make_random_text(rng.choice([0, 3, 200, 1500])) for n in range(150)}
    counts_df = count_tokens(make_corpus_df(spark, texts.items()), byte_vocabulary)
    for _ in range(2):
        edits = []
        for edit_no, doc_id in enumerate(rng.choices(range(140), k=2500)):
            text, inserted = texts[doc_id], make_random_text(
                rng.choice([0, 1, 1, 2, 300])
            )
            position = rng.randint(0, len(text))
            deleted = rng.choice([0, 0, 1, 2, 5, 600])
            texts[doc_id] = text[:position] + inserted + text[position + deleted :]
            edits.append((doc_id, edit_no, position, deleted, inserted))
        counts_df = measured(
            apply_edits(
                with_edits(counts_df, make_edits_df(spark, edits)), byte_vocabulary
            )
        )
        assert collect_sorted_rows(counts_df, "doc_id", "text", "n_tokens") == [
            (n, text, len(library_ids(byte_vocabulary, text)))
            for n, text in texts.items()
        ]


def test_small_edit_reencodes_only_a_small_window(spark, byte_vocabulary):
    counts_df = count_tokens(
        make_corpus_df(spark, [(1, generate_text(50_000)), (2, generate_text(99))]),
        byte_vocabulary,
    )
    edits_df = make_edits_df(spark, [(1, 1, 123_456, 4, "new")])
    edited_df = apply_edits(with_edits(counts_df, edits_df), byte_vocabulary)
    encoded_chars = dict(collect_sorted_rows(edited_df, "doc_id", "encoded_chars"))
    assert 0 < encoded_chars[1] < 400 and encoded_chars[2] == 0


def test_handles_edge_case_edits(spark, byte_vocabulary):
    counts_df = count_tokens(
        make_corpus_df(spark, [(1, "one two"), (2, None), (3, "old")]), byte_vocabulary
    )
    stale_df = counts_df.withColumn(
        "text", replace("text", lit("old"), lit("changed by hand"))
    )
    edits = [
        (1, 1, 99, 99, "!"),
        (1, 2, -5, -1, ">"),
        (1, 3, None, None, None),
        (2, None, 0, 0, "ab"),
        (2, None, 0, 0, "ab"),
        (9, 1, 0, 0, "x"),
        (None, 1, 0, 0, "x"),
    ]
    edited_df = apply_edits(
        with_edits(stale_df, make_edits_df(spark, edits)), byte_vocabulary
    )
    assert collect_sorted_rows(edited_df, "text", "n_tokens") == [
        (text, len(library_ids(byte_vocabulary, text)))
        for text in (">one two!", "abab", "changed by hand")
    ]


def test_handles_edge_case_rows(awkward_docs, no_docs, byte_vocabulary):
    assert collect_sorted_rows(
        count_tokens(awkward_docs, byte_vocabulary), "doc_id", "n_tokens"
    ) == [
        (n, len(library_ids(byte_vocabulary, text)))
        for n, text in collect_sorted_rows(awkward_docs, "doc_id", "text")
    ]
    assert count_tokens(no_docs, byte_vocabulary).isEmpty()
