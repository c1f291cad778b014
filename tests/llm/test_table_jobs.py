"""Test the jobs that write tables by running them sequentially through the CLI."""

import pandas as pd
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import library_ids, generate_text, unpacked
from tillroll import cli
from tillroll.llm import jobs
from tillroll.llm.__main__ import JOBS
from tillroll.llm.corpus import read_corpus
from tillroll.sources.tables import table_path

COLUMNS = {
    "documents": ["doc_id", "text"],
    "edits": ["doc_id", "edit_no", "position", "deleted", "inserted"],
}


@pytest.fixture
def run(spark, tmp_path_factory, monkeypatch):
    """Provide a function that runs a job with a new output directory and returns its path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(job_name: str, input_dir: str, *options: str) -> str:
        output_dir = str(tmp_path_factory.mktemp("output"))
        cli.main([job_name, input_dir, output_dir, *options], JOBS)
        return output_dir

    return run_job


@pytest.fixture
def folder_with(tmp_path_factory):
    def write_input_table(table_name: str, rows) -> str:
        input_dir = str(tmp_path_factory.mktemp("input"))
        pd.DataFrame(rows, columns=COLUMNS[table_name]).to_parquet(
            table_path(input_dir, table_name)
        )
        return input_dir

    return write_input_table


def test_written_sequences_match_packing_plan(spark, run, folder_with, byte_vocabulary):
    texts = {0: None, **{n: generate_text(97 * n, n) for n in range(1, 12)}}
    input_dir = folder_with("documents", texts.items())
    sequences_df = spark.read.parquet(f"{run('write_sequences', input_dir)}/sequences")
    sequences = dict(collect_sorted_rows(sequences_df, "sequence_id", "ids"))
    ids_by_doc = {n: [] for n in texts}
    plan_columns = "doc_id", "piece", "sequence_id", "offset", "length"
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        jobs.pack_documents(spark, input_dir), *plan_columns
    ):
        ids_by_doc[doc_id] += unpacked(sequences[sequence_id])[offset : offset + length]
    assert ids_by_doc == {
        n: [*library_ids(byte_vocabulary, texts[n]), jobs.EOS_TOKEN_ID] for n in texts
    }


def test_successive_edit_logs_update_stored_token_counts(
    spark, run, folder_with, byte_vocabulary
):
    counts_dir = run(
        "count_document_tokens", folder_with("documents", [(1, "one two"), (2, "same")])
    )
    for edit in [(1, 1, 3, 0, " and"), (1, 1, 0, 3, "Twenty-one")]:
        counts_dir = run(
            "update_token_counts",
            folder_with("edits", [edit]),
            "--counts-dir",
            counts_dir,
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{counts_dir}/token_counts"), "text", "n_tokens"
    ) == [
        (text, len(library_ids(byte_vocabulary, text)))
        for text in ("Twenty-one and two", "same")
    ]


def test_deduplicates_batch_against_indexed_corpus(spark, run, folder_with):
    history_dir = folder_with("documents", [(1, "old"), (2, None)])
    batch_dir = folder_with(
        "documents", [(10, "old"), (11, "new"), (12, "new"), (13, "")]
    )
    options = (
        "--history-dir",
        history_dir,
        "--index-dir",
        run("index_documents", history_dir),
    )
    unseen_dir = f"{run('remove_seen_documents', batch_dir, *options)}/unseen"
    assert collect_sorted_rows(read_corpus(spark, unseen_dir)) == [(12, "new")]
