"""Test the corpus pipeline with synthetic cases added to the sample documents."""

from unittest.mock import Mock

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tillroll.llm.pseudonyms import SECRET_CONFIG_KEY
from tillroll.session import session_settings
from tillroll.sources.tables import table_path

# Synthetic card number for testing.
CARD = "4111 1111 1111 1111"


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, output_dir
):
    docs, labels = (
        pd.read_parquet(table_path(sample_dir, name))
        for name in ("documents", "labels")
    )
    toxic_ids = set(labels["doc_id"][labels["toxic"] == 1])
    clean_words = " ".join(docs.merge(labels[labels["toxic"] == 0])["text"]).split()
    pii_text = " ".join([*clean_words[::300], CARD])
    synthetic_docs = pd.DataFrame(
        {
            "doc_id": [-4, -3, -2, -1],
            "text": [pii_text, pii_text, f"So {pii_text}", None],
        }
    )
    pd.concat([docs, synthetic_docs.assign(n_chars=0)]).to_parquet(
        table_path(tmp_path, "documents"), index=False
    )
    labels.to_parquet(table_path(tmp_path, "labels"))

    plan_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(docs.columns) for df in stage_dfs)
    non_toxic, exact_deduped, near_deduped, pseudonymised = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    assert len(toxic_ids & non_toxic.keys()) <= 0.1 * len(toxic_ids)
    assert len(set(labels["doc_id"]) - toxic_ids - non_toxic.keys()) <= 0.02 * len(
        labels
    )
    assert sorted(map(str, exact_deduped.values())) == sorted(
        set(map(str, non_toxic.values()))
    )
    assert [
        [n for n in stage_docs if n < 0]
        for stage_docs in (non_toxic, exact_deduped, near_deduped)
    ] == [
        [-4, -3, -2, -1],
        [-3, -2, -1],
        [-3, -1],
    ]
    assert (
        non_toxic.items() > exact_deduped.items() > near_deduped.items()
        and pseudonymised.keys() == near_deduped.keys()
    )
    assert (
        CARD not in pseudonymised[-3]
        and len(pseudonymised[-3]) == len(pii_text)
        and pseudonymised[-1] is None
    )
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(plan_df, "doc_id")
    } == pseudonymised.keys()


def test_empty_corpus_returns_empty_plan(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(table_path(sample_dir, name))[:0], table_path(tmp_path, name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_rerun_resumes_from_failed_stage(spark, sample_dir, output_dir, monkeypatch):
    first_stage = Mock(return_value=spark.range(3))
    second_stage = Mock(
        side_effect=[OSError("stopped"), spark.range(2), spark.range(1)]
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )

    def run_pipeline() -> tuple[int, int, int]:
        row_count = corpus_pipeline.run(spark, sample_dir, output_dir).count()
        return row_count, first_stage.call_count, second_stage.call_count

    with pytest.raises(OSError, match="stopped"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == (2, 1, 2)
    assert second_stage.call_args.args[1].count() == 3
    with session_settings(spark, {SECRET_CONFIG_KEY: "made up for the test"}):
        assert run_pipeline() == (1, 2, 3)
