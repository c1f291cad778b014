"""Test the quality and toxicity classifiers on held-out labels and model-specific cases."""

import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, format_string, when

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_corpus_df, generate_text, words
from tillroll.llm import jobs
from tillroll.llm.corpus import read_corpus
from tillroll.llm.quality import FactorisationMachine, score_quality, train_quality
from tillroll.llm.quality_features import SparseRows
from tillroll.llm.subwords import SubwordBags
from tillroll.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tillroll.llm.training import SampleLimit, collect_labelled_sample
from tillroll.sources.tables import create_small_table, table_path

MODELS = [(train_quality, score_quality), (train_toxicity, score_toxicity)]


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize(
    "job, label, folds, fold",
    [(jobs.rate_quality, "quality", 3, 1), (jobs.rate_toxicity, "toxic", 5, 0)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label, folds, fold
):
    docs, labels = (
        pd.read_parquet(table_path(sample_dir, name))
        for name in ("documents", "labels")
    )
    scores = job(spark, sample_dir).toPandas().sort_values("doc_id", ignore_index=True)
    assert list(scores["doc_id"]) == sorted(docs["doc_id"])
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scores["doc_id"]
    ]
    holdout = scores[scores["held_out"]].merge(labels)
    assert (holdout["predicted"] == holdout[label]).groupby(
        holdout[label]
    ).mean().min() >= 0.85

    labels.loc[labels["doc_id"].isin(holdout["doc_id"]), label] ^= 1
    labels.to_parquet(table_path(tmp_path, "labels"))
    docs.assign(lang="xx", source="none")[::-1].to_parquet(
        table_path(tmp_path, "documents")
    )
    rerun_scores = (
        job(spark, str(tmp_path)).toPandas().sort_values("doc_id", ignore_index=True)
    )
    assert rerun_scores.equals(scores)


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        np.array([0.3]), rng.normal(size=(9, 1)), rng.normal(size=(9, 4))
    )
    dense = (
        rng.normal(size=(6, 9))
        * (rng.random((6, 9)) < 0.5)
        * (np.arange(6) > 0)[:, None]
    )
    interactions = np.triu(model.factors @ model.factors.T, 1)
    expected = [0.3 + x @ model.weights[:, 0] + x @ interactions @ x for x in dense]
    sparse = SparseRows.of(*np.nonzero(dense), dense[dense != 0], 6)
    assert model.logits(sparse)[0] == pytest.approx(expected, abs=1e-4)


def test_learns_word_and_metadata_interaction(spark):
    """The classes are not linearly separable, so the model must learn a feature interaction."""
    docs = make_corpus_df(
        spark, [(doc_id, ["alpha", "omega"][doc_id % 2]) for doc_id in range(80)]
    )
    docs = docs.withColumn(
        "text", concat_ws(" ", "text", format_string("w%03d", "doc_id"))
    )
    docs = docs.withColumn("shelf", when(col("doc_id") % 4 < 2, "upper"))
    labels = [(doc_id, int(doc_id % 4 in (0, 3))) for doc_id in range(80)]
    model = train_quality(docs, make_labels_df(spark, labels[:60]), metadata=["shelf"])
    assert (
        collect_sorted_rows(score_quality(docs, model), "doc_id", "predicted") == labels
    )


def test_detects_unseen_misspellings_anywhere_in_text(spark):
    # The insults are nonsense words invented for this test.
    rng = random.Random(5)
    vocabulary = words(300)
    insults = ["blorfnugget", "snazzwhump"]

    def make_text(*extra_words: str) -> str:
        return " ".join([*rng.choices(vocabulary, k=50), *extra_words])

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    docs = make_corpus_df(
        spark,
        [(doc_id, make_text(*rng.sample(insults, toxic))) for doc_id, toxic in labels],
    )
    model = train_toxicity(docs, make_labels_df(spark, labels))
    text_with_toxic_suffix = " ".join(
        [*(make_text() for _ in range(200)), *insults * 150]
    )
    unseen_texts = [
        make_text(),
        make_text("cloudberry"),
        make_text("BLORFNUGET!"),
        make_text("snazzwhumpz"),
        text_with_toxic_suffix,
    ]
    assert collect_sorted_rows(
        drop_toxic(make_corpus_df(spark, enumerate(unseen_texts)), model), "doc_id"
    ) == [(0,), (1,)]


def test_drops_toxic_documents_without_shuffle(
    spark, sample_dir, awkward_docs, no_docs
):
    model = jobs.build_toxicity_model(spark, sample_dir)
    for docs in (read_corpus(spark, sample_dir), awkward_docs, no_docs):
        filtered_df = drop_toxic(docs, model)
        assert filtered_df.columns == docs.columns
        assert not re.search(
            "Exchange|Join", filtered_df._jdf.queryExecution().executedPlan().toString()
        )
        expected_df = score_toxicity(docs, model).where(
            "predicted = 0 AND doc_id IS NOT NULL"
        )
        assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
            expected_df, "doc_id"
        )


def test_subword_bags_contain_character_ngrams_of_each_word():
    bags = SubwordBags.of(pa.array(["Éab, éab", "", "x abcdefgh", " ... "]))
    assert bags.sizes.tolist() == [2 * (2 + 1), 0, 7 + 6 + 5 + 4, 0]


def test_labelled_sample_respects_size_limits(spark):
    docs = make_corpus_df(
        spark,
        [
            (doc_id, generate_text(20 if doc_id % 2 else 200, doc_id))
            for doc_id in range(200)
        ],
    )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(200)])
    sample = collect_labelled_sample(
        docs.select("doc_id", "text"), labels_df, SampleLimit(40, 10_000)
    )
    sizes = (
        sample.to_pandas()
        .groupby("label")["text"]
        .agg(["count", lambda t: t.str.len().sum()])
    )
    assert sizes["count"].tolist() == [3, 20] and sizes.iloc[:, 1].max() <= 5_000


@pytest.mark.parametrize("train, score", MODELS)
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(3, 1)],
        [(0, 0), (3, 1), (3, 0), (5, 0), (6, None), (7, 9), (None, 1), (99, 1)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, awkward_docs, train, score, labels):
    model = train(awkward_docs, make_labels_df(spark, labels))
    scored_rows = collect_sorted_rows(score(awkward_docs, model))
    assert [(doc_id,) for doc_id, _, _ in scored_rows] == collect_sorted_rows(
        awkward_docs, "doc_id"
    )
    assert all(
        0 <= prob <= 1 and predicted == (prob >= 0.5)
        for _, prob, predicted in scored_rows
    )
    assert scored_rows[1][1:] == scored_rows[2][1:], "null and empty texts score alike"


def test_empty_training_set_rejects_no_documents(spark, no_docs):
    docs = make_corpus_df(spark, [(1, "some words")])
    labels_df = make_labels_df(spark, [])
    for (train, score), expected_label in zip(MODELS, [1, 0]):
        model = train(no_docs, labels_df)
        assert collect_sorted_rows(score(docs, model), "predicted") == [
            (expected_label,)
        ]
        assert score(no_docs, model).isEmpty()
