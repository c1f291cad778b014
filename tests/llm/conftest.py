"""Shared vocabulary and edge-case document fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df
from tillroll.llm.jobs import BYTE_VOCABULARY
from tillroll.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return get_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def awkward_docs(spark):
    """Return `EDGE_CASE_TEXTS` with IDs from 0, plus a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return make_corpus_df(
        spark, [*rows, rows[3], (4, None), (None, "a text without an id")]
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_corpus_df(spark, [])
