"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

import random
import string
from functools import cache

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.comparing import assert_same_table
from tillroll.sources.tables import create_small_table, table_path

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "a",
    "b",
    "count",
    "row",
    "size",
    "kept",
    "score",
    "label",
    "ids",
    "tree",
    "edits",
    "tags",
    "digest",
    "keep_id",
    "component_id",
    "length",
    "offset",
    "result",
    "found",
    "space",
    "block",
)


def words(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int = 0) -> str:
    return " ".join(words(word_count, seed))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "Two words",
    "two  WORDS\n",
    "It's 12,345.6!!  Ünïcödé, ΣΑΣ İ e\u0301 中文\u3000x \xa0 y\u2028 \U0001f600.\x00\x1c end ",
    "a<|endoftext|>b <|startoftext|>, <|ENDOFTEXT|> ×, ÷. é,",
    "ab" * 20_000,
    generate_text(180_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(
        dict.fromkeys(extra_columns, create_map(lit("made"), lit("up")))
    )


def make_corpus_df(spark, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs and add `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, text string")
    )


@cache
def library_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def library_ids(path: str, text: str | None) -> list[int]:
    return library_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_components(nodes, edges) -> dict:
    """Map each node to its connected component by propagating the minimum label to convergence."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_matches(result_df: DataFrame, sql: str, input_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.register(name, pq.read_table(table_path(input_dir, name)))
        assert_same_table(result_df.toArrow(), conn.sql(sql).to_arrow_table())


def read_sample_texts(input_dir: str) -> dict[int, str]:
    table = pq.read_table(table_path(input_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
