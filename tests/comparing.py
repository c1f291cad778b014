"""Helpers for comparing a job's output schema and rows with its DuckDB reference query."""

import math
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.expected_sql import expected_sql
from tillroll.sources.tables import SCHEMAS, create_small_table, table_path


def run_sql(sql: str, input_dir) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if os.path.exists(path := table_path(input_dir, name)):
                conn.register(name, pq.read_table(path))
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, job_name: str, input_dir) -> None:
    assert_same_table(result_df.toArrow(), run_sql(expected_sql(job_name), input_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by their non-float scalar columns, so floating-point error cannot reorder them."""
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    return table.sort_by(sort_keys).to_pylist()


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[k], wanted[k]) for k in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(spark, column_fn, values: list, data_type: str = "string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_small_table(spark, enumerate(values), f"i int, value {data_type}")
    return [row[0] for row in df.orderBy("i").select(column_fn(col("value"))).collect()]
