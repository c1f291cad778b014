"""Test that each deterministic job matches its DuckDB reference query."""

import pytest

from tests.comparing import assert_matches_sql
from tillroll.expected_sql import has_expected_sql
from tillroll.jobs import JOBS


@pytest.mark.parametrize("name", [name for name in JOBS if has_expected_sql(name)])
def test_job_matches_reference_sql(spark, tables_dir, name):
    assert_matches_sql(JOBS[name](spark, tables_dir), name, tables_dir)
