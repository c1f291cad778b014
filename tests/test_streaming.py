"""Test that streaming results are independent of batching, arrival order and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    ERROR_PAGE,
    append_rows,
    data_row,
    make_fact,
    make_report_html,
    make_report_page,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tillroll.jobs import JOBS
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming.monitoring import (
    stream_collection_sessions,
    stream_retry_outcomes,
)
from tillroll.streaming.rows import REJECTED_PAGES, stream_current_reports
from tillroll.streaming.totals import stream_county_totals

SOURCES = {
    "stream_current_reports": "report_pages",
    "stream_distinct_slice_rows": "slice_rows",
    "stream_county_totals": "stored_facts",
    "stream_collection_health": "report_pages",
    "stream_collection_sessions": "report_pages",
    "stream_retry_outcomes": "report_pages",
}


@pytest.mark.parametrize("name, table", SOURCES.items())
def test_recovers_from_failure_before_and_after_commit(
    spark, awkward_dir, input_dir, output_dir, name, table
):
    rows = pq.read_table(table_path(awkward_dir, table)).to_pylist()
    original_commit = TableStore.commit

    def fail(store):
        raise InterruptedError("stopped by the test")

    def commit_then_fail(store):
        original_commit(store)
        fail(store)

    for offset, failing_commit in enumerate([commit_then_fail, fail]):
        append_rows(input_dir, table, rows[offset::3])
        with patch.object(TableStore, "commit", failing_commit):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                JOBS[name](spark, input_dir, output_dir)

    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(append_rows(input_dir, table, rows[2::3]), (old_mtime, old_mtime))
    assert_matches_sql(JOBS[name](spark, input_dir, output_dir), name, awkward_dir)


@pytest.mark.parametrize("name, table", SOURCES.items())
def test_partitioned_source_gives_same_result(
    spark, awkward_dir, input_dir, name, table
):
    partition_column = {
        "report_pages": "form_id",
        "slice_rows": "naicstyp",
        "stored_facts": "datetyp",
    }[table]
    df = spark.read.parquet(table_path(awkward_dir, table))
    df.write.partitionBy(partition_column).parquet(table_path(input_dir, table))
    unpartitioned_dir = f"{input_dir}/flat"
    for empty_table in ("form_pages", "sector_pages"):
        append_rows(unpartitioned_dir, empty_table, [])
    append_rows(
        unpartitioned_dir,
        table,
        read_table(spark, input_dir, table).toArrow().to_pylist(),
    )
    assert_matches_sql(JOBS[name](spark, input_dir), name, unpartitioned_dir)


def test_newer_shorter_report_removes_stale_rows(spark, input_dir, output_dir):
    pages = [
        make_report_page(1, make_report_html(*[data_row("$1")] * 4), seconds=10),
        make_report_page(2, make_report_html(*[data_row("$2")] * 2), seconds=20),
        make_report_page(3, make_report_html(*[data_row("$3")] * 3), seconds=0),
        make_report_page(4, ERROR_PAGE, seconds=30),
    ]
    for page in pages:
        append_rows(input_dir, "report_pages", [page])
    current = stream_current_reports(spark, input_dir, output_dir, files_per_batch=1)
    assert collect_sorted_rows(current, "row_pos", "total_taxable") == [
        (0, "$2"),
        (1, "$2"),
    ]
    rejected = TableStore(spark, f"{output_dir}/current_reports").read(REJECTED_PAGES)
    assert collect_sorted_rows(rejected, "page_id", "status") == [(4, "error")]


def test_restatement_can_remove_county_from_totals(spark, input_dir, output_dir):
    restated = make_fact(
        county_name="Birch County", sales=7, loaded_at=datetime(2012, 1, 1)
    )
    for row, expected in [
        (make_fact(), ("Ash County", 1, 10)),
        (restated, ("Birch County", 1, 7)),
    ]:
        append_rows(input_dir, "stored_facts", [row, make_fact()])
        totals = stream_county_totals(spark, input_dir, output_dir)
        assert collect_sorted_rows(totals, "county_name", "n_figures", "sales") == [
            expected
        ]


def test_late_page_merges_two_sessions(spark, input_dir, output_dir):
    for event_times, expected in [([0, 120], [(1,), (1,)]), ([60], [(3,)])]:
        append_rows(
            input_dir,
            "report_pages",
            [make_report_page(t, None, seconds=t) for t in event_times],
        )
        sessions = stream_collection_sessions(spark, input_dir, output_dir)
        assert collect_sorted_rows(sessions, "n_pages") == expected


def test_late_retry_updates_outcome(spark, input_dir, output_dir):
    arrivals = [
        (make_report_page(1, None), (1, None, "not_retried")),
        (make_report_page(2, "<p>fine</p>", seconds=120), (1, 2, "recovered")),
    ]
    for page, expected in arrivals:
        append_rows(input_dir, "report_pages", [page])
        outcomes = stream_retry_outcomes(spark, input_dir, output_dir)
        assert collect_sorted_rows(outcomes, "page_id", "retry_page_id", "outcome") == [
            expected
        ]


def test_polling_stream_ingests_new_files_until_stopped(
    spark, input_dir, output_dir, tmp_path
):
    first_file = append_rows(input_dir, "report_pages", [make_report_page(1, None)])
    second_file = append_rows(
        tmp_path, "report_pages", [make_report_page(2, None, seconds=5)]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_collection_sessions,
            spark,
            input_dir,
            output_dir,
            poll_every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            first_file.with_name("later.parquet").hardlink_to(second_file)
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(future.result(), "n_pages") == [(2,)]
