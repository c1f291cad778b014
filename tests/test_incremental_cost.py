"""Tests that incremental job I/O scales with batch size rather than history size."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.building import (
    append_rows,
    data_row,
    make_fact,
    get_file_mtimes,
    raw_row,
    make_report_html,
    make_report_page,
)
from tests.comparing import collect_sorted_rows
from tillroll.jobs import JOBS
from tillroll.plans import revisions
from tillroll.sources import store as store_module
from tillroll.sources.store import Table, TableStore

REPORT = make_report_html(data_row(), data_row())


def make_page(location_seq: int, fetch_idx: int, html: str | None) -> dict:
    return make_report_page(
        2 * location_seq + fetch_idx, html, seconds=fetch_idx, location_seq=location_seq
    )


# Maps each job to its input table and a row factory for a location's first (0) or second (1) fetch.
INCREMENTAL_INPUTS = {
    "upsert_facts": (
        "slice_rows",
        lambda location, fetch_idx: raw_row(
            location, location_id=f"{location:04}", units=f"{fetch_idx}"
        ),
    ),
    "stream_county_totals": (
        "stored_facts",
        lambda location, fetch_idx: make_fact(
            location_id=f"{location:04}", county_name=f"C{location}", units=fetch_idx
        ),
    ),
    "stream_distinct_slice_rows": ("slice_rows", raw_row),
    "stream_current_reports": (
        "report_pages",
        lambda location, fetch_idx: make_page(location, fetch_idx, REPORT),
    ),
    "stream_retry_outcomes": (
        "report_pages",
        lambda location, fetch_idx: make_page(location, fetch_idx, None),
    ),
}


def count_stored_rows(files) -> int:
    shard_files = [
        file for file in files if file.suffix == ".parquet" and "shard=" in str(file)
    ]
    return sum(pq.read_metadata(file).num_rows for file in shard_files)


@pytest.mark.parametrize("name", INCREMENTAL_INPUTS)
def test_batch_io_is_independent_of_history_size(spark, tmp_path, name):
    table, make_row = INCREMENTAL_INPUTS[name]

    def count_rows_read_and_written(location_limit: int) -> tuple[int, int]:
        input_dir = f"{tmp_path}/in{location_limit}"
        output_dir = f"{tmp_path}/out{location_limit}"
        append_rows(input_dir, "stored_facts", [])
        append_rows(
            input_dir,
            table,
            [make_row(location, 0) for location in range(0, location_limit, 8)],
        )
        JOBS[name](spark, input_dir, output_dir)

        input_dir += "" if name.startswith("stream") else "-later"
        append_rows(input_dir, table, [make_row(8, 1)])
        mtimes_before = get_file_mtimes(output_dir)
        read_counts = []
        rows_read_at_commit = []
        original_read = DataFrameReader.parquet
        original_commit = TableStore.commit

        def spy_read(reader, *paths):
            read_counts.extend(
                count_stored_rows(Path(path).glob("*")) for path in paths
            )
            return original_read(reader, *paths)

        def spy_commit(store):
            rows_read_at_commit.append(sum(read_counts))
            original_commit(store)

        with patch.object(DataFrameReader, "parquet", spy_read):
            with patch.object(TableStore, "commit", spy_commit):
                JOBS[name](spark, input_dir, output_dir)
        return rows_read_at_commit[-1], count_stored_rows(
            get_file_mtimes(output_dir).keys() - mtimes_before
        )

    baseline = count_rows_read_and_written(256)
    assert min(baseline) > 0 and count_rows_read_and_written(2560) == baseline


def test_repeated_upsert_does_not_rewrite_rows(spark, awkward_dir, output_dir):
    figures = collect_sorted_rows(
        revisions.upsert_facts(spark, awkward_dir, output_dir).drop("action")
    )
    revisions.upsert_facts(spark, awkward_dir, output_dir)
    assert count_stored_rows(get_file_mtimes(output_dir)) == len(figures)

    revisions.export_current_figures(
        spark, awkward_dir, output_dir, merged_dir=output_dir
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/figures")) == figures


def test_compaction_deduplicates_and_skips_large_writes(spark, output_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_WRITES", 3)
    monkeypatch.setattr(store_module, "SMALL_WRITE_BYTES", 5000)
    table = Table("numbers", "id bigint", resolve=lambda df: df.distinct())
    store = TableStore(spark, output_dir)
    store.append(table, spark.range(5000, numPartitions=1))
    (large_file,) = store.read(table).inputFiles()
    for _ in range(4):
        store.append(table, spark.range(1))

    files = store.read(table).inputFiles()
    assert large_file in files and store.read(table).count() == 5000
    assert (
        count_stored_rows(Path(file.removeprefix("file://")) for file in files)
        == 5000 + 1 + 1
    )
