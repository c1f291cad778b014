"""Tests that incremental jobs neither lose nor duplicate data when interrupted or rerun."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from tests.building import (
    append_rows,
    data_row,
    make_fact,
    get_file_mtimes,
    raw_row,
    make_report_html,
    make_report_page,
    make_sector_page,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tillroll.operators.ordering import RangeWindow
from tillroll.plans import ingest, pages_to_chart, revisions
from tillroll.sources import store as store_module
from tillroll.sources.store import Table, TableStore
from tillroll.sources.tables import read_table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def test_ingest_crash_before_recording_pages_creates_no_duplicates(
    spark, awkward_dir, output_dir
):
    pages_df = read_table(spark, awkward_dir, "report_pages")
    ingest.ingest_new_pages(pages_df.filter("page_id % 2 = 0"), output_dir, run_no=1)

    original_append = TableStore.append

    def crash_on_finished_pages(store, table, df):
        if table is ingest.FINISHED_PAGES:
            raise SimulatedCrash
        original_append(store, table, df)

    with patch.object(TableStore, "append", crash_on_finished_pages), pytest.raises(
        SimulatedCrash
    ):
        ingest.ingest_new_pages(pages_df, output_dir, run_no=2)
    ingest.ingest_new_pages(pages_df, output_dir, run_no=3)
    stored_df = TableStore(spark, output_dir).read(ingest.INGESTED_ROWS)
    assert_matches_sql(stored_df, "ingest_reports", awkward_dir)

    mtimes_before = get_file_mtimes(output_dir)
    ingest.ingest_new_pages(pages_df, output_dir, run_no=4)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, input_dir, output_dir):
    def read_snapshot():
        figures_df = TableStore(spark, f"{output_dir}/current_figures").read(
            revisions.CURRENT_FIGURES
        )
        return dict(collect_sorted_rows(figures_df, "location_id", "sales")), set(
            figures_df.inputFiles()
        )

    append_rows(
        input_dir, "stored_facts", [make_fact(location_id=f"{n:04}") for n in range(30)]
    )
    append_rows(
        input_dir, "slice_rows", [raw_row(location_id="NEW1"), raw_row(2, naics="N/A")]
    )
    revisions.upsert_facts(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_rows"), "reason"
    ) == [("invalid naics",)]
    sales, files = read_snapshot()

    next_batch_dir = tmp_path / "later"
    append_rows(
        next_batch_dir, "slice_rows", [raw_row(location_id="0007", total_taxable="$77")]
    )
    with patch.object(TableStore, "commit", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        revisions.upsert_facts(spark, next_batch_dir, output_dir)
    assert read_snapshot() == (sales, files)

    for _ in range(2):
        merged_df = revisions.upsert_facts(spark, next_batch_dir, output_dir)
        changed_df = merged_df.filter("action != 'kept'")
        assert collect_sorted_rows(changed_df, "location_id", "action") == [
            ("0007", "updated")
        ]
        assert read_snapshot()[0] == {**sales, "0007": 77}
    assert (
        files < read_snapshot()[1] and len(read_snapshot()[1] - files) == 1
    ), "one file is added, none lost"


def test_upsert_includes_late_arriving_stored_facts(spark, input_dir, output_dir):
    append_rows(
        input_dir,
        "slice_rows",
        [raw_row(location_id="0300"), raw_row(2, location_id="0400")],
    )
    append_rows(input_dir, "stored_facts", [make_fact()])
    revisions.upsert_facts(spark, input_dir, output_dir)

    restated_fact = make_fact(
        location_id="0400", sales=4, loaded_at=datetime(2020, 1, 1)
    )
    stale_fact = make_fact(location_id="0300", sales=3)
    append_rows(
        input_dir,
        "stored_facts",
        [make_fact(location_id="0200", sales=2), stale_fact, restated_fact],
    )
    merged_df = revisions.upsert_facts(spark, input_dir, output_dir)
    assert collect_sorted_rows(merged_df, "location_id", "sales") == [
        ("0100", 10),
        ("0200", 2),
        ("0300", 10),
        ("0400", 4),
    ]


def test_refresh_does_not_rewrite_unchanged_partitions(spark, input_dir, output_dir):
    late_fact = make_fact(loaded_at=datetime(2017, 1, 1))
    append_rows(
        input_dir,
        "stored_facts",
        [make_fact(), make_fact(period_start=date(2010, 1, 1))],
    )
    revisions.refresh_annual_totals(spark, input_dir, output_dir)
    unchanged_partition = f"{output_dir}/annual_totals/period_start=2010-01-01"
    mtimes_before = get_file_mtimes(unchanged_partition)

    append_rows(
        input_dir,
        "stored_facts",
        [late_fact, {**late_fact, "county_name": "Birch County"}],
    )
    for _ in range(2):
        totals_df = revisions.refresh_annual_totals(spark, input_dir, output_dir)
        assert_matches_sql(totals_df, "refresh_annual_totals", input_dir)
    assert mtimes_before and get_file_mtimes(unchanged_partition) == mtimes_before


def test_refresh_handles_backdated_and_deleted_rows(
    spark, input_dir, output_dir, tmp_path
):
    def refresh_totals(source_dir) -> list[tuple]:
        totals_df = revisions.refresh_annual_totals(spark, source_dir, output_dir)
        return [
            (period.year, sales)
            for period, sales in collect_sorted_rows(totals_df, "period_start", "sales")
        ]

    unchanged_fact = make_fact(
        period_start=date(2010, 1, 1), loaded_at=datetime(2017, 1, 1)
    )
    append_rows(input_dir, "stored_facts", [make_fact(), unchanged_fact])
    assert refresh_totals(input_dir) == [(2009, 10), (2010, 10)]
    unchanged_partition = f"{output_dir}/annual_totals/period_start=2010-01-01"
    mtimes_before = get_file_mtimes(unchanged_partition)

    append_rows(
        input_dir,
        "stored_facts",
        [make_fact(sales=5), make_fact(period_start=date(2011, 1, 1))],
    )
    assert refresh_totals(input_dir) == [(2009, 15), (2010, 10), (2011, 10)]
    append_rows(tmp_path, "stored_facts", [unchanged_fact])
    assert refresh_totals(tmp_path) == [(2010, 10)]
    assert mtimes_before and get_file_mtimes(unchanged_partition) == mtimes_before


def test_pipeline_resumes_from_completed_stages(spark, input_dir, output_dir):
    def run_pipeline():
        points_df = pages_to_chart.run_pages_to_chart(spark, input_dir, output_dir)
        return collect_sorted_rows(points_df, "county", "z", "y1")

    append_rows(input_dir, "sector_pages", [make_sector_page(1, ("44", "Shops"))])
    append_rows(input_dir, "sector_labels", [])
    append_rows(
        input_dir,
        "report_pages",
        [make_report_page(1, make_report_html(data_row(), data_row()))],
    )
    with patch.object(
        pages_to_chart, "write_county_exports", side_effect=SimulatedCrash
    ):
        with pytest.raises(SimulatedCrash):
            run_pipeline()
    completed_mtimes = get_file_mtimes(f"{output_dir}/slices") | get_file_mtimes(
        f"{output_dir}/cleaned"
    )

    assert run_pipeline() == [("Ash County", "Shops", 20), ("Statewide", "Shops", 20)]
    assert completed_mtimes.items() <= get_file_mtimes(output_dir).items()

    refetched_page = make_report_page(
        2, make_report_html(data_row("$1"), data_row("$2")), seconds=5
    )
    append_rows(input_dir, "report_pages", [refetched_page])
    assert run_pipeline() == [("Ash County", "Shops", 3), ("Statewide", "Shops", 3)]


def test_second_concurrent_commit_fails(spark, output_dir):
    table = Table("numbers", "id bigint")
    first_writer = TableStore(spark, output_dir)
    second_writer = TableStore(spark, output_dir)
    first_writer.append(table, spark.range(2))
    first_writer.commit()
    second_writer.append(table, spark.range(5))
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert collect_sorted_rows(TableStore(spark, output_dir).read(table)) == [
        (0,),
        (1,),
    ]


def test_shard_is_compacted_after_max_writes(spark, output_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_WRITES", 3)
    table = Table("numbers", "id bigint", shard_by="id div 100")
    store = TableStore(spark, output_dir)
    for row_id in range(4):
        store.append(table, spark.range(row_id, row_id + 1))
        store.commit()
    assert collect_sorted_rows(store.read(table)) == [(0,), (1,), (2,), (3,)]
    assert len(store.read(table).inputFiles()) == 2
    assert collect_sorted_rows(spark.read.parquet(*store.unused_folders(table))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_task_retry_after_emitting_rows_creates_no_duplicates(
    spark, output_dir, as_if_large
):
    def inject_task_failure(df):
        def fail_once(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost, as made up for the test")

        return df.mapInArrow(fail_once, df.schema)

    window = RangeWindow(inject_task_failure(spark.range(500)), ["id"])
    table = Table("numbers", "id bigint, position bigint")
    store = TableStore(spark, output_dir)
    store.append(
        table,
        inject_task_failure(window.select("id", window.position().alias("position"))),
    )
    assert collect_sorted_rows(store.read(table)) == [(n, n) for n in range(500)]
