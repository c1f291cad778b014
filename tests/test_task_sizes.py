"""Test that task count, not task size, scales with input. All facts and pages are synthetic."""

import uuid
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tests.building import (
    append_rows,
    data_row,
    make_fact,
    make_report_html,
    make_report_page,
    make_sector_page,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tillroll.operators.task_sizes import rebalance_scan
from tillroll.plans import collection, comparisons, flows
from tillroll.session import session_settings
from tillroll.sources.footers import count_rows_per_split
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import scratch_folder
from tillroll.streaming import totals


def max_partition_rows(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def max_tasks_per_stage(spark, action) -> int:
    """Run an action and return the largest task count among its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def test_fact_batch_is_deduplicated_in_bounded_partitions(
    spark, input_dir, output_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(totals, "ROWS_PER_TASK", 200, raising=False)
    original_append = TableStore.append
    partition_sizes = []

    def spy_append(store, table, df):
        if table is totals.ACCEPTED_ROWS:
            partition_sizes.append(max_partition_rows(df))
        original_append(store, table, df)

    monkeypatch.setattr(TableStore, "append", spy_append)
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for units in (1, 2):
        facts = [make_fact(naics=naics, units=units) for naics in range(2000)]
        append_rows(input_dir, "stored_facts", facts + [make_fact()] * 1000)
        result = totals.stream_county_totals(spark, input_dir, output_dir)
        assert_matches_sql(result, "stream_county_totals", input_dir)
    assert len(partition_sizes) == 2 and max(partition_sizes) <= 200
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


def test_first_fact_batch_is_read_once(spark, input_dir, monkeypatch):
    original_await_termination = StreamingQuery.awaitTermination
    rows_read = []

    def spy_await_termination(query):
        original_await_termination(query)
        rows_read.extend(batch.numInputRows for batch in query.recentProgress)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", spy_await_termination)
    keys = ("county_name", "datetyp", "period_start", "naics")
    facts = [
        make_fact(),
        make_fact(),
        make_fact(sales=11),
        *(make_fact(**{key: None}) for key in keys),
    ]
    append_rows(input_dir, "stored_facts", facts)
    append_rows(input_dir, "stored_facts", [])
    result = totals.stream_county_totals(spark, input_dir)
    assert_matches_sql(result, "stream_county_totals", input_dir)
    assert rows_read == [len(facts)]


@pytest.mark.parametrize("group_rows", [70, 3000])
def test_footer_row_counts_match_scan_partitions(spark, tmp_path, group_rows):
    for name, size in [("large 100%", 3000), ("small", 5), ("empty", 0)]:
        table = pa.table({"id": pa.array(range(size), pa.int64())})
        pq.write_table(table, tmp_path / name, row_group_size=group_rows)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, split_conf):
        scan = spark.read.parquet(str(tmp_path))
        assert count_rows_per_split(scan) == scan.rdd.glom().map(len).collect()
        rebalanced, n_rows = rebalance_scan(scan, 200)
        assert n_rows == 3005 and max_partition_rows(rebalanced) <= 400


def test_counts_rows_when_scan_skips_corrupt_file(spark, input_dir):
    # Simulate a truncated Parquet file.
    append_rows(input_dir, "stored_facts", [make_fact()]).with_name(
        "cut.parquet"
    ).write_text("PAR1")
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        scan = read_table(spark, input_dir, "stored_facts")
        assert count_rows_per_split(scan) is None and rebalance_scan(scan, 200) == (
            scan,
            1,
        )


def test_large_split_of_duplicate_rows_is_rebalanced(spark):
    duplicates = spark.range(3000, numPartitions=1).select((col("id") % 1).alias("id"))
    rebalanced, n_rows = rebalance_scan(duplicates, 200)
    assert n_rows == 3000 and max_partition_rows(rebalanced) <= 400
    assert collect_sorted_rows(rebalanced) == collect_sorted_rows(duplicates)


@pytest.mark.parametrize("size", [0, 3000])
def test_small_splits_are_not_repartitioned(spark, size):
    scan = spark.range(size, numPartitions=15)
    rebalanced, n_rows = rebalance_scan(scan, 200)
    assert rebalanced is scan and n_rows == size


def test_cube_task_count_scales_with_fact_count(spark, input_dir, monkeypatch):
    monkeypatch.setattr(comparisons, "CUBE_ROWS_PER_TASK", 100, raising=False)

    def check_cube():
        assert_matches_sql(
            comparisons.sales_cube(spark, input_dir), "sales_cube", input_dir
        )

    for naics, n_tasks in [(11, 10), (44, 20)]:
        facts = [
            make_fact(location_id=f"{location:04}", naics=naics)
            for location in range(1000)
        ]
        append_rows(input_dir, "stored_facts", facts)
        assert max_tasks_per_stage(spark, check_cube) == n_tasks


def add_reports(input_dir, count: int) -> None:
    html = make_report_html(data_row(), data_row())
    pages = [make_report_page(n, html, location_seq=n) for n in range(count)]
    append_rows(input_dir, "report_pages", pages)
    append_rows(input_dir, "sector_pages", [make_sector_page(1, ("44", "Shops"))])
    for table in ("form_pages", "sector_labels"):
        append_rows(input_dir, table, [])


@pytest.mark.parametrize(
    "job, n_rows",
    [(flows.run_saved_pages_to_store, 6400), (collection.load_page_folder, 3201)],
)
def test_small_page_files_are_packed_into_few_tasks(spark, input_dir, job, n_rows):
    def check_row_count():
        assert job(spark, input_dir).count() == n_rows

    add_reports(input_dir, 3200)
    # Listing 64 subfolders and the log needs the most tasks; 32 pages per task would need 100.
    assert max_tasks_per_stage(spark, check_row_count) <= 65


def test_saved_reports_are_sharded_across_subfolders(spark, input_dir, tmp_path):
    add_reports(input_dir, 640)
    flows.save_reports(
        read_table(spark, input_dir, "report_pages"), f"{tmp_path}/pages"
    )
    files = list((tmp_path / "pages").rglob("*.html"))
    assert len(files) == 640 and len({file.parent for file in files}) > 32


def test_scratch_cleanup_recursively_deletes_only_its_own_folder(spark):
    with scratch_folder(spark) as outer_folder:
        (outer_path := Path(urlsplit(outer_folder).path)).mkdir()
        with scratch_folder(spark) as inner_folder:
            inner_path = Path(urlsplit(inner_folder).path)
            for subfolder in range(40):
                (inner_path / str(subfolder)).mkdir(parents=True)
                (inner_path / str(subfolder) / "1.html").write_text("<p>")
        assert not inner_path.exists() and outer_path.exists()
