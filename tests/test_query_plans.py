"""Tests for the physical plan properties that let jobs scale with the cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.building import (
    append_rows,
    data_row,
    make_report_html,
    make_report_page,
    make_sector_page,
)
from tillroll.jobs import JOBS
from tillroll.operators.facts import clean_facts, latest_figures
from tillroll.operators.reports import is_loaded, parse_reports, explode_report_rows
from tillroll.session import session_settings
from tillroll.sources.documents import read_csv_folder
from tillroll.sources.tables import SCHEMAS, read_table

_FORBIDDEN_OPERATORS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a window in one task": r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition",
}


def get_physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def get_plan_after_cache(plan: str) -> str:
    """Return the plan downstream of the cached relation, or the whole plan if nothing is cached."""
    return plan.partition("InMemoryRelation")[0]


def shuffled_columns(frame) -> set[str]:
    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    column_names = set()
    nodes = [frame._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += to_list(node.children())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
        elif node.nodeName() == "InMemoryTableScan":
            nodes.append(node.relation().cachedPlan())
        elif node.nodeName() == "Exchange":
            column_names.update(column.name() for column in to_list(node.output()))
    return column_names


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_rows(input_dir, table, [])
    return str(input_dir)


@pytest.fixture
def reports_dir(input_dir) -> str:
    """Write eight synthetic county reports, each with an annual, a quarterly and an invalid row."""
    rows = data_row(), data_row(period="2009 Quarter 2"), data_row("n/a")
    for n in range(8):
        html = make_report_html(*rows, name=f"Unincorporated County {n}")
        append_rows(
            input_dir, "report_pages", [make_report_page(n, html, location_seq=n)]
        )
    append_rows(input_dir, "sector_pages", [make_sector_page(1, ("44", "Shops"))])
    append_rows(input_dir, "sector_labels", [])
    return input_dir


@pytest.fixture
def inner_frames(spark, monkeypatch) -> dict:
    """Capture each DataFrame a job writes or checkpoints, mapped to its pre-execution plan."""
    plans = {}
    df_class = type(spark.range(0))

    def capture_plan(method):
        def wrapper(frame):
            plans[frame] = get_physical_plan(frame)
            return method(frame)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables_with_scalable_plans(
    spark, empty_dir, inner_frames, name
):
    result_df = JOBS[name](spark, empty_dir)
    for plan in [get_physical_plan(result_df), *inner_frames.values()]:
        assert [
            operator
            for operator, pattern in _FORBIDDEN_OPERATORS.items()
            if re.search(pattern, plan)
        ] == []
    # Empty input can only produce rows for the Statewide request and the unlisted sector (99).
    assert all({"Statewide", 99} & set(row) for row in result_df.collect())


def test_pages_are_parsed_once_without_shuffle(spark, sample_dir):
    parsed_df = parse_reports(read_table(spark, sample_dir, "report_pages"))
    plan = get_physical_plan(explode_report_rows(parsed_df.filter(is_loaded())))
    assert "Exchange" not in plan and plan.count("script|style") == 1


@pytest.mark.parametrize("name", ["compare_refetched_reports", "resume_ingest"])
def test_html_is_not_shuffled_when_broadcast_is_disabled(
    spark, input_dir, as_if_large, inner_frames, name
):
    html = make_report_html(data_row(), data_row())
    for n in range(8):
        append_rows(
            input_dir,
            "report_pages",
            [make_report_page(n, html, 300 * n, location_seq=n // 2)],
        )
    result_df = JOBS[name](spark, input_dir)
    shuffled = set().union(*map(shuffled_columns, [result_df, *inner_frames]))
    assert "page_id" in shuffled and "html" not in shuffled


def test_saved_pages_and_log_are_read_and_stored_once(spark, reports_dir, inner_frames):
    JOBS["run_saved_pages_to_store"](spark, reports_dir)
    plans = "".join(inner_frames.values())
    assert plans.count("FileScan csv") == plans.count("FileScan binaryFile") == 1
    assert sum("rows" in df.columns for df in inner_frames) == 1


def test_finding_rejected_rows_does_not_shuffle_page_contents(
    spark, reports_dir, as_if_large, inner_frames
):
    JOBS["run_saved_pages_to_store"](spark, reports_dir)
    (rejected_df,) = [df for df in inner_frames if "reason" in df.columns]
    shuffled = shuffled_columns(rejected_df)
    assert "page_id" in shuffled and "rows" not in shuffled


def test_state_exports_are_not_preaggregated_by_county(
    spark, reports_dir, inner_frames
):
    JOBS["run_saved_pages_to_store"](spark, reports_dir)
    export_dfs = [df for df in inner_frames if "date" in df.columns]
    shuffled = set().union(*map(shuffled_columns, export_dfs))
    assert (
        len(export_dfs) == 3 and "naics" in shuffled and "county_name" not in shuffled
    )


def test_county_exports_require_no_extra_shuffle(
    spark, reports_dir, as_if_large, inner_frames
):
    JOBS["run_pages_to_chart"](spark, reports_dir)
    post_cache_plans = [
        get_plan_after_cache(plan)
        for df, plan in inner_frames.items()
        if df.columns[0] == "county_name"
    ]
    assert not any(
        re.search(r"\bExchange|HashAggregate", plan) for plan in post_cache_plans
    )
    assert sorted("Aggregate" in plan for plan in post_cache_plans) == [
        False,
        False,
        True,
        True,
    ]


def test_chart_and_wide_table_do_not_rescan_exports(spark, reports_dir, inner_frames):
    JOBS["run_pages_to_chart"](spark, reports_dir)
    plans = [plan for df, plan in inner_frames.items() if "county" in df.columns]
    assert len(plans) == 2 and not any(
        "FileScan" in get_plan_after_cache(plan) for plan in plans
    )


def test_csv_files_are_numbered_without_shuffle(spark, tmp_path):
    (tmp_path / "slice_1.csv").write_text("Year\n2009\n" * 10_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert (
            shuffled_columns(read_csv_folder(spark, str(tmp_path), "slice_no")) == set()
        )


def test_stacking_requires_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        JOBS["stacked_series"](spark, sample_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(JOBS["trailing_year_sales"](spark, sample_dir))
    assert "EqualTo(datetyp,Q)" in plan and "IsNotNull(period_start)" in plan
    assert (
        "struct<location_id:string,datetyp:string,period_start:date,sales:bigint>"
        in plan
    )


@pytest.mark.parametrize("name", ["sector_shares", "shift_share"])
def test_county_and_state_totals_share_one_scan(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir)
    result_df.collect()
    final_plan, _, _ = get_physical_plan(result_df).partition("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_top_locations_are_limited_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(JOBS["top_locations_by_sector"](spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("operator", [clean_facts, latest_figures])
def test_skewed_report_triggers_skew_join_when_broadcast_is_disabled(
    spark, sample_dir, as_if_large, operator
):
    raw_df = read_table(spark, sample_dir, "slice_rows").repartition(8)
    use_hot_key = col("row_pos") % 3 == 0
    skewed_df = raw_df.withColumns(
        {
            "location_seq": when(use_hot_key, 1).otherwise(col("location_seq")),
            "row_pos": F.hash("location_seq", "row_pos"),
            "fetched_at": lit("2018-09-13").cast("timestamp_ntz"),
        }
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_settings):
        result_df = operator(skewed_df)
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)
