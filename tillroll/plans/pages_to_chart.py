"""Restartable end-to-end pipeline from stored report pages to chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.facts import get_latest_page_rows
from tillroll.operators.reports import (
    PARSED_PAGES_SCHEMA,
    page_statuses,
    explode_report_rows,
)
from tillroll.operators.reshape import collect_distinct_labels
from tillroll.operators.stacking import explode_stack_segments, build_bars_from_totals
from tillroll.plans.cleaning import write_cleaned
from tillroll.plans.exports import (
    read_annual_export,
    write_county_exports,
    write_wide_file,
)
from tillroll.plans.ingest import SLICE_ROWS
from tillroll.plans.inputs import read_parsed_reports, read_sectors
from tillroll.session import run_concurrently
from tillroll.sources.csv_files import write_csv
from tillroll.sources.stages import StageRunner, fingerprint_files
from tillroll.sources.tables import table_path
from tillroll.sources.workspace import cached, resolve_output_folder, write_table

_INPUT_TABLES = ("report_pages", "sector_pages", "sector_labels")
# Read schemas for intermediate tables, limited to the columns that downstream stages use.
_STAGE_SCHEMAS = {
    "parsed_pages": PARSED_PAGES_SCHEMA,
    "sectors": "codes int, short_names string",
    "cleaned": """
        county_name string, datetyp string, date date, naics int, sales bigint, units bigint,
        outcome string""",
    "chart_points": """
        county string, x date, z string, series_idx int, y double, y0 double, y1 double""",
}


def run_pages_to_chart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Build stacked annual sales by sector for each county and the state from stored report pages.

    Only the latest loaded page of each location is used. The four stages write:

    1. ``parsed_pages`` and ``sectors``,
    2. ``page_statuses``, ``slices``, the facts in ``cleaned`` and ``rejected_rows``,
    3. the four county exports,
    4. ``wide`` and ``chart_points``.

    Each stage reads the previous stage's output, so a rerun on unchanged input resumes from the
    first incomplete stage.
    """
    folder = resolve_output_folder(spark, output_dir)
    fingerprint = fingerprint_files(
        spark, [table_path(input_dir, name) for name in _INPUT_TABLES]
    )
    runner = StageRunner(
        spark, f"{folder}/stages", f"{fingerprint} in slices of {max_rows}"
    )
    runner.run("parse", lambda: _run_parse_stage(spark, input_dir, folder))
    runner.run("clean", lambda: _run_clean_stage(spark, folder, max_rows))
    runner.run("export", lambda: _run_export_stage(spark, folder))
    runner.run("chart", lambda: _run_chart_stage(spark, folder))
    return _read_stage_output(spark, folder, "chart_points")


def _run_parse_stage(spark: SparkSession, input_dir: str, folder: str) -> None:
    run_concurrently(
        spark,
        lambda: write_table(
            read_parsed_reports(spark, input_dir), f"{folder}/parsed_pages"
        ),
        lambda: write_table(read_sectors(spark, input_dir), f"{folder}/sectors"),
    )


def _run_clean_stage(spark: SparkSession, folder: str, max_rows: int) -> None:
    parsed = _read_stage_output(spark, folder, "parsed_pages")
    sectors = _read_stage_output(spark, folder, "sectors")
    run_concurrently(
        spark,
        lambda: write_cleaned(get_latest_page_rows(parsed), sectors, folder),
        lambda: write_csv(explode_report_rows(parsed), f"{folder}/slices", max_rows),
        lambda: write_table(page_statuses(parsed), f"{folder}/page_statuses"),
    )


def _run_export_stage(spark: SparkSession, folder: str) -> None:
    facts = _read_stage_output(spark, folder, "cleaned").filter(
        col("outcome") == "fact"
    )
    write_county_exports(facts, _read_stage_output(spark, folder, "sectors"), folder)


def _run_chart_stage(spark: SparkSession, folder: str) -> None:
    annual = read_annual_export(spark, folder)
    # Collecting the labels parses the CSV files and populates the cache for both writes.
    with cached(
        annual.select("county_name", "short_names", "date", "sales"), eager=False
    ) as sales:
        labels = collect_distinct_labels(sales)
        points = explode_stack_segments(build_bars_from_totals(sales, labels))
        points = points.select("county", "x", "z", "series_idx", "y", "y0", "y1")
        run_concurrently(
            spark,
            lambda: write_wide_file(sales, labels, folder),
            lambda: write_table(points, f"{folder}/chart_points"),
        )


def _read_stage_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(_STAGE_SCHEMAS[name]).parquet(f"{folder}/{name}")
