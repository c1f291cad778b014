"""File-based pipelines: CSV slices to exports, HTML pages to facts, and wide sheets to charts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, when

from tillroll.operators.charting import build_chart_series
from tillroll.operators.counties import with_counties_by_record
from tillroll.operators.facts import (
    FACT_COLUMNS,
    ROW_IDENTITY,
    get_latest_page_rows,
    filter_location_rows,
    assign_page_counties,
    get_rejected_page_rows,
    to_stored_schema,
    cast_valid_rows,
)
from tillroll.operators.reports import (
    MALFORMED,
    page_statuses,
    parse_tables,
    explode_report_rows,
    with_request_params,
)
from tillroll.operators.reshape import collect_distinct_labels
from tillroll.operators.stacking import (
    build_bars_from_files,
    build_bars_from_sheet_parts,
)
from tillroll.operators.totals import COUNTY_EXPORTS, STATE_EXPORTS
from tillroll.plans.cleaning import write_cleaned
from tillroll.plans.exports import (
    export_wide_table,
    read_annual_export,
    write_exports,
    write_wide_file,
)
from tillroll.plans.ingest import compile_slice_files
from tillroll.plans.inputs import read_csv_documents, read_sectors
from tillroll.session import session_settings, run_concurrently
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.documents import (
    SMALL_FILE_SETTINGS,
    read_csv_folder,
    read_html_files,
    save_page_folder,
)
from tillroll.sources.tables import read_table, table_path
from tillroll.sources.workspace import (
    checkpoint_dataframe,
    resolve_output_folder,
    scratch,
    scratch_folder,
    write_table,
)

REQUEST_LOG = "request_log.csv"
REQUEST_LOG_SCHEMA = "file_name string, page_id bigint, location_seq bigint, url string, fetched_at timestamp_ntz"
# Spark lists more than 32 subfolders in parallel on executors; a flat folder uses a single thread.
REPORT_FOLDERS = 64

_SLICE_FACT_COLUMNS = (
    "slice_no",
    "record_no",
    *(name for name in FACT_COLUMNS if name not in ROW_IDENTITY),
    "is_suppressed",
)


def run_slices_to_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build facts, the seven county and state exports and the chart's wide file from CSV slices.

    Reads slices from the input table or the numbered files in ``csv_dir``, forward-filling the
    county across slices. Writes ``raw_rows``, the facts in ``cleaned/outcome=fact``, the exports
    and ``wide``. Records with the wrong field count go to ``ragged_records``, and those with an
    invalid measure to ``rejected_rows``. Returns the union of all exports, distinguished by
    ``scope``, ``detail`` and ``datetyp``.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw, sectors = run_concurrently(
        spark,
        lambda: compile_slice_files(spark, input_dir, folder, csv_dir=csv_dir),
        lambda: checkpoint_dataframe(read_sectors(spark, input_dir)),
    )
    with_counties = with_counties_by_record(filter_location_rows(raw))
    facts = write_cleaned(with_counties, sectors, folder, _SLICE_FACT_COLUMNS)
    exported = write_exports(facts, sectors, folder, COUNTY_EXPORTS + STATE_EXPORTS)
    annual = read_annual_export(spark, folder)
    write_wide_file(annual, collect_distinct_labels(annual), folder)
    return exported


def run_saved_pages_to_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    page_dir: str | None = None,
) -> DataFrame:
    """Load a folder of saved HTML reports into stored facts and export their state totals.

    ``page_dir`` contains the files and ``request_log.csv``, with columns ``file_name`` (relative to
    the folder), ``page_id``, ``location_seq``, ``url`` and ``fetched_at``. If it is omitted, the
    stored pages are first saved to a temporary folder in that layout.

    Writes ``raw_rows``, ``page_statuses`` (a missing file counts as malformed) and, from each
    location's latest loaded page, ``stored_facts.parquet`` and the three state exports. Files
    missing from the log go to ``unlogged_files``, and invalid rows to ``rejected_rows``.
    """
    folder = resolve_output_folder(spark, output_dir)
    with scratch(spark) as materialize, scratch_folder(spark) as temp_dir:
        if page_dir is None:
            save_reports(
                read_table(spark, input_dir, "report_pages"), page_dir := temp_dir
            )
        log = with_request_params(
            read_csv(spark, f"{page_dir}/{REQUEST_LOG}", REQUEST_LOG_SCHEMA)
        )
        # Parse the files before joining with the log to avoid shuffling raw HTML.
        with session_settings(spark, SMALL_FILE_SETTINGS):
            joined = materialize(
                _join_log_to_files(log, parse_tables(read_html_files(spark, page_dir)))
            )
        pages = joined.filter(col("path").isNull()).drop("path")
        unlogged_files = joined.filter(col("path").isNotNull()).select("path")
        with_counties = assign_page_counties(pages)
        cleaned = to_stored_schema(
            cast_valid_rows(get_latest_page_rows(pages, with_counties))
        )
        facts, sectors, *_ = run_concurrently(
            spark,
            lambda: write_table(cleaned, table_path(folder, "stored_facts")),
            lambda: checkpoint_dataframe(read_sectors(spark, input_dir)),
            lambda: write_table(
                get_rejected_page_rows(pages, with_counties), f"{folder}/rejected_rows"
            ),
            lambda: write_table(explode_report_rows(pages), f"{folder}/raw_rows"),
            lambda: write_table(page_statuses(pages), f"{folder}/page_statuses"),
            lambda: write_table(unlogged_files, f"{folder}/unlogged_files"),
        )
    write_exports(
        facts.withColumnRenamed("period_start", "date"), sectors, folder, STATE_EXPORTS
    )
    return facts


def _join_log_to_files(log: DataFrame, files: DataFrame) -> DataFrame:
    """Full outer join the log to the parsed files; ``path`` is set only for unlogged files."""
    joined = log.withColumn("is_logged", lit(True)).join(files, "file_name", "full")
    return (
        joined.withColumn("path", when(col("is_logged").isNull(), col("path")))
        .drop("is_logged")
        .fillna({"status": MALFORMED, "n_rows": 0})
    )


def save_reports(pages: DataFrame, page_dir: str) -> None:
    """Save stored responses as HTML files in subfolders, along with their request log."""
    subfolder = format_string("report-%d", pmod(F.hash("page_id"), REPORT_FOLDERS))
    save_page_folder(pages.withColumn("kind", subfolder), page_dir)
    file_name = format_string("%s/%d.html", subfolder, "page_id").alias("file_name")
    log = pages.select(file_name, "page_id", "location_seq", "url", "fetched_at")
    write_csv(log, f"{page_dir}/{REQUEST_LOG}")


def run_wide_files_to_charts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    wide_dir: str | None = None,
    csv_dir: str | None = None,
    geography: str | None = None,
) -> DataFrame:
    """Build each geography's chart from wide sheets: menu position, axis, series and captions.

    ``wide_dir`` is an exported wide table whose part files form one sheet with a null ``file_id``.
    Each file in ``csv_dir`` is a separate sheet. If neither is given, uses the input chart files
    and the wide table, which is exported first. Writes ``charts`` for all geographies, or only for
    ``geography`` if given.
    """
    folder = resolve_output_folder(spark, output_dir)
    bar_dfs = []
    if csv_dir or not wide_dir:
        files = read_csv_documents(spark, input_dir, "chart_files", "file_id", csv_dir)
        bar_dfs.append(
            build_bars_from_files(files).withColumnRenamed("record_no", "line_no")
        )
    if not csv_dir and not wide_dir:
        export_wide_table(spark, input_dir, folder)
        wide_dir = f"{folder}/wide"
    if wide_dir:
        wide_table_bars = build_bars_from_sheet_parts(
            read_csv_folder(spark, wide_dir, "file_id")
        )
        bar_dfs.append(wide_table_bars.withColumn("file_id", lit(None).cast("bigint")))
    charts = build_chart_series(reduce(DataFrame.unionByName, bar_dfs), geography)
    return write_table(charts, f"{folder}/charts")
