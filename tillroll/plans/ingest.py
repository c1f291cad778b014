"""Ingest raw text rows from stored report pages and CSV slices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.operators.csv_documents import (
    infer_column_types,
    ragged_records,
    parse_slice_records,
    get_well_formed_records,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.recovery import recover_rows
from tillroll.operators.reports import (
    MIN_ROWS,
    RAW_ROWS_SCHEMA,
    page_statuses,
    parse_reports,
    explode_report_rows,
    extract_table_cells,
)
from tillroll.plans.inputs import read_csv_documents, read_parsed_reports
from tillroll.session import run_concurrently
from tillroll.sources.csv_files import write_csv
from tillroll.sources.store import Table, TableStore
from tillroll.sources.tables import read_documents, read_table
from tillroll.sources.workspace import (
    cached,
    measured,
    resolve_output_folder,
    write_table,
)

# Maximum rows per slice: about 100 MB for downstream jobs, and smaller for manual inspection.
SLICE_ROWS = 1_000_000
SMALL_SLICE_ROWS = 10_000

INGESTED_ROWS = Table("raw_rows", RAW_ROWS_SCHEMA)
FINISHED_PAGES = Table("finished_pages", "page_id bigint, run_no int, status string")


def ingest_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_rows: int = SLICE_ROWS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Extract raw text rows with source metadata from all stored reports, including refetches.

    Writes the rows to ``slices`` of at most ``max_rows`` and one status per page to
    ``page_statuses``. An invalid page gets a status but produces no rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    with cached(read_parsed_reports(spark, input_dir, min_rows)) as parsed:
        rows, _ = run_concurrently(
            spark,
            lambda: write_csv(
                explode_report_rows(parsed), f"{folder}/slices", max_rows
            ),
            lambda: write_table(page_statuses(parsed), f"{folder}/page_statuses"),
        )
    return rows


def audit_report_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the load status of every stored response.

    ``status`` is error, empty, malformed, single_row or loaded. Writes ``page_audit``.
    """
    parsed = read_parsed_reports(spark, input_dir)
    audit = parsed.select("page_id", "location_id", "status", "n_rows")
    return write_table(audit, f"{resolve_output_folder(spark, output_dir)}/page_audit")


def ingest_new_pages(pages: DataFrame, target_dir: str, run_no: int) -> None:
    """Incrementally append the rows of unprocessed pages and mark those pages as finished.

    Both tables are committed atomically, so a run that fails between the appends stores neither.
    A run with no new pages is a no-op. Pages fetched after the high watermark are parsed directly;
    only late-arriving pages at or before it are selected by page ID.
    """
    store = TableStore(pages.sparkSession, target_dir)
    fetched_at = col("fetched_at")
    watermark = store.notes.get("latest_fetch")
    is_after_watermark = fetched_at > watermark if watermark else lit(True)
    new_pages = pages.filter(is_after_watermark)
    if watermark:
        older_ids = pages.filter(~is_after_watermark).select("page_id", "fetched_at")
        late_ids = measured(
            older_ids.join(store.read(FINISHED_PAGES), "page_id", "anti")
        )
        late_start, late_end = _get_fetch_time_range(late_ids)
        if late_start:
            # Filter on fetch time so the scan can skip files outside the range.
            candidates = pages.filter(fetched_at.between(late_start, late_end))
            late_pages = candidates.join(
                broadcast_if_small(late_ids), "page_id", "semi"
            )
            new_pages = new_pages.unionByName(late_pages)

    _, max_fetched_at = _get_fetch_time_range(new_pages)
    if max_fetched_at is None:
        return
    with cached(parse_reports(new_pages)) as parsed:
        store.append(INGESTED_ROWS, explode_report_rows(parsed))
        store.append(FINISHED_PAGES, parsed.withColumn("run_no", lit(run_no)))
    store.notes["latest_fetch"] = max(max_fetched_at, watermark or max_fetched_at)
    store.commit()


def _get_fetch_time_range(pages: DataFrame) -> tuple[str | None, str | None]:
    """Return the min and max ``fetched_at`` as ISO strings; both are None if there are no pages."""
    return tuple(
        pages.agg(
            *(func("fetched_at").cast("string") for func in (F.min, F.max))
        ).first()
    )


def resume_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stopped_at: datetime = datetime(2018, 9, 13),
) -> DataFrame:
    """Ingest pages in three incremental runs; return each page's run, status and stored row count.

    The first run processes pages fetched before ``stopped_at``, the second processes the rest, and
    the third is a no-op. Stores ``raw_rows`` and ``finished_pages`` in ``ingested``.
    """
    target_dir = f"{resolve_output_folder(spark, output_dir)}/ingested"
    pages = read_documents(spark, input_dir, "report_pages")
    first_batch = pages.filter(col("fetched_at") < stopped_at.isoformat())
    for run_no, batch in enumerate([first_batch, pages, pages], start=1):
        ingest_new_pages(batch, target_dir, run_no)

    store = TableStore(spark, target_dir)
    row_counts = (
        store.read(INGESTED_ROWS).groupBy("page_id").agg(count("*").alias("n_stored"))
    )
    return (
        store.read(FINISHED_PAGES)
        .join(row_counts, "page_id", "left")
        .fillna({"n_stored": 0})
    )


def extract_html_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract table cells from every stored report page, regardless of headers or column count."""
    return extract_table_cells(read_documents(spark, input_dir, "report_pages"))


def recover_irregular_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recover rows from reports with missing closing tags, layout tables or truncated HTML.

    The result has the columns of `ingest_reports` plus the source page's ``defect``.
    """
    return recover_rows(read_documents(spark, input_dir, "report_pages"))


def compile_slice_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Merge CSV slices with differing headers into one raw table, keeping all values as strings.

    Reads slices from the input table or the files in ``csv_dir``. Writes ``raw_rows``; records
    with the wrong field count go to ``ragged_records``.
    """
    folder = resolve_output_folder(spark, output_dir)
    files = read_csv_documents(spark, input_dir, "slice_files", "slice_no", csv_dir)
    with cached(parse_slice_records(files)) as records:
        rows, _ = run_concurrently(
            spark,
            lambda: write_table(get_well_formed_records(records), f"{folder}/raw_rows"),
            lambda: write_table(ragged_records(records), f"{folder}/ragged_records"),
        )
    return rows


def write_bounded_slices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_rows: int = SMALL_SLICE_ROWS,
) -> DataFrame:
    """Write raw rows to CSV ``slices`` of at most ``max_rows``; return them with ``file_name``."""
    raw = read_table(spark, input_dir, "slice_rows")
    slices = write_csv(
        raw, f"{resolve_output_folder(spark, output_dir)}/slices", max_rows
    )
    return slices.withColumn("file_name", col("_metadata.file_name"))


def infer_csv_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the columns and data types of each schemaless slice and chart file."""
    slices = read_documents(spark, input_dir, "slice_files").select(
        lit("slice").alias("source"), col("slice_no").alias("file_id"), "csv_text"
    )
    charts = read_documents(spark, input_dir, "chart_files").withColumn(
        "source", lit("chart")
    )
    return infer_column_types(slices.unionByName(charts))
