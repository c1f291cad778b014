"""Streaming ingestion of raw rows from report pages and slices."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.facts import ROW_IDENTITY
from tillroll.operators.reports import (
    RAW_ROWS_SCHEMA,
    is_loaded,
    get_latest_pages,
    parse_reports,
    explode_report_rows,
)
from tillroll.sources.store import Table, TableStore
from tillroll.sources.tables import SCHEMAS, ensure_min_partitions
from tillroll.sources.workspace import cached, resolve_output_folder
from tillroll.streaming.runner import (
    FILES_PER_BATCH,
    LOCATION_SHARD_EXPR,
    run_stream,
    read_stream,
)

CURRENT_ROWS = Table(
    "rows", f"{RAW_ROWS_SCHEMA}, fetched_at timestamp_ntz", LOCATION_SHARD_EXPR
)
REJECTED_PAGES = Table(
    "rejected_pages",
    "page_id bigint, location_seq bigint, location_id string, fetched_at timestamp_ntz, "
    "status string",
)
DISTINCT_ROWS = Table("rows", SCHEMAS["slice_rows"], LOCATION_SHARD_EXPR)


def stream_current_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Ingest report pages as they arrive, replacing a location's rows when a newer report loads.

    Maintains the ``rows`` table in ``current_reports``. Pages that fail to load are written to
    ``rejected_pages`` in the same directory.
    """
    pages = read_stream(spark, input_dir, "report_pages", files_per_batch)
    store_dir = f"{resolve_output_folder(spark, output_dir)}/current_reports"
    store = run_stream(pages, store_dir, _upsert_latest_reports, poll_every)
    rows = store.read(CURRENT_ROWS).drop("fetched_at")
    return _move_columns_first(rows, "location_seq", "row_pos")


def _upsert_latest_reports(store: TableStore, pages: DataFrame) -> None:
    with cached(parse_reports(ensure_min_partitions(pages))) as parsed:
        loaded = parsed.filter(is_loaded())

        def merge_latest_rows(existing: DataFrame) -> DataFrame:
            page_cols = ["location_seq", "fetched_at", "page_id"]
            latest_pages = get_latest_pages(
                existing.select(*page_cols).unionByName(loaded.select(*page_cols))
            )
            new_rows = explode_report_rows(
                loaded.join(latest_pages, "page_id", "left_semi"), "fetched_at"
            )
            unchanged_rows = existing.join(latest_pages, "page_id", "left_semi").join(
                loaded, "page_id", "left_anti"
            )
            return unchanged_rows.unionByName(new_rows)

        store.rewrite(CURRENT_ROWS, touched_by=loaded, change=merge_latest_rows)
        store.append(REJECTED_PAGES, parsed.filter(~is_loaded()))


def stream_distinct_slice_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Append raw rows from incoming slices, dropping duplicates no matter how late they arrive.

    Each batch is deduplicated against the ``rows`` table in ``distinct_rows``, reading only three
    columns of the affected shards. This avoids unbounded streaming state in Spark.
    """
    rows = read_stream(spark, input_dir, "slice_rows", files_per_batch)
    store_dir = f"{resolve_output_folder(spark, output_dir)}/distinct_rows"
    store = run_stream(rows, store_dir, _append_new_rows, poll_every)
    return _move_columns_first(store.read(DISTINCT_ROWS), *ROW_IDENTITY)


def _append_new_rows(store: TableStore, rows: DataFrame) -> None:
    existing = store.read(DISTINCT_ROWS, touched_by=rows)
    store.append(
        DISTINCT_ROWS, rows.distinct().join(existing, list(ROW_IDENTITY), "left_anti")
    )


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *df.drop(*columns).columns)
